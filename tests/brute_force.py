"""Naive row-by-row reference implementations of the library's computations."""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import cache, cached_property
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq


def null_to_nan(value: str | None) -> str:
    return "nan" if value is None else value


def split_words(text: str | None) -> list[str]:
    return re.findall("[^ \t\r\n]+", null_to_nan(text))


def parse_csv_records(content: str) -> list[list[str]] | None:
    """Parse CSV records character by character. Return None if the quoting is malformed."""
    records, state = [], "between records"
    for char in re.findall(r"\r\n|.", content, re.DOTALL):
        if state == "quoted":
            if char == '"':
                state = "after quote"
            else:
                records[-1][-1] += char
        elif char in ("\n", "\r\n"):
            state = "between records"
        elif state == "after quote" and char not in '",':
            return None
        else:
            if state == "between records":
                records.append([""])
            if char == ",":
                records[-1].append("")
                state = "before field"
            elif char == '"' and state != "plain":
                records[-1][-1] += '"' if state == "after quote" else ""
                state = "quoted"
            else:
                records[-1][-1] += char
                state = "plain"
    return None if state == "quoted" else records


def find_csv_error(content: bytes) -> tuple[str, int] | None:
    """Return the first error's type and line number, or None. Encoding errors take precedence."""
    try:
        text = content.decode().removeprefix("\ufeff")
    except UnicodeDecodeError as error:
        return "bad_encoding", 1 + content[: error.start].count(b"\n")
    state = "between records"
    line = 1
    quote_start_line = 0
    num_fields = 1
    max_fields = math.inf
    for char in re.findall(r"\r\n|.", text, re.DOTALL):
        if state == "quoted":
            state = "after quote" if char == '"' else state
        elif char in ("\n", "\r\n"):
            max_fields = (
                num_fields
                if max_fields == math.inf and state != "between records"
                else max_fields
            )
            state, num_fields = "between records", 1
        elif char == ",":
            state, num_fields = "before field", num_fields + 1
            if num_fields > max_fields:
                return "too_many_fields", line
        elif char == '"' and state != "plain":
            state, quote_start_line = "quoted", (
                quote_start_line if state == "after quote" else line
            )
        elif state == "after quote":
            return "text_after_quote", line
        else:
            state = "plain"
        line += char.count("\n")
    return ("unclosed_quote", quote_start_line) if state == "quoted" else None


def seeded_hash(key: int, salt: str, seed: int = 42) -> str:
    return hashlib.md5(f"{seed}:{salt}:{key}".encode()).hexdigest()


def stratified_sample(rows: list[dict], per_class: int) -> list[dict]:
    by_label = defaultdict(list)
    for row in sorted(rows, key=lambda row: seeded_hash(row["row_id"], "sample")):
        by_label[row["label"]].append(row)
    by_label.pop(None, None)
    return [row for label_rows in by_label.values() for row in label_rows[:per_class]]


def class_name(config_json: str | None, class_index: int) -> str:
    try:
        name = json.loads(config_json)["id2label"][str(class_index)]
    except (TypeError, ValueError, KeyError):
        name = None
    return str(class_index if name is None else name)


class ReferenceTokenizer:
    """Unigram tokenizer that finds each word's best segmentation by Viterbi search."""

    def __init__(self, pieces: list[dict]) -> None:
        self.normal = {row["piece"]: row for row in pieces if row["kind"] == "normal"}
        self.special = {row["kind"]: row["piece_id"] for row in pieces}
        self._longest = max(map(len, self.normal))

    def token_ids(self, text: str | None) -> list[int]:
        ids = []
        for word in split_words(text):
            for is_known, chars in groupby("▁" + word, self.normal.__contains__):
                ids += (
                    self._cut("".join(chars)) if is_known else [self.special["unknown"]]
                )
        return ids

    def input_ids(self, text: str | None, max_length: int = 512) -> list[int]:
        return [
            self.special["start"],
            *self.token_ids(text)[: max_length - 2],
            self.special["end"],
        ]

    def _cut(self, span: str) -> list[int]:
        best = [(0.0, 0, [])]
        for end in range(1, len(span) + 1):
            candidates = []
            for length in range(1, min(end, self._longest) + 1):
                if piece := self.normal.get(span[end - length : end]):
                    score, _, ids = best[end - length]
                    candidates.append(
                        (score + piece["score"], length, [*ids, piece["piece_id"]])
                    )
            best.append(max(candidates))
        return best[-1][2]


@cache
class ProjectTables:
    """Reads the Parquet tables in a directory as lists of row dicts."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self.vocabulary = ReferenceTokenizer(self.rows("tokenizer_pieces"))
        self._vector = cache(self._encode)

    def rows(self, table: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()

    def split(self, name: str) -> list[dict]:
        """Return a labelled split sorted by ``row_id``, with null texts and labels as 'nan'."""
        rows = sorted(self.rows(f"{name}_texts"), key=lambda row: row["row_id"])
        return [
            {**r, "text": null_to_nan(r["text"]), "label": null_to_nan(r["label"])}
            for r in rows
        ]

    @cached_property
    def class_sizes(self) -> Counter:
        """The number of training rows per label, in first-seen order."""
        return Counter(row["label"] for row in self.split("train"))

    def features(
        self, texts: Sequence[str | None], max_length: int = 512
    ) -> np.ndarray:
        return np.array([self._vector(text, max_length) for text in texts])

    def examples(
        self, split: str, class_names: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the features and class indices of the rows whose label is in ``class_names``."""
        rows = [row for row in self.split(split) if row["label"] in class_names]
        classes = [list(class_names).index(row["label"]) for row in rows]
        return self.features([row["text"] for row in rows]), np.array(classes)

    def saved_model(self, name: str) -> dict:
        (model,) = [
            row for row in self.rows("saved_models") if row["model_name"] == name
        ]
        names = [
            class_name(model["config_json"], i) for i in range(len(model["head_bias"]))
        ]
        return {**model, "class_names": names}

    def gradable_log(self) -> dict[tuple[int, int], list[dict]]:
        """Group deduplicated log rows with finite logits and a valid label by run and epoch."""
        deduplicated = {
            (r["run_id"], r["epoch"], r["row_id"]): r for r in self.rows("eval_logits")
        }
        groups = defaultdict(list)
        for key, row in deduplicated.items():
            logits = row["logits"] or []
            is_finite = all(x is not None and math.isfinite(x) for x in logits)
            if is_finite and row["label_index"] in range(len(logits)):
                groups[key[:2]].append(row)
        return groups

    @cached_property
    def _piece_vectors(self) -> dict[int, np.ndarray]:
        return {
            r["piece_id"]: np.array(r["embedding"])
            for r in self.rows("encoder_vectors")
        }

    def _encode(self, text: str | None, max_length: int) -> np.ndarray:
        ids = self.vocabulary.input_ids(text, max_length)
        return np.mean([self._piece_vectors[i] for i in ids], axis=0)


def model_logits(model: dict, features: np.ndarray) -> np.ndarray:
    """Compute logits from an adapter and a head in the saved-model format."""
    rank = model["adapter_rank"]
    bias = np.array(model["head_bias"])
    a = np.reshape(model["adapter_a"], (rank, -1))
    b = np.reshape(model["adapter_b"], (-1, rank))
    adapted = features + model["adapter_alpha"] / rank * features @ a.T @ b.T
    return adapted @ np.reshape(model["head_weight"], (len(bias), -1)).T + bias


def cross_entropy_losses(
    logits: Sequence[Sequence[float]], classes: Sequence[int]
) -> np.ndarray:
    return np.array(
        [np.logaddexp.reduce(row) - row[label] for row, label in zip(logits, classes)]
    )


def accuracy_and_f1(y_true: Sequence, y_pred: Sequence) -> tuple[float, float]:
    support = Counter(y_true)
    pred_counts = Counter(y_pred)
    true_positives = Counter(
        label for label, pred in zip(y_true, y_pred) if label == pred
    )
    f1_sum = sum(
        support[c] * 2 * true_positives[c] / (support[c] + pred_counts[c])
        for c in support
    )
    return true_positives.total() / len(y_true), f1_sum / len(y_true)


def metrics(logits: np.ndarray, classes: np.ndarray) -> tuple[float, float, float]:
    """Return the mean loss, accuracy and weighted F1."""
    return cross_entropy_losses(logits, classes).mean(), *accuracy_and_f1(
        classes, logits.argmax(axis=1)
    )


def objective(features, classes, weight, bias, weight_decay: float) -> float:
    penalty = weight_decay / 2 * np.square(weight).sum()
    return (
        cross_entropy_losses(features @ np.transpose(weight) + bias, classes).mean()
        + penalty
    )


def fit_optimal_head(
    features, classes, weight_decay: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weight and bias that minimize the objective, using full-Hessian Newton steps."""
    x = np.column_stack([features, np.ones(len(features))])
    (n, width), k = x.shape, classes.max() + 1
    decay = np.tile([weight_decay] * (width - 1) + [0], k)

    def evaluate_objective(candidate: np.ndarray) -> float:
        return objective(
            features, classes, candidate[:, :-1], candidate[:, -1], weight_decay
        )

    params = np.zeros((k, width))
    while True:
        logits = x @ params.T
        probs = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
        gradient = (
            (probs - np.eye(k)[classes]).T @ x
        ).ravel() / n + decay * params.ravel()
        if np.abs(gradient).max() < 1e-7:
            return params[:, :-1], params[:, -1]
        weighted = (probs[:, :, None] * x[:, None, :]).reshape(n, -1)
        block_diagonal = np.kron(np.eye(k), np.ones((width, width))) * np.tile(
            weighted.T @ x, k
        )
        hessian = (block_diagonal - weighted.T @ weighted) / n + np.diag(decay + 1e-10)
        step = np.linalg.solve(hessian, gradient).reshape(k, width)
        params = min(
            (params - step / 2**halvings for halvings in range(6)),
            key=evaluate_objective,
        )


def is_quantile(value: float, values: Sequence[float], percent: int) -> bool:
    """Return whether ``value`` occurs in ``values`` within 0.5 percentile points of ``percent``."""
    diffs = np.array(values) - value
    pct_below = 100 * np.mean(diffs < -1e-6)
    pct_at_or_below = 100 * np.mean(diffs <= 1e-6)
    return (
        pct_below < pct_at_or_below
        and pct_below <= percent + 0.5
        and pct_at_or_below >= percent - 0.5
    )
