"""Tests that reports and submissions match brute-force Python references on synthetic data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from functools import cache
from itertools import combinations, pairwise
from statistics import fmean
from typing import NamedTuple

import numpy as np
import pytest

from labelmill.queries import corpus, logs, predictions, quality
from tests import brute_force
from tests.brute_force import ProjectTables, accuracy_and_f1, class_name, null_to_nan
from tests.comparing import assert_same_rows

REFERENCE_IMPLEMENTATIONS: dict[Callable, Callable] = {}


class Graded(NamedTuple):
    run: int
    epoch: int
    row_id: int
    true: int
    predicted: int
    loss: float
    confidence: float

    @property
    def right(self) -> bool:
        return self.true == self.predicted


def register_reference(query: Callable) -> Callable:
    return lambda func: REFERENCE_IMPLEMENTATIONS.setdefault(query, func)


def group_by(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def confidence(logits) -> float:
    return 1 / sum(math.exp(logit - max(logits)) for logit in logits)


@cache
def graded_log(project) -> list[Graded]:
    return [
        Graded(
            *key,
            row["row_id"],
            label_index,
            logits.index(max(logits)),
            loss,
            confidence(logits),
        )
        for key, rows in project.gradable_log().items()
        for row in rows
        for logits, label_index in [(row["logits"], row["label_index"])]
        for loss in [max(logits) - logits[label_index] - math.log(confidence(logits))]
    ]


def checkpoints(project) -> dict[tuple[int, int], dict[int, Graded]]:
    groups = group_by(sorted(graded_log(project)), lambda row: row[:2])
    return {key: {row.row_id: row for row in rows} for key, rows in groups.items()}


def mean_loss(rows: Iterable[Graded]) -> float:
    return fmean(row.loss for row in rows)


def dev_rows(project) -> dict[int, dict]:
    return {row["row_id"]: row for row in project.rows("dev_texts")}


def tokenize_split(project, split: str) -> list[list[int]]:
    rows = sorted(project.rows(f"{split}_texts"), key=lambda row: row["row_id"])
    return [project.vocabulary.token_ids(row["text"]) for row in rows]


def compute_logits(
    project, model: dict, rows: list[dict], max_length: int = 512
) -> np.ndarray:
    return brute_force.model_logits(
        model, project.features([r["text"] for r in rows], max_length)
    )


def predict_labels(project, model_name: str, rows: list[dict]) -> list[str]:
    model = project.saved_model(model_name)
    return [
        model["class_names"][i]
        for i in compute_logits(project, model, rows).argmax(axis=1)
    ]


def get_full_run_checkpoints(project) -> list[dict]:
    rows = [row for row in project.rows("saved_models") if row["run_name"] == "full"]
    return [project.saved_model(row["model_name"]) for row in rows]


@register_reference(logs.prediction_flips)
def flips(project):
    for ((prev_run, prev_epoch), old), ((run, epoch), new) in pairwise(
        checkpoints(project).items()
    ):
        if prev_run == run:
            pairs = [(old[key], new[key]) for key in old.keys() & new.keys()]
            transitions = Counter((a.right, b.right) for a, b in pairs)
            changed = sum(a.predicted != b.predicted for a, b in pairs)
            yield prev_run, epoch, prev_epoch, len(pairs), changed, transitions[
                False, True
            ], transitions[True, False]


@register_reference(logs.compare_runs_paired)
def paired_runs(project):
    best_by_run = {
        run: min(
            (rows for _, rows in epochs),
            key=lambda rows: round(mean_loss(rows.values()), 6),
        )
        for run, epochs in group_by(
            checkpoints(project).items(), lambda item: item[0][0]
        ).items()
    }
    for (run_a, a), (run_b, b) in combinations(best_by_run.items(), 2):
        if counts := Counter(
            (a[key].right, b[key].right) for key in a.keys() & b.keys()
        ):
            yield run_a, run_b, counts.total(), counts[1, 1], counts[1, 0], counts[
                0, 1
            ], counts[0, 0]


@register_reference(logs.hardest_dev_rows)
def hardest_rows(project):
    dev = dev_rows(project)
    logged = group_by(graded_log(project), lambda row: row.row_id)
    sorted_ids = sorted(
        dev.keys() & logged,
        key=lambda row_id: (-round(mean_loss(logged[row_id]), 6), row_id),
    )
    for label, row_ids in group_by(
        sorted_ids, lambda row_id: null_to_nan(dev[row_id]["label"])
    ).items():
        for rank, row_id in enumerate(row_ids[:20], 1):
            rows = logged[row_id]
            num_errors = sum(not row.right for row in rows)
            yield label, rank, row_id, dev[row_id]["text"], len(
                rows
            ), num_errors, mean_loss(rows)


@register_reference(logs.accuracy_by_confidence)
def confidence_bands(project):
    def bucket_key(row: Graded) -> tuple:
        return *row[:2], min(9, math.floor(round(10 * row.confidence, 9)))

    for key, rows in group_by(graded_log(project), bucket_key).items():
        yield *key, len(rows), fmean(r.confidence for r in rows), fmean(
            r.right for r in rows
        )


@register_reference(logs.confusion_counts)
def confusion(project):
    for key, rows in group_by(
        graded_log(project), lambda row: (*row[:2], row.true)
    ).items():
        for predicted, count in Counter(row.predicted for row in rows).items():
            yield *key, predicted, count, count / len(rows)


@register_reference(logs.per_class_scores)
def class_scores(project):
    configs = {row["run_id"]: row["config_json"] for row in project.rows("logged_runs")}
    for key, rows in group_by(graded_log(project), lambda row: row[:2]).items():
        true_counts = Counter(r.true for r in rows)
        pred_counts = Counter(r.predicted for r in rows)
        for index in true_counts | pred_counts:
            support = true_counts[index]
            num_pred = pred_counts[index]
            tp = sum(row.true == row.predicted == index for row in rows)
            scores = (
                tp / (num_pred or 1),
                tp / (support or 1),
                2 * tp / (support + num_pred),
            )
            yield *key, index, class_name(
                configs.get(key[0]), index
            ), support, num_pred, tp, *scores


@register_reference(logs.metrics_by_source)
def by_source(project):
    sources = {key: row["source_id"] for key, row in dev_rows(project).items()}
    for key, rows in group_by(
        graded_log(project), lambda r: (*r[:2], sources.get(r[2]))
    ).items():
        scores = accuracy_and_f1(
            [row.true for row in rows], [row.predicted for row in rows]
        )
        yield *key, len(rows), mean_loss(rows), *scores


@register_reference(logs.metrics_by_token_length)
def by_token_length(project):
    buckets = {
        key: next(
            (str(n) for n in (64, 128, 256, 512) if len(ids) + 2 <= n), "truncated"
        )
        for key, ids in zip(sorted(dev_rows(project)), tokenize_split(project, "dev"))
    }
    matched_rows = [row for row in graded_log(project) if row.row_id in buckets]
    for key, rows in group_by(
        matched_rows, lambda row: (*row[:2], buckets[row.row_id])
    ).items():
        yield *key, len(rows), fmean(row.right for row in rows), mean_loss(rows)


@register_reference(quality.metrics_by_max_length)
def by_max_length(project):
    model = project.saved_model("release")
    rows = [row for row in project.split("dev") if row["label"] in model["class_names"]]
    classes = np.array([model["class_names"].index(row["label"]) for row in rows])
    for max_length in (64, 128, 256, 512):
        logits = compute_logits(project, model, rows, max_length)
        changed = logits.argmax(axis=1) != compute_logits(project, model, rows).argmax(
            axis=1
        )
        yield max_length, len(rows), int(changed.sum()), *brute_force.metrics(
            logits, classes
        )


@register_reference(quality.evaluate_exported_models)
def exported_models(project):
    dev = project.split("dev")
    y_true = [row["label"] for row in dev]
    for model in project.rows("saved_models"):
        if model["run_name"] is None:
            y_pred = predict_labels(project, model["model_name"], dev)
            num_correct = sum(a == b for a, b in zip(y_true, y_pred))
            yield model["model_name"], len(dev), num_correct, *accuracy_and_f1(
                y_true, y_pred
            )


@register_reference(corpus.padding_cost_by_batch_size)
def padding_costs(project):
    lengths = [min(len(ids) + 2, 512) for ids in tokenize_split(project, "test")]
    for batch_size in (2, 8, 16):
        batches = [
            lengths[start : start + batch_size]
            for start in range(0, len(lengths), batch_size)
        ]
        padding = sum(max(batch) - length for batch in batches for length in batch)
        yield batch_size, len(batches), sum(lengths), padding, sum(
            512 - length for length in lengths
        )


@register_reference(corpus.tokenizer_coverage)
def coverage(project):
    unk_id = project.vocabulary.special["unknown"]
    for split in ("train", "dev", "test"):
        num_words = sum(
            len(brute_force.split_words(row["text"]))
            for row in project.rows(f"{split}_texts")
        )
        sequences = tokenize_split(project, split)
        counts = Counter(token_id for ids in sequences for token_id in ids)
        rows_with_unk = sum(unk_id in ids for ids in sequences)
        num_distinct = len(counts.keys() - {unk_id})
        yield split, num_words, counts.total(), counts[
            unk_id
        ], rows_with_unk, num_distinct, counts.total() / num_words


@register_reference(corpus.truncation_by_max_length)
def truncation(project):
    for split in ("train", "dev", "test"):
        counts = [len(ids) for ids in tokenize_split(project, split)]
        for max_length in (128, 256, 512):
            dropped = [
                count - max_length + 2 for count in counts if count > max_length - 2
            ]
            yield split, max_length, len(counts), len(dropped), sum(counts) - sum(
                dropped
            ), sum(dropped)


@register_reference(predictions.checkpoint_ensemble_submission)
def ensemble(project):
    rows = project.rows("test_texts")
    models = get_full_run_checkpoints(project)
    for row, logits in zip(
        rows, np.stack([compute_logits(project, m, rows) for m in models], axis=1)
    ):
        predicted_index = logits.mean(axis=0).argmax()
        num_votes = int(np.sum(logits.argmax(axis=1) == predicted_index))
        yield row["row_id"], row["id"], models[0]["class_names"][
            predicted_index
        ], num_votes


@register_reference(predictions.least_confident_predictions)
def least_confident(project):
    rows = project.rows("test_texts")
    probabilities = map(
        confidence, compute_logits(project, project.saved_model("release"), rows)
    )
    scored = zip(predict_labels(project, "release", rows), probabilities, rows)
    sorted_entries = sorted(
        scored, key=lambda entry: (round(entry[1], 9), entry[2]["row_id"])
    )
    for entries in group_by(sorted_entries, lambda entry: entry[0]).values():
        for rank, (label, probability, row) in enumerate(entries[:20], 1):
            yield label, rank, row["row_id"], row["id"], row["text"], probability


@register_reference(predictions.predicted_label_shares)
def label_shares(project):
    train = project.class_sizes
    test = Counter(predict_labels(project, "release", project.rows("test_texts")))
    for label in train | test:
        yield label, train[label], test[label], train[label] / train.total(), test[
            label
        ] / test.total()


@register_reference(predictions.compare_model_predictions)
def label_changes(project):
    rows = project.rows("test_texts")
    pairs = zip(
        predict_labels(project, "release_old", rows),
        predict_labels(project, "release", rows),
    )
    for (old, new), count in Counter(pairs).items():
        yield old, new, count, old != new


@register_reference(predictions.promote_best_checkpoint)
def promoted(project):
    def sort_key(model: dict) -> tuple[float, int]:
        features, classes = project.examples("dev", model["class_names"])
        loss = brute_force.cross_entropy_losses(
            brute_force.model_logits(model, features), classes
        ).mean()
        return round(loss, 6), model["epoch"]

    rows = project.rows("test_texts")
    best_name = min(get_full_run_checkpoints(project), key=sort_key)["model_name"]
    for row, label in zip(rows, predict_labels(project, best_name, rows)):
        yield row["row_id"], row["id"], best_name, label


@pytest.mark.parametrize(
    "query", REFERENCE_IMPLEMENTATIONS, ids=lambda query: query.__name__
)
def test_query_matches_reference_implementation(spark, odd_folder, query):
    assert_same_rows(
        query(spark, odd_folder),
        list(REFERENCE_IMPLEMENTATIONS[query](ProjectTables(odd_folder))),
    )
