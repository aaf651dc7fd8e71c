"""A small test project whose tables cover the edge cases that the jobs must handle.

All data is synthetic, including the corrupt files and malformed configurations.
"""

from __future__ import annotations

import csv
import io
import json
import math
from datetime import UTC, datetime, timedelta
from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

EMBEDDING_DIM = 64
START_TIME = datetime(2030, 3, 1, tzinfo=UTC)

# Each class oversamples its own letters, so a model can learn to separate the classes.
CLASS_LETTERS = {"human": "abc", "model_x": "def", "модель": "жзи"}
ALL_LETTERS = "".join(CLASS_LETTERS.values())

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n",
    "nan",
    "NA",
    "#N/A",
    "  outer spaces  ",
    "a,b",
    '"',
    '""',
    'a "quoted" cab',
    '"starts and ends"',
    "back\\slash\\",
    'slash and quote\\"',
    "line\nfeed",
    "crlf\r\ninside",
    "lone\rreturn",
    "ends in return\r",
    "\n",
    "# no comment",
    "no\u00a0break zero\u200bwidth next\u0085line line\u2028separator form\x0cfeed",
    "\ufeffmarked",
    "nul\x00inside",
    "и\u0306 й",
    "🙂🙂 a🙂?b",
    "<s> </s> <pad> <unk>",
    "a▁b ▁ ▁▁",
    "aaa aaaaa ababab ??aaa",
    "ab" * 700,
    " ".join(["a"] * 510),
    " ".join(["cab fed"] * 400),
]
EDGE_CASE_LABELS = [
    None,
    "nan",
    "",
    "NULL",
    "Human",
    "human ",
    "007",
    "7",
    'mixed, "x"',
    "two\nlines",
]

# Pairs of (expected status when parsed as a train file, file content).
EDGE_CASE_FILES = [
    ("ok", b"text,label\n"),
    ("ok", b"text,label"),
    ("ok", b'\xef\xbb\xbf"label",extra,text\r\n007,x," a\r\nb "\r\n\r\nNA,,"NULL"'),
    ("ok", b'\n\r\ntext,label,text,id\nfirst,a,second,007\nshort\n""\n \n,\n'),
    (
        "ok",
        b'text,label\nsay "hi",a\\\n"""",""\nlone\rreturn,b\r\n"a,""b""\n",\xef\xbb\xbf\n',
    ),
    ("bad_encoding", "text,label\nжз,и\n".encode("cp1251")),
    ("bad_encoding", b"text,label\n\xed\xa0\x80,a\n"),
    ("empty", b""),
    ("empty", b"\xef\xbb\xbf"),
    ("empty", b"\n\r\n\n"),
    ("malformed", b'text,label\n"never closed,a\nb,c\n'),
    ("malformed", b'text,label\n"goes" on,a\nb,c\n'),
    ("malformed", b'text,label\na,"doubled at the end""'),
    ("malformed", b"text,label\na,b,\n"),
    ("malformed", b'"text"x,label\n'),
    ("malformed", b"other\na,b\n"),
    ("missing_text", b"Text,label\na,b\n"),
    ("missing_text", b"label, text\na,b\n"),
    ("missing_text", b"\xef\xbb\xbf\xef\xbb\xbftext,label\n"),
    ("missing_label", b"id,text\n1,a\n"),
]

EDGE_CASE_CONFIGS = [
    None,
    "",
    "null",
    "{}",
    '{"num_labels": 3, "id2label": {"0": "human", "1": "cut',
    '{"num_labels": 3, "id2label": {"0": "human"}} and more',
    "{'num_labels': 3, 'id2label': {'0': 'human'}}",
    '[{"num_labels": 3, "id2label": {"0": "human"}}]',
    '{"num_labels": "3", "id2label": {"2": "nan", "0": "human", "9": "spare"}}',
    '{"num_labels": 2.5, "id2label": {"1": "", "2": null}}',
    '{"num_labels": 3, "id2label": ["human"]}',
    '{"inner": {"num_labels": 3, "id2label": {"0": "human"}}}',
]

EDGE_CASE_LOGITS = [
    (0, None),
    (0, []),
    (0, [1.0, None]),
    (1, [math.inf, math.nan, math.nan]),
    (0, [math.inf, 0.0]),
    (1, [-math.inf, 0.0]),
    (None, [1.0, 2.0]),
    (-100, [1.0, 2.0]),
    (-1, [1.0, 2.0]),
    (2, [1.0, 2.0]),
    (2**31 - 1, [1.0, 2.0]),
    (1, [-0.0, 0.0]),
    (0, [0.0, -0.0]),
    (0, [3.0]),
    (4, [7.0] * 5),
    (1, [1000.0, -1000.0, 999.0]),
    (2, [-1000.0, -1000.0, -1000.0]),
]

_TIME = pa.timestamp("us", "UTC")
_FLOATS = pa.list_(pa.float32())
_LABELLED_SCHEMA = {
    "row_id": "int64",
    "text": "string",
    "label": "string",
    "source_id": "int64",
}


def write(folder: Path, with_data: bool = True) -> str:
    """Write all tables. If ``with_data`` is false, only the model and run tables have rows."""
    rng = Random(1)
    dev_table = _generate_labelled_table(rng, 90, ["HUMAN", "unseen"])
    pieces = _pieces(rng)
    model_tables = {
        "tokenizer_pieces": pieces,
        "encoder_vectors": _generate_encoder_embeddings(rng, pieces),
        "saved_models": _generate_saved_models(rng),
        "logged_runs": _generate_logged_runs(),
    }
    data_tables = {
        "train_texts": _generate_labelled_table(rng, 300, ["only once"]),
        "dev_texts": dev_table,
        "test_texts": _generate_unlabelled_table(rng),
        "csv_files": _generate_raw_files(rng),
        "eval_logits": _generate_training_log(rng, dev_table["row_id"].to_pylist()),
        "embeddings": _generate_embeddings(rng),
        **_generate_documents_and_labels(rng),
    }
    for name, table in {**model_tables, **data_tables}.items():
        output_table = table if with_data or name in model_tables else table[:0]
        shuffled_indices = pa.array(
            rng.sample(range(len(output_table)), len(output_table)), pa.int64()
        )
        pq.write_table(output_table.take(shuffled_indices), folder / f"{name}.parquet")
    return str(folder)


def generate_text(rng: Random, label: str) -> str:
    """Generate a random text biased towards the letters of the given class."""
    letters = CLASS_LETTERS[label] * 4 + ALL_LETTERS
    word_lengths = [rng.randint(1, 6) for _ in range(rng.choice([8, 8, 20, 40, 90]))]
    return " ".join("".join(rng.choices(letters, k=length)) for length in word_lengths)


def _table(rows: list[tuple], **column_types: str | pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )


def _generate_gaussian_values(
    rng: Random, count: int, stddev: float = 1.0
) -> list[float]:
    return [rng.gauss(0, stddev) for _ in range(count)]


def _keys(rng: Random, count: int) -> list[int]:
    keys = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 5000), count - 2)]
    return rng.sample(keys, count)


def _generate_examples(rng: Random, count: int) -> list[tuple[str, str]]:
    labels = rng.choices(list(CLASS_LETTERS), [3, 2, 1], k=count)
    return [(generate_text(rng, label), label) for label in labels]


def _pieces(rng: Random) -> pa.Table:
    """Generate the tokenizer vocabulary.

    IDs are non-contiguous and exceed 32 bits. Scores are coarse so that many segmentations tie.
    """
    texts = [
        *f"▁{ALL_LETTERS}ns<>🙂",
        *map("".join, product("▁" + ALL_LETTERS, ALL_LETTERS)),
    ]
    texts += ["▁nan", "aba", "a▁b", "▁▁", "🙂🙂"]
    rows = [(piece, "normal", -rng.randint(1, 4) / 2) for piece in texts]
    special_tokens = {"<s>": "start", "</s>": "end", "<pad>": "pad", "<unk>": "unknown"}
    rows += [(piece, kind, 0.0) for piece, kind in special_tokens.items()]
    ids = [2**40 + 1, *rng.sample(range(5000), len(rows) - 1)]
    rows_with_ids = [(piece_id, *row) for piece_id, row in zip(ids, rows)]
    return _table(
        rows_with_ids, piece_id="int64", piece="string", kind="string", score="double"
    )


def _generate_encoder_embeddings(rng: Random, pieces: pa.Table) -> pa.Table:
    rows = [
        (piece_id, _generate_gaussian_values(rng, EMBEDDING_DIM))
        for piece_id in pieces["piece_id"].to_pylist()
    ]
    return _table(rows, piece_id="int64", embedding=_FLOATS)


def _build_config_json(*label_names: str) -> str:
    return json.dumps(
        {"num_labels": len(label_names), "id2label": dict(enumerate(label_names))}
    )


def _generate_saved_models(rng: Random) -> pa.Table:
    def generate_weights(num_classes: int, rank: int = 4, stddev: float = 0.3) -> tuple:
        sizes = (
            rank * EMBEDDING_DIM,
            EMBEDDING_DIM * rank,
            num_classes * EMBEDDING_DIM,
            num_classes,
        )
        return (
            rank,
            6,
            *[_generate_gaussian_values(rng, size, stddev) for size in sizes],
        )

    full_config = _build_config_json("nan", "модель", "human", "model_x")
    shared_weights = generate_weights(4, stddev=0.01)
    rows = [
        (
            "release",
            None,
            None,
            _build_config_json("model_x", "human", 'mixed, "x"', "nan", ""),
            *generate_weights(5),
        ),
        (
            "release_old",
            None,
            None,
            _build_config_json("human", "model_x"),
            *generate_weights(3, rank=1),
        ),
        ("full/c", "full", 1, full_config, *generate_weights(4)),
        ("full/b", "full", 2, full_config, *shared_weights),
        ("full/a", "full", 10, full_config, *shared_weights),
        (
            "foreign/a",
            "foreign",
            1,
            _build_config_json("no", "such"),
            *generate_weights(2),
        ),
        *[
            (f"odd_{i}", None, None, config, *generate_weights(3))
            for i, config in enumerate(EDGE_CASE_CONFIGS)
        ],
    ]
    return _table(
        rows,
        model_name="string",
        run_name="string",
        epoch="int32",
        config_json="string",
        adapter_rank="int32",
        adapter_alpha="int32",
        **dict.fromkeys(
            ["adapter_a", "adapter_b", "head_weight", "head_bias"], _FLOATS
        ),
    )


def _generate_logged_runs() -> pa.Table:
    rows = [
        (run_id, None, None, None, config)
        for run_id, config in enumerate(EDGE_CASE_CONFIGS)
    ]
    rows += [
        (run_id, 2e-5, 8, 16, _build_config_json(*CLASS_LETTERS))
        for run_id in (-7, 2**40, 99)
    ]
    return _table(
        rows,
        run_id="int64",
        learning_rate="double",
        batch_size="int32",
        adapter_rank="int32",
        config_json="string",
    )


def _generate_labelled_table(
    rng: Random, count: int, extra_labels: list[str]
) -> pa.Table:
    examples = _generate_examples(rng, count)
    examples += [(text, rng.choice(list(CLASS_LETTERS))) for text in EDGE_CASE_TEXTS]
    examples += [
        (examples[0][0], label) for label in EDGE_CASE_LABELS * 2 + extra_labels
    ]
    rows = [
        (key, *example, rng.choice([None, 1, 1, -2, 2**60]))
        for key, example in zip(_keys(rng, len(examples)), examples)
    ]
    return _table(rows, **_LABELLED_SCHEMA)


def _generate_unlabelled_table(rng: Random) -> pa.Table:
    texts = [text for text, _ in _generate_examples(rng, 60)] + EDGE_CASE_TEXTS * 2
    ids = [None, None, 2**53 + 1, -5, *range(50)]
    microsecond = timedelta(microseconds=1)
    timestamps = [
        None,
        START_TIME - microsecond,
        datetime.fromtimestamp(0, UTC) - microsecond,
    ]
    timestamps += [START_TIME + timedelta(hours=22 * step) for step in range(14)]
    rows = [
        (key, rng.choice(ids), text, 1, rng.choice(timestamps))
        for key, text in zip(_keys(rng, len(texts)), texts)
    ]
    return _table(
        rows,
        row_id="int64",
        id="int64",
        text="string",
        source_id="int64",
        received_at=_TIME,
    )


def _generate_raw_files(rng: Random) -> pa.Table:
    def generate_valid_csv(count: int) -> bytes:
        examples = _generate_examples(rng, count) + [
            (rng.choice(EDGE_CASE_TEXTS), "human")
        ]
        content = io.StringIO()
        records = [(f"{rng.randrange(30):03d}", *example) for example in examples]
        csv.writer(content).writerows([("id", "text", "label"), *records])
        return content.getvalue().encode()

    rows = []
    for split in ("train", "dev", "test"):
        rows += [
            (f"{split}/main-{i}.csv", split, START_TIME, generate_valid_csv(40))
            for i in range(3)
        ]
        for content in [content for _, content in EDGE_CASE_FILES] + [
            generate_valid_csv(n) for n in range(8)
        ]:
            modified_at = START_TIME + timedelta(days=rng.randrange(3))
            rows.append(
                (f"{split}/{rng.choice('aAbcde')}.csv", split, modified_at, content)
            )
    return _table(
        [(key, *row) for key, row in zip(_keys(rng, len(rows)), rows)],
        file_id="int64",
        file_path="string",
        split_name="string",
        modified_at=_TIME,
        content="binary",
    )


def _generate_training_log(rng: Random, dev_keys: list[int]) -> pa.Table:
    """Generate the evaluation logits table.

    Run 50 is missing from ``logged_runs``, run 99 has no logits, and run -7 has two identical epochs.
    """

    def generate_eval_rows(count: int) -> list[tuple]:
        keys = rng.sample([*dev_keys, 10**6], count)
        return [(key, rng.randrange(3), rng.choices(range(-3, 4), k=3)) for key in keys]

    edge_case_rows = [(key, *row) for key, row in zip(dev_keys, EDGE_CASE_LOGITS)]
    shared_rows = generate_eval_rows(120)
    epochs = {
        (run_id, 1): generate_eval_rows(12) for run_id in range(len(EDGE_CASE_CONFIGS))
    }
    epochs |= {
        (-7, 2): shared_rows,
        (-7, 3): edge_case_rows[:6],
        (-7, 5): shared_rows,
        (50, 1): edge_case_rows,
        (51, 1): edge_case_rows[:6],
    }
    epochs |= {
        (2**40, 1): shared_rows[:9],
        (2**40, 2): shared_rows[9:],
        (2**40, 3): generate_eval_rows(130),
    }
    rows = [
        (*epoch_key, *row, START_TIME)
        for epoch_key, eval_rows in epochs.items()
        for row in eval_rows
    ]
    return _table(
        rows + rng.sample(rows, 100) + rows[-1:] * 300,
        run_id="int64",
        epoch="int32",
        row_id="int64",
        label_index="int32",
        logits=_FLOATS,
        logged_at=_TIME,
    )


def _generate_embeddings(rng: Random) -> pa.Table:
    labels = rng.choices([10, -1, 2], k=120)
    rows = [
        ([3.0 * label, *_generate_gaussian_values(rng, EMBEDDING_DIM - 1)], label)
        for label in labels
    ]
    short_vector = [1.0] * (EMBEDDING_DIM - 1)
    edge_cases = [
        None,
        [],
        short_vector,
        [*short_vector, 1.0, 1.0],
        [0.0] * EMBEDDING_DIM,
        [3e38] * EMBEDDING_DIM,
    ]
    edge_cases += [
        [value, *short_vector] for value in (None, math.nan, math.inf, -math.inf)
    ]
    rows += [(embedding, 2) for embedding in edge_cases] + [
        (rows[0][0], None),
        rows[0],
        (short_vector, 77),
    ]
    rows_with_ids = [(i, *row) for i, row in enumerate(rows)]
    return _table(rows_with_ids, vec_id="int64", embedding=_FLOATS, label="int32")


def _generate_documents_and_labels(rng: Random) -> dict[str, pa.Table]:
    examples = _generate_examples(rng, 200) + [
        (text, "human") for text in EDGE_CASE_TEXTS
    ]
    keyed_examples = list(zip(_keys(rng, len(examples)), examples))
    quality_labels = [
        (key, int(label == "human")) for key, (_, label) in keyed_examples[30:]
    ]
    quality_labels += [(keyed_examples[0][0], None), (10**6, 5)]
    documents = [(key, text) for key, (text, _) in keyed_examples]
    return {
        "documents": _table(documents, doc_id="int64", text="string"),
        "labels": _table(quality_labels, doc_id="int64", quality="int32"),
    }
