"""Synthetic documents and pure-Python reference implementations of shared operator logic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.cluster import create_local_dataframe

PROSE = "the quick brown fox jumps over the lazy dog and runs far away from home"
LONG_TEXT = " ".join(f"w{i * i % 9973}" for i in range(30_000)) + " " + "x" * 5_000

# Each row is (doc_id, text, lang, source).
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\r\n\x0b\x0c", "en", "a"),
    (4, PROSE, "en", "a"),
    (4, PROSE, "en", "a"),
    (5, PROSE.upper(), "en", "b"),
    (6, "Über\u00a0Äpfel 梦 \x00 😀 <|endoftext|> it's", "de", "b"),
    (6, "another text under the same id", None, "é"),
    (None, PROSE, "en", None),
    (None, "no id", "en", ""),
    (-(2**63), "12 345 !!", "en", "Z"),
    (2**63 - 1, LONG_TEXT, "en", "a"),
]

# Names that collide with the operators' intermediate and output columns.
COLLIDING_COLUMNS = (
    "score SIZE key slice rank slot row fields digest identity unwanted decision quality group "
    "word count weight length start fingerprint id number rate version plan last band"
).split()


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang, source])`` rows, plus the colliding columns."""
    padded_rows = [(*row, "en", "a")[:4] if len(row) == 2 else row for row in rows]
    docs = create_local_dataframe(
        spark, padded_rows, "doc_id bigint, text string, lang string, source string"
    )
    return with_colliding_columns(docs)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in COLLIDING_COLUMNS})


def assert_rows_preserved(result: DataFrame, docs: DataFrame) -> list[tuple]:
    """Assert that each result row is an unchanged row of ``docs``; return the (id, text) pairs."""
    rows = result.collect()
    assert result.dtypes == docs.dtypes
    assert set(rows) <= set(docs.collect())
    return [row[:2] for row in rows]


def stored(folder: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
