"""Tests for string hashing, text blocks, salted joins and connected components."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from labelmill.cluster import create_local_dataframe
from labelmill.llm import frames
from labelmill.llm.batches import (
    BLOCK_BYTES,
    hash_strings,
    split_words,
    iter_text_blocks,
)
from labelmill.llm.components import connected_components, local_connected_components
from tests.llm.corpora import reference_components

EDGE_LISTS = st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30)


@settings(deadline=None)
@given(
    st.lists(st.text("a\x00\x01é", min_size=1, max_size=20), min_size=1, unique=True)
)
def test_hashes_are_distinct_and_independent_of_array_layout(strings):
    hashes = hash_strings(pa.array(strings)).tolist()
    assert len(set(hashes)) == len(strings)
    assert hashes[1:] == hash_strings(pa.array(strings)[1:]).tolist()
    assert (
        hashes
        == hash_strings(pa.array(strings[::-1], pa.large_string())).tolist()[::-1]
    )


def test_blocks_contain_each_text_once_without_splitting():
    texts = pa.array(["aaaa", None, "b" * 30, "", "cc", "d"])
    blocks = [block.to_pylist() for _, block in iter_text_blocks(texts, 8)]
    assert blocks == [["aaaa", "", "b" * 30], ["", "cc", "d"]]
    assert not list(iter_text_blocks(texts[:0]))


def test_words_split_only_on_ascii_whitespace():
    words, row_indices = split_words(pa.array([" a\x0bb\x1cc\u00a0d\r\n", "", "e"]))
    assert (words.to_pylist(), row_indices.tolist()) == (
        ["a", "b\x1cc\u00a0d", "e"],
        [0, 0, 2],
    )


@settings(deadline=None)
@given(EDGE_LISTS)
def test_local_components_are_labelled_by_smallest_reachable_node(edges):
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    assert dict(
        enumerate(local_connected_components(20, src, dst))
    ) == reference_components(range(20), edges)


def test_connected_components_handle_chain_star_and_degenerate_edges(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (-1, 700),
    ]
    degenerate_edges = [(800, 800), (801, None), (700, -1)]
    components_df = connected_components(
        create_local_dataframe(spark, edges + degenerate_edges, "a bigint, b bigint")
    )
    assert dict(components_df.collect()) == reference_components(
        {node for edge in edges for node in edge}, edges
    )


def test_salted_join_matches_unsalted_join(spark):
    join_key = F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 7 > 0, F.col("id"))
    skewed_df = spark.range(300).withColumn("key", join_key)
    lookup_df = spark.range(100).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    salted_rows = frames.salted_join(
        skewed_df, lookup_df, "key", "id", "left"
    ).collect()
    assert len(salted_rows) == 300 and set(salted_rows) == set(
        skewed_df.join(lookup_df, "key", "left").collect()
    )


def test_materialize_uses_block_sized_arrow_batches_without_splitting_texts(spark):
    def get_text_sizes(batches):
        for batch in batches:
            yield pa.record_batch(
                {"sizes": [list(map(len, batch["text"].to_pylist()))]}
            )

    sizes = [BLOCK_BYTES // 2] * 4 + [2 * BLOCK_BYTES, 1]
    sizes_df = spark.range(0, 1, 1, 1).select(F.explode(F.lit(sizes)).alias("size"))
    texts_df = sizes_df.selectExpr("repeat('x', size) AS text")
    original_conf = spark.conf.getAll
    batches = frames.materialize(
        texts_df.mapInArrow(get_text_sizes, "sizes array<bigint>"), "sizes"
    ).collect()
    assert [batch.sizes for batch in batches] == [
        sizes[:2],
        sizes[2:4],
        sizes[4:5],
        sizes[5:],
    ]
    assert spark.conf.getAll == original_conf


def test_ids_above_row_limit_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 5)
    remaining_df = frames.exclude_doc_ids(
        spark.range(10).toDF("doc_id"), spark.range(8)
    )
    assert "broadcast" not in remaining_df._jdf.queryExecution().analyzed().toString()
    assert sorted(remaining_df.collect()) == [(8,), (9,)]
