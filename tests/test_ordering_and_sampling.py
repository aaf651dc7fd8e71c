"""Tests for row indexing, sampling and fold assignment on tables large enough to be bucketed."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from labelmill.cluster import create_local_dataframe
from labelmill.operators import ordering, sampling
from tests import brute_force
from tests.comparing import assert_same_rows

# Skewed data: one label dominates, and the keys are very unevenly distributed.
LABELS = (
    ["large"] * 17_000 + ["medium"] * 2_500 + ["small"] * 30 + ["single"] + [None] * 400
)
ROWS = [
    {"row_id": (i - 3_000) ** 3, "label": label}
    for i, label in enumerate(Random(0).sample(LABELS, len(LABELS)))
]


@pytest.fixture(scope="module")
def rows(spark):
    return create_local_dataframe(
        spark, ROWS, "row_id bigint, label string"
    ).repartition(5)


def keys(records) -> list[int]:
    return [row["row_id"] for row in records]


def test_row_index_follows_sort_order(rows):
    indexed_df = ordering.with_row_index(rows, [F.col("row_id")]).select(
        "row_position", "row_id"
    )
    assert sorted(indexed_df.collect()) == list(enumerate(keys(ROWS)))


def test_row_index_sorts_by_multiple_columns_with_nulls_first(rows):
    indexed_df = ordering.with_row_index(rows, [F.col("label"), -F.col("row_id")])
    expected = sorted(ROWS, key=lambda row: (row["label"] or "", -row["row_id"]))
    actual = indexed_df.select("row_position", "row_id").collect()
    assert sorted(actual) == list(enumerate(keys(expected)))


@pytest.mark.parametrize("seed", [42, 7])
def test_shuffle_rows_orders_by_seeded_hash(rows, seed):
    expected = sorted(
        keys(ROWS), key=lambda key: brute_force.seeded_hash(key, "shuffle", seed)
    )
    actual = (
        sampling.shuffle_rows(rows, seed=seed)
        .select("row_position", "row_id")
        .collect()
    )
    assert sorted(actual) == list(enumerate(expected))


def test_head(rows):
    assert keys(ordering.head(rows, 20).collect()) == keys(ROWS[:20])


@pytest.mark.parametrize("per_class", [0, 1, 30, 1_000, 1_001, 2_500, 10**12])
def test_stratified_sample_selects_lowest_hashes_per_label(rows, per_class):
    actual = sampling.stratified_sample(rows, per_class).collect()
    assert sorted(keys(actual)) == sorted(
        keys(brute_force.stratified_sample(ROWS, per_class))
    )


def test_nested_samples_match_stratified_sample_at_each_cap(rows):
    caps = [3, 40, 3_000]
    actual = sampling.nested_samples(rows, caps).collect()
    for tier, cap in enumerate(caps):
        expected = brute_force.stratified_sample(ROWS, cap)
        assert sorted(row.row_id for row in actual if row.tier <= tier) == sorted(
            keys(expected)
        )


def test_folds_are_balanced_and_independent_of_partitioning(rows):
    labelled_df = rows.dropna()
    actual = sampling.assign_folds(labelled_df, 7).collect()
    fold_sizes = Counter((row.label, row.fold) for row in actual)
    for label, count in Counter(filter(None, LABELS)).items():
        expected_sizes = [(count + fold) // 7 for fold in range(7)]
        assert sorted(fold_sizes[label, fold] for fold in range(7)) == expected_sizes
    assert sorted(
        sampling.assign_folds(labelled_df.coalesce(1), 7).collect()
    ) == sorted(actual)


def test_latest_per_key_keeps_latest_version_and_treats_null_as_oldest(spark):
    versions = [
        ("a", None, 9, "x"),
        ("a", 1, 2, "y"),
        ("a", 1, 1, "z"),
        ("b", None, 3, None),
    ]
    versions_df = create_local_dataframe(
        spark, versions, "key string, time int, serial int, value string"
    )
    latest_df = ordering.latest_per_key(versions_df, "key", ["time", "serial"])
    assert_same_rows(latest_df, [versions[1], versions[3]])
