"""Tests for label vocabularies and counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from labelmill.cluster import create_local_dataframe
from labelmill.operators import labels
from tests.comparing import assert_same_rows


@pytest.fixture
def train(spark):
    rows = enumerate(["b", "a", None, "a", "a", "c", "nan"])
    return create_local_dataframe(
        spark, rows, "row_id bigint, label string"
    ).repartition(3)


def test_label_ids_are_assigned_in_first_seen_order(train):
    expected = [("b", 0, 0), ("a", 1, 1), ("nan", 2, 2), ("c", 3, 5)]
    assert_same_rows(labels.build_label_vocabulary(train), expected)
    assert list(labels.class_sizes(train).items()) == [
        ("b", 1),
        ("a", 3),
        ("nan", 2),
        ("c", 1),
    ]


def test_decoding_inverts_encoding(train):
    vocabulary_df = labels.build_label_vocabulary(train)
    decoded_df = labels.decode_labels(
        labels.encode_labels(train, vocabulary_df), vocabulary_df
    )
    assert_same_rows(
        decoded_df.select(*train.columns), labels.with_string_label(train).collect()
    )


def test_unknown_label_id_decodes_to_id_string(spark, train):
    ids_df = create_local_dataframe(spark, [(3,), (7,)], "label_id int")
    decoded_df = labels.decode_labels(ids_df, labels.build_label_vocabulary(train))
    assert_same_rows(decoded_df, [(3, "c"), (7, "7")])
    assert_same_rows(labels.decode_labels(ids_df, None), [(3, "3"), (7, "7")])


def test_class_sizes_rejects_single_class(train):
    with pytest.raises(ValueError, match="at least two classes, but found 1"):
        labels.class_sizes(train.filter("label = 'a'"))


def test_high_cardinality_labels_are_reported_but_rejected_for_training(spark):
    count = 2 * labels.MAX_CLASSES
    df = spark.range(count).select(
        (-F.col("id")).alias("row_id"),
        F.format_string("%05d", "id").alias("label"),
        F.lit("train").alias("split_name"),
    )
    vocabulary_df = labels.build_label_vocabulary(df).select("label", "label_id")
    assert_same_rows(vocabulary_df, [(f"{i:05d}", count - 1 - i) for i in range(count)])
    ranks_df = labels.label_distribution(df).select("label", "place")
    assert_same_rows(ranks_df, [(f"{i:05d}", i + 1) for i in range(count)])
    with pytest.raises(ValueError, match="distinct labels"):
        labels.class_sizes(df)
