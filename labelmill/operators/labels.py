"""Label vocabularies and label statistics for labelled splits.

Labels are compared exactly. For training, a null label is treated as the class ``'nan'``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.cluster import collect_bounded, materialize
from labelmill.functions.text import as_text
from labelmill.operators.lookup import lookup_join
from labelmill.operators.ordering import with_row_index

MAX_CLASSES = 10_000


def with_string_label(rows: DataFrame) -> DataFrame:
    """Cast ``label`` to a non-null string."""
    return rows.withColumn("label", as_text(F.col("label")))


def aggregate_label_occurrences(rows: DataFrame, key: str = "row_id") -> DataFrame:
    """Return each label's minimum key (``first_<key>``) and ``row_count``. Supports streaming."""
    return (
        with_string_label(rows)
        .groupBy("label")
        .agg(F.min(key).alias(f"first_{key}"), F.count("*").alias("row_count"))
    )


def number_labels(occurrences_df: DataFrame, key: str = "row_id") -> DataFrame:
    """Add a zero-based, first-seen ``label_id`` to :func:`aggregate_label_occurrences` output."""
    indexed_df = with_row_index(
        materialize(occurrences_df), [F.col(f"first_{key}")], "label_id"
    )
    return indexed_df.select(
        "label", F.col("label_id").cast("int"), f"first_{key}", "row_count"
    )


def build_label_vocabulary(train_df: DataFrame, key: str = "row_id") -> DataFrame:
    """The distinct labels, numbered in first-seen order, so later rows never change an id."""
    return number_labels(aggregate_label_occurrences(train_df, key), key).drop(
        "row_count"
    )


def collect_label_counts(rows: DataFrame, key: str = "row_id") -> dict[str, int]:
    """Collect row counts per label in first-seen order, for at most ``MAX_CLASSES`` labels."""
    occurrences = collect_bounded(
        aggregate_label_occurrences(rows, key), MAX_CLASSES, "distinct labels"
    )
    sorted_counts = occurrences.sort_by(f"first_{key}").to_pydict()
    return dict(zip(sorted_counts["label"], sorted_counts["row_count"]))


def class_sizes(train_df: DataFrame, key: str = "row_id") -> dict[str, int]:
    """Return :func:`collect_label_counts` for a training set, requiring at least two classes."""
    label_counts = collect_label_counts(train_df, key)
    if len(label_counts) < 2:
        raise ValueError(
            f"Training needs at least two classes, but found {len(label_counts)}"
        )
    return label_counts


def count_unknown_labels(rows: DataFrame, class_names: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` of each ``label`` that is not in ``class_names``."""
    unknown_df = with_string_label(rows).filter(~F.col("label").isin(*class_names))
    return unknown_df.groupBy("label").agg(F.count("*").alias("row_count"))


def with_label_index(rows: DataFrame, class_names: Sequence[str] | Column) -> DataFrame:
    """Add ``label_index``: the label's zero-based index in ``class_names``, or null if absent."""
    names_col = (
        class_names if isinstance(class_names, Column) else F.lit(list(class_names))
    )
    position = F.array_position(names_col, as_text(F.col("label")))
    return rows.withColumn(
        "label_index", (F.nullif(position, F.lit(0)) - 1).cast("int")
    )


def filter_known_labels(rows: DataFrame, class_names: Sequence[str]) -> DataFrame:
    """Cast ``label`` to a string and keep the rows whose label is in ``class_names``."""
    return with_string_label(rows).filter(F.col("label").isin(*class_names))


def encode_labels(rows: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Add ``label_id`` from the vocabulary, or null for out-of-vocabulary labels."""
    return lookup_join(
        with_string_label(rows), vocabulary_df.select("label", "label_id"), "label"
    )


def decode_labels(rows: DataFrame, vocabulary_df: DataFrame | None) -> DataFrame:
    """Look up ``label`` by ``label_id``, falling back to the id cast to a string."""
    fallback_label = F.col("label_id").cast("string")
    if vocabulary_df is None:
        return rows.withColumn("label", fallback_label)
    joined_df = lookup_join(
        rows.drop("label"), vocabulary_df.select("label_id", "label"), "label_id"
    )
    return joined_df.withColumn("label", F.coalesce("label", fallback_label))


def find_unseen_labels(
    rows: DataFrame, vocabulary_df: DataFrame, key: str = "row_id"
) -> DataFrame:
    """Return the minimum key and row count of each out-of-vocabulary label."""
    return aggregate_label_occurrences(rows, key).join(
        vocabulary_df.select("label"), "label", "left_anti"
    )


def label_distribution(rows: DataFrame, split_col: str = "split_name") -> DataFrame:
    """Compute ``row_count``, ``share`` and size rank (``place``) per split and non-null label."""
    counts_df = materialize(
        rows.filter(F.col("label").isNotNull())
        .groupBy(split_col, "label")
        .agg(F.count("*").alias("row_count"))
    )
    ranked_df = with_row_index(
        counts_df, [F.col(split_col), -F.col("row_count"), F.col("label")]
    )
    split_stats_df = ranked_df.groupBy(split_col).agg(
        F.sum("row_count").alias("split_rows"),
        F.min("row_position").alias("first_position"),
    )
    return ranked_df.join(split_stats_df, split_col).select(
        split_col,
        "label",
        "row_count",
        (F.col("row_count") / F.col("split_rows")).alias("share"),
        (F.col("row_position") - F.col("first_position") + 1)
        .cast("int")
        .alias("place"),
    )


def summarize_split(rows: DataFrame) -> DataFrame:
    """Summarize row, class and null counts in one row. Label counts are null if unlabelled."""
    if "label" in rows.columns:
        label = F.col("label")
        class_count = F.count_distinct(as_text(label))
        null_label_count = F.count_if(label.isNull())
    else:
        class_count = null_label_count = F.lit(None).cast("bigint")
    return rows.agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("text").isNull()).alias("null_texts"),
        class_count.alias("class_count"),
        null_label_count.alias("null_labels"),
    )
