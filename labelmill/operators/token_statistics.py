"""Corpus statistics for choosing a vocabulary, a maximum length and a batch size.

Each operator reads and tokenizes the corpus once, regardless of how many settings it compares.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.functions.text import as_text, words
from labelmill.functions.tokens import SPECIAL_TOKEN_COUNT
from labelmill.models.subwords import SubwordSegmenter, split_words
from labelmill.models.tokenizers import PieceTokenizer
from labelmill.operators.ordering import with_row_index
from labelmill.operators.tokenizing import batch_id_expr

ALL_SPLITS = "all"

_COVERAGE_COUNT_COLUMNS = (
    "word_count",
    "token_count",
    "unknown_tokens",
    "rows_with_unknown",
)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_truncation_stats(
    token_counts_df: DataFrame,
    max_lengths: Sequence[int],
    split_col: str = "split_name",
) -> DataFrame:
    """Count truncated rows, kept tokens and lost tokens per split and maximum length."""
    row_count = F.col("count")
    token_count = F.col("token_count")
    kept_count = F.least(token_count, F.col("max_length") - SPECIAL_TOKEN_COUNT)
    return (
        token_counts_df.groupBy(split_col, "token_count")
        .count()
        .withColumn("max_length", F.explode(F.lit(list(max_lengths))))
        .groupBy(split_col, "max_length")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(kept_count < token_count, row_count).otherwise(0)).alias(
                "truncated_rows"
            ),
            F.sum(row_count * kept_count).alias("tokens_kept"),
            F.sum(row_count * (token_count - kept_count)).alias("tokens_lost"),
        )
    )


def compute_padding_stats(
    token_counts_df: DataFrame,
    batch_sizes: Sequence[int],
    max_length: int,
    key: str = "row_id",
) -> DataFrame:
    """Compare dynamic padding of consecutive batches with fixed padding to ``max_length``.

    Returns one row per batch size.
    """
    lengths_df = token_counts_df.select(
        key,
        F.least(F.col("token_count") + SPECIAL_TOKEN_COUNT, F.lit(max_length)).alias(
            "length"
        ),
    )
    batches_df = (
        with_row_index(lengths_df, [F.col(key)])
        .withColumn("batch_size", F.explode(F.lit(list(batch_sizes))))
        .groupBy("batch_size", batch_id_expr(F.col("batch_size")))
        .agg(
            F.count("*").alias("rows"),
            F.sum("length").alias("tokens"),
            F.max("length").alias("width"),
        )
    )
    row_count = F.col("rows")
    token_count = F.col("tokens")
    return batches_df.groupBy("batch_size").agg(
        F.count("*").alias("batch_count"),
        F.sum(token_count).alias("real_tokens"),
        F.sum(row_count * F.col("width") - token_count).alias("batch_pad_tokens"),
        F.sum(row_count * max_length - token_count).alias("fixed_pad_tokens"),
    )


def compute_vocabulary_coverage(
    df: DataFrame, tokenizer: PieceTokenizer, split_col: str = "split_name"
) -> DataFrame:
    """Count words, tokens, unknown tokens, rows with unknowns and distinct known pieces per split.

    Each Arrow batch is pre-aggregated as it is tokenized. After its distinct ids are exploded, its
    totals are counted only on the first id, so a single aggregation yields both the sums and the
    exact number of distinct pieces.
    """
    load_segmenter = tokenizer.cutter_loader()
    unknown_id = tokenizer.unknown_id

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segmenter = load_segmenter()
        for splits, texts in (batch.columns for batch in batches):
            for split in splits.unique().to_pylist():
                stats = _compute_batch_coverage(
                    texts.filter(pc.equal(splits, split)), segmenter, unknown_id
                )
                yield pa.RecordBatch.from_pylist([{split_col: split, **stats}])

    counts_schema = ", ".join(f"{name} bigint" for name in _COVERAGE_COUNT_COLUMNS)
    is_first = F.col("place") == 0
    is_known = F.col("id") != unknown_id
    return (
        df.select(split_col, as_text(F.col("text")).alias("text"))
        .mapInArrow(
            aggregate_batches, f"{split_col} string, {counts_schema}, ids array<bigint>"
        )
        .select("*", F.posexplode("ids").alias("place", "id"))
        .groupBy(split_col)
        .agg(
            *[
                F.sum(F.when(is_first, F.col(name))).alias(name)
                for name in _COVERAGE_COUNT_COLUMNS
            ],
            F.count_distinct(F.when(is_known, F.col("id"))).alias("pieces_used"),
        )
        .withColumn("tokens_per_word", F.try_divide("token_count", "word_count"))
    )


def distinct_words(df: DataFrame, split_col: str = "split_name") -> DataFrame:
    """Return total and approximate distinct word counts per split and overall (``'all'``).

    Each task aggregates its words into one HyperLogLog sketch per split, so no words are shuffled.
    """
    sketches_df = (
        df.select(split_col, F.explode(words(as_text(F.col("text")))).alias("word"))
        .groupBy(split_col)
        .agg(
            F.count("*").alias("word_count"),
            F.hll_sketch_agg(F.xxhash64("word"), _SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        sketches_df.withColumn(
            split_col, F.explode(F.array(F.col(split_col), F.lit(ALL_SPLITS)))
        )
        .groupBy(split_col)
        .agg(
            F.sum("word_count").alias("word_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_words"),
        )
    )


def _compute_batch_coverage(
    texts: pa.Array, segmenter: SubwordSegmenter, unknown_id: int
) -> dict[str, Any]:
    text_words = split_words(texts)
    ids = segmenter.ids_of_words(text_words)
    unknown_row_indices = ids.value_parent_indices().filter(
        pc.equal(ids.values, unknown_id)
    )
    return {
        "word_count": pc.not_equal(text_words.values, "").true_count,
        "token_count": len(ids.values),
        "unknown_tokens": len(unknown_row_indices),
        "rows_with_unknown": len(unknown_row_indices.unique()),
        "ids": ids.values.unique().to_numpy(),
    }
