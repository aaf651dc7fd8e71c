"""Corpus statistics for evaluating a vocabulary, maximum sequence length and batch size."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.cluster import create_local_dataframe
from labelmill.functions.tokens import SPECIAL_TOKEN_COUNT
from labelmill.operators import token_statistics
from labelmill.operators.summaries import fill_missing_groups, approx_quantiles_by_group
from labelmill.operators.tokenizing import count_tokens
from labelmill.queries.sql_parts import ALL_TEXTS_SQL, SUBWORD_IDS_SQL, TEST_TEXTS_SQL
from labelmill.settings import MAX_LENGTH
from labelmill.sources.tables import SPLITS, Tables

MAX_LENGTHS = (128, 256, 512)
BATCH_SIZES = (2, 8, 16)
LENGTH_PERCENTS = (50, 90, 95, 99)


def truncation_by_max_length(spark: SparkSession, folder: str) -> DataFrame:
    """Count truncated rows and dropped tokens per split and maximum length."""
    tables = Tables(spark, folder)
    token_counts = count_tokens(tables.splits_spread(*SPLITS), tables.tokenizer)
    groups = create_local_dataframe(
        spark, product(SPLITS, MAX_LENGTHS), "split_name string, max_length int"
    )
    return fill_missing_groups(
        groups, token_statistics.compute_truncation_stats(token_counts, MAX_LENGTHS)
    )


TRUNCATION_LOSSES_SQL = f"""
WITH {ALL_TEXTS_SQL}, {SUBWORD_IDS_SQL}
SELECT split_name, max_length, count(ids) AS row_count,
       count(*) FILTER (len(ids) > max_length - 2) AS truncated_rows,
       coalesce(sum(len(ids[:max_length - 2])), 0)::BIGINT AS tokens_kept,
       coalesce(sum(len(ids[max_length - 1:])), 0)::BIGINT AS tokens_lost
FROM (SELECT unnest(['train', 'dev', 'test']) AS split_name)
LEFT JOIN (FROM texts JOIN text_ids USING (text)) USING (split_name),
(SELECT unnest([128, 256, 512]) AS max_length)
GROUP BY split_name, max_length
"""


def padding_cost_by_batch_size(spark: SparkSession, folder: str) -> DataFrame:
    """Compare dynamic and fixed-length padding overhead on the test split for each batch size."""
    tables = Tables(spark, folder)
    token_counts = count_tokens(tables.read_spread("test_texts"), tables.tokenizer)
    groups = create_local_dataframe(spark, zip(BATCH_SIZES), "batch_size int")
    return fill_missing_groups(
        groups,
        token_statistics.compute_padding_stats(token_counts, BATCH_SIZES, MAX_LENGTH),
    )


PADDING_COSTS_SQL = f"""
WITH {TEST_TEXTS_SQL}, {SUBWORD_IDS_SQL},
sizes AS (SELECT unnest([2, 8, 16]) AS batch_size),
batched AS (
    SELECT batch_size, place // batch_size AS batch, length,
           max(length) OVER (PARTITION BY batch_size, place // batch_size) AS width
    FROM sizes, (
        SELECT row_number() OVER (ORDER BY row_id) - 1 AS place, least(len(ids) + 2, 512) AS length
        FROM texts JOIN text_ids USING (text)
    )
)
SELECT batch_size, count(DISTINCT batch) AS batch_count,
       coalesce(sum(length), 0)::BIGINT AS real_tokens,
       coalesce(sum(width - length), 0)::BIGINT AS batch_pad_tokens,
       coalesce(sum(512 - length), 0)::BIGINT AS fixed_pad_tokens
FROM sizes LEFT JOIN batched USING (batch_size)
GROUP BY batch_size
"""


def tokenizer_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute tokens per word, unknown token counts and distinct subwords used for each split."""
    tables = Tables(spark, folder)
    coverage = token_statistics.compute_vocabulary_coverage(
        tables.splits_spread(*SPLITS), tables.tokenizer
    )
    return fill_missing_groups(tables.split_names(*SPLITS), coverage)


TOKENIZER_COVERAGE_SQL = f"""
WITH {ALL_TEXTS_SQL}, {SUBWORD_IDS_SQL},
tokenized AS (
    SELECT *, len(list_filter(ids, lambda id: id = unknown_id)) AS unknown
    FROM texts JOIN text_ids USING (text), markers
),
used AS (
    SELECT DISTINCT split_name, piece_id
    FROM (SELECT split_name, unnest(ids) AS piece_id FROM tokenized)
    JOIN tokenizer_pieces USING (piece_id) WHERE kind = 'normal'
)
SELECT split_name, coalesce(sum(word_count), 0)::BIGINT AS word_count,
       coalesce(sum(len(ids)), 0)::BIGINT AS token_count,
       coalesce(sum(unknown), 0)::BIGINT AS unknown_tokens,
       count(*) FILTER (unknown > 0) AS rows_with_unknown,
       (SELECT count(*) FROM used WHERE used.split_name = splits.split_name) AS pieces_used,
       sum(len(ids)) / nullif(sum(word_count), 0) AS tokens_per_word
FROM (SELECT unnest(['train', 'dev', 'test']) AS split_name) AS splits
LEFT JOIN tokenized USING (split_name)
GROUP BY split_name
"""


def token_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of untruncated token length per split, including special tokens."""
    tables = Tables(spark, folder)
    token_counts = count_tokens(tables.splits_spread(*SPLITS), tables.tokenizer)
    lengths = token_counts.withColumn(
        "token_length", F.col("token_count") + SPECIAL_TOKEN_COUNT
    )
    return approx_quantiles_by_group(
        lengths, "token_length", ["split_name"], LENGTH_PERCENTS
    )


def distinct_words_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Return total and approximate distinct word counts, per split and overall.

    Useful for choosing the number of hash buckets for word ids.
    """
    tables = Tables(spark, folder)
    estimates = token_statistics.distinct_words(tables.splits_spread(*SPLITS))
    return fill_missing_groups(
        tables.split_names(*SPLITS, token_statistics.ALL_SPLITS), estimates
    )
