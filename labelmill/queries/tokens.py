"""Tokenization, batch padding and feature extraction queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.cluster import new_staging_path
from labelmill.functions.text import as_text, words
from labelmill.models.classifier import Backbone
from labelmill.models.featurizers import HashedCounts
from labelmill.models.tokenizers import WordHashTokenizer
from labelmill.operators.scoring import featurize
from labelmill.operators.tokenizing import (
    pad_to_batch,
    pad_to_width,
    tokenize,
    with_input_ids,
)
from labelmill.plans.prepare import store_features
from labelmill.queries.sql_parts import (
    SUBWORD_IDS_SQL,
    TEST_TEXTS_SQL,
    input_ids_sql,
    text_vectors_sql,
)
from labelmill.settings import MAX_LENGTH
from labelmill.sources.tables import Tables

FEATURE_BUCKETS = 1024


def tokenize_subwords(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize each train text into subword ids, without truncation, special tokens or padding."""
    tables = Tables(spark, folder)
    tokenized_df = tokenize(tables.read_spread("train_texts"), tables.tokenizer)
    return tokenized_df.select("row_id", "label", "token_ids", "token_count")


TRAIN_SUBWORDS_SQL = f"""
WITH texts AS (SELECT row_id, label, coalesce(text, 'nan') AS text FROM train_texts),
{SUBWORD_IDS_SQL}
SELECT row_id, label, ids AS token_ids, len(ids)::INT AS token_count
FROM texts JOIN text_ids USING (text)
"""


def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    """Hash ``documents`` words into fixed-length ids and attention masks, without a vocabulary."""
    tokenizer = WordHashTokenizer()
    documents_df = Tables(spark, folder).read_spread("documents")
    tokenized_df = documents_df.withColumn(
        "words", words(as_text(F.col("text")))
    ).select(
        "doc_id",
        F.size("words").alias("word_count"),
        tokenizer.input_ids_of_words(F.col("words"), MAX_LENGTH).alias("input_ids"),
    )
    return pad_to_width(tokenized_df, MAX_LENGTH, tokenizer.markers.pad)


HASHED_WORD_IDS_SQL = r"""
SELECT doc_id, len(words)::INT AS word_count, list_resize(ids, 512, 0) AS input_ids,
       list_resize(list_transform(ids, lambda id: 1), 512, 0) AS attention_mask
FROM (
    SELECT doc_id, regexp_extract_all(coalesce(text, 'nan'), '[^ \t\r\n]+') AS words,
           [1] || list_transform(words[:510], lambda w: 3 + ('0x' || md5(w)[:7])::INT % 32000)
               || [2] AS ids
    FROM documents
)
"""


def pad_inference_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Group the test split into consecutive batches of 16, each padded to its longest sequence."""
    tables = Tables(spark, folder)
    tokenized_df = with_input_ids(tables.read_spread("test_texts"), tables.tokenizer)
    return pad_to_batch(tokenized_df, tables.tokenizer.markers.pad).select(
        "row_id", "id", "row_position", "batch_id", "input_ids", "attention_mask"
    )


PADDED_BATCHES_SQL = f"""
WITH {TEST_TEXTS_SQL}, {input_ids_sql(512)},
batched AS (
    SELECT *, row_position // 16 AS batch_id,
           max(len(input_ids)) OVER (PARTITION BY row_position // 16) AS width
    FROM (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS row_position FROM texts)
    JOIN inputs USING (text)
)
SELECT row_id, id, row_position, batch_id, list_resize(input_ids, width, pad_id) AS input_ids,
       list_resize(list_transform(input_ids, lambda token: 1), width, 0) AS attention_mask
FROM batched
"""


def encode_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and store an embedding for each train and dev text, for reuse in later training."""
    tables = Tables(spark, folder)
    texts_df = tables.splits_spread("train", "dev").select(
        "split_name", "row_id", "label", "text"
    )
    return store_features(
        texts_df, tables.backbone, new_staging_path(spark, "features")
    )


TEXT_VECTORS_SQL = f"""
WITH texts AS (
    SELECT 'train' AS split_name, row_id, label, coalesce(text, 'nan') AS text FROM train_texts
    UNION ALL SELECT 'dev', row_id, label, coalesce(text, 'nan') FROM dev_texts
), {text_vectors_sql(512)}
SELECT split_name, row_id, label, features FROM texts JOIN text_vectors USING (text)
"""


def hashed_token_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return a sparse, L2-normalized vector of hashed token counts for each train text.

    No pretrained encoder is required.
    """
    tables = Tables(spark, folder)
    backbone = Backbone(tables.tokenizer, HashedCounts(FEATURE_BUCKETS))
    return featurize(tables.read_spread("train_texts"), backbone).select(
        "row_id", "features.*"
    )


HASHED_TOKEN_FEATURES_SQL = f"""
WITH texts AS (SELECT row_id, coalesce(text, 'nan') AS text FROM train_texts), {input_ids_sql(512)},
weighted AS (
    SELECT row_id, bucket,
           count(*) / sqrt(sum(count(*) ** 2) OVER (PARTITION BY row_id)) AS weight
    FROM (
        SELECT row_id, (unnest(input_ids) % 1024)::INT AS bucket
        FROM texts JOIN inputs USING (text)
    )
    GROUP BY row_id, bucket
)
SELECT row_id, list(bucket ORDER BY bucket) AS buckets, list(weight ORDER BY bucket) AS weights
FROM weighted GROUP BY row_id
"""
