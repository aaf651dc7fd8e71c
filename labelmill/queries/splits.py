"""Label encoding, summary statistics, sampling and shuffling for the dataset splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.operators import labels, sampling
from labelmill.sources.tables import SPLITS, Tables, union_splits

# Each class is capped at the labelled row count divided by this value, rounded up.
CLASS_CAP_DIVISOR = 10


def label_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Assign zero-based ids to the train labels in order of first occurrence."""
    return labels.build_label_vocabulary(Tables(spark, folder).read("train_texts"))


LABEL_VOCABULARY_SQL = """
SELECT label, (row_number() OVER (ORDER BY first_row_id) - 1)::INT AS label_id, first_row_id
FROM (
    SELECT coalesce(label, 'nan') AS label, min(row_id) AS first_row_id FROM train_texts GROUP BY 1
)
"""


def encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Encode train and dev labels with the train vocabulary. Unseen labels get a null id."""
    tables = Tables(spark, folder)
    vocabulary = labels.build_label_vocabulary(tables.read("train_texts"))
    encoded_df = labels.encode_labels(tables.splits("train", "dev"), vocabulary)
    return encoded_df.select("split_name", "row_id", "label", "label_id")


ENCODED_LABELS_SQL = f"""
SELECT split_name, row_id, label, label_id
FROM (
    SELECT 'train' AS split_name, row_id, coalesce(label, 'nan') AS label FROM train_texts
    UNION ALL SELECT 'dev', row_id, coalesce(label, 'nan') FROM dev_texts
) LEFT JOIN ({LABEL_VOCABULARY_SQL}) USING (label)
"""


def unseen_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dev labels missing from train, which a model fitted on train cannot predict."""
    tables = Tables(spark, folder)
    train_labels_df = labels.aggregate_label_occurrences(tables.read("train_texts"))
    unseen_df = labels.find_unseen_labels(tables.read("dev_texts"), train_labels_df)
    return unseen_df.select("label", "row_count", "first_row_id")


UNSEEN_LABELS_SQL = """
SELECT coalesce(label, 'nan') AS label, count(*) AS row_count, min(row_id) AS first_row_id
FROM dev_texts
WHERE coalesce(label, 'nan') NOT IN (SELECT coalesce(label, 'nan') FROM train_texts)
GROUP BY 1
"""


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count, share and rank of each non-null label in train and in dev."""
    return labels.label_distribution(Tables(spark, folder).splits("train", "dev"))


LABEL_DISTRIBUTION_SQL = """
SELECT split_name, label, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY split_name) AS share,
       row_number() OVER (PARTITION BY split_name ORDER BY count(*) DESC, label)::INT AS place
FROM (
    SELECT 'train' AS split_name, label FROM train_texts
    UNION ALL SELECT 'dev', label FROM dev_texts
)
WHERE label IS NOT NULL
GROUP BY split_name, label
"""


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count, class count and null counts of each split."""
    tables = Tables(spark, folder)
    summaries = {
        name: labels.summarize_split(tables.read(f"{name}_texts")) for name in SPLITS
    }
    return union_splits(summaries).select("split_name", *summaries["train"].columns)


SPLIT_SUMMARY_SQL = """
SELECT 'train' AS split_name, count(*) AS row_count, count(*) - count(text) AS null_texts,
       count(DISTINCT coalesce(label, 'nan')) AS class_count, count(*) - count(label) AS null_labels
FROM train_texts
UNION ALL
SELECT 'dev', count(*), count(*) - count(text),
       count(DISTINCT coalesce(label, 'nan')), count(*) - count(label)
FROM dev_texts
UNION ALL
SELECT 'test', count(*), count(*) - count(text), NULL, NULL FROM test_texts
"""


def stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample train deterministically, with an exact per-class cap of 10% of the labelled rows."""
    train_df = Tables(spark, folder).read("train_texts")
    labelled_count = train_df.agg(F.count("label")).first()[0]
    class_cap = (labelled_count + CLASS_CAP_DIVISOR - 1) // CLASS_CAP_DIVISOR
    return sampling.stratified_sample(train_df, class_cap).select(
        "row_id", "text", "label", "source_id"
    )


STRATIFIED_SAMPLE_SQL = """
SELECT row_id, text, label, source_id
FROM train_texts
WHERE label IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY label ORDER BY md5('42:sample:' || row_id), row_id)
    <= ceil(count(*) OVER () / 10)
"""


def shuffle_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each train row a position in a reproducible random order."""
    shuffled_df = sampling.shuffle_rows(Tables(spark, folder).read("train_texts"))
    return shuffled_df.select("row_id", "row_position", "text", "label")


SHUFFLED_ROWS_SQL = """
SELECT row_id,
       row_number() OVER (ORDER BY md5('42:shuffle:' || row_id), row_id) - 1 AS row_position,
       text, label
FROM train_texts
"""
