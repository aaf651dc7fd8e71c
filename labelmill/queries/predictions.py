"""Prediction queries for saved models, and pre-submission checks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.cluster import new_staging_path
from labelmill.models.heads import Head
from labelmill.operators import scoring
from labelmill.plans import releases
from labelmill.plans.predict import write_submission
from labelmill.queries.quality import CHECKPOINT_METRICS_SQL
from labelmill.queries.sql_parts import RELEASE_SCORES_SQL, TEST_TEXTS_SQL, scores_sql
from labelmill.sources.model_registry import load_head, list_run_checkpoints
from labelmill.sources.model_store import load_model
from labelmill.sources.tables import RELEASE_MODEL, Tables

PREVIOUS_MODEL = "release_old"
FULL_RUN = "full"
LOW_CONFIDENCE_ROWS_PER_LABEL = 20


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the release model's logits, class index and label for each test text."""
    tables = Tables(spark, folder)
    scored_df = scoring.score(tables.read_spread("test_texts"), tables.model())
    return scored_df.select("row_id", "id", "logits", "class_index", "label")


TEST_SCORES_SQL = f"""
WITH {TEST_TEXTS_SQL}, {RELEASE_SCORES_SQL}
SELECT row_id, id, logits, class_index, predicted AS label FROM texts JOIN scores USING (text)
"""
TEST_LABELS_SQL = f"SELECT row_id, id, label FROM ({TEST_SCORES_SQL})"


def predict_with_transformer(spark: SparkSession, folder: str) -> DataFrame:
    """Write a submission using the pretrained transformer and saved adapters, in batches of 16."""
    tables = Tables(spark, folder)
    scored_df = scoring.score(tables.read_spread("test_texts"), tables.transformer())
    predictions_df = scored_df.select("row_id", "id", "label")
    return write_submission(
        predictions_df, new_staging_path(spark, "submission")
    ).predictions


def score_embeddings(
    spark: SparkSession, folder: str, head: Head | None = None
) -> DataFrame:
    """L2-normalize the precomputed ``embeddings`` and score them with ``head``.

    The default head is a fixed linear probe (10 classes, 64 features) for smoke-testing a setup.
    """
    if head is None:
        weight = np.outer(np.arange(1.0, 11), np.arange(1, 65)) % 11 - 5
        head = Head(tuple(map(str, range(10))), weight, np.zeros(10))
    scored_df = scoring.score_embeddings(
        Tables(spark, folder).read_spread("embeddings"), head
    )
    return scored_df.select("vec_id", "label", "features", "logits", "class_index")


EMBEDDING_SCORES_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
scaled AS (
    SELECT vec_id, list_transform(v, lambda x: x / if(norm = 0, 1, norm)) AS features
    FROM (SELECT *, sqrt(list_dot_product(v, v)) AS norm FROM usable)
),
scored AS (
    SELECT *, list_transform(range(1, 11), lambda k:
        list_sum(list_transform(features, lambda x, j: x * (j * k % 11 - 5)))
    ) AS logits
    FROM scaled
)
SELECT vec_id, label, features, logits, list_position(logits, list_max(logits)) - 1 AS class_index
FROM embeddings LEFT JOIN scored USING (vec_id)
"""


def predicted_label_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the label distributions of test predictions and train to detect model collapse."""
    tables = Tables(spark, folder)
    predictions_df = scoring.score(tables.read_spread("test_texts"), tables.model())
    return scoring.compare_label_distributions(
        tables.read("train_texts"), predictions_df
    )


PREDICTED_LABEL_SHARES_SQL = f"""
WITH counts AS (
    SELECT label, sum(in_train)::BIGINT AS train_rows, sum(1 - in_train)::BIGINT AS predicted_rows
    FROM (
        SELECT coalesce(label, 'nan') AS label, 1 AS in_train FROM train_texts
        UNION ALL SELECT label, 0 FROM ({TEST_SCORES_SQL})
    )
    GROUP BY label
)
SELECT *, train_rows / nullif(sum(train_rows) OVER (), 0) AS train_share,
       predicted_rows / nullif(sum(predicted_rows) OVER (), 0) AS predicted_share
FROM counts
"""


def least_confident_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the release model's 20 least confident test predictions per label for human review."""
    tables = Tables(spark, folder)
    test_df = tables.read_spread("test_texts")
    uncertain_df = scoring.select_least_confident(
        test_df, tables.model(), LOW_CONFIDENCE_ROWS_PER_LABEL
    )
    return uncertain_df.select("label", "place", "row_id", "id", "text", "confidence")


LEAST_CONFIDENT_SQL = f"""
SELECT label,
       row_number() OVER (PARTITION BY label ORDER BY round(confidence, 9), row_id)::INT AS place,
       row_id, id, text, confidence
FROM test_texts JOIN (
    SELECT row_id, label,
           1 / list_sum(list_transform(logits, lambda x: exp(x - list_max(logits)))) AS confidence
    FROM ({TEST_SCORES_SQL})
) USING (row_id)
QUALIFY place <= 20
"""


def compare_model_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Count test label transitions from the previous model to the release model."""
    tables = Tables(spark, folder)
    old_head, new_head = (
        load_head(tables.registry, name) for name in (PREVIOUS_MODEL, RELEASE_MODEL)
    )
    return scoring.count_label_changes(
        tables.read_spread("test_texts"), tables.backbone, old_head, new_head
    )


LABEL_CHANGES_SQL = f"""
WITH {TEST_TEXTS_SQL}, {scores_sql("model_name IN ('release_old', 'release')")}
SELECT old_label, new_label, count(*) AS row_count, old_label <> new_label AS changed
FROM texts
JOIN (SELECT text, predicted AS old_label FROM scores WHERE model_name = 'release_old') USING (text)
JOIN (SELECT text, predicted AS new_label FROM scores WHERE model_name = 'release') USING (text)
GROUP BY old_label, new_label
"""


def checkpoint_ensemble_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Write a submission by averaging the logits of all checkpoints of the full run."""
    tables = Tables(spark, folder)
    heads = [
        checkpoint.head
        for checkpoint in list_run_checkpoints(tables.registry, FULL_RUN)
    ]
    scored_df = scoring.score_ensemble(
        tables.read_spread("test_texts"), tables.backbone, heads
    )
    predictions_df = scored_df.select("row_id", "id", "label", "agreeing_checkpoints")
    return write_submission(
        predictions_df, new_staging_path(spark, "submission")
    ).predictions


ENSEMBLE_LABELS_SQL = f"""
WITH {TEST_TEXTS_SQL}, {scores_sql("run_name = 'full'")},
chosen AS (
    SELECT text, k, any_value(class_names[k]) AS label,
           count(*) FILTER (class_index = k - 1)::INT AS agreeing_checkpoints
    FROM (SELECT *, generate_subscripts(logits, 1) AS k FROM scores)
    GROUP BY text, k
    QUALIFY row_number() OVER (PARTITION BY text ORDER BY avg(logits[k]) DESC, k) = 1
)
SELECT row_id, id, label, agreeing_checkpoints FROM texts JOIN chosen USING (text)
"""


def promote_best_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Export the full run's best checkpoint to a model folder, reload it, predict test labels."""
    tables = Tables(spark, folder)
    model_folder = new_staging_path(spark, "best_model")
    checkpoints = list_run_checkpoints(tables.registry, FULL_RUN)
    dev_df = tables.read_spread("dev_texts")
    best = releases.promote_best_checkpoint(
        checkpoints, tables.backbone, dev_df, model_folder
    )
    scored_df = scoring.score(
        tables.read_spread("test_texts"), load_model(spark, model_folder)
    )
    return scored_df.select(
        "row_id", "id", F.lit(best.name).alias("model_name"), "label"
    )


BEST_CHECKPOINT_LABELS_SQL = f"""
WITH chosen AS MATERIALIZED (
    SELECT model_name FROM ({CHECKPOINT_METRICS_SQL})
    WHERE run_name = 'full' ORDER BY is_best DESC, epoch LIMIT 1
), {TEST_TEXTS_SQL}, {scores_sql("model_name IN (FROM chosen)")}
SELECT row_id, id, model_name, predicted AS label FROM texts JOIN scores USING (text)
"""
