"""Validation of saved models and their evaluation on the dev split."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.cluster import create_local_dataframe, materialize
from labelmill.models.classifier import Backbone
from labelmill.models.heads import Head
from labelmill.operators import evaluation
from labelmill.operators.metrics import METRIC_COLUMNS, flag_best_checkpoint
from labelmill.operators.summaries import fill_missing_groups
from labelmill.queries.sql_parts import (
    DEV_TEXTS_SQL,
    MODELS_SQL,
    row_outcomes_sql,
    is_best_sql,
    metrics_sql,
    scores_sql,
)
from labelmill.sources.model_registry import check_models, list_registered_models
from labelmill.sources.tables import RELEASE_MODEL, Tables

MAX_LENGTHS = (64, 128, 256, 512)
SAMPLED_ROWS_PER_CLASS = 500

_LABELLED_SCORES_SQL = """
labelled AS (
    SELECT *, list_position(class_names, label) - 1 AS label_index
    FROM texts JOIN scores USING (text)
)"""


def check_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each saved model's config matches its weights and covers the train labels."""
    tables = Tables(spark, folder)
    return check_models(tables.registry, tables.read("train_texts"))


MODEL_CHECKS_SQL = f"""
WITH {MODELS_SQL}
SELECT model_name, len(head_bias)::INT AS class_count,
       if(json_type(config, '$.num_labels') IN ('BIGINT', 'UBIGINT'),
          try_cast(config ->> '$.num_labels' AS INT), 5) AS declared_count,
       class_count = declared_count AS count_matches,
       class_names,
       len(list_filter(
           range(len(head_bias)), lambda k: (config ->> ('$.id2label."' || k || '"')) IS NULL
       ))::INT AS unnamed_classes,
       len(adapter_a) + len(adapter_b) + len(head_weight) + len(head_bias) AS trainable_parameters,
       (
           SELECT count(*) FROM train_texts
           WHERE NOT list_contains(class_names, coalesce(label, 'nan'))
       ) AS uncovered_train_rows
FROM (SELECT *, try_cast(config_json AS JSON) AS config FROM models)
"""


def evaluate_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute dev loss, accuracy and weighted F1 per checkpoint, and flag the best of each run."""
    tables = Tables(spark, folder)
    is_checkpoint = F.col("run_name").isNotNull()
    metrics_df = _evaluate_models(
        tables, is_checkpoint, evaluation.evaluate_checkpoints
    )
    return flag_best_checkpoint(metrics_df, ["run_name"]).select(
        "model_name",
        "run_name",
        "epoch",
        "dev_rows",
        "skipped_rows",
        *METRIC_COLUMNS,
        "is_best",
    )


CHECKPOINT_METRICS_SQL = f"""
WITH {DEV_TEXTS_SQL}, {scores_sql("run_name IS NOT NULL")}, {_LABELLED_SCORES_SQL},
{row_outcomes_sql("labelled")}, {metrics_sql("model_name")}
SELECT model_name, run_name, epoch, coalesce(row_count, 0) AS dev_rows,
       (SELECT count(*) FROM dev_texts) - coalesce(row_count, 0) AS skipped_rows,
       eval_loss, accuracy, f1_weighted, {is_best_sql("run_name")} AS is_best
FROM models LEFT JOIN metrics USING (model_name)
WHERE run_name IS NOT NULL
"""


def log_checkpoint_logits(spark: SparkSession, folder: str) -> DataFrame:
    """Return every saved checkpoint's dev logits in the run log schema, for log analysis queries.

    Run ids start at 0 and follow run name order. ``logged_at`` is the current timestamp.
    """
    tables = Tables(spark, folder)
    models = list_registered_models(
        tables.registry.filter(F.col("run_name").isNotNull())
    )
    heads = [model.head for model in models]
    run_names = sorted({model.run_name for model in models})
    all_logits = tables.backbone.logits(F.col("text"), heads)

    def lookup_by_head(values: list) -> Column:
        return F.lit(values)[F.col("head_no")]

    return evaluation.explode_head_logits(
        tables.read_spread("dev_texts"), heads, all_logits
    ).select(
        lookup_by_head([run_names.index(model.run_name) for model in models])
        .cast("bigint")
        .alias("run_id"),
        lookup_by_head([model.run_name for model in models]).alias("run_name"),
        lookup_by_head([model.epoch for model in models]).alias("epoch"),
        "row_id",
        "label_index",
        F.col("logits").cast("array<float>"),
        F.current_timestamp().alias("logged_at"),
    )


CHECKPOINT_LOGITS_SQL = f"""
WITH {DEV_TEXTS_SQL}, {scores_sql("run_name IS NOT NULL")}, {_LABELLED_SCORES_SQL}
SELECT dense_rank() OVER (ORDER BY run_name) - 1 AS run_id, run_name, epoch,
       row_id, label_index, logits::FLOAT[] AS logits
FROM labelled JOIN saved_models USING (model_name)
"""


def evaluate_exported_models(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each exported model on all dev rows, comparing label names as for a submission."""
    is_export = F.col("run_name").isNull()
    metrics_df = _evaluate_models(
        Tables(spark, folder), is_export, evaluation.evaluate_by_name
    )
    return metrics_df.select(
        "model_name", "dev_rows", "correct_rows", "accuracy", "f1_weighted"
    )


EXPORTED_MODEL_METRICS_SQL = f"""
WITH {DEV_TEXTS_SQL}, {scores_sql("run_name IS NULL")},
graded AS (
    SELECT model_name, label AS label_index, predicted AS predicted_index, NULL::DOUBLE AS loss
    FROM texts JOIN scores USING (text)
), {metrics_sql("model_name")}
SELECT model_name, coalesce(row_count, 0) AS dev_rows, coalesce(correct_rows, 0) AS correct_rows,
       accuracy, f1_weighted
FROM models LEFT JOIN metrics USING (model_name)
WHERE run_name IS NULL
"""


def metrics_by_max_length(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how a lower maximum sequence length affects the release model's dev metrics."""
    tables = Tables(spark, folder)
    dev_df = tables.read_spread("dev_texts")
    metrics_df = evaluation.evaluate_max_lengths(dev_df, tables.model(), MAX_LENGTHS)
    return fill_missing_groups(
        create_local_dataframe(spark, zip(MAX_LENGTHS), "max_length int"), metrics_df
    ).select(
        "max_length",
        F.col("row_count").alias("dev_rows"),
        "changed_rows",
        *METRIC_COLUMNS,
    )


METRICS_BY_MAX_LENGTH_SQL = f"""
WITH {DEV_TEXTS_SQL}, {scores_sql("model_name = 'release'", MAX_LENGTHS)}, {_LABELLED_SCORES_SQL},
{row_outcomes_sql("labelled")}, {metrics_sql("max_length")},
changes AS (
    SELECT shorter.max_length, count(*) AS changed_rows
    FROM graded AS shorter JOIN graded AS longest USING (row_id)
    WHERE longest.max_length = 512 AND shorter.predicted_index <> longest.predicted_index
    GROUP BY 1
)
SELECT max_length, coalesce(row_count, 0) AS dev_rows, coalesce(changed_rows, 0) AS changed_rows,
       eval_loss, accuracy, f1_weighted
FROM (SELECT unnest([64, 128, 256, 512]) AS max_length)
LEFT JOIN metrics USING (max_length) LEFT JOIN changes USING (max_length)
"""


def sampled_accuracy_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the release model's dev accuracy by scoring only a stratified sample."""
    tables = Tables(spark, folder)
    dev_df = tables.read("dev_texts")
    estimate_df = evaluation.estimate_accuracy(
        dev_df, tables.model(), SAMPLED_ROWS_PER_CLASS
    )
    return estimate_df.select(F.lit(RELEASE_MODEL).alias("model_name"), "*")


def _evaluate_models(
    tables: Tables,
    model_filter: Column,
    evaluate: Callable[[DataFrame, Backbone, Sequence[Head]], DataFrame],
) -> DataFrame:
    """Return the name, run and dev metrics of each saved model that matches ``model_filter``.

    The small result is materialized here so that the texts are scored in small batches.
    """
    models = list_registered_models(tables.registry.filter(model_filter))
    models_df = create_local_dataframe(
        tables.spark,
        [
            (i, model.name, model.run_name, model.epoch)
            for i, model in enumerate(models)
        ],
        "head_no int, model_name string, run_name string, epoch int",
    )
    heads = [model.head for model in models]
    metrics_df = materialize(
        evaluate(tables.read_spread("dev_texts"), tables.backbone, heads)
    )
    return fill_missing_groups(models_df, metrics_df).withColumnRenamed(
        "row_count", "dev_rows"
    )
