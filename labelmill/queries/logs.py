"""Metrics and error analyses from the logits that training runs logged on the dev split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelmill.operators import metrics, run_comparisons, run_logs
from labelmill.operators.metrics import METRIC_COLUMNS
from labelmill.operators.run_logs import CHECKPOINT_KEY, LOG_KEY, get_valid_outcomes
from labelmill.operators.summaries import approx_quantiles_by_group
from labelmill.operators.tokenizing import count_tokens
from labelmill.queries.sql_parts import (
    DEV_TEXTS_SQL,
    LOG_OUTCOMES_SQL,
    DEDUPLICATED_LOG_SQL,
    SUBWORD_IDS_SQL,
    is_best_sql,
    metrics_sql,
)
from labelmill.sources.tables import Tables

LENGTH_LIMITS = (64, 128, 256, 512)
LOSS_PERCENTS = (50, 90, 99)
HIGHEST_LOSS_ROWS_PER_LABEL = 20

_CLASS_NAME_SQL = """coalesce(
    try_cast(config_json AS JSON) ->> ('$.id2label."' || class_index || '"'), class_index::VARCHAR
)"""


def decode_logged_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the predicted class of every logged row using its run's ``id2label`` mapping."""
    tables = Tables(spark, folder)
    decoded = run_logs.decode_predictions(
        tables.read("eval_logits"), tables.read("logged_runs")
    )
    return decoded.select(*LOG_KEY, "class_index", "label")


DECODED_PREDICTIONS_SQL = f"""
WITH {DEDUPLICATED_LOG_SQL},
predicted AS (
    SELECT *, if(
        list_count(logits) = len(logits), list_position(logits, list_max(logits)) - 1, NULL
    ) AS class_index
    FROM logged
)
SELECT run_id, epoch, row_id, class_index, {_CLASS_NAME_SQL} AS label
FROM predicted LEFT JOIN logged_runs USING (run_id)
"""


def epoch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute dev loss, accuracy and weighted F1 per run and epoch."""
    outcomes = run_logs.get_logged_outcomes(_read_eval_log(spark, folder))
    return metrics.metrics(outcomes, CHECKPOINT_KEY).drop("correct_rows")


EPOCH_METRICS_SQL = f"""
WITH {LOG_OUTCOMES_SQL}, {metrics_sql("run_id, epoch")}
SELECT run_id, epoch, coalesce(row_count, 0) AS row_count,
       all_rows - coalesce(row_count, 0) AS skipped_rows, eval_loss, accuracy, f1_weighted
FROM (SELECT run_id, epoch, count(*) AS all_rows FROM logged GROUP BY ALL)
LEFT JOIN metrics USING (run_id, epoch)
"""


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confusion matrix counts per run and epoch."""
    return metrics.confusion_counts(
        get_valid_outcomes(_read_eval_log(spark, folder)), CHECKPOINT_KEY
    )


CONFUSION_COUNTS_SQL = f"""
WITH {LOG_OUTCOMES_SQL}
SELECT run_id, epoch, label_index, predicted_index, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, epoch, label_index) AS share_of_true
FROM graded GROUP BY run_id, epoch, label_index, predicted_index
"""


def per_class_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute support, precision, recall and F1 per run, epoch and class, with class names."""
    tables = Tables(spark, folder)
    outcomes = get_valid_outcomes(tables.read("eval_logits"))
    scores = metrics.per_class_scores(outcomes, CHECKPOINT_KEY)
    key_columns = (*CHECKPOINT_KEY, "class_index")
    labelled_scores = run_logs.with_class_names(scores, tables.read("logged_runs"))
    return labelled_scores.select(
        *key_columns, "label", *scores.drop(*key_columns).columns
    )


PER_CLASS_SCORES_SQL = f"""
WITH {LOG_OUTCOMES_SQL}, {metrics_sql("run_id, epoch")}
SELECT run_id, epoch, class AS class_index, {_CLASS_NAME_SQL} AS label,
       n AS true_rows, m AS predicted_rows, tp AS correct_rows,
       tp / greatest(m, 1) AS precision_score, tp / greatest(n, 1) AS recall_score,
       2 * tp / (n + m) AS f1_score
FROM class_counts LEFT JOIN logged_runs USING (run_id)
"""


def best_epoch_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run in ``logged_runs`` with its hyperparameters and lowest-dev-loss epoch."""
    tables = Tables(spark, folder)
    best_epochs = run_logs.select_best_epochs(
        get_valid_outcomes(tables.read("eval_logits"))
    )
    return (
        tables.read("logged_runs")
        .select("run_id", "learning_rate", "batch_size", "adapter_rank")
        .join(best_epochs.withColumnRenamed("epoch", "best_epoch"), "run_id", "left")
        .fillna({"epochs_evaluated": 0})
    )


BEST_EPOCHS_SQL = f"""
WITH {LOG_OUTCOMES_SQL}, {metrics_sql("run_id, epoch")},
best AS (
    SELECT *, count(*) OVER (PARTITION BY run_id) AS epochs FROM metrics
    QUALIFY {is_best_sql("run_id")}
)
SELECT run_id, learning_rate, batch_size, adapter_rank,
       coalesce(epochs, 0)::INT AS epochs_evaluated,
       epoch AS best_epoch, eval_loss, accuracy, f1_weighted
FROM logged_runs LEFT JOIN best USING (run_id)
"""


def metrics_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Compute metrics per run, epoch and text source."""
    tables = Tables(spark, folder)
    log = tables.read("eval_logits")
    dev = tables.read("dev_texts")
    results = run_logs.metrics_by_column(log, dev, "source_id")
    return results.select(*CHECKPOINT_KEY, "source_id", "row_count", *METRIC_COLUMNS)


METRICS_BY_SOURCE_SQL = f"""
WITH {LOG_OUTCOMES_SQL},
sourced AS (SELECT graded.*, source_id FROM graded LEFT JOIN dev_texts USING (row_id)),
{metrics_sql("run_id, epoch, source_id", "sourced")}
SELECT * EXCLUDE (correct_rows) FROM metrics
"""


def metrics_by_token_length(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy and loss per run, epoch and token length bucket."""
    tables = Tables(spark, folder)
    dev = count_tokens(tables.read_spread("dev_texts"), tables.tokenizer)
    return run_logs.metrics_by_length(tables.read("eval_logits"), dev, LENGTH_LIMITS)


METRICS_BY_TOKEN_LENGTH_SQL = f"""
WITH {LOG_OUTCOMES_SQL}, {DEV_TEXTS_SQL}, {SUBWORD_IDS_SQL}
SELECT run_id, epoch,
       coalesce(list_filter([64, 128, 256, 512], lambda n: len(ids) + 2 <= n)[1]::VARCHAR,
                'truncated') AS length_band,
       count(*) AS row_count, avg(is_right::DOUBLE) AS accuracy, avg(loss) AS eval_loss
FROM graded JOIN texts USING (row_id) JOIN text_ids USING (text)
GROUP BY 1, 2, 3
"""


def hardest_dev_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 dev texts per label by mean loss over all logged evaluations."""
    tables = Tables(spark, folder)
    log = tables.read("eval_logits")
    dev = tables.read("dev_texts")
    return run_logs.select_highest_loss_rows(log, dev, HIGHEST_LOSS_ROWS_PER_LABEL)


HIGHEST_LOSS_DEV_ROWS_SQL = f"""
WITH {LOG_OUTCOMES_SQL}
SELECT coalesce(label, 'nan') AS label, row_number() OVER (
           PARTITION BY coalesce(label, 'nan') ORDER BY round(mean_loss, 6) DESC, row_id
       )::INT AS place,
       row_id, text, evaluations, wrong_evaluations, mean_loss
FROM dev_texts JOIN (
    SELECT row_id, count(*) AS evaluations, count(*) FILTER (NOT is_right) AS wrong_evaluations,
           avg(loss) AS mean_loss
    FROM graded GROUP BY row_id
) USING (row_id)
QUALIFY place <= 20
"""


def accuracy_by_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy per confidence bucket.

    This reveals miscalibration, which can increase loss while accuracy stays flat.
    """
    return run_logs.accuracy_by_confidence(_read_eval_log(spark, folder))


ACCURACY_BY_CONFIDENCE_SQL = f"""
WITH {LOG_OUTCOMES_SQL}
SELECT run_id, epoch, least(floor(round(10 * confidence, 9)), 9)::INT AS band,
       count(*) AS row_count, avg(confidence) AS mean_confidence, avg(is_right::DOUBLE) AS accuracy
FROM graded GROUP BY ALL
"""


def loss_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail quantiles of row loss to show whether outliers drive the mean."""
    outcomes = get_valid_outcomes(_read_eval_log(spark, folder))
    return approx_quantiles_by_group(outcomes, "loss", CHECKPOINT_KEY, LOSS_PERCENTS)


def prediction_flips(spark: SparkSession, folder: str) -> DataFrame:
    """Count the dev predictions corrected or regressed between consecutive epochs of each run."""
    return run_comparisons.count_prediction_flips(_read_eval_log(spark, folder))


PREDICTION_FLIPS_SQL = f"""
WITH {LOG_OUTCOMES_SQL},
steps AS (
    SELECT run_id, epoch, lag(epoch) OVER (PARTITION BY run_id ORDER BY epoch) AS previous_epoch
    FROM (SELECT DISTINCT run_id, epoch FROM graded)
    QUALIFY previous_epoch IS NOT NULL
)
SELECT steps.run_id, steps.epoch, previous_epoch, count(old.row_id) AS shared_rows,
       count(*) FILTER (new.predicted_index <> old.predicted_index) AS changed_rows,
       count(*) FILTER (new.is_right AND NOT old.is_right) AS corrected_rows,
       count(*) FILTER (old.is_right AND NOT new.is_right) AS spoiled_rows
FROM steps JOIN graded AS new USING (run_id, epoch)
LEFT JOIN graded AS old
    ON old.run_id = new.run_id AND old.epoch = previous_epoch AND old.row_id = new.row_id
GROUP BY ALL
"""


def compare_runs_paired(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the best epochs of each pair of runs on the dev rows that both evaluated."""
    return run_comparisons.compare_run_pairs(_read_eval_log(spark, folder))


PAIRED_RUNS_SQL = f"""
WITH {LOG_OUTCOMES_SQL}, {metrics_sql("run_id, epoch")},
kept AS (FROM graded SEMI JOIN (FROM metrics QUALIFY {is_best_sql("run_id")}) USING (run_id, epoch))
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS shared_rows,
       count(*) FILTER (a.is_right AND b.is_right) AS both_right,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
       count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
       count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong
FROM kept AS a JOIN kept AS b ON a.row_id = b.row_id AND a.run_id < b.run_id
GROUP BY ALL
"""


def metric_confidence_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for accuracy and weighted F1.

    The intervals help distinguish real improvements from sampling noise.
    """
    return run_comparisons.bootstrap_intervals(_read_eval_log(spark, folder))


def _read_eval_log(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).read("eval_logits")
