"""Analyses of the dev-split logits that training runs log after each epoch.

A log row has ``run_id``, ``epoch``, ``row_id``, the true ``label_index`` and the ``logits``.
Rows are deduplicated on the first three columns. Logits are reduced to scalars map-side, so
the arrays are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelmill.functions import configs
from labelmill.functions.tokens import SPECIAL_TOKEN_COUNT
from labelmill.functions.vectors import argmax
from labelmill.operators.labels import with_string_label
from labelmill.operators.lookup import lookup_join
from labelmill.operators.metrics import (
    LOSS_DECIMALS,
    METRIC_COLUMNS,
    select_best_checkpoints,
    is_correct,
    metrics,
    outcomes,
)
from labelmill.operators.ordering import top_n_per_group

CHECKPOINT_KEY = ("run_id", "epoch")
LOG_KEY = (*CHECKPOINT_KEY, "row_id")

_BIN_DECIMALS = 9


def get_logged_outcomes(log_df: DataFrame) -> DataFrame:
    """Return deduplicated outcomes for all log rows, with nulls for invalid rows."""
    return outcomes(log_df).dropDuplicates(list(LOG_KEY))


def get_valid_outcomes(log_df: DataFrame) -> DataFrame:
    """Return deduplicated outcomes for the valid log rows, with an ``is_right`` flag."""
    valid_df = outcomes(log_df).filter(F.col("label_index").isNotNull())
    return valid_df.withColumn("is_right", is_correct()).dropDuplicates(list(LOG_KEY))


def with_class_names(df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Add ``label``: the run's class name for ``class_index``, or else the index as a string."""
    name_maps_df = runs_df.select(
        "run_id", configs.class_name_map(F.col("config_json")).alias("_names")
    )
    label = configs.class_name(F.col("_names"), F.col("class_index"))
    return (
        lookup_join(df, name_maps_df, "run_id")
        .withColumn("label", label)
        .drop("_names")
    )


def decode_predictions(log_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return the predicted ``class_index`` and ``label`` of each distinct log row, valid or not."""
    predictions_df = log_df.select(
        *LOG_KEY, argmax(F.col("logits")).alias("class_index")
    )
    return with_class_names(predictions_df.dropDuplicates(), runs_df)


def select_best_epochs(outcomes_df: DataFrame) -> DataFrame:
    """Return each run's lowest-loss epoch, its metrics and the number of epochs evaluated."""
    epoch_count = F.count("*").over(Window.partitionBy("run_id")).cast("int")
    history_df = metrics(outcomes_df, CHECKPOINT_KEY).withColumn(
        "epochs_evaluated", epoch_count
    )
    best_df = select_best_checkpoints(history_df, ["run_id"])
    return best_df.select("run_id", "epochs_evaluated", "epoch", *METRIC_COLUMNS)


def metrics_by_column(
    log_df: DataFrame, dev_df: DataFrame, group_col: str
) -> DataFrame:
    """Compute metrics per checkpoint and ``group_col``, which is null for rows not in ``dev_df``."""
    outcomes_df = get_valid_outcomes(log_df).join(
        dev_df.select("row_id", group_col), "row_id", "left"
    )
    return metrics(outcomes_df, [*CHECKPOINT_KEY, group_col])


def metrics_by_length(
    log_df: DataFrame, token_counts_df: DataFrame, max_lengths: Sequence[int]
) -> DataFrame:
    """Compute accuracy and loss per checkpoint and ``length_band``, based on ``token_count``.

    A text's band is the smallest of ``max_lengths`` that fits it, including its start and end
    tokens, or ``'truncated'`` if none does. Log rows without a matching dev text are dropped.
    """
    length = F.col("token_count") + SPECIAL_TOKEN_COUNT
    band_cases = [
        F.when(length <= max_length, str(max_length))
        for max_length in sorted(max_lengths)
    ]
    bands_df = token_counts_df.select(
        "row_id", F.coalesce(*band_cases, F.lit("truncated")).alias("length_band")
    )
    return (
        get_valid_outcomes(log_df)
        .join(bands_df, "row_id")
        .groupBy(*CHECKPOINT_KEY, "length_band")
        .agg(
            F.count("*").alias("row_count"),
            _accuracy_expr().alias("accuracy"),
            F.avg("loss").alias("eval_loss"),
        )
    )


def accuracy_by_confidence(log_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute accuracy and mean confidence per checkpoint and equal-width bin (``band``)."""
    # Round first so floating-point error cannot push an edge value (1/2, 1/5) into the bin below.
    bin_index = F.least(
        F.floor(F.round(F.col("confidence") * num_bins, _BIN_DECIMALS)),
        F.lit(num_bins - 1),
    )
    return (
        get_valid_outcomes(log_df)
        .groupBy(*CHECKPOINT_KEY, bin_index.cast("int").alias("band"))
        .agg(
            F.count("*").alias("row_count"),
            F.avg("confidence").alias("mean_confidence"),
            _accuracy_expr().alias("accuracy"),
        )
    )


def select_highest_loss_rows(
    log_df: DataFrame, dev_df: DataFrame, rows_per_label: int
) -> DataFrame:
    """Return each label's top dev rows by mean loss over all runs and epochs, ranked in ``place``.

    Texts are joined last, for the selected rows only.
    """
    row_stats_df = (
        get_valid_outcomes(log_df)
        .groupBy("row_id")
        .agg(
            F.count("*").alias("evaluations"),
            F.count_if(~F.col("is_right")).alias("wrong_evaluations"),
            F.avg("loss").alias("mean_loss"),
        )
        .join(with_string_label(dev_df).select("row_id", "label"), "row_id")
    )
    order_by = [F.round("mean_loss", LOSS_DECIMALS).desc(), F.col("row_id")]
    highest_loss_df = top_n_per_group(row_stats_df, "label", order_by, rows_per_label)
    return lookup_join(
        dev_df.select("row_id", "text"), highest_loss_df, "row_id", "inner"
    ).select(
        "label",
        "place",
        "row_id",
        "text",
        "evaluations",
        "wrong_evaluations",
        "mean_loss",
    )


def _accuracy_expr() -> Column:
    return F.avg(F.col("is_right").cast("double"))
