"""Loss, accuracy and weighted F1 for any grouping of evaluated rows.

Metrics are computed in three steps. An *outcome* is one row's true class, predicted class and
loss. *Class counts* aggregate outcomes per class; they are plain sums, so they support partial
aggregation and can be kept as streaming state. The metrics are ratios of class counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelmill.functions.vectors import all_finite, shifted_exp_sum

METRIC_COLUMNS = ("eval_loss", "accuracy", "f1_weighted")

# Round losses before comparing them, so floating-point summation order cannot affect ranking.
LOSS_DECIMALS = 6

_CLASS_F1_EXPR = "try_divide(2 * correct_rows, true_rows + predicted_rows)"


def outcomes(rows: DataFrame) -> DataFrame:
    """Replace ``logits`` with ``predicted_index``, ``confidence`` and cross-entropy ``loss``.

    A row is valid if its logits are all finite and its true ``label_index`` is within their
    bounds. For invalid rows, ``label_index`` and the three new columns are null.
    """
    is_valid = all_finite(F.col("logits")) & F.expr(
        "get(logits, label_index) IS NOT NULL"
    )
    outcome_exprs = {
        "label_index": "label_index",
        "predicted_index": "int(array_position(logits, array_max(logits))) - 1",
        "confidence": "1 / _odds",
        "loss": "ln(_odds) + (_largest - logits[label_index])",
    }
    masked_cols = {
        name: F.expr(f"nvl2(_largest, {expr}, NULL)")
        for name, expr in outcome_exprs.items()
    }
    return (
        rows.withColumn(
            "_largest", F.when(is_valid, F.expr("double(array_max(logits))"))
        )
        .withColumn("_odds", shifted_exp_sum("logits", "_largest"))
        .withColumns(masked_cols)
        .drop("logits", "_largest", "_odds")
    )


def is_correct() -> Column:
    """Return a boolean column that is true where the predicted class equals the true class."""
    return F.col("predicted_index") == F.col("label_index")


def class_counts(
    outcomes_df: DataFrame,
    group_cols: Sequence[str] = (),
    label_col: str = "label_index",
    prediction_col: str = "predicted_index",
    flags: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count true, predicted and correct rows and sum the true rows' loss per group and ``class``.

    Classes may be indices or names. Rows without a true class are counted as ``skipped_rows``
    under the null class. Without a ``loss`` column, ``loss_sum`` is null. ``flags`` maps extra
    output columns to boolean input columns; each counts the class's true rows with that flag set.
    """
    classes_expr = f"if({label_col} != {prediction_col}, array({label_col}, {prediction_col}), array({label_col}))"
    loss_expr = "loss" if "loss" in outcomes_df.columns else "double(NULL)"
    agg_exprs = {
        "true_rows": f"count_if(class = {label_col})",
        "predicted_rows": f"count_if(class = {prediction_col})",
        "correct_rows": f"count_if({label_col} = {prediction_col})",
        "skipped_rows": f"count_if({label_col} IS NULL)",
        "loss_sum": f"sum(if(class = {label_col}, {loss_expr}, NULL))",
        **{
            name: f"count_if(class = {label_col} AND {flag})"
            for name, flag in (flags or {}).items()
        },
    }
    return (
        outcomes_df.selectExpr("*", f"explode({classes_expr}) AS class")
        .groupBy(*group_cols, "class")
        .agg(*[F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()])
    )


def merge_class_counts(
    counts_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum partial class counts into one row per group and class."""
    sum_cols = (
        "true_rows",
        "predicted_rows",
        "correct_rows",
        "skipped_rows",
        "loss_sum",
    )
    return counts_df.groupBy(*group_cols, "class").agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )


def eval_loss() -> Column:
    """Return mean cross-entropy as an aggregate expression over class counts."""
    return F.expr("try_divide(sum(loss_sum), sum(true_rows))")


def accuracy() -> Column:
    """Return accuracy as an aggregate expression over class counts."""
    return F.expr("try_divide(sum(correct_rows), sum(true_rows))")


def weighted_f1() -> Column:
    """Return support-weighted F1 as an aggregate expression over class counts."""
    return F.expr(f"try_divide(sum(true_rows * {_CLASS_F1_EXPR}), sum(true_rows))")


def metrics_from_counts(
    counts_df: DataFrame, group_cols: Sequence[str] = (), totals: Sequence[str] = ()
) -> DataFrame:
    """Compute row counts, extra ``totals`` and metrics (null without valid rows) per group."""

    def sum_or_zero(name: str) -> Column:
        return F.expr(f"coalesce(sum({name}), 0)")

    return counts_df.groupBy(*group_cols).agg(
        sum_or_zero("true_rows").alias("row_count"),
        *[
            sum_or_zero(name).alias(name)
            for name in ("skipped_rows", "correct_rows", *totals)
        ],
        eval_loss().alias("eval_loss"),
        accuracy().alias("accuracy"),
        weighted_f1().alias("f1_weighted"),
    )


def metrics(
    outcomes_df: DataFrame,
    group_cols: Sequence[str] = (),
    label_col: str = "label_index",
    prediction_col: str = "predicted_index",
) -> DataFrame:
    """Compute row counts, loss, accuracy and weighted F1 per group of outcomes."""
    return metrics_from_counts(
        class_counts(outcomes_df, group_cols, label_col, prediction_col), group_cols
    )


def per_class_scores(
    outcomes_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute support, precision, recall and F1 for each true or predicted class in a group."""

    def correct_ratio(denominator_col: str) -> Column:
        return F.coalesce(F.try_divide("correct_rows", denominator_col), F.lit(0.0))

    return (
        class_counts(outcomes_df, group_cols)
        .filter(F.col("class").isNotNull())
        .select(
            *group_cols,
            F.col("class").alias("class_index"),
            "true_rows",
            "predicted_rows",
            "correct_rows",
            correct_ratio("predicted_rows").alias("precision_score"),
            correct_ratio("true_rows").alias("recall_score"),
            F.expr(_CLASS_F1_EXPR).alias("f1_score"),
        )
    )


def confusion_counts(
    outcomes_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each group's non-zero confusion matrix cells, with their share of the true class."""
    cells_df = outcomes_df.groupBy(*group_cols, "label_index", "predicted_index").agg(
        F.count("*").alias("row_count")
    )
    support = F.sum("row_count").over(Window.partitionBy(*group_cols, "label_index"))
    return cells_df.withColumn("share_of_true", F.col("row_count") / support)


def flag_best_checkpoint(
    history_df: DataFrame, run_cols: Sequence[str] = (), step_col: str = "epoch"
) -> DataFrame:
    """Add ``is_best``: true for each run's lowest ``eval_loss``, breaking ties by earliest step.

    ``history_df`` has one row per checkpoint. Accuracy and F1 are ignored, and a checkpoint
    with a null loss is never flagged.
    """
    loss = F.round("eval_loss", LOSS_DECIMALS)
    rank = F.row_number().over(
        Window.partitionBy(*run_cols).orderBy(loss.asc_nulls_last(), step_col)
    )
    return history_df.withColumn("is_best", (rank == 1) & loss.isNotNull())


def select_best_checkpoints(
    history_df: DataFrame, run_cols: Sequence[str] = (), step_col: str = "epoch"
) -> DataFrame:
    """Return the rows of ``history_df`` flagged by :func:`flag_best_checkpoint`."""
    return (
        flag_best_checkpoint(history_df, run_cols, step_col)
        .filter("is_best")
        .drop("is_best")
    )
