"""Paired comparisons and bootstrap confidence intervals for logged checkpoints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelmill.models.arrays import list_offsets_and_lengths
from labelmill.operators.lookup import lookup_join
from labelmill.operators.metrics import select_best_checkpoints, is_correct, outcomes
from labelmill.operators.run_logs import CHECKPOINT_KEY, get_valid_outcomes
from labelmill.settings import SEED

MAX_PAIRED_RUNS = 2_000

_CONFUSION_CELL_COLUMNS = ("label_index", "predicted_index")
_PAIR_COUNT_COLUMNS = ("both_right", "only_a_right", "only_b_right", "both_wrong")
_CI_PERCENTILES = (2.5, 97.5)


def count_prediction_flips(log_df: DataFrame) -> DataFrame:
    """Count each epoch's changed, corrected and regressed predictions since the previous epoch.

    Each row is compared with its own previous evaluation. The comparisons are aggregated, and
    only the counts against the run's previous epoch are kept, so the log is scanned once.
    """
    row_window = Window.partitionBy("run_id", "row_id").orderBy("epoch")
    previous_outcome = F.lag(F.struct("epoch", "predicted_index", "is_right")).over(
        row_window
    )
    is_now_correct = F.col("is_right")
    was_correct = F.col("before.is_right")
    conditions = {
        "shared_rows": F.lit(True),
        "changed_rows": F.col("predicted_index") != F.col("before.predicted_index"),
        "corrected_rows": is_now_correct & ~was_correct,
        "spoiled_rows": was_correct & ~is_now_correct,
    }
    transitions_df = (
        get_valid_outcomes(log_df)
        .withColumn("before", previous_outcome)
        .groupBy(*CHECKPOINT_KEY, F.col("before.epoch").alias("compared_epoch"))
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    prior_epochs_window = (
        Window.partitionBy("run_id")
        .orderBy("epoch")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    is_adjacent = F.col("compared_epoch") == F.col("previous_epoch")
    return (
        transitions_df.withColumn(
            "previous_epoch", F.max("epoch").over(prior_epochs_window)
        )
        .filter(F.col("previous_epoch").isNotNull())
        .groupBy(*CHECKPOINT_KEY, "previous_epoch")
        .agg(
            *[
                F.sum(F.when(is_adjacent, F.col(name)).otherwise(0)).alias(name)
                for name in conditions
            ]
        )
    )


def compare_run_pairs(log_df: DataFrame) -> DataFrame:
    """Build a correctness contingency table per run pair, over the rows their best epochs share.

    To avoid a self-join, each task encodes its dev rows as indicator matrices of correct and
    incorrect runs, and gets all pairwise counts by matrix multiplication.
    """
    losses_df = (
        get_valid_outcomes(log_df)
        .groupBy(*CHECKPOINT_KEY)
        .agg(F.avg("loss").alias("eval_loss"))
    )
    best_checkpoints_df = select_best_checkpoints(losses_df, ["run_id"]).select(
        *CHECKPOINT_KEY
    )
    best_log_df = lookup_join(
        log_df, best_checkpoints_df, list(CHECKPOINT_KEY), "left_semi"
    )

    def collect_run_ids(condition: Column) -> Column:
        return F.collect_set(F.when(condition, F.col("run_id")))

    runs_by_row_df = (
        outcomes(best_log_df)
        .groupBy("row_id")
        .agg(
            collect_run_ids(is_correct()).alias("right"),
            collect_run_ids(~is_correct()).alias("wrong"),
        )
    )
    schema = ", ".join(
        f"{name} bigint" for name in ("run_a", "run_b", *_PAIR_COUNT_COLUMNS)
    )
    return (
        runs_by_row_df.select("right", "wrong")
        .mapInArrow(_count_pairs, schema)
        .groupBy("run_a", "run_b")
        .agg(
            F.sum(sum(map(F.col, _PAIR_COUNT_COLUMNS))).alias("shared_rows"),
            *[F.sum(name).alias(name) for name in _PAIR_COUNT_COLUMNS],
        )
    )


def bootstrap_intervals(
    log_df: DataFrame, num_resamples: int = 2_000, seed: int = SEED
) -> DataFrame:
    """Compute accuracy and weighted F1 per checkpoint, with 95% percentile bootstrap intervals.

    Both metrics depend only on the confusion matrix, and sampling rows with replacement is a
    multinomial draw over its cells, so rows are aggregated once and only cells are resampled.
    """

    @F.arrow_udf(
        "row_count bigint, accuracy double, accuracy_low double, accuracy_high double, "
        "f1_weighted double, f1_low double, f1_high double"
    )
    def bootstrap_udf(matrices: pa.Array, seeds: pa.Array) -> pa.Array:
        pairs = zip(matrices.to_pylist(), seeds.to_pylist())
        return pa.array(
            [
                _bootstrap_metrics(np.array(cells), num_resamples, seed)
                for cells, seed in pairs
            ]
        )

    confusion_df = (
        get_valid_outcomes(log_df)
        .groupBy(*CHECKPOINT_KEY, *_CONFUSION_CELL_COLUMNS)
        .count()
        .groupBy(*CHECKPOINT_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.array(*_CONFUSION_CELL_COLUMNS, "count"))
            ).alias("cells")
        )
    )
    checkpoint_seed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *CHECKPOINT_KEY), 1)
    num_partitions = log_df.sparkSession.sparkContext.defaultParallelism
    return (
        confusion_df.repartition(num_partitions)
        .withColumn("result", bootstrap_udf("cells", checkpoint_seed))
        .select(*CHECKPOINT_KEY, "result.*")
    )


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [batch["right"], batch["wrong"]]
        run_ids = np.unique(
            np.concatenate([column.flatten().to_numpy() for column in columns])
        )
        if len(run_ids) > MAX_PAIRED_RUNS:
            raise ValueError(
                f"Compare at most {MAX_PAIRED_RUNS:,} runs at once, not {len(run_ids):,}"
            )
        correct, incorrect = (
            _build_membership_matrix(column, run_ids) for column in columns
        )
        only_a_correct = correct.T @ incorrect
        counts = np.stack(
            [
                correct.T @ correct,
                only_a_correct,
                only_a_correct.T,
                incorrect.T @ incorrect,
            ]
        ).astype(np.int64)
        a_idx, b_idx = np.nonzero(np.triu(counts.sum(axis=0), 1))
        yield pa.record_batch(
            [run_ids[a_idx], run_ids[b_idx], *counts[:, a_idx, b_idx]],
            ["run_a", "run_b", *_PAIR_COUNT_COLUMNS],
        )


def _build_membership_matrix(
    run_lists: pa.ListArray, run_ids: np.ndarray
) -> np.ndarray:
    """Build a rows-by-runs indicator matrix, with 1 where a row's list contains the run id."""
    matrix = np.zeros((len(run_lists), len(run_ids)))
    row_indices = np.repeat(
        np.arange(len(run_lists)), list_offsets_and_lengths(run_lists)[1]
    )
    matrix[row_indices, np.searchsorted(run_ids, run_lists.flatten().to_numpy())] = 1
    return matrix


def _bootstrap_metrics(
    cells: np.ndarray, num_resamples: int, seed: int
) -> dict[str, float]:
    """Bootstrap accuracy and F1 from non-zero ``(true class, predicted class, count)`` cells."""
    y_true, y_pred, observed_counts = cells.T
    n = int(observed_counts.sum())
    resampled_counts = np.random.default_rng(seed).multinomial(
        n, observed_counts / n, num_resamples
    )
    counts = np.vstack([observed_counts, resampled_counts]).astype(np.float64)
    classes = np.unique(y_true)
    true_mask = y_true[:, None] == classes
    pred_mask = y_pred[:, None] == classes
    support = counts @ true_mask
    true_positives = counts @ (true_mask & pred_mask)
    class_f1 = 2 * true_positives / np.maximum(support + counts @ pred_mask, 1)
    accuracy = true_positives.sum(axis=1) / n
    f1 = (support * class_f1).sum(axis=1) / n
    accuracy_low, accuracy_high = np.percentile(accuracy[1:], _CI_PERCENTILES)
    f1_low, f1_high = np.percentile(f1[1:], _CI_PERCENTILES)
    return {
        "row_count": n,
        "accuracy": accuracy[0],
        "accuracy_low": accuracy_low,
        "accuracy_high": accuracy_high,
        "f1_weighted": f1[0],
        "f1_low": f1_low,
        "f1_high": f1_high,
    }
