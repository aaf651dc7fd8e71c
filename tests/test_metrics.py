"""Tests for loss, accuracy and weighted F1."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from labelmill.cluster import create_local_dataframe
from labelmill.operators import metrics, run_logs
from labelmill.operators.evaluation import EvaluationResult, argmin_loss
from labelmill.queries import quality
from tests import brute_force
from tests.comparing import assert_same_rows

SCHEMA = "label_index int, logits array<double>"


def test_metrics_handle_ties_missing_classes_and_large_logits(spark):
    rows = [
        (0, [2, 0, 0, 0]),
        (0, [1, 1, 0, 0]),
        (0, [0, 2, 0, 0]),
        (0, [0, 1, 0, 0]),
        (1, [0, 3, 0, 0]),
        (1, [0, 0, 0, 1]),
        (2, [1000, 0, 999, 0]),
        (4, [1, 0, 0, 0]),
    ]
    result = metrics.metrics(
        metrics.outcomes(create_local_dataframe(spark, rows, SCHEMA))
    ).first()
    assert tuple(result) == pytest.approx(
        (7, 1, 3, 1.232531, 0.428571, 0.440816), abs=1e-6
    )


@pytest.mark.parametrize("class_count", [2, 8, 9, 40])
def test_metrics_match_brute_force_and_mllib(spark, class_count):
    rng = np.random.default_rng(class_count)
    classes = rng.integers(class_count, size=300)
    logits = rng.normal(size=(300, class_count)) + np.eye(class_count)[classes]
    outcomes_df = metrics.outcomes(
        create_local_dataframe(spark, zip(classes.tolist(), logits.tolist()), SCHEMA)
    )
    result = metrics.metrics(outcomes_df).select(*metrics.METRIC_COLUMNS).first()
    assert tuple(result) == pytest.approx(brute_force.metrics(logits, classes))
    predictions_df = outcomes_df.selectExpr(
        "double(label_index) label", "double(predicted_index) prediction"
    )
    assert result.f1_weighted == pytest.approx(
        MulticlassClassificationEvaluator().evaluate(predictions_df)
    )


def test_metrics_from_logged_logits_match_checkpoint_evaluation(spark, odd_folder):
    outcomes_df = run_logs.get_logged_outcomes(
        quality.log_checkpoint_logits(spark, odd_folder)
    )
    expected_df = quality.evaluate_checkpoints(spark, odd_folder).drop(
        "model_name", "is_best"
    )
    actual_df = metrics.metrics(outcomes_df, ["run_name", "epoch"]).drop("correct_rows")
    assert_same_rows(actual_df, expected_df.collect())


def test_best_checkpoint_has_lowest_loss_with_ties_broken_by_earliest_epoch(spark):
    history = [(1, None, 0.9), (2, 0.9, 0.5), (3, 0.4, 0.7), (4, 0.4 - 1e-9, 0.8)]
    history_df = create_local_dataframe(
        spark, history, "epoch int, eval_loss double, f1_weighted double"
    )
    assert_same_rows(metrics.select_best_checkpoints(history_df), [history[2]])
    evaluations = [EvaluationResult(eval_loss=loss) for _, loss, _ in history]
    assert argmin_loss(evaluations, metrics.LOSS_DECIMALS) == 2
    assert argmin_loss(evaluations) == 3
    assert argmin_loss([EvaluationResult(), EvaluationResult()]) == 0
