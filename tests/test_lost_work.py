"""Fault tolerance tests: results are unchanged after mid-task failures and cache loss."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from labelmill.operators import sampling
from labelmill.operators.labels import class_sizes
from labelmill.operators.scoring import featurize, score
from labelmill.plans.predict import write_submission
from labelmill.settings import FULL_PROFILE
from labelmill.training.adapter import adapter_trainer
from tests.comparing import read_exported_records


@pytest.fixture
def unreliable(tmp_path):
    """Yield a DataFrame wrapper whose tasks fail after their first batch and succeed on retry."""
    failure_marker = tmp_path / "a task failed"

    def fail_once(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                failure_marker.touch()
                raise OSError("A made-up failure")

    def inject_failures(df: DataFrame) -> DataFrame:
        return df.mapInArrow(fail_once, df.schema)

    yield inject_failures
    assert failure_marker.exists()


def test_shuffle_is_deterministic_under_task_retries(spark, unreliable):
    df = spark.range(10_000).toDF("row_id")
    expected = sorted(sampling.shuffle_rows(df).collect())
    assert sorted(sampling.shuffle_rows(unreliable(df)).collect()) == expected


def test_submission_is_deterministic_under_task_retries(
    odd_tables, unreliable, tmp_path
):
    scored_df = score(odd_tables.read("test_texts"), odd_tables.model()).drop("logits")
    write_submission(scored_df, f"{tmp_path}/a")
    write_submission(unreliable(scored_df), f"{tmp_path}/b")
    assert read_exported_records(tmp_path / "b") == read_exported_records(
        tmp_path / "a"
    )


def test_training_is_deterministic_under_task_retries_and_cache_loss(
    spark, odd_tables, unreliable
):
    train_df = odd_tables.read("train_texts")

    def train_two_epochs(df: DataFrame, between_epochs) -> np.ndarray:
        examples_df = featurize(df, odd_tables.backbone)
        with adapter_trainer(
            examples_df, class_sizes(train_df), 64, FULL_PROFILE
        ) as trainer:
            head, _ = trainer.run_epoch(trainer.initial(), 1)
            between_epochs()
            return trainer.run_epoch(head, 2)[0].merged_weight

    expected = train_two_epochs(train_df, between_epochs=lambda: None)
    assert np.array_equal(
        train_two_epochs(unreliable(train_df), spark.catalog.clearCache), expected
    )
