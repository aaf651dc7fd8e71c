"""Tests that streaming jobs match the batch result despite micro-batching, restarts and replays."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import functions as F

from labelmill.functions.dates import utc_day
from labelmill.operators.labels import aggregate_label_occurrences, number_labels
from labelmill.operators.metrics import flag_best_checkpoint
from labelmill.operators.sampling import stratified_sample
from labelmill.operators.scoring import score
from labelmill.queries import logs
from labelmill.streaming import jobs
from labelmill.streaming.sources import labelled_stream, log_stream, unlabelled_stream
from tests.comparing import assert_same_rows


@pytest.fixture
def feed(spark, tmp_path):
    """Stream a DataFrame in three micro-batches, simulating a crash just before the second commit."""

    def run(df, read_stream, start_job) -> str:
        input_dir = str(tmp_path / "inbox")
        job_dir = tmp_path / "job"
        early_df, late_df = df.randomSplit([2.0, 1.0], seed=0)
        early_df.repartition(2).write.parquet(input_dir)
        start_job(
            read_stream(spark, input_dir, files_per_batch=1), folder=str(job_dir)
        ).awaitTermination()
        for commit_file in ("1", ".1.crc"):
            (job_dir / "progress" / "commits" / commit_file).unlink()
        late_df.coalesce(1).write.parquet(input_dir, mode="append")
        start_job(
            read_stream(spark, input_dir, files_per_batch=1), folder=str(job_dir)
        ).awaitTermination()
        return str(job_dir)

    return run


def test_predictions_are_appended_exactly_once(spark, odd_tables, feed):
    texts_df = odd_tables.read("test_texts")
    model = odd_tables.model()
    job_dir = feed(
        texts_df, unlabelled_stream, partial(jobs.append_predictions, model=model)
    )
    expected = score(texts_df, model).select("row_id", "id", "label").collect()
    assert_same_rows(jobs.read_predictions(spark, job_dir), expected)


def test_daily_label_counts(spark, odd_tables, feed):
    texts_df = odd_tables.read("test_texts")
    model = odd_tables.model()
    job_dir = feed(
        texts_df, unlabelled_stream, partial(jobs.keep_daily_label_counts, model=model)
    )
    expected_df = (
        score(texts_df, model).groupBy(utc_day(F.col("received_at")), "label").count()
    )
    assert_same_rows(jobs.read_summary(spark, job_dir), expected_df.collect())


def test_label_vocabulary(spark, odd_tables, feed):
    train_df = odd_tables.read("train_texts")
    original_conf = spark.conf.getAll
    job_dir = feed(train_df, labelled_stream, jobs.keep_label_vocabulary)
    expected_df = number_labels(aggregate_label_occurrences(train_df))
    assert_same_rows(jobs.read_summary(spark, job_dir), expected_df.collect())
    assert spark.conf.getAll == original_conf


def test_class_sample(spark, odd_tables, feed):
    train_df = odd_tables.read("train_texts")
    job_dir = feed(train_df, labelled_stream, jobs.keep_class_sample)
    expected_df = stratified_sample(train_df, 20).select("row_id", "text", "label")
    assert_same_rows(jobs.read_summary(spark, job_dir), expected_df.collect())


def test_epoch_metrics(spark, odd_tables, odd_folder, feed):
    job_dir = feed(odd_tables.read("eval_logits"), log_stream, jobs.keep_epoch_metrics)
    expected_df = flag_best_checkpoint(
        logs.epoch_metrics(spark, odd_folder), ["run_id"]
    )
    assert_same_rows(jobs.read_summary(spark, job_dir), expected_df.collect())


def test_job_with_trigger_interval_waits_for_first_file(spark, odd_tables, tmp_path):
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    train_df = odd_tables.read("train_texts")
    input_dir.mkdir()
    query = jobs.keep_label_vocabulary(
        labelled_stream(spark, str(input_dir)), job_dir, "0.1 seconds"
    )
    try:
        train_df.write.parquet(str(input_dir), mode="append")
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        jobs.read_summary(spark, job_dir).agg(F.sum("row_count")).first()[0]
        == train_df.count()
    )


@pytest.mark.parametrize("column", ["text", "id"])
def test_source_with_missing_column_is_rejected(spark, odd_tables, tmp_path, column):
    odd_tables.read("test_texts").drop(column).write.parquet(f"{tmp_path}/inbox")
    with pytest.raises(ValueError, match=f"no column '{column}'"):
        unlabelled_stream(spark, f"{tmp_path}/inbox")
