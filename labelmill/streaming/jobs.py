"""Structured Streaming jobs that incrementally maintain output tables.

Each job owns a directory holding its output (``table``) and its checkpoint (``progress``).
Restarting a job on that directory resumes from the checkpoint without losing or duplicating rows.
No job uses a watermark, because late rows must be counted no matter how late they arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from labelmill.cluster import session_setting
from labelmill.functions.dates import utc_day
from labelmill.models.classifier import TextModel
from labelmill.operators.labels import aggregate_label_occurrences, number_labels
from labelmill.operators.sampling import stratified_sample
from labelmill.operators.schema import require_columns
from labelmill.operators.scoring import score
from labelmill.plans.run_metrics import MetricsStore
from labelmill.settings import DEBUG_ROWS_PER_CLASS, SEED
from labelmill.sources.csv_files import UNLABELLED_COLUMNS
from labelmill.sources.stored_tables import SnapshotTable

# State is small (a row per label or day), and every state partition writes files each micro-batch.
_STATE_PARTITIONS = 2


def append_predictions(
    texts: DataFrame, model: TextModel, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append each text's ``row_id``, ``id`` and predicted ``label`` to a table, exactly once.

    Like every job in this module, it triggers a micro-batch every ``interval`` (such as
    ``'1 minute'``) until stopped. Without an interval, it processes the available data and exits.
    """
    require_columns(texts, (*UNLABELLED_COLUMNS, "row_id"), "The stream")
    predictions_df = score(texts, model).select("row_id", "id", "label")
    writer = predictions_df.writeStream.format("parquet").option(
        "path", _table_path(folder)
    )
    return _start_query(writer, folder, interval)


def keep_daily_label_counts(
    texts: DataFrame, model: TextModel, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of text counts per UTC day and predicted label."""
    require_columns(texts, ("text", "received_at"), "The stream")
    counts_df = (
        score(texts, model)
        .groupBy(utc_day(F.col("received_at")).alias("received_day"), "label")
        .agg(F.count("*").alias("row_count"))
    )
    return _publish_aggregate(counts_df, lambda df: df, folder, interval)


def keep_label_vocabulary(
    labelled: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the label vocabulary with class sizes. Late rows can change label indices."""
    return _publish_aggregate(
        aggregate_label_occurrences(labelled), number_labels, folder, interval
    )


def keep_epoch_metrics(
    log_df: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain metrics for every logged model checkpoint and flag the best one in each run.

    Log rows are deduplicated, so replaying a micro-batch after a restart is idempotent.
    """

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        store = MetricsStore(batch_df.sparkSession, folder)
        store.merge(batch_df)
        SnapshotTable(batch_df.sparkSession, _table_path(folder)).publish(
            store.metrics()
        )

    return _start_query(log_df.writeStream.foreachBatch(merge_batch), folder, interval)


def keep_class_sample(
    labelled: DataFrame,
    folder: str,
    interval: str | None = None,
    per_class: int = DEBUG_ROWS_PER_CLASS,
    seed: int = SEED,
) -> StreamingQuery:
    """Maintain a stratified sample of all rows received so far.

    Sampling the union of the previous sample and the new rows is equivalent to sampling all rows,
    so the output table is the only state. Replaying a micro-batch after a restart is idempotent.
    """

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        table = SnapshotTable(batch_df.sparkSession, _table_path(folder))
        if table.exists():
            existing_df = table.read()
            batch_df = existing_df.unionByName(
                batch_df.join(existing_df, "row_id", "left_anti")
            )
        table.publish(stratified_sample(batch_df, per_class, seed=seed))

    return _start_query(
        labelled.writeStream.foreachBatch(merge_batch), folder, interval
    )


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the predictions written so far by :func:`append_predictions`."""
    return spark.read.parquet(_table_path(folder))


def read_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest snapshot published by any of the ``keep_...`` jobs."""
    return SnapshotTable(spark, _table_path(folder)).read()


def _publish_aggregate(
    aggregate_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Transform and publish the full aggregate after each micro-batch. Replays are idempotent."""

    def publish_batch(batch_df: DataFrame, _: int) -> None:
        SnapshotTable(batch_df.sparkSession, _table_path(folder)).publish(
            transform(batch_df)
        )

    writer = aggregate_df.writeStream.outputMode("complete").foreachBatch(publish_batch)
    # A query copies the session config on start, so the setting can be restored immediately.
    with session_setting(
        aggregate_df.sparkSession, "spark.sql.shuffle.partitions", _STATE_PARTITIONS
    ):
        return _start_query(writer, folder, interval)


def _start_query(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        writer.option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )


def _table_path(folder: str) -> str:
    return f"{folder}/table"
