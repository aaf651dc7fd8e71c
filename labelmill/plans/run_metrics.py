"""Incrementally updated checkpoint metrics, computed from the evaluation log."""

from __future__ import annotations

from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.cluster import collect_bounded, materialize
from labelmill.operators.metrics import (
    class_counts,
    flag_best_checkpoint,
    merge_class_counts,
    metrics_from_counts,
)
from labelmill.operators.run_logs import CHECKPOINT_KEY, LOG_KEY, get_logged_outcomes
from labelmill.sources import files
from labelmill.sources.stored_tables import VersionedFolder

MAX_CHECKPOINTS_PER_LOAD = 100_000


class MetricsStore:
    """Class counts per checkpoint, with log rows deduplicated across loads.

    Duplicates can arrive at any time, so every key must be retained. That state is too large for
    the executors, so keys are stored in Parquet, partitioned by run, epoch and load. A merge reads
    only the partitions of its own checkpoints, and counts stay aggregated to one row per
    checkpoint and class. A load's keys are committed only when its counts are published, so an
    interrupted merge has no effect and is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._keys_folder = f"{folder}/keys"
        self._counts = VersionedFolder(spark, f"{folder}/class_counts")

    def merge(self, log: DataFrame) -> None:
        """Add the rows of ``log`` to the stored counts, skipping keys seen in earlier loads."""
        new_rows = get_logged_outcomes(log).drop("confidence")
        if (existing_keys := self.counted_keys(log)) is not None:
            new_rows = new_rows.join(existing_keys, list(LOG_KEY), "left_anti")
        new_rows = materialize(new_rows.hint("rebalance", *CHECKPOINT_KEY))
        counts = class_counts(new_rows, CHECKPOINT_KEY)
        if self._counts.exists():
            counts = merge_class_counts(
                counts.unionByName(self._read_counts()), CHECKPOINT_KEY
            )
        with self._counts.next_version() as version:
            keys = new_rows.select(
                *LOG_KEY, F.lit(PurePosixPath(version).name).alias("load")
            )
            keys.write.parquet(
                self._keys_folder, "append", partitionBy=[*CHECKPOINT_KEY, "load"]
            )
            counts.write.parquet(version)

    def metrics(self) -> DataFrame:
        """Return row counts, loss, accuracy and weighted F1 per checkpoint.

        The best checkpoint of each run is flagged.
        """
        metrics = metrics_from_counts(self._read_counts(), CHECKPOINT_KEY)
        return flag_best_checkpoint(metrics, ["run_id"]).drop("correct_rows")

    def counted_keys(self, log: DataFrame) -> DataFrame | None:
        """Return the committed keys for the checkpoints in ``log``, or None if none are stored."""
        if not self._counts.exists():
            return None
        checkpoints = log.select(*CHECKPOINT_KEY).distinct()
        partition_paths = [
            "/".join(
                [self._keys_folder, *(f"{name}={value}" for name, value in row.items())]
            )
            for row in collect_bounded(
                checkpoints, MAX_CHECKPOINTS_PER_LOAD, "checkpoints"
            ).to_pylist()
        ]
        if not (
            partition_paths := [
                path for path in partition_paths if files.exists(self._spark, path)
            ]
        ):
            return None
        schema = log.select(*LOG_KEY).schema.add("load", "string")
        keys = self._spark.read.load(
            partition_paths, "parquet", schema, basePath=self._keys_folder
        )
        loads = {
            PurePosixPath(uri).parent.name.removeprefix("load=")
            for uri in keys.inputFiles()
        }
        return keys.filter(
            F.col("load").isin([load for load in loads if load in self._counts])
        )

    def _read_counts(self) -> DataFrame:
        if (latest_path := self._counts.latest()) is None:
            raise FileNotFoundError("No load of the log has been merged yet")
        return self._spark.read.parquet(latest_path)
