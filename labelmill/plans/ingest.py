"""Incremental ingestion of CSV file deliveries into a table of records."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.cluster import collect_bounded, create_local_dataframe, materialize
from labelmill.operators.lookup import lookup_join
from labelmill.sources.deliveries import (
    FILE_VERSION_COLUMNS,
    OK,
    ParsedDeliveries,
    read_deliveries,
)
from labelmill.sources.stored_tables import KeyedTable

MAX_LOADS = 100_000
LOADS_PER_COMPACTION = 64

_DELIVERY_KEY = ("file_path", *FILE_VERSION_COLUMNS)
_EMPTY_RECORDS_SCHEMA = (
    "file_id bigint, file_path string, split_name string, modified_at timestamp, "
    "record_no bigint, id string, text string, label string"
)


class RecordStore:
    """Stores the records from the latest valid delivery of each file path.

    Deliveries are ordered by ``modified_at``, then ``file_id``. Records are written once, to one
    folder per load. A merge only appends to a small index that maps each path to its current
    delivery, so its cost scales with the load rather than the table. The index is updated last, so
    an interrupted merge has no effect and is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._loads_folder = f"{folder}/loads"
        self._index = KeyedTable(
            spark, f"{folder}/index", "file_path", FILE_VERSION_COLUMNS, None
        )
        self._quarantine = KeyedTable(
            spark, f"{folder}/quarantine", _DELIVERY_KEY, ["status"], None
        )

    def merge(self, deliveries_df: DataFrame) -> None:
        """Upsert a batch of deliveries. Rejected files and stale versions do not change records.

        Already ingested deliveries are not parsed again, and nothing is written if none are new.
        """
        if self._index.exists():
            new_keys_df = materialize(
                self._unknown(deliveries_df.select(*_DELIVERY_KEY))
            )
            new_count, min_path, max_path = _get_count_and_path_range(new_keys_df)
            if not new_count:
                return
            in_range_df = deliveries_df.filter(
                F.col("file_path").between(min_path, max_path)
            )
            deliveries_df = lookup_join(
                in_range_df, new_keys_df, ["file_path", "file_id"], "left_semi"
            )
        load_id = uuid.uuid4().hex
        parsed = ParsedDeliveries.write(deliveries_df, self._load_path(load_id))
        self._quarantine.upsert(parsed.rejected())
        accepted_df = parsed.files().filter(F.col("status") == OK)
        self._index.upsert(
            accepted_df.select(*_DELIVERY_KEY, F.lit(load_id).alias("load"))
        )

    def merge_inbox(self, folder: str) -> None:
        """Ingest the files under ``folder``, compacting every ``LOADS_PER_COMPACTION`` loads.

        ``file_id`` is a hash of the path alone, so adding files to the folder does not make
        existing files look like new deliveries.
        """
        inbox_df = read_deliveries(self._spark, folder)
        self.merge(inbox_df.withColumn("file_id", F.xxhash64("file_path")))
        if self._index.change_count() >= LOADS_PER_COMPACTION:
            self.compact()

    def compact(self) -> None:
        """Rewrite the current records into a single load, so earlier loads are no longer read."""
        if (current_df := self._current()) is not None:
            load_id = uuid.uuid4().hex
            current_df.write.parquet(self._load_path(load_id))
            self._index.replace(self._index.read().withColumn("load", F.lit(load_id)))
        self._quarantine.replace(self._quarantine.all_versions())

    def records(self) -> DataFrame:
        """Return the current records with their delivery metadata columns."""
        empty_df = create_local_dataframe(self._spark, [], _EMPTY_RECORDS_SCHEMA)
        current_df = self._current()
        if current_df is None:
            return empty_df
        return ParsedDeliveries(current_df).records().select(*empty_df.columns)

    def rejected(self) -> DataFrame:
        """Return all quarantined deliveries with their ``status`` and ``content``."""
        return self._quarantine.read()

    def _unknown(self, incoming_df: DataFrame) -> DataFrame:
        """Return the incoming delivery keys that are in neither the index nor the quarantine.

        The path range filter is pushed down to the scans, which skip loads outside that range.
        """
        _, min_path, max_path = _get_count_and_path_range(incoming_df)
        accepted_df = self._index.all_versions()
        rejected_df = self._quarantine.all_versions()
        existing_df = accepted_df.select(*_DELIVERY_KEY).union(
            rejected_df.select(*_DELIVERY_KEY)
        )
        return incoming_df.subtract(
            existing_df.filter(F.col("file_path").between(min_path, max_path))
        )

    def _current(self) -> DataFrame | None:
        """Read the current parsed deliveries, scanning only the loads referenced by the index."""
        index_df = self._index.read().select("load", "file_path", "file_id")
        load_ids = collect_bounded(
            index_df.select("load").distinct(), MAX_LOADS, "loads"
        )["load"]
        if not len(load_ids):
            return None
        stored_df = self._spark.read.parquet(
            *map(self._load_path, load_ids.to_pylist())
        )
        load_col = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
        stored_df = stored_df.withColumn("load", load_col)
        return lookup_join(stored_df, index_df, index_df.columns, "left_semi").drop(
            "load"
        )

    def _load_path(self, load: str) -> str:
        return f"{self._loads_folder}/{load}"


def _get_count_and_path_range(
    deliveries_df: DataFrame,
) -> tuple[int, str | None, str | None]:
    return deliveries_df.agg(
        F.count("*"), F.min("file_path"), F.max("file_path")
    ).first()
