"""Incremental, resumable scoring of a large table by daily partition."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.cluster import collect_bounded, create_local_dataframe, new_staging_path
from labelmill.functions.dates import utc_day, within_utc_days
from labelmill.models.classifier import TextModel
from labelmill.operators.schema import require_columns
from labelmill.operators.scoring import score
from labelmill.sources import files
from labelmill.sources.stored_tables import CommitLog

logger = logging.getLogger(__name__)

MAX_DAYS = 100_000

Day = date | None

_NULL_DAY_KEY = "no-day"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SCHEMA = "row_id bigint, id bigint, received_day date, label string"


class _CommitEntry(NamedTuple):
    """Records that ``step`` completed ``day`` when its input had the fingerprint ``content``."""

    day: Day
    content: str
    step: str


class DailyPredictions:
    """A Parquet table of predictions, partitioned by the UTC day of ``received_at``.

    Rows with a null timestamp go to a separate partition, whose day is None. Each step writes to a
    new folder, and a day is added to the commit log only after all its files are written;
    uncommitted files are never read. The log stores a fingerprint of each day (row count and key
    checksum), so a day with late-arriving rows becomes pending again and only those are scored.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._ledger = CommitLog(spark, folder)

    def finished_days(self) -> set[Day]:
        """Return the days that have been committed at least once."""
        return {entry.day for entry in self._entries()}

    def pending_days(self, texts_df: DataFrame) -> list[Day]:
        """Return the new or changed days in ``texts_df``, in ascending order."""
        return list(self._pending(texts_df))

    def catch_up(
        self,
        texts_df: DataFrame,
        model: TextModel,
        days_per_step: int = 10,
        max_days: int | None = None,
    ) -> list[Day]:
        """Score up to ``max_days`` pending days and return the days processed.

        A smaller ``days_per_step`` loses less work if the job is interrupted. The texts are
        scanned once regardless of the number of steps: with multiple steps, the pending rows are
        first written to a staging path, partitioned by day.
        """
        require_columns(
            texts_df, ("text", "id", "row_id", "received_at"), "The test split"
        )
        pending = dict(islice(self._pending(texts_df).items(), max_days))
        pending_df = _filter_texts_by_days(texts_df, list(pending))
        if len(pending) > days_per_step:
            _write_partitioned_by_day(
                pending_df, staging_path := new_staging_path(self._spark, "pending")
            )
            pending_df = self._spark.read.schema(pending_df.schema).parquet(
                staging_path
            )
        for offset in range(0, len(pending), days_per_step):
            step_fingerprints = dict(
                islice(pending.items(), offset, offset + days_per_step)
            )
            self._label_days(pending_df, model, step_fingerprints)
        logger.info("Labelled %d days in %s", len(pending), self._folder)
        return list(pending)

    def read(self, days: Sequence[Day] | None = None) -> DataFrame:
        """Read the committed predictions, optionally restricted to ``days``.

        The result has the columns ``row_id``, ``id``, ``received_day`` and ``label``.
        """
        entries = [
            entry for entry in self._entries() if days is None or entry.day in days
        ]
        paths = [self.day_folder(entry.step, entry.day) for entry in entries]
        if not (paths := [path for path in paths if files.exists(self._spark, path)]):
            return create_local_dataframe(self._spark, [], _SCHEMA)
        stored_df = self._spark.read.option("basePath", self._folder).parquet(*paths)
        return stored_df.select(
            "row_id", "id", F.col("received_day").cast("date"), "label"
        )

    def day_folder(self, step: str, day: Day) -> str:
        """Return the partition path for a step and day."""
        return f"{self._folder}/step={step}/received_day={day or _NULL_PARTITION}"

    def _entries(self) -> list[_CommitEntry]:
        return [
            _CommitEntry(
                None if day == _NULL_DAY_KEY else date.fromisoformat(day),
                fingerprint,
                step,
            )
            for day, fingerprint, step in (name.split("_") for name in self._ledger)
        ]

    def _pending(self, texts_df: DataFrame) -> dict[Day, str]:
        fingerprint = F.concat_ws(
            "-", F.count("*"), F.hex(F.bit_xor(F.xxhash64("row_id")))
        )
        days_df = texts_df.groupBy(utc_day(F.col("received_at")).alias("day")).agg(
            fingerprint
        )
        columns = (
            collect_bounded(days_df, MAX_DAYS, "days")
            .sort_by("day")
            .to_pydict()
            .values()
        )
        committed = {entry[:2] for entry in self._entries()}
        return dict(
            day_state for day_state in zip(*columns) if day_state not in committed
        )

    def _label_days(
        self, df: DataFrame, model: TextModel, fingerprints: Mapping[Day, str]
    ) -> None:
        df = _filter_by_received_day(df, list(fingerprints))
        step = f"s{uuid.uuid4().hex[:12]}"
        if changed_days := list(self.finished_days() & fingerprints.keys()):
            logger.warning(
                "Labelling the late rows of %s", sorted(map(str, changed_days))
            )
            df = df.join(
                self.read(changed_days).select("row_id"), "row_id", "left_anti"
            )
        predictions_df = score(df, model).select(
            "row_id", "id", "received_day", "label"
        )
        _write_partitioned_by_day(predictions_df, f"{self._folder}/step={step}")
        for day, fingerprint in fingerprints.items():
            self._ledger.add(f"{day or _NULL_DAY_KEY}_{fingerprint}_{step}")


def _filter_texts_by_days(texts_df: DataFrame, days: Sequence[Day]) -> DataFrame:
    """Select the texts received on ``days``, which must be in ascending order.

    The timestamp range filter is pushed down to the scan, so a table laid out by time is pruned.
    """
    timestamp = F.col("received_at")
    non_null_days = [day for day in days if day is not None]
    in_range = (
        within_utc_days(timestamp, non_null_days[0], non_null_days[-1])
        if non_null_days
        else F.lit(False)
    )
    in_range_df = texts_df.filter(
        in_range | timestamp.isNull() if None in days else in_range
    )
    df = in_range_df.select(
        "row_id", "id", "text", utc_day(timestamp).alias("received_day")
    )
    return _filter_by_received_day(df, days)


def _filter_by_received_day(df: DataFrame, days: Sequence[Day]) -> DataFrame:
    day_col = F.col("received_day")
    is_selected = day_col.isin([day for day in days if day is not None])
    return df.filter(is_selected | day_col.isNull() if None in days else is_selected)


def _write_partitioned_by_day(df: DataFrame, path: str) -> None:
    df.hint("rebalance", "received_day").write.parquet(path, partitionBy="received_day")
