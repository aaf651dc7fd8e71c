"""Versioned Parquet tables with atomic, crash-safe commits.

Data is first written to a new folder, which is then recorded in a commit log. Readers only use
committed folders, so they never see a partial write. This module never deletes files: obsolete
folders are left to the storage system's retention policy.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from labelmill.operators.ordering import latest_per_key
from labelmill.sources import files

_FULL, _CHANGES = "full", "changes"


class CommitLog:
    """A durable set of commit names, stored as empty marker files in ``<folder>/_finished``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = f"{folder}/_finished"

    def __contains__(self, name: str) -> bool:
        return files.exists(self._spark, f"{self._folder}/{name}")

    def __iter__(self) -> Iterator[str]:
        """Iterate over the commit names in descending lexicographic order."""
        return files.iter_names_descending(self._spark, self._folder)

    def add(self, name: str) -> None:
        """Record a commit. This is atomic because an empty marker cannot be partially written."""
        files.write_bytes(self._spark, f"{self._folder}/{name}", b"")


class VersionedFolder:
    """Manages folders named ``<version>-<kind>-<unique suffix>``. Assumes a single writer."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._ledger = CommitLog(spark, folder)

    def __contains__(self, name: str) -> bool:
        return name in self._ledger

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return any(self._ledger)

    def latest(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        return next((f"{self._folder}/{name}" for name in self._ledger), None)

    @contextmanager
    def next_version(self, kind: str = _FULL) -> Iterator[str]:
        """Yield a new version path and commit it only if the ``with`` block succeeds."""
        version = next((int(name.split("-")[0]) + 1 for name in self._ledger), 0)
        name = f"{version:012d}-{kind}-{uuid.uuid4().hex[:8]}"
        yield f"{self._folder}/{name}"
        self._ledger.add(name)


class _VersionedTable(VersionedFolder):
    def _write(self, df: DataFrame, kind: str) -> None:
        with self.next_version(kind) as path:
            df.write.parquet(path)

    def _live_paths(self) -> list[str]:
        """Return the paths of the latest full snapshot and all later deltas, newest first."""
        paths = []
        for name in self._ledger:
            paths.append(f"{self._folder}/{name}")
            if name.split("-")[1] == _FULL:
                return paths
        raise FileNotFoundError(f"Nothing is stored in {self._folder} yet")


class SnapshotTable(_VersionedTable):
    """A table that is fully replaced on each write, such as a stream's running aggregate."""

    def publish(self, df: DataFrame) -> None:
        """Commit ``df`` as the new snapshot. It may be derived from the current snapshot."""
        self._write(df, _FULL)

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self._spark.read.parquet(*self._live_paths())


class KeyedTable(_VersionedTable):
    """A merge-on-read table that keeps the row with the highest ``version`` values per ``key``.

    An upsert writes only its own rows as a delta, which readers merge with the latest full
    snapshot. After ``max_changes`` deltas, the next upsert compacts the table to keep reads cheap.
    If ``max_changes`` is None, compaction only happens through :meth:`replace`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str | Sequence[str],
        version: Sequence[str],
        max_changes: int | None = 8,
    ) -> None:
        super().__init__(spark, folder)
        self._key = key
        self._version = version
        self._max_changes = max_changes

    def upsert(self, df: DataFrame) -> None:
        """Insert new keys and update existing ones. Rows older than the stored row are ignored."""
        if not self.exists():
            self.replace(df)
        elif self._max_changes is not None and self.change_count() >= self._max_changes:
            self.replace(self.all_versions().unionByName(df))
        else:
            self._write(df, _CHANGES)

    def replace(self, df: DataFrame) -> None:
        """Write the latest row per key in ``df`` as the new full snapshot."""
        self._write(self._latest(df), _FULL)

    def change_count(self) -> int:
        """Return the number of deltas written since the latest full snapshot."""
        return len(self._live_paths()) - 1

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        paths = self._live_paths()
        stored_df = self._spark.read.parquet(*paths)
        return stored_df if len(paths) == 1 else self._latest(stored_df)

    def all_versions(self) -> DataFrame:
        """Scan the latest snapshot and its deltas without removing superseded rows."""
        return self._spark.read.parquet(*self._live_paths())

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self._key, self._version)
