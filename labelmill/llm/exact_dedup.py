"""Exact deduplication against a persistent index of text digests, using only the DataFrame API."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.cluster import new_staging_path
from labelmill.llm.columns import unique_column_name, text_or_empty
from labelmill.llm.frames import salted_join, materialize
from labelmill.sources import files


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 ``text`` column, treating null as empty."""
    return F.unhex(F.sha2(text_or_empty(), 256))


class DigestIndex:
    """A persistent index from each text's ``digest`` to the ``keep_id`` of its retained row.

    The index is a Parquet table in ``folder``, bucketed and sorted by digest. Each new batch is
    repartitioned to match the buckets and sort-merge joined, so neither the index nor the text is
    shuffled or rewritten. ``buckets`` is fixed when the index is created and defaults to the
    session's shuffle partition count. Later sessions can reopen the index, but concurrent writers
    are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        self._spark = spark
        self._data = f"{folder}/digests"
        self._table = f"digest_index_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
        metadata_path = f"{self._data}/_buckets"
        if not (
            files.exists(spark, metadata_path)
            and files.read_bytes(spark, metadata_path)
        ):
            num_buckets = buckets or spark.conf.get("spark.sql.shuffle.partitions")
            files.write_bytes(spark, metadata_path, str(num_buckets).encode())
        self.buckets = int(files.read_bytes(spark, metadata_path))
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"The index in {folder} has {self.buckets} buckets, not {buckets}"
            )
        location = (
            files.qualify_path(spark, self._data)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest binary, keep_id bigint) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{location}'"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> DigestIndex:
        """Create an empty staging index on shared storage, for a single-batch corpus."""
        return cls(spark, new_staging_path(spark, "digest-index"))

    def read(self) -> DataFrame:
        """Return the index, with one row per distinct text."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return rows not yet indexed, via a sort-merge anti-join. Input digests must be unique."""
        return self._merge(df, "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch's new texts and return a deduplication result for each input row.

        Texts must match exactly, with null treated as empty. For a new text, the row with the
        largest ``doc_id`` is retained; an already indexed text keeps its existing row. The result
        has ``doc_id``, ``keep_id``, ``group_size`` (number of rows in the batch with that text),
        ``kept`` and ``digest``. Null IDs sort lowest, and rows with the same ID and text get the
        same result. Idempotent: rerunning a batch, even after a failure, gives the same results.
        """
        digests_df = materialize(
            docs.select("doc_id", text_digest().alias("digest")), "digests"
        )
        agg_exprs = F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        # Materialize the groups, or Spark pushes the anti-join below the aggregation and all
        # duplicates of a text are shuffled to a single task.
        groups_df = materialize(
            digests_df.groupBy("digest").agg(*agg_exprs), "digest-groups"
        )
        self._append(self.unseen(groups_df))
        retained_df = self._merge(groups_df.drop("keep_id"), "inner")
        is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
        result_df = salted_join(digests_df, retained_df, "digest", spread_by="doc_id")
        return result_df.select("doc_id", "keep_id", "group_size", is_kept, "digest")

    def compact(self, folder: str, buckets: int | None = None) -> DigestIndex:
        """Copy the index to ``folder``, compacting the per-batch files into one per bucket."""
        compacted = DigestIndex(self._spark, folder, buckets or self.buckets)
        compacted._append(compacted.unseen(self.read()))
        return compacted

    def _merge(self, df: DataFrame, how: str) -> DataFrame:
        partitioned_df = df.repartition(self.buckets, "digest")
        return partitioned_df.join(self.read().hint("merge"), "digest", how)

    def _append(self, entries_df: DataFrame) -> None:
        """Append entries already partitioned by bucket, so each task writes one sorted file."""
        entries_df.select("digest", "keep_id").write.insertInto(self._table)


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add ``docs`` to the index and return only the retained rows, with all their columns.

    Each new text is returned exactly once, even if its row is duplicated with the same ID. Such
    duplicates are combined before the shuffle to avoid skewing a single task.
    """
    key_name = unique_column_name(docs, "identity")

    def build_dedup_key(digest: Column) -> Column:
        return F.concat_ws(":", F.hex(digest), "doc_id").alias(key_name)

    retained_keys_df = (
        index.add(docs).filter("kept").select(build_dedup_key(F.col("digest")))
    )
    distinct_df = docs.select("*", build_dedup_key(text_digest())).dropDuplicates(
        [key_name]
    )
    return distinct_df.join(retained_keys_df, key_name, "left_semi").drop(key_name)
