"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.cluster import new_staging_path, session_setting
from labelmill.llm.batches import BLOCK_BYTES
from labelmill.llm.columns import unique_column_name

MAX_BROADCAST_ROWS = 500_000

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to Parquet on shared storage and read them back, to avoid recomputation.

    Unlike a checkpoint, this supports column pruning and gives the planner accurate size statistics.
    """
    return store(rows, new_staging_path(rows.sparkSession, name))


def store(rows: DataFrame, path: str) -> DataFrame:
    """Like :func:`materialize`, but write to ``path``, which must not already exist.

    Arrow batches are limited to one text block, unless the session sets its own limit. The Python
    UDFs process one block at a time anyway, and a task holds several off-heap copies of each batch.
    """
    spark = rows.sparkSession
    with session_setting(
        spark,
        _ARROW_BATCH_BYTES_KEY,
        spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) or BLOCK_BYTES,
    ):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Materialize a lookup table of one or two numeric columns, and broadcast it if it is small.

    Broadcasting avoids shuffling the text side of a join. Larger tables use a shuffle join.
    """
    lookup_df = materialize(lookup_df, "lookup")
    return (
        F.broadcast(lookup_df) if lookup_df.count() <= MAX_BROADCAST_ROWS else lookup_df
    )


def exclude_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in the single-column ``ids``. Null IDs are kept."""
    key_name = unique_column_name(docs, "unwanted")
    return docs.join(
        broadcast_if_small(ids.toDF(key_name)),
        F.col("doc_id") == F.col(key_name),
        "left_anti",
    )


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join skewed ``rows`` (a third may share one ``key``) to a table with one row per key.

    Rows are salted by a hash of ``spread_by``, with up to one salt per shuffle partition. Each row
    of ``lookup_df`` is replicated only for the salts that occur with its key, so only hot keys are
    heavily replicated.
    """
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = rows.withColumn("slice", F.pmod(F.xxhash64(spread_by), num_salts))
    replicated_df = salted_df.select(key, "slice").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "slice"], how).drop("slice")
