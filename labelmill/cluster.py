"""Spark utilities for sessions, shared storage, and size-limited collects and broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_MODEL_BYTES = 2 * 1024**3
BATCH_BYTES = 2 * 1024**2


def get_session(app_name: str = "labelmill") -> SparkSession:
    """Return the active session or create one. Master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    return SparkSession.getActiveSession() or builder.getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: int | str) -> Iterator[None]:
    """Temporarily override a Spark config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit.

    Spark's default is 64 MB, and a Python worker holds several copies of a batch off-heap.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with session_setting(spark, key, spark.conf.get(key, None) or BATCH_BYTES):
        yield


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir:
        if not current_dir or urlparse(configured_dir).path not in current_dir:
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="labelmill-"))
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique staging path on shared storage."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss.

    Upstream Python UDFs, such as text encoding, run under :func:`small_batches`.
    """
    get_shared_dir(df.sparkSession)
    with small_batches(df.sparkSession):
        return df.checkpoint()


def materialize_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. ``path`` must not exist yet."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def collect_bounded(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect a small DataFrame as an Arrow table, raising if it exceeds ``limit`` rows."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(f"Expected at most {limit:,} {description}, but found more")
    return table.combine_chunks()


def broadcast_model_data(value: Any, size_in_bytes: int) -> Broadcast:
    """Broadcast model data, whose size is independent of the corpus, up to ``MAX_MODEL_BYTES``."""
    if size_in_bytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"A model part of {size_in_bytes:,} bytes is too large to broadcast"
        )
    return SparkSession.active().sparkContext.broadcast(value)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any] | Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small local relation that has a known size and needs no Python worker to read.

    Each row is a tuple in ``schema`` order, or a mapping that contains every field in ``schema``.
    """
    struct_type = StructType.fromDDL(schema)
    records = [
        {
            name: row[name if isinstance(row, Mapping) else i]
            for i, name in enumerate(struct_type.names)
        }
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
