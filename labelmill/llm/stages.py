"""Run corpus stages sequentially with checkpoints, so a restart loses at most one stage."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.llm.frames import store
from labelmill.sources.stored_tables import VersionedFolder
from labelmill.sources.tables import Tables

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(
    tables: Tables,
    input_tables: Sequence[str],
    stages: Sequence[Stage],
    checkpoint_dir: str,
) -> dict[str, DataFrame]:
    """Run the first input table through the stages and return each stage's persisted output.

    ``input_tables`` must list every table the stages read. A checkpoint is reused if it was fully
    written, from the same input files and with the same upstream stage names. Changes to a stage's
    code or settings are not detected and require a new ``checkpoint_dir``.
    """
    spark = tables.spark
    df = tables.read(input_tables[0])
    results = {}
    checkpoint_dir = (
        f"{checkpoint_dir}/input-{_compute_input_checksum(tables, input_tables)}"
    )
    for name, transform in stages:
        checkpoint_dir = f"{checkpoint_dir}/{name}"
        versions = VersionedFolder(spark, checkpoint_dir)
        if latest_path := versions.latest():
            df = spark.read.parquet(latest_path)
        else:
            with versions.next_version() as path:
                df = store(transform(spark, df, tables.folder), path)
        results[name] = df
    return results


def _compute_input_checksum(tables: Tables, table_names: Sequence[str]) -> str:
    """Checksum the path, size and modification time of each table file, without reading its data."""
    paths = [f"{tables.folder}/{name}.parquet" for name in table_names]
    files = tables.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files.agg(
        F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    ).first()[0]
