"""Increase parallelism for scans with too few partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from labelmill.sources import files


def repartition_small_scan(scan_df: DataFrame, *key_columns: str) -> DataFrame:
    """Repartition a scan by its unique key if it would leave at least half of the cores idle.

    Large tables already have enough partitions and are returned without a shuffle.
    """
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(cores, *key_columns)
        if 2 * _estimate_nonempty_tasks(scan_df, cores) <= cores
        else scan_df
    )


def _estimate_nonempty_tasks(scan_df: DataFrame, cores: int) -> int:
    """Estimate how many scan tasks will read data.

    Spark creates one split per core for a mid-sized Parquet file even if it has a single row
    group, so the partition count can overstate the actual parallelism.
    """
    num_partitions = scan_df.rdd.getNumPartitions()
    paths = scan_df.inputFiles() if cores < 2 * num_partitions <= 4 * cores else []
    if 0 < 2 * len(paths) <= cores and all(path.endswith(".parquet") for path in paths):
        return sum(files.count_row_groups(scan_df.sparkSession, path) for path in paths)
    return num_partitions
