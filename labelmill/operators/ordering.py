"""Row indexing and top-N selection without moving a table or large group to one partition."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from labelmill.cluster import collect_bounded

MAX_BUCKETS = 2**16
MIN_BUCKET_ROWS = 4096

_FIRST_ROWS_FAN_IN = 256
_HASH_RANGE = 2**64


def head(df: DataFrame, n: int, key: str = "row_id") -> DataFrame:
    """Return the ``n`` rows with the smallest keys, sorted by key."""
    return df.orderBy(key).limit(n)


def with_row_index(
    df: DataFrame,
    order_by: Sequence[Column],
    output_col: str = "row_position",
    even_buckets: Callable[[int], Column] | None = None,
) -> DataFrame:
    """Add each row's zero-based index in ascending ``order_by`` order, which must have no ties.

    Rows are ranked within range buckets, then offset by the total size of the preceding
    buckets. Bucket sizes are computed from the sort columns alone, so full rows are shuffled
    only once, and indices are deterministic across task retries.

    Bucket boundaries are sampled from the data, unless the caller knows the distribution and
    passes ``even_buckets``, which maps a bucket count to an order-preserving bucket id column.
    """
    row_count = df.count()
    num_buckets = min(row_count // MIN_BUCKET_ROWS, MAX_BUCKETS)
    if num_buckets <= 1:
        return df.withColumn(output_col, _rank_within_bucket(F.lit(0), order_by))
    if even_buckets is None:
        hash_threshold = num_buckets * _HASH_RANGE // row_count - _HASH_RANGE // 2
        bucket = _search_bucket_index(
            df.filter(F.xxhash64(*order_by) < hash_threshold), order_by
        )
    else:
        bucket = even_buckets(num_buckets)
    bucketed_df = df.withColumn("_bucket", bucket)
    return (
        bucketed_df.withColumn(output_col, _rank_within_bucket("_bucket", order_by))
        .join(F.broadcast(_compute_bucket_offsets(bucketed_df)), "_bucket", "left")
        .withColumn(output_col, F.col("_start") + F.col(output_col))
        .drop("_bucket", "_start")
    )


def with_row_index_and_block(
    df: DataFrame, order_by: Sequence[Column], batch_size: int
) -> DataFrame:
    """Add ``row_position`` and a ``block`` id, with blocks sized to a multiple of ``batch_size``.

    The result is partitioned by ``block``, so processing batches of ``batch_size`` consecutive
    rows needs no second shuffle of full rows, at the cost of an extra ranking of the sort columns.
    """
    row_count = df.count()
    block_size = batch_size * math.ceil(
        max(2 * MIN_BUCKET_ROWS, row_count / MAX_BUCKETS) / batch_size
    )
    block, position = F.lit(0), F.col("row_position")
    if row_count > block_size:
        block = (
            _search_bucket_index(
                with_row_index(df, order_by).filter(position % block_size == 0),
                order_by,
            )
            - 1
        )
    return df.withColumn("block", block.cast("bigint")).withColumn(
        "row_position",
        F.col("block") * block_size + _rank_within_bucket("block", order_by),
    )


def top_n_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return each group's top ``n`` rows by ``order_by``, ranked from 1. Intended for small ``n``.

    Spark keeps only ``n`` rows per group and task before the shuffle. With many tasks that can
    still be large, so ranking runs in two stages: within subsets of partitions, then per group.
    """
    partial_rank = F.row_number().over(
        Window.partitionBy(group_col, "_share").orderBy(*order_by)
    )
    final_rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return (
        df.withColumn("_share", F.spark_partition_id() % _FIRST_ROWS_FAN_IN)
        .withColumn(rank_col, partial_rank)
        .filter(F.col(rank_col) <= n)
        .drop("_share")
        .withColumn(rank_col, final_rank)
        .filter(F.col(rank_col) <= n)
    )


def latest_per_key(
    df: DataFrame, key: str | Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_cols``. Nulls sort lowest.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    key_cols = [key] if isinstance(key, str) else key
    value_cols = [name for name in df.columns if name not in (*key_cols, *version_cols)]
    latest_df = df.groupBy(*key_cols).agg(
        F.max(F.struct(*version_cols, *value_cols)).alias("_row")
    )
    return latest_df.select(*key_cols, "_row.*").select(*df.columns)


def _rank_within_bucket(bucket: Column | str, order_by: Sequence[Column]) -> Column:
    return (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*order_by))
        .cast("bigint")
        - 1
    )


def _compute_bucket_offsets(bucketed_df: DataFrame) -> DataFrame:
    """Compute each bucket's start offset. Sampling may yield a few more buckets than requested."""
    bucket_sizes = collect_bounded(
        bucketed_df.groupBy("_bucket").count(), 2 * MAX_BUCKETS, "buckets"
    )
    bucket_sizes = bucket_sizes.sort_by("_bucket")
    counts = bucket_sizes["count"].to_numpy()
    offsets = pa.table(
        {"_bucket": bucket_sizes["_bucket"], "_start": np.cumsum(counts) - counts}
    )
    return bucketed_df.sparkSession.createDataFrame(offsets)


def _search_bucket_index(
    boundaries_df: DataFrame, order_by: Sequence[Column]
) -> Column:
    """Return a column counting the boundaries that sort at or before each row.

    The boundary keys, at most about ``MAX_BUCKETS``, are embedded in the query plan as one
    constant array and binary searched for each row.
    """
    key_fields = [column.alias(f"part{i}") for i, column in enumerate(order_by)]
    sort_key = order_by[0] if len(order_by) == 1 else F.struct(*key_fields)
    keys_df = boundaries_df.select(sort_key.alias("key"))
    keys_json, num_boundaries = keys_df.agg(
        F.to_json(F.collect_list("key")), F.count("*")
    ).first()
    boundaries = F.sort_array(
        F.from_json(F.lit(keys_json), ArrayType(keys_df.schema[0].dataType))
    )
    steps = F.lit([2**power for power in range(num_boundaries.bit_length(), -1, -1)])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(boundaries, acc + step - 1) <= sort_key, acc + step
        ).otherwise(acc),
    )
