"""Exact, deterministic sampling, shuffling and fold assignment."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelmill.functions.tickets import hex_prefix_to_int, seeded_hash
from labelmill.operators.lookup import lookup_join
from labelmill.operators.ordering import top_n_per_group, with_row_index
from labelmill.settings import SEED

_SHUFFLE_BUCKET_DIGITS = 7
_SAMPLE_BUCKET_DIGITS = 3


def shuffle_sort_keys(key: str = "row_id", seed: int = SEED) -> list[Column]:
    """Return the sort keys for a seeded random order."""
    return [seeded_hash(F.col(key), seed, "shuffle"), F.col(key)]


def shuffle_rows(df: DataFrame, key: str = "row_id", seed: int = SEED) -> DataFrame:
    """Add ``row_position``, each row's zero-based index when sorted by :func:`shuffle_sort_keys`."""
    order_by = shuffle_sort_keys(key, seed)
    hash_fraction = (
        hex_prefix_to_int(order_by[0], _SHUFFLE_BUCKET_DIGITS)
        / 16**_SHUFFLE_BUCKET_DIGITS
    )
    return with_row_index(
        df,
        order_by,
        even_buckets=lambda num_buckets: F.floor(hash_fraction * num_buckets),
    )


def stratified_sample(
    df: DataFrame, per_class: int, key: str = "row_id", seed: int = SEED
) -> DataFrame:
    """Sample exactly ``per_class`` rows of each label, or all its rows if it has fewer.

    Rows with a null label are dropped. Rows are selected in hash order, so for a given seed a
    smaller sample is a subset of every larger one. Small samples use a single scan with a
    per-task top-N. Large samples compute a hash cutoff for each label and filter on it.
    """
    if per_class < 0:
        raise ValueError(f"per_class must not be negative, but is {per_class}")
    labelled_df = df.filter(F.col("label").isNotNull())
    window_group_limit = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if per_class <= max(int(window_group_limit), 0):
        order_by = [seeded_hash(F.col(key), seed, "sample"), F.col(key)]
        return top_n_per_group(
            labelled_df, "label", order_by, per_class, "_place"
        ).drop("_place")
    return nested_samples(labelled_df, [per_class], key, seed, "_tier").drop("_tier")


def nested_samples(
    df: DataFrame,
    sample_sizes: Sequence[int],
    key: str = "row_id",
    seed: int = SEED,
    name: str = "tier",
) -> DataFrame:
    """Return the stratified sample for the largest of ``sample_sizes``, with each row's tier.

    Sizes are per class and must be positive. Tiers 0 to ``i`` together form the sample for the
    ``i``-th smallest size.
    """
    labelled_df = df.filter(F.col("label").isNotNull())
    tiered_df = _with_sample_band(
        labelled_df, lambda _: [F.lit(size) for size in sample_sizes], key, seed, name
    )
    return tiered_df.filter(F.col(name) < len(set(sample_sizes)))


def assign_folds(
    df: DataFrame, num_folds: int, key: str = "row_id", seed: int = SEED
) -> DataFrame:
    """Add a random zero-based ``fold``, such that each label's fold sizes differ by at most one.

    Labels must not be null. Fold numbers are rotated by a per-label offset, so rare labels are
    not concentrated in the first fold.
    """
    if num_folds < 2:
        raise ValueError(f"There must be at least two folds, not {num_folds}")

    def get_fold_end_ranks(class_size: Column) -> list[Column]:
        return [F.ceil(class_size * fold / num_folds) for fold in range(1, num_folds)]

    banded_df = _with_sample_band(df, get_fold_end_ranks, key, seed, "fold")
    fold_offset = F.pmod(F.xxhash64("label", F.lit(seed)), F.lit(num_folds))
    return banded_df.withColumn(
        "fold", ((F.col("fold") + fold_offset) % num_folds).cast("int")
    )


def _with_sample_band(
    df: DataFrame,
    get_end_ranks: Callable[[Column], list[Column]],
    key: str,
    seed: int,
    name: str,
) -> DataFrame:
    """Split each label's rows into bands in hash order and add the zero-based band index.

    ``get_end_ranks`` maps a class size to the one-based rank of the last row in each band.
    Row counts per hash prefix identify the buckets containing those ranks, and only those
    buckets are sorted. No task sorts a whole class, and the full rows are never shuffled.
    """
    row_hash = seeded_hash(F.col(key), seed, "sample")
    sort_key = F.struct(row_hash.alias("ticket"), F.col(key).alias("key"))
    sort_keys_df = df.select(
        "label",
        sort_key.alias("draw"),
        hex_prefix_to_int(row_hash, _SAMPLE_BUCKET_DIGITS).alias("bucket"),
    )

    label_window = Window.partitionBy("label")
    bucket_size = F.col("count")
    bucket_offset = (
        F.sum(bucket_size).over(label_window.orderBy("bucket")) - bucket_size
    )
    local_end_ranks = [
        end - bucket_offset
        for end in get_end_ranks(F.sum(bucket_size).over(label_window))
    ]
    cutoff_buckets_df = (
        sort_keys_df.groupBy("label", "bucket")
        .count()
        .withColumn("places", F.array(*local_end_ranks))
        .filter(F.exists("places", lambda rank: rank.between(1, bucket_size)))
    )

    rank_in_bucket = F.row_number().over(
        Window.partitionBy("label", "bucket").orderBy("draw")
    )
    cutoffs_df = (
        lookup_join(sort_keys_df, cutoff_buckets_df, ["label", "bucket"], "inner")
        .withColumn("place", rank_in_bucket.cast("bigint"))
        .filter(F.array_contains("places", F.col("place")))
        .groupBy("label")
        .agg(F.collect_list("draw").alias("_last_draws"))
    )

    past_cutoff_flags = [
        F.get("_last_draws", band) < F.col("_draw")
        for band in range(len(local_end_ranks))
    ]
    return (
        lookup_join(df, cutoffs_df, "label")
        .withColumn("_draw", sort_key)
        .select(
            df["*"],
            sum(F.when(flag, 1).otherwise(0) for flag in past_cutoff_flags).alias(name),
        )
    )
