"""Source mixing to target weights, using full epochs plus a quality-weighted sample."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelmill.cluster import collect_bounded, create_local_dataframe
from labelmill.llm.columns import seeded_uniform, unique_column_name, expand_struct
from labelmill.llm.frames import materialize

MAX_SOURCES = 100_000
QUALITY_RANGE = (1e-12, 1e12)

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

_MIN_BANDS_PER_UNIT = 64
_TARGETS_SCHEMA = (
    "source string, source_size bigint, target double, epochs int, remainder double"
)


@dataclass(frozen=True)
class Mixture:
    """Defines how much data each ``source`` contributes to a training run.

    Each source is repeated for as many full epochs as fit in its target. The remainder is filled
    by quality-weighted sampling without replacement (Efraimidis and Spirakis, 2006): rows are
    sorted by an exponential random variate divided by their quality, and selected until the
    cumulative size is closest to the target. The error per source is at most half a document.

    Null or negative sizes are treated as 0. Null or NaN quality is treated as 1, and rows with
    quality <= 0 are sampled last. Rows of a source with the same sampling key, such as duplicates,
    are included or excluded together.

    Attributes:
        weights: a mapping from source to weight (0 for missing sources), or a function that takes
            all sources in code-point order. Null is treated as a separate source and sorts last.
        budget_share: total budget, as a multiple of the total size of all rows.
        max_epochs: upper bound on each target, as a multiple of the source's size.
        seed: random seed. A row's random value depends only on the seed and its ``doc_id``.
    """

    weights: Weights
    budget_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 42

    def plan(
        self, docs: DataFrame, size: Column, quality: Column | None = None
    ) -> DataFrame:
        """Add ``source_size``, ``target`` and ``copies`` (the row's repeat count in the mix)."""
        decision_col = unique_column_name(docs, "decision")
        return expand_struct(
            self._decide(docs, size, quality, decision_col), F.col(decision_col)
        ).drop(decision_col)

    def apply(
        self, docs: DataFrame, size: Column, quality: Column | None = None
    ) -> DataFrame:
        """Return the mixed dataset, with each row repeated as planned and its columns unchanged."""
        decision_col = unique_column_name(docs, "decision")
        repeats = F.explode(F.array_repeat(F.lit(0), F.col(decision_col)["copies"]))
        return (
            self._decide(docs, size, quality, decision_col)
            .withColumn(decision_col, repeats)
            .drop(decision_col)
        )

    def _decide(
        self, docs: DataFrame, size: Column, quality: Column | None, output_col: str
    ) -> DataFrame:
        """Add each row's sampling decision as the struct column ``output_col``.

        Sampling reduces to one cutoff key per source, so ``docs`` is never shuffled.
        """
        source = F.col("source").cast("string")
        sampling_key = -F.log(seeded_uniform(self.seed, "doc_id")) / _clamp_quality(
            quality
        )
        size = F.greatest(size.cast("bigint"), F.lit(0))
        keys_df = materialize(
            docs.select(source, size.alias("size"), sampling_key.alias("key")),
            "mixing-keys",
        )
        totals = keys_df.groupBy("source").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
        totals = (
            collect_bounded(totals, MAX_SOURCES, "sources")
            .sort_by("source")
            .to_pydict()
        )
        targets = create_local_dataframe(
            docs.sparkSession,
            self._targets(totals["source"], totals["size"]),
            _TARGETS_SCHEMA,
        )
        cutoffs = _compute_sampling_cutoffs(
            keys_df, targets, max(totals["rows"], default=0)
        )
        plans = _join_by_source(targets, cutoffs, "last")
        plan = F.col(output_col)
        sampled = F.coalesce(sampling_key <= plan["last"]["key"], F.lit(False)).cast(
            "int"
        )
        decision = F.struct(
            plan["source_size"].alias("source_size"),
            plan["target"].alias("target"),
            (plan["epochs"] + sampled).alias("copies"),
        )
        return _join_by_source(
            docs, materialize(plans, "mixing-plan"), output_col
        ).withColumn(output_col, decision)

    def _targets(self, sources: list[str | None], sizes: list[int]) -> list[tuple]:
        if callable(self.weights):
            weights = list(self.weights(sources))
        else:
            weights = [self.weights.get(source, 0) for source in sources]
        settings = (self.budget_share, self.max_epochs, *weights)
        if len(weights) != len(sources) or not all(
            0 <= value < math.inf for value in settings
        ):
            raise ValueError(
                "Each source needs a weight, and no setting may be negative"
            )
        caps = [self.max_epochs * size for size in sizes]
        targets = allocate_budget(self.budget_share * sum(sizes), weights, caps)
        return [
            (source, size, target, int(target // max(size, 1)), target % max(size, 1))
            for source, size, target in zip(sources, sizes, targets)
        ]


def allocate_budget(
    budget: float, weights: Sequence[float], caps: Sequence[float]
) -> list[float]:
    """Allocate a budget in proportion to the weights, redistributing any excess over a cap.

    Once all entries with a positive weight reach their caps, the remaining budget is unused.
    """
    allocations = [0.0] * len(caps)
    active_indices = [i for i, weight in enumerate(weights) if weight > 0]
    sorted_indices = sorted(active_indices, key=lambda i: caps[i] / weights[i])
    remaining_weights = reversed(
        list(accumulate(weights[i] for i in reversed(sorted_indices)))
    )
    for i, remaining_weight in zip(sorted_indices, remaining_weights):
        allocations[i] = float(
            min(caps[i], max(budget, 0) * weights[i] / remaining_weight)
        )
        budget -= allocations[i]
    return allocations


def _clamp_quality(quality: Column | None) -> Column:
    if quality is None:
        return F.lit(1.0)
    imputed = F.nanvl(F.coalesce(quality.cast("double"), F.lit(1.0)), F.lit(1.0))
    return F.least(
        F.greatest(imputed, F.lit(QUALITY_RANGE[0])), F.lit(QUALITY_RANGE[1])
    )


def _compute_sampling_cutoffs(
    keys_df: DataFrame, targets: DataFrame, max_source_rows: int
) -> DataFrame:
    """Compute the largest sampled ``key`` per source with a two-level prefix sum.

    Keys are bucketed into narrow log-scale bands, which avoids skew for any quality distribution.
    Sizes are accumulated first across bands, then across the rows of the band that contains the
    cutoff. Even for a huge source of n rows, no task handles more than about sqrt(n) of them.
    """
    bands_per_unit = max(_MIN_BANDS_PER_UNIT, math.isqrt(max_source_rows))
    banded = keys_df.withColumn("band", F.floor(F.log("key") * bands_per_unit))
    size, remaining = F.col("size"), F.col("left")
    preceding_size = (
        F.sum(size).over(Window.partitionBy("source").orderBy("key")) - size
    )
    aggs = F.sum(size).alias("size"), F.max("key").alias("key")

    bands = _join_by_source(
        banded.groupBy("source", "band").agg(*aggs), targets, "plan"
    )
    bands = bands.withColumn("left", F.col("plan.remainder") - preceding_size).filter(
        remaining > 0
    )
    bands = materialize(bands.drop("plan"), "mixing-bands")
    cutoff_band = _join_by_source(
        banded, bands.filter(remaining < size), "last"
    ).filter("band = last.band")
    cutoff_rows = cutoff_band.groupBy("source", "last.left", "key").agg(aggs[0])
    cutoff_rows = cutoff_rows.withColumn("left", remaining - preceding_size).filter(
        size < 2 * remaining
    )
    sampled_keys = (
        bands.filter(remaining >= size)
        .select("source", "key")
        .union(cutoff_rows.select("source", "key"))
    )
    return sampled_keys.groupBy("source").agg(aggs[1])


def _join_by_source(df: DataFrame, lookup_df: DataFrame, output_col: str) -> DataFrame:
    """Left-join ``lookup_df`` on ``source``, adding the match as the struct ``output_col``."""
    broadcast_df = F.broadcast(lookup_df.select(F.struct("*").alias(output_col)))
    join_condition = (
        F.col("source").cast("string").eqNullSafe(F.col(output_col)["source"])
    )
    return df.join(broadcast_df, join_condition, "left")
