"""Aggregation helpers for grouped reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

# The maximum relative rank error is 1 / accuracy, or 0.05%.
_QUANTILE_ACCURACY = 2_000


def approx_quantiles_by_group(
    df: DataFrame, value_col: str, group_cols: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return ``row_count`` and the approximate ``value_col`` percentile per group and ``percent``.

    Results are observed values, not interpolated ones. They come from mergeable sketches, so no
    group is sorted or collected in a single task.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles_df = df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        F.percentile_approx(value_col, probabilities, _QUANTILE_ACCURACY).alias(
            "values"
        ),
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "values")
    exploded_df = quantiles_df.select(
        *group_cols, "row_count", F.explode(percentile_map).alias("percent", value_col)
    )
    return exploded_df.select(*group_cols, "percent", "row_count", value_col)


def fill_missing_groups(groups_df: DataFrame, report_df: DataFrame) -> DataFrame:
    """Left join ``groups_df`` to ``report_df`` on their shared columns, so every group has a row.

    Groups missing from the report get zero in integer (count) columns and null in the rest.
    """
    join_keys = [name for name in groups_df.columns if name in report_df.columns]
    count_cols = [
        field.name
        for field in report_df.schema
        if isinstance(field.dataType, IntegralType) and field.name not in join_keys
    ]
    return groups_df.join(report_df, join_keys, "left").fillna(0, count_cols)
