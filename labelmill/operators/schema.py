"""Checks of a table's columns, made before any job runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def require_columns(
    rows: DataFrame, names: Sequence[str], source: str = "The input"
) -> DataFrame:
    """Return ``rows``, or raise ``ValueError`` for the first of ``names`` that they lack."""
    for name in names:
        if name not in rows.columns:
            raise ValueError(
                f"{source} has no column '{name}'; its columns are {rows.columns}"
            )
    return rows
