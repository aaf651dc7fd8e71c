"""Size-aware joins against lookup tables that are usually, but not always, small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.cluster import materialize

MAX_BROADCAST_BYTES = 32 * 1024**2


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str],
    how: str = "left",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Materialize ``lookup_df`` and join it to ``df``, broadcasting it if it is small enough.

    Spark cannot tell at planning time that an aggregate of a huge table is tiny, and starts
    shuffling ``df`` before runtime statistics are available. Measuring the lookup table first
    avoids that shuffle. Larger tables use a shuffle join, where AQE handles skewed keys.
    """
    lookup_df = materialize(lookup_df)
    size_bytes = (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return df.join(
        F.broadcast(lookup_df) if size_bytes <= max_broadcast_bytes else lookup_df,
        on,
        how,
    )
