"""Reports that a job writes alongside its model."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.operators.labels import count_unknown_labels
from labelmill.sources.stored_tables import SnapshotTable

logger = logging.getLogger(__name__)

_MAX_LOGGED_LABELS = 5


def report_unknown_labels(
    df: DataFrame, class_names: Sequence[str], split: str, folder: str
) -> SnapshotTable:
    """Write row counts for labels not in ``class_names``, and log the totals and report path."""
    table = SnapshotTable(df.sparkSession, folder)
    table.publish(count_unknown_labels(df, class_names))
    report_df = table.read()
    if top_labels := report_df.orderBy(F.desc("row_count"), "label").take(
        _MAX_LOGGED_LABELS
    ):
        row_count, label_count = report_df.agg(F.sum("row_count"), F.count("*")).first()
        message = (
            "Setting aside %d %s rows with %d unknown labels, such as %s; all are in %s"
        )
        logger.warning(
            message, row_count, split, label_count, dict(top_labels), table.latest()
        )
    return table
