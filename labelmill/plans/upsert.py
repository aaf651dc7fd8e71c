"""Upserts of predictions for new and corrected texts into a table keyed by id."""

from __future__ import annotations

import logging
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.models.classifier import TextModel
from labelmill.operators.schema import require_columns
from labelmill.operators.scoring import score
from labelmill.sources.stored_tables import KeyedTable, CommitLog

logger = logging.getLogger(__name__)

TEXT_VERSION_COLUMNS = ("received_at", "row_id")


class PredictionStore:
    """A table holding the predicted label of the latest text for each id.

    Versions are ordered by ``received_at`` (nulls are oldest), with ties going to the largest
    ``row_id``. This makes merges idempotent and independent of load order.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._predictions = KeyedTable(
            spark, f"{folder}/predictions", "id", TEXT_VERSION_COLUMNS
        )
        self._quarantine = KeyedTable(
            spark, f"{folder}/quarantine", "row_id", ["received_at"]
        )
        self._loads = CommitLog(spark, folder)

    def merge(self, batch_df: DataFrame, model: TextModel, load_name: str) -> None:
        """Score a batch of texts and upsert the labels, unless ``load_name`` is already committed.

        Rows with a null id are quarantined. Deduplication runs after scoring, when each row is only
        a few bytes: scoring a stale text is cheaper than shuffling all texts to filter it out.
        """
        require_columns(batch_df, ("text", "id", *TEXT_VERSION_COLUMNS), "The load")
        commit_id = f"load-{quote(load_name, safe='')}"
        if commit_id in self._loads:
            logger.info("Skipping the load '%s', which is already merged", load_name)
            return
        self._quarantine.upsert(batch_df.filter(F.col("id").isNull()))
        scored = score(batch_df.filter(F.col("id").isNotNull()), model)
        self._predictions.upsert(scored.select("id", "row_id", "received_at", "label"))
        self._loads.add(commit_id)
        logger.info("Merged the load '%s'", load_name)

    def predictions(self) -> DataFrame:
        """Return the ``row_id``, ``received_at`` and label of the latest text for each id."""
        return self._predictions.read()

    def rejected(self) -> DataFrame:
        """Return the rows quarantined for having a null id."""
        return self._quarantine.read()
