"""The prediction job: label test texts and write the ``id,label`` submission."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from labelmill.cluster import materialize
from labelmill.models.classifier import TextModel
from labelmill.models.featurizers import Featurizer
from labelmill.operators.scoring import score, to_submission
from labelmill.sources import files
from labelmill.sources.csv_files import UNLABELLED_COLUMNS, read_split, write_csv
from labelmill.sources.model_store import load_model

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class Submission:
    """A written submission: the predictions with their keys, the row count and a short preview."""

    predictions: DataFrame
    row_count: int
    preview: list[Row]


def predict_labels(
    spark: SparkSession,
    model_folder: str,
    test_path: str,
    submission_path: str,
    encoder: Featurizer | None = None,
) -> Submission:
    """Score a test file with a saved model. Pass ``encoder`` if the model was saved without one."""
    return predict_file(
        spark, load_model(spark, model_folder, encoder), test_path, submission_path
    )


def predict_file(
    spark: SparkSession, model: TextModel, test_path: str, submission_path: str
) -> Submission:
    """Score every row of a CSV file with ``text`` and ``id`` columns, preserving row order.

    Ids are passed through unchanged, including large, duplicate or missing values.
    """
    files.require_no_path_overlap(spark, submission_path, test_path)
    scored_df = score(read_split(spark, test_path, UNLABELLED_COLUMNS), model)
    return write_submission(scored_df.select("row_id", "id", "label"), submission_path)


def write_submission(
    predictions_df: DataFrame, path: str, order: Sequence[str] = ("row_id",)
) -> Submission:
    """Write an ``id,label`` CSV sorted by ``order``, overwriting any existing submission.

    A sort reads its input twice, so the predictions are materialized first to avoid rescoring.
    """
    predictions_df = materialize(predictions_df)
    sorted_df = to_submission(predictions_df, order)
    write_csv(sorted_df, path)
    submission = Submission(
        predictions_df, predictions_df.count(), sorted_df.take(PREVIEW_ROWS)
    )
    preview = ", ".join(f"{row.id}: {row.label}" for row in submission.preview)
    logger.info(
        "Wrote %d predictions to %s, starting with %s",
        submission.row_count,
        path,
        preview,
    )
    return submission
