"""End-to-end workflows from raw files to a model or a submission."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.cluster import new_staging_path
from labelmill.models.classifier import Backbone, TextModel
from labelmill.operators.labels import with_string_label
from labelmill.operators.scoring import score
from labelmill.plans.checkpoints import RunFolders
from labelmill.plans.predict import Submission, write_submission
from labelmill.plans.subsets import make_subsets
from labelmill.plans.train import TrainingRun, train_classifier, train_from_files
from labelmill.settings import (
    DEBUG_DEV_ROWS,
    DEBUG_PROFILE,
    DEBUG_ROWS_PER_CLASS,
    FULL_PROFILE,
    TrainingSettings,
)
from labelmill.sources.deliveries import OK, RECORD_KEY, ParsedDeliveries
from labelmill.sources.model_store import load_model
from labelmill.sources.scans import repartition_small_scan
from labelmill.sources.stored_tables import SnapshotTable
from labelmill.sources.tables import SPLITS

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DeliveryPredictions:
    """A submission built from raw files, with file counts by status."""

    submission: Submission
    files_by_status: dict[str, int]


@dataclass(frozen=True)
class WorkflowResult:
    """The result of :func:`train_and_predict`.

    ``predictions`` holds the dev and test records with the saved model's ``predicted_label``.
    """

    run: TrainingRun
    submission: Submission
    files_by_status: dict[str, int]
    predictions: DataFrame


def run_debug_profile(
    spark: SparkSession,
    train_path: str,
    dev_path: str,
    backbone: Backbone,
    folder: str,
    settings: TrainingSettings = DEBUG_PROFILE,
    rows_per_class: int = DEBUG_ROWS_PER_CLASS,
    dev_rows: int = DEBUG_DEV_ROWS,
) -> TrainingRun:
    """Smoke-test a configuration by writing debug subsets and running a short training job on them.

    All outputs in ``folder`` have a ``_debug`` suffix, so they never overwrite those of a full run.
    """
    subset_paths = f"{folder}/train_debug", f"{folder}/dev_debug"
    make_subsets(
        spark,
        train_path,
        dev_path,
        *subset_paths,
        rows_per_class,
        dev_rows,
        settings.seed,
    )
    run_paths = RunFolders.under(folder, "_debug")
    return train_from_files(spark, *subset_paths, backbone, run_paths, settings)


def predict_deliveries(
    deliveries: DataFrame, model: TextModel, folder: str
) -> DeliveryPredictions:
    """Score the records of all delivered test files and write ``<folder>/submission``.

    Invalid files are written to the table ``<folder>/quarantine`` and do not block the others.
    """
    test_files = deliveries.filter(F.col("split_name") == "test")
    parsed, status_counts = _parse_and_quarantine(test_files, folder)
    scored = score(repartition_small_scan(parsed.records(), *RECORD_KEY), model)
    predictions = scored.select(*RECORD_KEY, "id", "label")
    submission = write_submission(predictions, f"{folder}/submission", RECORD_KEY)
    return DeliveryPredictions(submission, status_counts)


def train_and_predict(
    deliveries: DataFrame,
    backbone: Backbone,
    folder: str,
    settings: TrainingSettings = FULL_PROFILE,
) -> WorkflowResult:
    """Validate delivered files, train on the train files, and score the test files.

    Only the latest valid version of each path is used. The best model is reloaded from
    ``<folder>/best_model`` for prediction, which verifies that the saved model is usable.
    """
    parsed, status_counts = _parse_and_quarantine(deliveries, folder)
    if num_ignored := parsed.files().filter(~F.col("split_name").isin(*SPLITS)).count():
        logger.warning(
            "Ignoring %d files that belong to none of the splits %s",
            num_ignored,
            SPLITS,
        )
    records = parsed.current_records().withColumn("row_id", F.struct(*RECORD_KEY))
    train, dev, test = (records.filter(F.col("split_name") == name) for name in SPLITS)

    run_paths = RunFolders.under(folder)
    run = train_classifier(train, dev, backbone, run_paths, settings)
    model = load_model(deliveries.sparkSession, run_paths.best_model)

    columns = (*RECORD_KEY, "split_name", "id", "label")
    submission = write_submission(
        score(test, model).select(*columns), f"{folder}/submission", RECORD_KEY
    )
    scored_dev = score(with_string_label(dev), model, "predicted_label")
    dev_predictions = scored_dev.select(*columns, "predicted_label")
    test_predictions = submission.predictions.withColumnRenamed(
        "label", "predicted_label"
    )
    predictions = dev_predictions.unionByName(
        test_predictions, allowMissingColumns=True
    )
    return WorkflowResult(run, submission, status_counts, predictions)


def _parse_and_quarantine(
    deliveries: DataFrame, folder: str
) -> tuple[ParsedDeliveries, dict[str, int]]:
    spark = deliveries.sparkSession
    parsed = ParsedDeliveries.write(deliveries, new_staging_path(spark, "records"))
    SnapshotTable(spark, f"{folder}/quarantine").publish(parsed.rejected())
    status_counts = dict(parsed.files().groupBy("status").count().collect())
    rejected = {
        status: count for status, count in status_counts.items() if status != OK
    }
    logger.info(
        "Accepted %d files; rejected, by status: %s", status_counts.get(OK, 0), rejected
    )
    return parsed, status_counts
