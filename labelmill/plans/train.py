"""Training jobs that checkpoint and evaluate every epoch and save the best model."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.cluster import materialize
from labelmill.models.classifier import Backbone
from labelmill.models.heads import vector_logits
from labelmill.operators.evaluation import evaluate_on_features, compute_head_outcomes
from labelmill.operators.labels import (
    class_sizes,
    filter_known_labels,
    with_string_label,
)
from labelmill.operators.schema import require_columns
from labelmill.operators.scoring import get_content_column, featurize
from labelmill.plans.checkpoints import Checkpoint, CheckpointManager, RunFolders
from labelmill.plans.prepare import PreparedSplits
from labelmill.plans.reports import report_unknown_labels
from labelmill.settings import FULL_PROFILE, TrainingSettings
from labelmill.sources.csv_files import LABELLED_COLUMNS, read_split
from labelmill.sources.stored_tables import SnapshotTable
from labelmill.sources.tables import union_splits
from labelmill.training.adapter import adapter_trainer

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingRun:
    """The result of a training run.

    ``unseen_dev_labels`` lists all dev labels missing from train; their rows are excluded from
    evaluation. ``history`` persists the ``epoch_records``. ``stored_dev`` is the featurized dev
    split used to evaluate every epoch.
    """

    class_sizes: dict[str, int]
    unseen_dev_labels: SnapshotTable
    checkpoints: list[Checkpoint]
    best: Checkpoint
    epoch_records: list[dict[str, Any]]
    history: SnapshotTable
    stored_dev: DataFrame

    @property
    def train_rows(self) -> int:
        return sum(self.class_sizes.values())


def train_from_files(
    spark: SparkSession,
    train_path: str,
    dev_path: str,
    backbone: Backbone,
    paths: RunFolders,
    settings: TrainingSettings = FULL_PROFILE,
    *,
    resume: bool = False,
) -> TrainingRun:
    """Run :func:`train_classifier` on CSV files with ``text`` and ``label`` columns."""
    train = read_split(spark, train_path, LABELLED_COLUMNS)
    dev = read_split(spark, dev_path, LABELLED_COLUMNS)
    return train_classifier(train, dev, backbone, paths, settings, resume=resume)


def train_from_prepared(
    prepared: PreparedSplits,
    backbone: Backbone,
    paths: RunFolders,
    settings: TrainingSettings = FULL_PROFILE,
    *,
    resume: bool = False,
) -> TrainingRun:
    """Run :func:`train_classifier` on pre-tokenized splits, without reading any text files.

    The splits' ``max_length`` overrides the backbone's.
    """
    prepared.require_tokenizer(backbone.tokenizer)
    backbone = replace(backbone, max_length=prepared.max_length)
    train = prepared.split("train")
    dev = prepared.split("dev")
    return train_classifier(train, dev, backbone, paths, settings, resume=resume)


def train_classifier(
    train: DataFrame,
    dev: DataFrame,
    backbone: Backbone,
    paths: RunFolders,
    settings: TrainingSettings = FULL_PROFILE,
    *,
    resume: bool = False,
    stop_after_epoch: int | None = None,
    save_encoder: bool = True,
) -> TrainingRun:
    """Fit an adapter and a head on top of the frozen encoder, and save the best epoch.

    Both splits require ``row_id``, ``label`` and ``text``, which is encoded once; precomputed
    ``input_ids`` or ``features`` may replace the text. The classes are the train labels in
    first-seen order. After every epoch a checkpoint is saved, and its train loss, dev loss,
    accuracy and weighted F1 are added to the history table.

    With ``resume``, training continues from the last complete checkpoint. ``stop_after_epoch``
    ends the run early, e.g. to meet a time limit, and defers best-model selection to the call
    that completes it. If ``save_encoder`` is false, the best model is saved without the encoder.
    """
    train, dev = _select_example_columns(train, "train"), _select_example_columns(
        dev, "dev"
    )
    sizes = class_sizes(train)
    digests = _compute_split_digests({"train": train, "dev": dev})
    manager = CheckpointManager(
        train.sparkSession, paths, backbone, settings, sizes, digests
    )
    if resume:
        manager.restore()
    logger.info("Training on %d rows of %d classes", sum(sizes.values()), len(sizes))
    if get_content_column(dev) != "features":
        dev = materialize(featurize(dev, backbone))
    if epochs := manager.pending_epochs(stop_after_epoch):
        examples = featurize(train, backbone)
        dimension = backbone.featurizer.dimension
        with adapter_trainer(examples, sizes, dimension, settings) as trainer:
            manager.fit(trainer, lambda head: evaluate_on_features(dev, head), epochs)
    unseen_labels = report_unknown_labels(
        dev, list(sizes), "dev", paths.unknown_dev_labels
    )
    manager.finish(save_encoder)
    epoch_results = (
        manager.checkpoints,
        manager.best,
        manager.records(),
        manager.history,
    )
    return TrainingRun(sizes, unseen_labels, *epoch_results, dev)


def get_dev_predictions(run: TrainingRun) -> DataFrame:
    """Return the prediction and loss per epoch and dev row of a :func:`train_classifier` run.

    Rows with labels not seen in training are excluded.
    """
    heads = [checkpoint.weights for checkpoint in run.checkpoints]
    known_dev = filter_known_labels(run.stored_dev, list(run.class_sizes))
    epoch = F.col("head_no") + 1
    return compute_head_outcomes(
        known_dev, heads, vector_logits(F.col("features"), heads)
    ).select(
        epoch.alias("epoch"),
        "row_id",
        "label",
        "predicted_label",
        "loss",
        (epoch == run.best.epoch).alias("is_best"),
    )


def _select_example_columns(df: DataFrame, split_name: str) -> DataFrame:
    required_columns = (get_content_column(df), "label", "row_id")
    return require_columns(df, required_columns, f"The {split_name} split").select(
        *required_columns
    )


def _compute_split_digests(splits: dict[str, DataFrame]) -> dict[str, str]:
    """Compute an order-independent checksum of each split by summing its row hashes."""
    hashes = union_splits(
        {
            name: with_string_label(df).select(
                F.xxhash64("*").cast("decimal(20)").alias("hash")
            )
            for name, df in splits.items()
        }
    )
    checksums = dict(hashes.groupBy("split_name").sum("hash").collect())
    return {name: str(checksums.get(name, 0)) for name in splits}
