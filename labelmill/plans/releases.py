"""Model releases: promote a checkpoint or continue training a saved model."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame

from labelmill.models.classifier import Backbone, Classifier
from labelmill.operators.evaluation import evaluate_on_texts, argmin_loss
from labelmill.operators.labels import filter_known_labels
from labelmill.operators.metrics import LOSS_DECIMALS
from labelmill.operators.scoring import featurize
from labelmill.plans.reports import report_unknown_labels
from labelmill.settings import FULL_PROFILE
from labelmill.sources.model_registry import RegisteredModel
from labelmill.sources.model_store import save_model
from labelmill.sources.stored_tables import SnapshotTable
from labelmill.training.softmax_head import FittedHead, improve_head

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ContinuedTrainingResult:
    """Result of :func:`continue_training`.

    ``epochs`` starts with the original head. Each entry's ``objective`` is its training loss.
    """

    epochs: list[FittedHead]
    train_rows: int
    skipped_rows: int
    unknown_labels: SnapshotTable


def promote_best_checkpoint(
    checkpoints: Sequence[RegisteredModel],
    backbone: Backbone,
    dev_df: DataFrame,
    model_folder: str,
) -> RegisteredModel:
    """Save the checkpoint with the lowest dev loss as a full model, replacing any existing one.

    ``checkpoints`` must be in chronological order. Ties go to the earliest checkpoint.
    """
    evaluations = evaluate_on_texts(
        dev_df, backbone, [ckpt.head for ckpt in checkpoints]
    )
    best_index = argmin_loss(evaluations, LOSS_DECIMALS)
    best = checkpoints[best_index]
    metadata = {
        "checkpoint": best.name,
        "epoch": best.epoch,
        "dev": asdict(evaluations[best_index]),
    }
    save_model(
        dev_df.sparkSession, Classifier(backbone, best.head), model_folder, metadata
    )
    logger.info(
        "Promoted %s to %s: %s", best.name, model_folder, evaluations[best_index]
    )
    return best


def continue_training(
    model: Classifier,
    train_df: DataFrame,
    new_model_folder: str,
    epochs: int = FULL_PROFILE.epochs,
) -> ContinuedTrainingResult:
    """Fine-tune a model's head on ``train_df`` and save the result as a new model.

    The adapter, the classes and their order are fixed, so rows with unknown labels are skipped and
    reported. Each epoch is one full-batch step and never increases the training loss.
    """
    backbone = model.backbone
    adapter = model.head.adapter
    if adapter is not None:
        backbone = replace(
            backbone, featurizer=backbone.featurizer.projected(adapter.matrix)
        )
    report_folder = f"{new_model_folder}/unknown_train_labels"
    unknown_labels = report_unknown_labels(
        train_df, model.class_names, "train", report_folder
    )
    features_df = featurize(filter_known_labels(train_df, model.class_names), backbone)
    history = improve_head(features_df, model.head, epochs)

    losses = [epoch.objective for epoch in history]
    new_model = Classifier(model.backbone, history[-1].head)
    save_model(
        train_df.sparkSession,
        new_model,
        new_model_folder,
        {"train_loss_by_epoch": losses},
    )
    logger.info(
        "Saved the new model in %s; train loss by epoch: %s", new_model_folder, losses
    )
    train_rows = sum(history[0].class_sizes)
    return ContinuedTrainingResult(
        history, train_rows, train_df.count() - train_rows, unknown_labels
    )
