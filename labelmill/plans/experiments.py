"""Experiments that compare multiple fits. Texts are encoded once and reused across fits."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.cluster import materialize
from labelmill.functions.vectors import argmax
from labelmill.models.classifier import Backbone, Classifier
from labelmill.models.heads import vector_logits
from labelmill.operators.evaluation import (
    EvaluationResult,
    evaluate_on_texts,
    argmin_loss,
)
from labelmill.operators.labels import class_sizes, with_string_label
from labelmill.operators.metrics import metrics
from labelmill.operators.sampling import assign_folds, nested_samples
from labelmill.operators.scoring import class_label, featurize
from labelmill.plans.checkpoints import RunFolders
from labelmill.plans.train import TrainingRun, train_classifier
from labelmill.settings import SEED, WEIGHT_DECAY, TrainingSettings
from labelmill.sources.model_store import save_model
from labelmill.training.softmax_head import FittedHead, HeadSpec, fit_heads

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Trial:
    """One fitted head from an experiment, with its dev metrics."""

    fitted: FittedHead
    evaluation: EvaluationResult

    def to_record(self) -> dict[str, Any]:
        """Return the trial as a report row, keyed by column name."""
        return {
            "train_rows": sum(self.fitted.class_sizes),
            "num_labels": len(self.fitted.class_sizes),
            "objective": self.fitted.objective,
            **self.evaluation.to_record(),
        }


@dataclass(frozen=True)
class TuningResult:
    """One trial per candidate, and the index of the trial with the lowest dev loss."""

    trials: list[Trial]
    best: int


@dataclass(frozen=True)
class CrossValidationResult:
    """Out-of-fold ``predictions`` and ``scores`` by fold. The key None holds the overall score."""

    predictions: DataFrame
    scores: dict[int | None, EvaluationResult]


def tune_weight_decay(
    train_df: DataFrame,
    dev_df: DataFrame,
    backbone: Backbone,
    weight_decays: Sequence[float],
    model_folder: str,
) -> TuningResult:
    """Fit the optimal head for each weight decay and save the one with the lowest dev loss."""
    specs = [HeadSpec(weight_decay) for weight_decay in weight_decays]
    classes = list(class_sizes(train_df))
    dimension = backbone.featurizer.dimension
    fits = fit_heads(featurize(train_df, backbone), classes, dimension, specs)
    trials = _evaluate_fits(fits, dev_df, backbone)
    best_index = argmin_loss([trial.evaluation for trial in trials])
    metadata = {
        "weight_decay": weight_decays[best_index],
        "dev": asdict(trials[best_index].evaluation),
    }
    model = Classifier(backbone, trials[best_index].fitted.head)
    save_model(train_df.sparkSession, model, model_folder, metadata)
    logger.info("Saved the best head in %s: %s", model_folder, metadata)
    return TuningResult(trials, best_index)


def compare_settings(
    train_df: DataFrame,
    dev_df: DataFrame,
    backbone: Backbone,
    candidates: Sequence[TrainingSettings],
    folder: str,
) -> list[TrainingRun]:
    """Run full training for each of ``candidates``, writing to ``<folder>/run-1`` and so on."""
    train_df, dev_df = (
        materialize(featurize(df, backbone)) for df in (train_df, dev_df)
    )
    return [
        train_classifier(
            train_df,
            dev_df,
            backbone,
            RunFolders.under(f"{folder}/run-{run_number}"),
            settings,
        )
        for run_number, settings in enumerate(candidates, 1)
    ]


def compute_learning_curve(
    train_df: DataFrame,
    dev_df: DataFrame,
    backbone: Backbone,
    class_caps: Sequence[int],
    weight_decay: float = WEIGHT_DECAY,
    seed: int = SEED,
) -> dict[int, Trial]:
    """Fit and evaluate a head for each cap on the number of training rows per class.

    The samples are nested: each one contains all the smaller ones.
    """
    caps = sorted(set(class_caps))
    labelled_df = train_df.filter(F.col("label").isNotNull())
    classes = list(class_sizes(labelled_df))
    dimension = backbone.featurizer.dimension
    features_df = featurize(
        nested_samples(labelled_df, caps, seed=seed, name="group"), backbone
    )
    specs = [HeadSpec(weight_decay, range(tier + 1)) for tier in range(len(caps))]
    fits = fit_heads(features_df, classes, dimension, specs)
    return dict(zip(caps, _evaluate_fits(fits, dev_df, backbone)))


def cross_validate(
    train_df: DataFrame,
    backbone: Backbone,
    folds: int = 5,
    weight_decay: float = WEIGHT_DECAY,
    seed: int = SEED,
) -> CrossValidationResult:
    """Run stratified k-fold cross-validation, predicting every training row out of fold.

    Each head only has the classes present in its training folds, so it cannot predict a label that
    occurs only in the held-out fold.
    """
    classes = list(class_sizes(train_df))
    dimension = backbone.featurizer.dimension
    df = with_string_label(train_df).select("row_id", "label", "text")
    features_df = materialize(featurize(assign_folds(df, folds, seed=seed), backbone))
    specs = [
        HeadSpec(weight_decay, set(range(folds)) - {fold}) for fold in range(folds)
    ]
    grouped_df = features_df.withColumn("group", F.col("fold"))
    fits = fit_heads(grouped_df, classes, dimension, specs)

    heads = [fit.head for fit in fits]
    fold_col = F.col("fold")
    logits = vector_logits(F.col("features"), heads)[fold_col]
    class_names = F.lit([list(head.class_names) for head in heads])[fold_col]
    predicted_label = class_label(argmax(logits), class_names).alias("predicted_label")
    predictions_df = materialize(
        features_df.select("row_id", "label", "fold", predicted_label)
    )
    scores = _compute_fold_scores(predictions_df)
    for fold_id, result in scores.items():
        logger.info(
            "%s: %s", "All folds" if fold_id is None else f"Fold {fold_id}", result
        )
    return CrossValidationResult(predictions_df, scores)


def _evaluate_fits(
    fits: Sequence[FittedHead], dev_df: DataFrame, backbone: Backbone
) -> list[Trial]:
    return list(
        map(
            Trial, fits, evaluate_on_texts(dev_df, backbone, [fit.head for fit in fits])
        )
    )


def _compute_fold_scores(
    predictions_df: DataFrame,
) -> dict[int | None, EvaluationResult]:
    with_overall_df = predictions_df.withColumn(
        "fold", F.explode(F.array("fold", F.lit(None)))
    )
    scores_df = metrics(with_overall_df, ["fold"], "label", "predicted_label")
    return {
        row.fold: EvaluationResult(
            row.row_count, accuracy=row.accuracy, f1_weighted=row.f1_weighted
        )
        for row in sorted(
            scores_df.collect(), key=lambda row: (row.fold is None, row.fold)
        )
    }
