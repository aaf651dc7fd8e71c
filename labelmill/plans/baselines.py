"""Baselines that train on token counts or user-supplied embeddings, with no pretrained encoder."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.cluster import materialize
from labelmill.functions.vectors import is_valid_vector, l2_normalize
from labelmill.models.classifier import Classifier
from labelmill.models.tokenizers import Tokenizer
from labelmill.operators.evaluation import EvaluationResult, evaluate_logits
from labelmill.operators.labels import class_sizes, with_string_label
from labelmill.operators.scoring import score
from labelmill.settings import WEIGHT_DECAY, HashedSettings
from labelmill.sources.model_store import save_model
from labelmill.training.hashed_head import fit_hashed_classifier
from labelmill.training.softmax_head import FittedHead, fit_classifier

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class HashedRun:
    """Result of training on hashed token counts.

    ``scored_dev`` is the dev split with ``logits`` and ``predicted_label`` in place of ``text``.
    """

    model: Classifier
    evaluation: EvaluationResult
    scored_dev: DataFrame


@dataclass(frozen=True)
class EmbeddingRun:
    """A head fitted on embeddings, and the number of invalid rows excluded from training."""

    fitted: FittedHead
    rows_left_out: int


def train_on_token_counts(
    train_df: DataFrame,
    dev_df: DataFrame,
    tokenizer: Tokenizer,
    model_folder: str,
    settings: HashedSettings = HashedSettings(),
    key: str = "row_id",
) -> HashedRun:
    """Fit a linear classifier on hashed token counts and save it with its dev metrics.

    Labels of any type are cast to strings and used as class names.
    """
    model = fit_hashed_classifier(
        train_df, tokenizer, list(class_sizes(train_df, key)), settings
    )
    scored_dev_df = materialize(
        score(with_string_label(dev_df), model, "predicted_label").drop("text")
    )
    evaluation = evaluate_logits(scored_dev_df, model.class_names, F.col("logits"))
    metadata = {"settings": asdict(settings), "dev": asdict(evaluation)}
    save_model(train_df.sparkSession, model, model_folder, metadata)
    logger.info("Saved the model in %s: %s", model_folder, evaluation)
    return HashedRun(model, evaluation, scored_dev_df)


def train_on_embeddings(
    df: DataFrame, dimension: int, key: str, weight_decay: float = WEIGHT_DECAY
) -> EmbeddingRun:
    """Fit a head that predicts ``label`` from the L2-normalized ``embedding``.

    Rows are skipped if the label is null or the embedding does not contain exactly ``dimension``
    finite values.
    """
    embedding = F.col("embedding")
    valid_df = df.filter(
        F.col("label").isNotNull() & is_valid_vector(embedding, dimension)
    )
    class_counts = class_sizes(valid_df, key)
    skipped_count = df.count() - sum(class_counts.values())
    if skipped_count:
        logger.warning(
            "Leaving out %d rows without a label or a usable embedding", skipped_count
        )
    features_df = valid_df.withColumn("features", l2_normalize(embedding, dimension))
    return EmbeddingRun(
        fit_classifier(features_df, list(class_counts), dimension, weight_decay),
        skipped_count,
    )
