"""Fit a linear head on sparse hashed token counts with MLlib."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.cluster import materialize
from labelmill.models.classifier import Backbone, Classifier
from labelmill.models.featurizers import HashedCounts
from labelmill.models.heads import Head
from labelmill.models.tokenizers import Tokenizer
from labelmill.operators.labels import with_label_index
from labelmill.settings import HashedSettings

logger = logging.getLogger(__name__)


def fit_hashed_classifier(
    train_df: DataFrame,
    tokenizer: Tokenizer,
    class_names: Sequence[str],
    settings: HashedSettings,
) -> Classifier:
    """Fit a classifier on ``text`` and ``label`` rows by minimizing regularized cross-entropy.

    The feature vectors are materialized first because MLlib scans its input more than once.
    """
    featurizer = HashedCounts(settings.buckets)
    backbone = Backbone(tokenizer, featurizer, settings.max_length)
    examples_df = with_label_index(train_df, class_names).select(
        F.col("label_index").alias("label"),
        featurizer.sparse_vectors(backbone.input_ids(F.col("text"))).alias("features"),
    )
    model = LogisticRegression(
        family="multinomial",
        regParam=settings.penalty,
        tol=settings.tolerance,
        maxIter=settings.max_passes,
    ).fit(materialize(examples_df))
    if model.summary.totalIterations >= settings.max_passes:
        raise FloatingPointError(
            f"The fit did not converge in {settings.max_passes} passes"
        )
    weight = model.coefficientMatrix.toArray()
    bias = model.interceptVector.toArray()
    head = Head(tuple(class_names), weight, bias)
    logger.info(
        "Fitted %d classes, %d trainable parameters",
        len(bias),
        head.trainable_parameters,
    )
    return Classifier(backbone, head)
