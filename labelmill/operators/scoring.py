"""Feature extraction and batch inference for text data. Featurizing and scoring are map-only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.cluster import materialize
from labelmill.functions.vectors import argmax, shifted_exp_sum, l2_normalize
from labelmill.models.classifier import Backbone, TextModel
from labelmill.models.heads import Head, average_heads, vector_logits
from labelmill.operators.labels import with_string_label
from labelmill.operators.lookup import lookup_join
from labelmill.operators.ordering import top_n_per_group

_CONFIDENCE_DECIMALS = 9


def get_content_column(df: DataFrame) -> str:
    """Return ``text``, unless it was replaced by stored ``features`` or unpadded ``input_ids``."""
    return next(
        (name for name in ("text", "features", "input_ids") if name in df.columns),
        "text",
    )


def featurize(df: DataFrame, backbone: Backbone) -> DataFrame:
    """Replace ``text`` or ``input_ids`` with frozen backbone ``features``, unless precomputed."""
    content_col = get_content_column(df)
    if content_col == "features":
        return df
    encode = (
        backbone.features if content_col == "text" else backbone.featurizer.features
    )
    return df.withColumn("features", encode(F.col(content_col))).drop(content_col)


def class_label(class_index: Column, class_names: Sequence[str] | Column) -> Column:
    """Return the class name at ``class_index``, falling back to the index cast to a string."""
    names_col = (
        class_names if isinstance(class_names, Column) else F.lit(list(class_names))
    )
    return F.coalesce(F.get(names_col, class_index), class_index.cast("string"))


def score(df: DataFrame, model: TextModel, label_col: str = "label") -> DataFrame:
    """Add each text's ``logits``, predicted ``class_index`` and predicted class name."""
    return (
        df.withColumn("logits", model.logits(F.col("text")))
        .withColumn("class_index", argmax(F.col("logits")))
        .withColumn(label_col, class_label(F.col("class_index"), model.class_names))
    )


def with_confidence(scored_df: DataFrame) -> DataFrame:
    """Add ``confidence``: the maximum softmax probability of ``logits``."""
    return (
        scored_df.withColumn("_largest", F.array_max("logits").cast("double"))
        .withColumn("confidence", 1 / shifted_exp_sum("logits", "_largest"))
        .drop("_largest")
    )


def select_least_confident(
    df: DataFrame, model: TextModel, rows_per_label: int
) -> DataFrame:
    """Return the lowest-confidence rows for each predicted label, ranked in ``place``.

    Texts and other columns are joined last, for the selected rows only.
    """
    scored_df = with_confidence(score(df, model)).select(
        "row_id", "label", "confidence"
    )
    order_by = [F.round("confidence", _CONFIDENCE_DECIMALS), F.col("row_id")]
    least_confident_df = top_n_per_group(scored_df, "label", order_by, rows_per_label)
    return lookup_join(df.drop("label"), least_confident_df, "row_id", "inner")


def score_embeddings(
    df: DataFrame, head: Head, embedding_col: str = "embedding"
) -> DataFrame:
    """Add L2-normalized ``features``, ``logits`` and ``class_index`` for precomputed embeddings.

    All three are null if the embedding does not match the head's dimension or is not finite.
    """
    return (
        df.withColumn("features", l2_normalize(F.col(embedding_col), head.dimension))
        .withColumn("logits", vector_logits(F.col("features"), [head])[0])
        .withColumn("class_index", argmax(F.col("logits")))
    )


def score_ensemble(
    df: DataFrame, backbone: Backbone, heads: Sequence[Head]
) -> DataFrame:
    """Add the ``label`` with the highest mean logit and the number of heads that also predict it."""
    mean_head = average_heads(heads)
    votes = F.transform(backbone.logits(F.col("text"), [mean_head, *heads]), argmax)
    ensemble_prediction = F.col("_votes")[0]
    agreement_count = (
        F.size(F.filter("_votes", lambda vote: vote == ensemble_prediction)) - 1
    )
    return (
        df.withColumn("_votes", votes)
        .withColumn("label", class_label(ensemble_prediction, mean_head.class_names))
        .withColumn("agreeing_checkpoints", agreement_count)
        .drop("_votes")
    )


def to_submission(
    scored_df: DataFrame, order_by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Select ``id`` and ``label`` for every scored row, in input order by default."""
    return scored_df.orderBy(*order_by).select("id", "label")


def count_label_changes(
    df: DataFrame, backbone: Backbone, old_head: Head, new_head: Head
) -> DataFrame:
    """Count texts for each pair of labels predicted by ``old_head`` and ``new_head``."""
    logits_df = df.select(
        backbone.logits(F.col("text"), [old_head, new_head]).alias("logits")
    )
    return (
        logits_df.groupBy(
            class_label(argmax(F.col("logits")[0]), old_head.class_names).alias(
                "old_label"
            ),
            class_label(argmax(F.col("logits")[1]), new_head.class_names).alias(
                "new_label"
            ),
        )
        .agg(F.count("*").alias("row_count"))
        .withColumn("changed", F.col("old_label") != F.col("new_label"))
    )


def compare_label_distributions(
    train_df: DataFrame, predictions_df: DataFrame
) -> DataFrame:
    """Return each label's row count and share in both the training set and the predictions."""
    sources = {"train": with_string_label(train_df), "predicted": predictions_df}
    train_labels_df, predicted_labels_df = (
        df.select("label", F.lit(source).alias("side"))
        for source, df in sources.items()
    )
    counts_df = materialize(
        train_labels_df.unionByName(predicted_labels_df)
        .groupBy("label")
        .agg(
            *[
                F.count_if(F.col("side") == source).alias(f"{source}_rows")
                for source in sources
            ]
        )
    )
    totals = counts_df.agg(
        *[F.sum(f"{source}_rows").alias(source) for source in sources]
    ).first()
    return counts_df.withColumns(
        {
            f"{source}_share": F.try_divide(
                f"{source}_rows", F.lit(totals[source] or 0)
            )
            for source in sources
        }
    )
