"""Model evaluation on a labelled split. Any number of heads share a single pass over the texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.cluster import small_batches
from labelmill.functions.vectors import argmax
from labelmill.models.classifier import Backbone, Classifier
from labelmill.models.heads import Head, vector_logits
from labelmill.operators.labels import (
    filter_known_labels,
    with_label_index,
    with_string_label,
)
from labelmill.operators.metrics import (
    METRIC_COLUMNS,
    class_counts,
    metrics,
    metrics_from_counts,
    outcomes,
)
from labelmill.operators.sampling import stratified_sample
from labelmill.operators.scoring import class_label, score
from labelmill.settings import SEED

_EVALUATION_COLUMNS = ("row_count", "skipped_rows", *METRIC_COLUMNS)


@dataclass(frozen=True)
class EvaluationResult:
    """A model's metrics on a split. Rows with a label unknown to the model are skipped."""

    row_count: int = 0
    skipped_rows: int = 0
    eval_loss: float | None = None
    accuracy: float | None = None
    f1_weighted: float | None = None

    def to_record(self) -> dict[str, Any]:
        """Return the result as columns for a report on the dev split."""
        return {"dev_rows": self.row_count, **asdict(self)}


def explode_head_logits(
    df: DataFrame, heads: Sequence[Head], all_logits: Column
) -> DataFrame:
    """Explode each labelled row into one row per ``head_no``, with ``logits`` and ``label_index``.

    ``all_logits`` is the array of all heads' logits. A row's true class is resolved by matching
    its label against the head's class names.
    """
    return with_label_index(_explode_heads(df, all_logits), _head_class_names(heads))


def compute_head_outcomes(
    df: DataFrame, heads: Sequence[Head], all_logits: Column
) -> DataFrame:
    """Compute outcomes and ``predicted_label`` for the rows of :func:`explode_head_logits`."""
    predicted_label = class_label(F.col("predicted_index"), _head_class_names(heads))
    return outcomes(explode_head_logits(df, heads, all_logits)).withColumn(
        "predicted_label", predicted_label
    )


def evaluate_checkpoints(
    dev: DataFrame, backbone: Backbone, heads: Sequence[Head]
) -> DataFrame:
    """Compute row counts, loss, accuracy and weighted F1 per ``head_no`` on labelled texts."""
    return metrics(
        compute_head_outcomes(dev, heads, backbone.logits(F.col("text"), heads)),
        ["head_no"],
    )


def evaluate_on_texts(
    dev: DataFrame, backbone: Backbone, heads: Sequence[Head]
) -> list[EvaluationResult]:
    """Collect the output of :func:`evaluate_checkpoints` as one result per head."""
    metrics_df = evaluate_checkpoints(dev, backbone, heads).select(
        "head_no", *_EVALUATION_COLUMNS
    )
    with small_batches(dev.sparkSession):
        results_by_head = {
            head_no: EvaluationResult(*values)
            for head_no, *values in metrics_df.collect()
        }
    return [
        results_by_head.get(head_no, EvaluationResult())
        for head_no in range(len(heads))
    ]


def evaluate_logits(
    dev: DataFrame, class_names: Sequence[str], logits: Column
) -> EvaluationResult:
    """Evaluate a model's ``logits`` column on a labelled split."""
    outcomes_df = outcomes(
        with_label_index(dev, class_names).withColumn("logits", logits)
    )
    with small_batches(dev.sparkSession):
        return EvaluationResult(
            *metrics(outcomes_df).select(*_EVALUATION_COLUMNS).first()
        )


def evaluate_on_features(dev: DataFrame, head: Head) -> EvaluationResult:
    """Evaluate a head on a split with precomputed ``features``."""
    return evaluate_logits(
        dev, head.class_names, vector_logits(F.col("features"), [head])[0]
    )


def argmin_loss(
    evaluations: Sequence[EvaluationResult], decimals: int | None = None
) -> int:
    """Return the index of the lowest loss (the first on ties), or 0 if no result has a loss."""
    losses = {
        index: (
            result.eval_loss if decimals is None else round(result.eval_loss, decimals)
        )
        for index, result in enumerate(evaluations)
        if result.eval_loss is not None
    }
    return min(losses, key=losses.get, default=0)


def evaluate_by_name(
    dev: DataFrame, backbone: Backbone, heads: Sequence[Head]
) -> DataFrame:
    """Compute accuracy and weighted F1 per ``head_no`` by label name, as submissions are scored.

    No rows are skipped: a label unknown to a head counts as a misclassification for that head.
    """
    predictions_df = _explode_heads(dev, backbone.logits(F.col("text"), heads)).select(
        "head_no",
        "label",
        class_label(argmax(F.col("logits")), _head_class_names(heads)).alias(
            "predicted_label"
        ),
    )
    return metrics(predictions_df, ["head_no"], "label", "predicted_label")


def evaluate_max_lengths(
    dev: DataFrame, model: Classifier, max_lengths: Sequence[int]
) -> DataFrame:
    """Compute metrics per ``max_length``, counting predictions that differ from the longest one's.

    Only rows with a label known to the model are included. Each text is tokenized once.
    """
    backbone = model.backbone
    lengths = list(max_lengths)
    longest = max(max_lengths)
    input_ids = backbone.tokenizer.input_ids(F.col("text"), longest)
    all_logits = backbone.featurizer.logits_by_length(input_ids, model.head, lengths)
    outcomes_df = (
        filter_known_labels(dev, model.class_names)
        .transform(with_label_index, model.class_names)
        .withColumn("by_length", F.map_from_arrays(F.lit(lengths), all_logits))
        .withColumn("at_longest", argmax(F.col("by_length")[longest]))
        .select("*", F.explode_outer("by_length").alias("max_length", "logits"))
        .transform(outcomes)
        .withColumn("changed", F.col("predicted_index") != F.col("at_longest"))
    )
    counts_df = class_counts(
        outcomes_df, ["max_length"], flags={"changed_rows": "changed"}
    )
    return metrics_from_counts(counts_df, ["max_length"], totals=["changed_rows"])


def estimate_accuracy(
    dev: DataFrame,
    model: Classifier,
    per_class: int,
    key: str = "row_id",
    seed: int = SEED,
) -> DataFrame:
    """Estimate accuracy on the rows with known labels from a stratified sample. Returns one row.

    Only the sample is scored. Each class's sample accuracy is weighted by its total row count.
    """
    known_df = filter_known_labels(dev, model.class_names)
    sample_df = stratified_sample(
        known_df.select(key, "label", "text"), per_class, key, seed
    )
    is_correct = F.col("predicted_label") == F.col("label")
    sample_counts_df = (
        score(sample_df, model, "predicted_label")
        .groupBy("label")
        .agg(F.count("*").alias("sampled"), F.count_if(is_correct).alias("right"))
    )
    estimated_correct = F.col("count") * F.col("right") / F.col("sampled")
    return sample_counts_df.join(known_df.groupBy("label").count(), "label").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("dev_rows"),
        F.coalesce(F.sum("sampled"), F.lit(0)).alias("sampled_rows"),
        F.try_divide(F.sum(estimated_correct), F.sum("count")).alias(
            "accuracy_estimate"
        ),
    )


def _explode_heads(df: DataFrame, all_logits: Column) -> DataFrame:
    exploded = F.posexplode_outer(all_logits).alias("head_no", "logits")
    return with_string_label(df).select("*", exploded)


def _head_class_names(heads: Sequence[Head]) -> Column:
    return F.lit([list(head.class_names) for head in heads])[F.col("head_no")]
