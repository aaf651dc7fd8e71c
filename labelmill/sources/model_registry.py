"""Model registry table with one row per exported model or checkpoint, including its weights."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.cluster import collect_bounded
from labelmill.functions import configs
from labelmill.models.featurizers import MeanEncoder
from labelmill.models.heads import Head
from labelmill.models.neural import NeuralClassifier
from labelmill.models.tokenizers import Tokenizer
from labelmill.models.transformer import Transformer
from labelmill.operators.labels import with_string_label

MAX_MODELS = 1_000
MAX_BLOCKS = 1_000

_WEIGHT_COLUMNS = ("adapter_a", "adapter_b", "head_weight", "head_bias")


@dataclass(frozen=True)
class RegisteredModel:
    """A registry entry. ``run_name`` and ``epoch`` are set for checkpoints only."""

    name: str
    run_name: str | None
    epoch: int | None
    head: Head


def list_registered_models(registry_df: DataFrame) -> list[RegisteredModel]:
    """Return all models in a (possibly filtered) registry, sorted by run, epoch and name.

    The class count is derived from the weights, never from the configuration. Classes without a
    name in the configuration are named by their index.
    """
    models = [
        RegisteredModel(
            row["model_name"], row["run_name"], row["epoch"], Head.from_record(row)
        )
        for row in _collect_model_rows(registry_df)
    ]
    return sorted(
        models, key=lambda model: (model.run_name or "", model.epoch or 0, model.name)
    )


def load_head(registry_df: DataFrame, model_name: str) -> Head:
    """Load the weights and class names of the given model."""
    models = list_registered_models(
        registry_df.filter(F.col("model_name") == model_name)
    )
    if not models:
        raise LookupError(f"No saved model is named '{model_name}'")
    return models[0].head


def list_run_checkpoints(
    registry_df: DataFrame, run_name: str
) -> list[RegisteredModel]:
    """Return a run's checkpoints in ascending epoch order."""
    checkpoints = list_registered_models(
        registry_df.filter(F.col("run_name") == run_name)
    )
    if not checkpoints:
        raise LookupError(f"The run '{run_name}' has no saved checkpoints")
    return checkpoints


def load_adapted_transformer(
    blocks_df: DataFrame,
    registry_df: DataFrame,
    name: str,
    tokenizer: Tokenizer,
    encoder: MeanEncoder,
) -> NeuralClassifier:
    """Load the pretrained transformer blocks with the adapters and head saved under ``name``."""
    model_rows = _collect_model_rows(registry_df.filter(F.col("model_name") == name))
    if not model_rows:
        raise LookupError(f"No saved adapters are named '{name}'")
    weights = collect_bounded(blocks_df, MAX_BLOCKS, "transformer blocks").to_pylist()
    transformer = Transformer.from_rows(weights, model_rows[0])
    embedding_table = encoder.shared_table

    def compute_logits(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        piece_ids, embeddings = embedding_table.value
        indices = np.searchsorted(piece_ids, ids)
        if not np.array_equal(piece_ids.take(indices, mode="clip"), ids):
            raise ValueError(
                "The tokenizer gives ids for which the encoder has no vector"
            )
        return transformer.logits(embeddings[indices], mask)

    class_names = model_rows[0]["class_names"]
    return NeuralClassifier(
        tokenizer, lambda: compute_logits, class_names, transformer.max_length
    )


def check_models(registry_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Report whether each model's config matches its weights and covers the training labels."""
    name_map, class_count = _class_name_map_and_count()
    declared_count = configs.declared_class_count(F.col("config_json"))
    models_df = registry_df.select(
        "model_name",
        class_count.alias("class_count"),
        declared_count.alias("declared_count"),
        (class_count == declared_count).alias("count_matches"),
        configs.class_names(name_map, class_count).alias("class_names"),
        configs.unnamed_class_count(name_map, class_count).alias("unnamed_classes"),
        sum(F.size(name).cast("bigint") for name in _WEIGHT_COLUMNS).alias(
            "trainable_parameters"
        ),
    )
    coverage_df = (
        models_df.select(
            "model_name", F.explode(F.array_distinct("class_names")).alias("label")
        )
        .join(with_string_label(train_df).groupBy("label").count(), "label")
        .groupBy("model_name")
        .agg(F.sum("count").alias("covered_rows"))
    )
    uncovered_count = train_df.count() - F.coalesce("covered_rows", F.lit(0))
    return (
        models_df.join(coverage_df, "model_name", "left")
        .withColumn("uncovered_train_rows", uncovered_count)
        .drop("covered_rows")
    )


def _collect_model_rows(registry_df: DataFrame) -> list[dict]:
    models_df = registry_df.withColumn(
        "class_names", configs.class_names(*_class_name_map_and_count())
    )
    return collect_bounded(models_df, MAX_MODELS, "saved models").to_pylist()


def _class_name_map_and_count() -> tuple[Column, Column]:
    return configs.class_name_map(F.col("config_json")), F.size("head_bias")
