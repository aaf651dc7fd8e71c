"""Train a low-rank adapter and a classification head on embeddings from a frozen encoder."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.models.arrays import cross_entropy
from labelmill.models.heads import Adapter, Head, init_adapter_matrices
from labelmill.operators.labels import with_label_index
from labelmill.settings import TrainingSettings
from labelmill.training.blocks import ExampleBlock, ExampleBlocks
from labelmill.training.epochs import DropoutFn, run_epoch


class AdapterTrainer:
    """Runs training epochs over cached shards. Create one with :func:`adapter_trainer`.

    Features are standardized during training so that one learning rate works for any encoder.
    Heads are accepted and returned in their saved form, which applies to the raw features.
    """

    def __init__(
        self,
        shards: ExampleBlocks,
        class_sizes: Mapping[str, int],
        dimension: int,
        settings: TrainingSettings,
    ) -> None:
        self._shards = shards
        self._class_sizes = class_sizes
        self._settings = settings
        row_count = sum(class_sizes.values())
        sums, sums_of_squares = shards.total(_feature_moments, [(dimension,)] * 2)
        self._mean = sums / row_count
        variance = sums_of_squares / row_count - self._mean**2
        is_constant = variance <= 1e-12 * self._mean**2
        self._scale = np.sqrt(np.where(is_constant, 1, variance))

    def initial(self) -> Head:
        """Return an initial head that predicts the class priors, with a no-op adapter."""
        rng = np.random.default_rng(self._settings.seed)
        dimension = len(self._mean)
        a, b = init_adapter_matrices(rng, self._settings.adapter_rank, dimension)
        sizes = np.fromiter(self._class_sizes.values(), np.float64)
        return self._to_head(
            a, b, np.zeros((len(sizes), dimension)), np.log(sizes / sizes.sum())
        )

    def run_epoch(self, head: Head, epoch: int) -> tuple[Head, float]:
        """Train for one epoch and return the updated head and the epoch's training loss."""
        mean = self._mean
        scale = self._scale
        adapter_scale = head.adapter.scale

        def gradient_fn(
            weights: Sequence[np.ndarray], batch: ExampleBlock, dropout: DropoutFn
        ) -> tuple:
            features = (batch.features - mean) / scale
            adapter_input = dropout(features)
            return adapter_gradients(
                weights, features, adapter_input, batch.classes, adapter_scale
            )

        initial_weights = self._from_head(head)
        weights, loss = run_epoch(
            self._shards, initial_weights, gradient_fn, self._settings, epoch
        )
        return self._to_head(*weights), loss

    def _to_head(
        self, a: np.ndarray, b: np.ndarray, weight: np.ndarray, bias: np.ndarray
    ) -> Head:
        adapter = Adapter(
            a / self._scale, b * self._scale[:, None], self._settings.adapter_alpha
        )
        head = Head(tuple(self._class_sizes), weight / self._scale, bias, adapter)
        return replace(head, bias=bias - head.merged_weight @ self._mean)

    def _from_head(self, head: Head) -> list[np.ndarray]:
        return [
            head.adapter.a * self._scale,
            head.adapter.b / self._scale[:, None],
            head.weight * self._scale,
            head.bias + head.merged_weight @ self._mean,
        ]


@contextmanager
def adapter_trainer(
    examples_df: DataFrame,
    class_sizes: Mapping[str, int],
    dimension: int,
    settings: TrainingSettings,
    key_column: str = "row_id",
) -> Iterator[AdapterTrainer]:
    """Yield a trainer over ``features`` and ``label`` rows, sharded and cached until exit.

    Features are cast to single precision, which is sufficient for stochastic training and halves
    the shuffle and cache size.
    """
    indexed_df = with_label_index(examples_df, list(class_sizes))
    float32_df = indexed_df.select(
        key_column, "label_index", F.col("features").cast("array<float>")
    )
    num_shards = math.ceil(sum(class_sizes.values()) / settings.rows_per_shard)
    with ExampleBlocks.in_random_shards(
        float32_df, key_column, num_shards, settings.seed
    ) as shards:
        yield AdapterTrainer(shards, class_sizes, dimension, settings)


def adapter_gradients(
    weights: Sequence[np.ndarray],
    features: np.ndarray,
    adapter_input: np.ndarray,
    classes: np.ndarray,
    adapter_scale: float,
) -> tuple[float, list[np.ndarray]]:
    """Return a mini-batch's mean cross-entropy and gradients for ``a``, ``b``, weight and bias."""
    a, b, weight, bias = weights
    low_rank = adapter_scale * adapter_input @ a.T
    adapted = features + low_rank @ b.T
    loss, logit_grads = cross_entropy(adapted @ weight.T + bias, classes)
    return loss, [
        adapter_scale * (logit_grads @ (weight @ b)).T @ adapter_input,
        weight.T @ (logit_grads.T @ low_rank),
        logit_grads.T @ adapted,
        logit_grads.sum(axis=0),
    ]


def _feature_moments(shard: ExampleBlock) -> list[np.ndarray]:
    features = shard.features.astype(np.float64)
    return [features.sum(axis=0), np.square(features).sum(axis=0)]
