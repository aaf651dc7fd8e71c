"""The trainable part of a classifier: a linear head with an optional low-rank (LoRA) adapter."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from labelmill.cluster import broadcast_model_data
from labelmill.models.arrays import (
    iter_result_slices,
    matrix_to_nested_lists,
    to_matrix,
)


@dataclass(frozen=True, eq=False)
class Adapter:
    """LoRA adapter that adds ``alpha / rank * b @ a @ h`` to features ``h`` (Hu et al., 2021)."""

    a: np.ndarray
    b: np.ndarray
    alpha: int

    @property
    def rank(self) -> int:
        return len(self.a)

    @property
    def scale(self) -> float:
        return self.alpha / self.rank

    @property
    def matrix(self) -> np.ndarray:
        """The square matrix that applies the adapter to a feature vector."""
        return np.eye(len(self.b)) + self.scale * self.b @ self.a


@dataclass(frozen=True, eq=False)
class Head:
    """Linear head that computes ``weight @ adapted(h) + bias``, one logit per class name."""

    kind: ClassVar[str] = "head"

    class_names: tuple[str, ...]
    weight: np.ndarray
    bias: np.ndarray
    adapter: Adapter | None = None

    def __post_init__(self) -> None:
        if not len(self.class_names) == len(self.weight) == len(self.bias):
            raise ValueError(
                "A head needs one name, one weight row and one bias per class"
            )

    @property
    def dimension(self) -> int:
        return self.weight.shape[1]

    @property
    def merged_weight(self) -> np.ndarray:
        """``weight`` with the adapter merged in, so the adapter adds no inference overhead."""
        return (
            self.weight
            if self.adapter is None
            else deterministic_matmul(self.weight, self.adapter.matrix.T)
        )

    @property
    def trainable_parameters(self) -> int:
        adapter_params = (
            0 if self.adapter is None else self.adapter.a.size + self.adapter.b.size
        )
        return self.weight.size + self.bias.size + adapter_params

    def to_record(self) -> dict[str, Any]:
        """Serialize the head to a table row, flattening each matrix in row-major order."""
        record = {
            "class_names": list(self.class_names),
            "head_weight": self.weight.ravel().tolist(),
            "head_bias": self.bias.tolist(),
        }
        if self.adapter is not None:
            record |= {
                "adapter_rank": self.adapter.rank,
                "adapter_alpha": self.adapter.alpha,
                "adapter_a": self.adapter.a.ravel().tolist(),
                "adapter_b": self.adapter.b.ravel().tolist(),
            }
        return record

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> Self:
        """Rebuild a head from the output of :meth:`to_record`."""

        def read_array(name: str, *shape: int) -> np.ndarray:
            return np.array(record[name], np.float64).reshape(shape)

        adapter = None
        if rank := record.get("adapter_rank"):
            a = read_array("adapter_a", rank, -1)
            b = read_array("adapter_b", -1, rank)
            adapter = Adapter(a, b, record["adapter_alpha"])
        bias = read_array("head_bias", -1)
        weight = read_array("head_weight", len(bias), -1)
        return cls(tuple(record["class_names"]), weight, bias, adapter)


def init_adapter_matrices(
    rng: np.random.Generator, rank: int, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a random ``a`` and a zero ``b``, so the adapter starts as a trainable identity map."""
    a = rng.uniform(-1, 1, (rank, dimension)) / np.sqrt(dimension)
    return a, np.zeros((dimension, rank))


def average_heads(heads: Sequence[Head]) -> Head:
    """Return a head whose logits are the mean of the logits of ``heads``."""
    if len({head.class_names for head in heads}) != 1:
        raise ValueError(
            "Only heads with the same classes in the same order can be averaged"
        )
    weight = np.mean([head.merged_weight for head in heads], axis=0)
    return Head(
        heads[0].class_names, weight, np.mean([head.bias for head in heads], axis=0)
    )


def stack_heads(heads: Sequence[Head]) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Return the concatenated merged weights and biases, and the class count of each head."""
    return (
        np.concatenate([head.merged_weight for head in heads]),
        np.concatenate([head.bias for head in heads]),
        [len(head.bias) for head in heads],
    )


def vector_logits(features: Column, heads: Sequence[Head]) -> Column:
    """Return an array of logits per head for each dense vector, or null if the vector is null."""
    weight, bias, class_counts = stack_heads(heads)
    broadcast_weight = broadcast_model_data(weight, weight.nbytes)
    dimension = weight.shape[1]

    @F.arrow_udf("array<array<double>>")
    def apply_heads(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in iter_result_slices(batches, len(bias)):
            logits = (
                deterministic_matmul(
                    to_matrix(vectors, dimension), broadcast_weight.value
                )
                + bias
            )
            yield matrix_to_nested_lists(logits, class_counts, vectors.is_null())

    return apply_heads(features)


def deterministic_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right.T`` so that identical rows produce bitwise-identical results.

    BLAS rounding depends on a row's position in the batch, which could break a tie between
    classes differently for duplicate texts.
    """
    return np.einsum("ij,kj->ik", left, right)
