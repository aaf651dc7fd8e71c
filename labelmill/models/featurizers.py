"""Frozen featurizers that map a column of token ids to a fixed-size feature vector per text.

The id arrays are never empty, because they contain at least the start and end token ids.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import Any, ClassVar, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.cluster import broadcast_model_data, collect_bounded
from labelmill.models.arrays import (
    from_parquet_bytes,
    list_offsets_and_lengths,
    matrix_to_list_array,
    iter_result_slices,
    truncate_lists,
    matrix_to_nested_lists,
    to_list_array,
    to_matrix,
    to_parquet_bytes,
)
from labelmill.models.heads import Head, deterministic_matmul, stack_heads
from labelmill.models.tokenizers import MAX_PIECES

# Maps a batch of token id lists to a matrix with one row per list.
Projection = Callable[[pa.ListArray], np.ndarray]


class Featurizer(ABC):
    """The classifier stage between the tokenizer and the head. It is frozen during training."""

    kind: ClassVar[str]
    dimension: int

    @abstractmethod
    def features(self, input_ids: Column) -> Column:
        """Return the feature vector of each text."""

    def logits(self, input_ids: Column, heads: Sequence[Head]) -> Column:
        """Return an array of logits per head, computed from the features of each text."""
        weight, bias, class_counts = stack_heads(heads)
        project = self._projection(weight)

        @F.arrow_udf("array<array<double>>")
        def head_logits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in iter_result_slices(batches, len(bias)):
                yield matrix_to_nested_lists(project(ids) + bias, class_counts)

        return head_logits(input_ids)

    def logits_by_length(
        self, input_ids: Column, head: Head, max_lengths: Sequence[int]
    ) -> Column:
        """Return an array of one head's logits with the text truncated to each of ``max_lengths``."""
        project = self._projection(head.merged_weight)
        bias = head.bias

        @F.arrow_udf("array<array<double>>")
        def truncated_logits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in iter_result_slices(batches, len(bias) * len(max_lengths)):
                parts = [
                    project(truncate_lists(ids, limit)) + bias for limit in max_lengths
                ]
                yield matrix_to_nested_lists(np.hstack(parts), [len(bias)] * len(parts))

        return truncated_logits(input_ids)

    @abstractmethod
    def export(self) -> tuple[dict[str, Any], bytes | None]:
        """Serialize the featurizer to the settings and file content that :meth:`restore` needs."""

    @classmethod
    @abstractmethod
    def restore(cls, settings: dict[str, Any], content: bytes | None) -> Self:
        """Rebuild a featurizer from the output of :meth:`export`."""

    @abstractmethod
    def _projection(self, weight: np.ndarray) -> Projection:
        """Return a function that tasks call to compute ``weight @ features`` per text in a batch."""


class MeanEncoder(Featurizer):
    """Encodes a text by mean-pooling its pretrained token embeddings, in double precision."""

    kind = "mean_encoder"

    def __init__(self, piece_ids: np.ndarray, vectors: np.ndarray) -> None:
        self.piece_ids, self.vectors = piece_ids, vectors
        self.dimension = vectors.shape[1]

    @classmethod
    def from_table(cls, embeddings_df: DataFrame) -> Self:
        """Build an encoder from a DataFrame with ``piece_id`` and ``embedding`` columns."""
        selected_df = embeddings_df.select("piece_id", "embedding")
        return cls._from_arrow(
            collect_bounded(selected_df, MAX_PIECES, "encoder vectors")
        )

    @cached_property
    def shared_table(self) -> Broadcast:
        """Broadcast variable holding the piece ids, in ascending order, and their embeddings."""
        return broadcast_model_data((self.piece_ids, self.vectors), self.vectors.nbytes)

    def projected(self, matrix: np.ndarray) -> MeanEncoder:
        """Return an encoder that outputs ``matrix @ h``, where ``h`` is this encoder's output."""
        return MeanEncoder(self.piece_ids, deterministic_matmul(self.vectors, matrix))

    def features(self, input_ids: Column) -> Column:
        table = self.shared_table
        dimension = self.dimension

        @F.arrow_udf("array<double>")
        def mean_vector(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in iter_result_slices(batches, dimension):
                yield matrix_to_list_array(_mean_pool_embeddings(ids, *table.value))

        return mean_vector(input_ids)

    def export(self) -> tuple[dict[str, Any], bytes]:
        table = pa.table(
            {
                "piece_id": self.piece_ids,
                "embedding": matrix_to_list_array(self.vectors),
            }
        )
        return {}, to_parquet_bytes(table)

    @classmethod
    def restore(cls, settings: dict[str, Any], content: bytes) -> Self:
        return cls._from_arrow(from_parquet_bytes(content))

    @classmethod
    def _from_arrow(cls, table: pa.Table) -> Self:
        table = table.sort_by("piece_id")
        embeddings = table["embedding"].combine_chunks()
        sizes = embeddings.value_lengths().unique().to_pylist()
        if len(sizes) != 1:
            raise ValueError(
                f"Encoder vectors must share one length, but have lengths {sizes}"
            )
        return cls(table["piece_id"].to_numpy(), to_matrix(embeddings, sizes[0]))

    def _projection(self, weight: np.ndarray) -> Projection:
        """Apply ``weight`` to the embedding table instead of each text, as mean pooling is linear.

        Each token then costs one addition per class, regardless of the embedding dimension.
        """
        table = self.projected(weight).shared_table
        return lambda ids: _mean_pool_embeddings(ids, *table.value)


class HashedCounts(Featurizer):
    """L2-normalized token counts hashed into ``id % dimension`` buckets. Needs no pretraining."""

    kind = "hashed_counts"

    def __init__(self, dimension: int) -> None:
        if dimension < 1:
            raise ValueError(f"dimension must be positive, not {dimension}")
        self.dimension = dimension

    def features(self, input_ids: Column) -> Column:
        """Return a struct of the non-empty ``buckets``, in ascending order, and their ``weights``."""
        dimension = self.dimension

        @F.arrow_udf("buckets array<int>, weights array<double>")
        def hashed_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in batches:
                fields = _normalized_bucket_counts(ids, dimension)
                yield pa.StructArray.from_arrays(fields, ["buckets", "weights"])

        return hashed_counts(input_ids)

    def sparse_vectors(self, input_ids: Column) -> Column:
        """Return the output of :meth:`features` as sparse MLlib vectors."""
        dimension = self.dimension
        field_names = VectorUDT.sqlType().names

        @F.arrow_udf(VectorUDT())
        def hashed_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in batches:
                is_dense = np.zeros(len(ids), np.int8)
                size = np.full(len(ids), dimension, np.int32)
                fields = [is_dense, size, *_normalized_bucket_counts(ids, dimension)]
                yield pa.StructArray.from_arrays(fields, field_names)

        return hashed_vectors(input_ids)

    def export(self) -> tuple[dict[str, Any], None]:
        return {"dimension": self.dimension}, None

    @classmethod
    def restore(cls, settings: dict[str, Any], content: None) -> Self:
        return cls(**settings)

    def _projection(self, weight: np.ndarray) -> Projection:
        broadcast_weight = broadcast_model_data(weight, weight.nbytes)
        dimension = self.dimension

        def project(ids: pa.ListArray) -> np.ndarray:
            buckets, weights = _normalized_bucket_counts(ids, dimension)
            offsets, _ = list_offsets_and_lengths(buckets)
            indices = buckets.values.to_numpy()
            values = weights.values.to_numpy()
            sums = [
                np.add.reduceat(row[indices] * values, offsets)
                for row in broadcast_weight.value
            ]
            return np.column_stack(sums)

        return project


def _mean_pool_embeddings(
    ids: pa.ListArray, piece_ids: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Average each text's embeddings, summing one token position at a time, longest texts first.

    This avoids materializing a tokens-by-dimensions matrix and keeps each text's sum independent
    of its batch.
    """
    matches = pc.index_in(ids.flatten(), value_set=pa.array(piece_ids))
    if matches.null_count:
        raise ValueError("The tokenizer gives ids for which the encoder has no vector")
    indices, (offsets, lengths) = matches.to_numpy(), list_offsets_and_lengths(ids)
    longest_first = np.argsort(-lengths)
    offsets = offsets[longest_first]
    sums = np.zeros((len(ids), vectors.shape[1]))
    for position, num_active in enumerate(len(ids) - np.cumsum(np.bincount(lengths))):
        sums[:num_active] += vectors.take(
            indices[offsets[:num_active] + position], axis=0
        )
    return sums[np.argsort(longest_first)] / lengths[:, None]


def _normalized_bucket_counts(
    ids: pa.ListArray, dimension: int
) -> tuple[pa.ListArray, pa.ListArray]:
    rows = np.repeat(np.arange(len(ids)), list_offsets_and_lengths(ids)[1])
    flat_indices = rows * dimension + ids.flatten().to_numpy() % dimension
    unique_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, buckets = np.divmod(unique_indices, dimension)
    weights = counts / np.sqrt(np.bincount(rows, counts**2))[rows]
    lengths = np.bincount(rows)
    return to_list_array(buckets.astype(np.int32), lengths), to_list_array(
        weights, lengths
    )
