"""Near-duplicate detection for embeddings, using collision-counting LSH.

Similar vectors have similar values under most random projections. Each projection is sorted, a
window is centred on every vector, and a pair becomes a candidate if it collides (shares a window)
in enough projections (Huang et al., 2015). Candidates are then verified by exact cosine similarity.

No single task can sort the whole table, so vectors are first partitioned into cells by random
hyperplane hashing, in several independent rounds. The collision threshold and the number of rounds
are both derived from the target recall.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.llm.columns import fingerprint
from labelmill.llm.linking import Pairs, SimilaritySearch, cluster_similar_rows
from labelmill.models.arrays import matrix_to_list_array, to_matrix

# Window half-width, in standard deviations of the projected distance of a pair at the threshold.
_WINDOW_STDDEVS = 1.5
_VALUES_PER_CHUNK = 2**18


@dataclass(frozen=True)
class LshSearch:
    """An LSH search tuned to find pairs at the similarity ``threshold`` with a target recall.

    Attributes:
        rows: total number of vectors.
        threshold: minimum cosine similarity for a match.
        recall: probability of finding a pair at the threshold; higher for more similar pairs.
        projections: number of random projections.
        cell_rows: upper bound on the mean number of vectors per cell.
        seed: random seed for all projections and hyperplanes.
    """

    rows: int
    threshold: float
    recall: float
    projections: int
    cell_rows: int
    seed: int

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and 0 < self.projections < 256
        ):
            raise ValueError(
                "Threshold and recall must lie between 0 and 1, projections below 256"
            )

    @property
    def half_window(self) -> float:
        """Half-width of the collision window around a projected vector."""
        return _WINDOW_STDDEVS * math.sqrt(2 - 2 * self.threshold)

    @cached_property
    def min_collisions(self) -> int:
        """Highest collision threshold that uses at most half of the false-negative budget."""
        n = self.projections
        p = math.erf(_WINDOW_STDDEVS / math.sqrt(2))
        binomial_pmf = [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)]
        return int(
            np.searchsorted(
                np.cumsum(binomial_pmf), (1 - self.recall) / 2, side="right"
            )
        )

    @property
    def cell_bits(self) -> int:
        """Number of sign bits in a cell hash."""
        return math.ceil(math.log2(max(1, self.rows / self.cell_rows)))

    @property
    def rounds(self) -> int:
        """Number of hashing rounds that uses at most the other half of the false-negative budget."""
        miss_prob = 1 - (1 - math.acos(self.threshold) / math.pi) ** self.cell_bits
        return math.ceil(math.log((1 - self.recall) / 2, miss_prob)) if miss_prob else 1

    def cells(self, vectors: pa.Array) -> pa.Array:
        """Return a cell ID per vector and round, encoding the dimension, hash and round."""
        dims = vectors.value_lengths().to_numpy()
        cell_ids = np.empty((len(vectors), self.rounds), np.int64)
        for dim in np.unique(dims).tolist():
            matrix = _rescale_rows(to_matrix(vectors.filter(dims == dim), dim))
            for round_idx in range(self.rounds):
                cell_hash = self._signs(matrix, round_idx) + (dim << self.cell_bits)
                cell_ids[dims == dim, round_idx] = cell_hash * self.rounds + round_idx
        return matrix_to_list_array(cell_ids)

    def linked_pairs(
        self, cell_id: int, tile: pa.Table, low: np.ndarray, high: np.ndarray
    ) -> Pairs:
        """Match rows ``low`` against ``high``, skipping pairs that shared a cell in a prior round."""
        vectors = tile["vector"].combine_chunks()
        matrix = _rescale_rows(to_matrix(vectors, len(vectors[0])))
        norms = np.linalg.norm(matrix, axis=1)
        projected = (
            self._directions(0, self.projections, matrix.shape[1]) @ matrix.T / norms
        )
        collisions = self.count_collisions(projected[:, low], projected[:, high])
        left, right = np.divmod(
            np.flatnonzero(collisions >= self.min_collisions), len(high)
        )
        left, right = low[left], high[right]
        for round_idx in range(cell_id % self.rounds):
            hashes = self._signs(matrix, round_idx)
            is_new_pair = hashes[left] != hashes[right]
            left = left[is_new_pair]
            right = right[is_new_pair]
        is_match = (
            _pair_dot_products(matrix, left, right) / (norms[left] * norms[right])
            >= self.threshold
        )
        return left[is_match], right[is_match]

    def count_collisions(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Count the projections (input rows) in which each point falls in each query's window."""
        counts = np.zeros((queries.shape[1], points.shape[1]), np.uint8)
        rank_dtype = np.min_scalar_type(2 * points.shape[1])
        ranks = np.empty(points.shape[1], rank_dtype)
        for centres, projection in zip(queries, points):
            order = np.argsort(projection)
            ranks[order] = np.arange(len(order))
            bounds = [centres - self.half_window, centres + self.half_window]
            start, stop = np.searchsorted(projection[order], bounds).astype(rank_dtype)[
                ..., None
            ]
            # Ranks below the window underflow to large unsigned values and fail the comparison.
            counts += (ranks - start < stop - start).view(np.uint8)
        return counts

    def _signs(self, matrix: np.ndarray, round_idx: int) -> np.ndarray:
        hyperplanes = self._directions(1 + round_idx, self.cell_bits, matrix.shape[1])
        return (matrix @ hyperplanes.T > 0) @ (1 << np.arange(self.cell_bits))

    def _directions(self, stream_id: int, count: int, dim: int) -> np.ndarray:
        return np.random.default_rng([self.seed, stream_id]).standard_normal(
            (count, dim)
        )


def find_embedding_duplicates(
    embeddings_df: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    projections: int = 64,
    cell_rows: int = 1024,
    seed: int = 42,
) -> DataFrame:
    """Cluster rows (``vec_id``, ``embedding``) whose cosine similarity is at least ``threshold``.

    Returns, for each row, ``vec_id``, ``n_links`` (number of direct matches), ``component_id``
    (smallest ID in its connected component) and ``kept`` (whether that is the row's own ID). There
    are no false positives. See :class:`LshSearch` for the parameters.

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, never match.
    Neither do rows with a null ID or vectors of different dimensions. Duplicate rows match each
    other, and rows with the same ID belong to the same component.
    """
    vector = F.col("embedding")
    is_comparable = F.col("vec_id").isNotNull() & _is_finite_nonzero(vector)
    vectors_df = embeddings_df.select(
        F.col("vec_id").alias("id"),
        F.when(is_comparable, fingerprint(vector)).alias("fingerprint"),
        vector.alias("vector"),
    )
    lsh = LshSearch(
        embeddings_df.count(), threshold, recall, projections, cell_rows, seed
    )
    cell_ids = F.arrow_udf(lsh.cells, "array<bigint>")("vector")
    clusters_df = cluster_similar_rows(
        vectors_df,
        SimilaritySearch("vector", cell_ids, F.lit(1), 2 * cell_rows, lsh.linked_pairs),
    )
    is_kept = F.col("id").eqNullSafe(F.col("component_id"))
    return clusters_df.select(
        F.col("id").alias("vec_id"), "n_links", "component_id", is_kept.alias("kept")
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return is_finite & F.exists(vector, lambda x: x != 0)


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two to avoid over/underflow when squaring."""
    matrix = matrix.astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _pair_dot_products(
    matrix: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    dot_products = np.empty(len(left))
    chunk_size = max(1, _VALUES_PER_CHUNK // matrix.shape[1])
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        dot_products[chunk] = np.einsum(
            "ij,ij->i", matrix[left[chunk]], matrix[right[chunk]]
        )
    return dot_products
