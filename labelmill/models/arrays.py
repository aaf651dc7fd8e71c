"""Small helpers for the Arrow lists and NumPy matrices that tasks work on."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

# What a task works on at once. Its temporary arrays are some tens of times as large.
SLICE_BYTES = 2 * 1024**2

# The vectors or logits that a task computes at once. They can be far larger than their texts.
RESULT_BYTES = 1024**2


def slice_by_size(rows: pa.Array, sizes: np.ndarray, limit: int) -> Iterator[pa.Array]:
    """All ``rows`` in order, in runs whose ``sizes`` exceed ``limit`` by one row at most."""
    run = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    for first, stop in pairwise([*np.flatnonzero(np.diff(run, prepend=-1)), len(rows)]):
        yield rows[first:stop]


def iter_text_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A task's whole texts, none of them null, about ``SLICE_BYTES`` at a time."""
    for texts in batches:
        yield from slice_by_size(texts, pc.binary_length(texts).to_numpy(), SLICE_BYTES)
    # Workers outlive their tasks, and Arrow would keep what the slices needed.
    pa.default_memory_pool().release_unused()


def iter_result_slices(batches: Iterator[pa.Array], width: int) -> Iterator[pa.Array]:
    """A task's rows, so many at a time that ``width`` doubles for each fill ``RESULT_BYTES``."""
    for rows in batches:
        yield from slice_by_size(rows, np.full(len(rows), 8 * width), RESULT_BYTES)


def to_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """The non-null lists, which all have ``dimension`` numbers, as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray, missing: pa.Array | None = None
) -> pa.ListArray:
    """``values`` cut into consecutive lists. Lists marked ``missing`` are null."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return pa.ListArray.from_arrays(offsets, values, mask=missing)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """One list per row of a matrix."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def matrix_to_nested_lists(
    matrix: np.ndarray, widths: Sequence[int], missing: pa.Array | None = None
) -> pa.ListArray:
    """Each row of a matrix as a list of lists with the given ``widths``.

    ``missing`` marks further, null rows of the result, for which the matrix has no row.
    """
    parts = to_list_array(matrix.ravel(), np.tile(widths, len(matrix)))
    if missing is None:
        return to_list_array(parts, np.full(len(matrix), len(widths)))
    present = ~missing.to_numpy(zero_copy_only=False)
    return to_list_array(parts, present * len(widths), missing)


def list_offsets_and_lengths(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Where each list starts among the flattened values, and how long it is."""
    lengths = lists.value_lengths().to_numpy()
    return np.cumsum(lengths) - lengths, lengths


def truncate_lists(lists: pa.ListArray, limit: int) -> pa.ListArray:
    """Non-empty lists cut down to ``limit`` values: their leading ones, and always the last."""
    starts, lengths = list_offsets_and_lengths(lists)
    kept_lengths = np.minimum(lengths, limit)
    kept = (
        pc.list_slice(lists, 0, limit)
        .flatten()
        .to_numpy(zero_copy_only=False, writable=True)
    )
    kept[np.cumsum(kept_lengths) - 1] = lists.flatten().to_numpy()[starts + lengths - 1]
    return to_list_array(kept, kept_lengths)


def iter_padded_batches(
    lists: pa.ListArray, batch_size: int, filler: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Batches of id lists: their positions, their ids filled up on the right, and their mask.

    Lists of similar length share a batch, so little is padded.
    """
    values, (starts, lengths) = lists.flatten().to_numpy(), list_offsets_and_lengths(
        lists
    )
    by_length = np.argsort(lengths, kind="stable")
    for rows in np.split(by_length, range(batch_size, len(lists), batch_size)):
        places = np.arange(lengths[rows[-1]])
        mask = places < lengths[rows, None]
        ids = np.where(
            mask, values.take(starts[rows, None] + places, mode="clip"), filler
        )
        yield rows, ids.astype(np.int64), mask.astype(np.int64)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Each row of scores as probabilities."""
    odds = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def cross_entropy(logits: np.ndarray, classes: np.ndarray) -> tuple[float, np.ndarray]:
    """The rows' mean cross-entropy, and its gradient for each logit."""
    true = np.arange(len(classes)), classes
    log_chances = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    errors = np.exp(log_chances)
    errors[true] -= 1
    return -log_chances[true].mean(), errors / len(classes)


def to_parquet_bytes(table: pa.Table) -> bytes:
    """The content of a Parquet file that holds ``table``."""
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink)
    return sink.getvalue().to_pybytes()


def from_parquet_bytes(content: bytes) -> pa.Table:
    """The inverse of :func:`to_parquet_bytes`."""
    return pq.read_table(pa.BufferReader(content))
