"""Arrow and NumPy helpers for processing text within a task, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 4 * 1024**2

# The two multipliers of the SplitMix64 finalizer.
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
).view(np.int64)


def text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to blocks of texts, treating null as empty."""

    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(block) for _, block in iter_text_blocks(texts)])

    return F.arrow_udf(apply_to_blocks, return_type)


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield ``(slice, block)`` for whole texts that start within ``block_bytes`` of each other."""
    texts = texts.fill_null("")
    starts = find_run_starts(get_string_buffers(texts)[1][:-1] // block_bytes)
    for start, stop in zip(starts, [*starts[1:], len(texts)]):
        yield slice(start, stop), texts[start:stop]
    # Python workers are reused, and would otherwise hold this memory while other tasks run.
    pa.default_memory_pool().release_unused()


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string array, which must not contain nulls."""
    offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(strings).to_numpy(), dtype=np.int64)]
    )
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    offset_dtype = (
        np.int64 if strings.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    start_offset = np.frombuffer(
        strings.buffers()[1], offset_dtype, strings.offset + 1
    )[-1]
    return (
        np.frombuffer(strings.buffers()[2], np.uint8, offsets[-1], start_offset),
        offsets,
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from a data buffer and the byte offsets of its values."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the words in order, with each word's text index."""
    return flatten_non_empty(pc.ascii_split_whitespace(texts))


def flatten_non_empty(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten the lists and return the non-empty strings, with each string's parent list index."""
    values = lists.flatten()
    parent_indices = np.repeat(np.arange(len(lists)), lists.value_lengths())
    is_non_empty = pc.binary_length(values).to_numpy() > 0
    return values.filter(is_non_empty), parent_indices[is_non_empty]


def dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in first-seen order, and each value's dictionary index."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty string, reading all its bytes in 8-byte chunks."""
    data, offsets = get_string_buffers(strings)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    int64_windows = np.ndarray(len(data) + 1, "<i8", padded, strides=(1,))
    starts, lengths = offsets[:-1], np.diff(offsets)
    hashes = (
        mix_hash64(int64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths
    )

    long_indices = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_indices] - 1) // 8
    string_indices = np.repeat(long_indices, extra_chunk_counts)
    chunk_offsets = 8 * ranges(np.ones_like(extra_chunk_counts), extra_chunk_counts)
    masks = _LOW_BYTE_MASKS[np.minimum(lengths[string_indices] - chunk_offsets, 8)]
    chunks = int64_windows[starts[string_indices] + chunk_offsets] & masks
    np.add.at(hashes, string_indices, mix_hash64(chunks + mix_hash64(chunk_offsets)))
    return mix_hash64(hashes)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that decorrelates 64-bit integers."""
    bits = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _SPLITMIX_MULTIPLIERS):
        bits ^= bits >> shift
        bits *= multiplier
    bits ^= bits >> 31
    return bits.view(np.int64)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate. Much faster than ``np.unique`` on high-cardinality integers."""
    values = np.sort(values)
    return values[find_run_starts(values)]
