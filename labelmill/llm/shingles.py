"""Convert documents to word shingle sets, globally ordered by ascending document frequency.

A shingle unique to one document cannot contribute to any overlap, so it is only counted. Shingles
that occur in exactly the same documents, such as those of a copied passage, are equivalent in every
comparison, so they are merged into one weighted *run*. Both optimizations keep overlaps exact and
reduce a set from hundreds of shingles to a few runs.

Document frequencies are computed in a single shuffle with map-side aggregation. Each block of
documents emits each distinct shingle once, along with a *holder* id that identifies the set of
documents in the block containing it. This limits skew: a shingle that occurs in a third of the
corpus adds one entry per block to its bucket, rather than one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.llm import batches
from labelmill.llm.batches import ranges, find_run_starts, mix_hash64
from labelmill.llm.frames import materialize

MIN_BUCKETS = 512
TEXT_BYTES_PER_BUCKET = 8 * 1024**2

_BLOCK_BYTES = 2 * 1024**2
_FIELDS_PER_ENTRY = 4
_BYTES_PER_ENTRY = 8 * _FIELDS_PER_ENTRY
_MEMBER_COLUMNS = ("holder", "row", "doc_id", "n_shingles")
_RUN_COLUMNS = ("holder", "frequency", "run", "anchor")
_UNPACKED_COLUMNS = (*_MEMBER_COLUMNS, *_RUN_COLUMNS[1:])


def build_ordered_shingle_sets(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Return a unique ``row`` id, the ``doc_id`` and the shingle set of each document.

    Every document must have an id. ``n_shingles`` is the set size, and ``shared`` is the number of
    its shingles that also occur in another document. ``runs`` lists the shared shingles in global
    order. Each run has a ``frequency`` (document frequency), a ``run`` id, a ``weight`` (number of
    shingles) and an ``anchor`` (the lowest row id that contains it).
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = max(MIN_BUCKETS, text_bytes // TEXT_BYTES_PER_BUCKET)

    def pack_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            row_ids = batch["row"].to_numpy()
            doc_ids = batch["doc_id"].to_numpy()
            for block, texts in batches.iter_text_blocks(batch["text"], _BLOCK_BYTES):
                yield _pack_block(
                    row_ids[block], doc_ids[block], texts, shingle_size, num_buckets
                )

    # Sort first so that row ids and blocks are deterministic across task retries.
    indexed_docs = (
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("row", F.monotonically_increasing_id() + 1)
    )
    unpacked = (
        indexed_docs.mapInArrow(pack_partition, "bucket bigint, entries binary")
        .groupBy("bucket")
        .applyInArrow(
            _unpack_bucket, ", ".join(f"{name} bigint" for name in _UNPACKED_COLUMNS)
        )
    )
    aggregated = materialize(
        unpacked.groupBy(*_UNPACKED_COLUMNS).agg(F.count("*").alias("weight")),
        "shingle-runs",
    )
    members = aggregated.filter(F.col("row").isNotNull()).select(*_MEMBER_COLUMNS)
    runs = aggregated.filter(F.col("run").isNotNull()).select(
        "holder", F.struct("frequency", "run", "weight", "anchor").alias("run")
    )
    return (
        members.join(runs, "holder", "left")
        .groupBy("row", "doc_id", "n_shingles")
        .agg(
            F.coalesce(F.sum("run.weight"), F.lit(0)).alias("shared"),
            F.sort_array(F.collect_list("run")).alias("runs"),
        )
    )


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of each word shingle and the index of its source text.

    ASCII letters are lowercased. A text with fewer than ``shingle_size`` words yields one shingle,
    and a text with no words yields none.
    """
    words, text_indices = batches.split_words(pc.ascii_lower(texts))
    word_counts = np.bincount(text_indices, minlength=len(texts))
    padded_hashes = np.zeros(len(words) + shingle_size * len(texts), np.int64)
    padded_hashes[np.arange(len(words)) + shingle_size * text_indices] = (
        batches.hash_strings(words)
    )
    hashes = padded_hashes[:-shingle_size]
    for offset in range(1, shingle_size):
        hashes = mix_hash64(hashes) + padded_hashes[offset : offset - shingle_size]
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    starts = np.cumsum(word_counts + shingle_size) - word_counts - shingle_size
    return hashes[ranges(starts, shingle_counts)], np.repeat(
        np.arange(len(texts)), shingle_counts
    )


def _pack_block(
    row_ids: np.ndarray,
    doc_ids: np.ndarray,
    texts: pa.Array,
    shingle_size: int,
    num_buckets: int,
) -> pa.RecordBatch:
    """Serialize a block as one row per bucket, plus one row mapping holders to their documents.

    Each shingle entry contains the hash, the first row with that shingle, and the count and
    checksum of the remaining rows. The holder id is the first row id plus that checksum.
    """
    hashes, text_indices = _postings(*hash_shingles(texts, shingle_size))
    starts = find_run_starts(hashes)
    other_counts = np.diff(starts, append=len(hashes)) - 1
    first_indices = text_indices[starts]
    row_hashes = mix_hash64(row_ids)
    checksums = (
        np.add.reduceat(row_hashes[text_indices], starts) - row_hashes[first_indices]
    )

    shared = np.flatnonzero(other_counts)
    holder_ids, representatives = np.unique(
        row_ids[first_indices[shared]] + checksums[shared], return_index=True
    )
    sizes = other_counts[shared[representatives]] + 1
    member_indices = np.concatenate(
        [
            np.arange(len(row_ids)),
            text_indices[ranges(starts[shared[representatives]], sizes)],
        ]
    )
    doc_fields = np.stack(
        [row_ids, doc_ids, np.bincount(text_indices, minlength=len(row_ids))]
    )
    members = np.vstack(
        [
            np.concatenate([row_ids, np.repeat(holder_ids, sizes)]),
            doc_fields[:, member_indices],
        ]
    )

    # Sort by row within each bucket so that entries compress to little more than their hashes.
    bucket_ids = hashes[starts] % num_buckets
    order = np.argsort(bucket_ids * len(row_ids) + first_indices)
    entries = np.stack(
        [
            hashes[starts[order]],
            row_ids[first_indices[order]],
            other_counts[order],
            checksums[order],
        ]
    )
    bucket_starts = find_run_starts(bucket_ids[order])
    keys = np.concatenate([-row_ids[:1], bucket_ids[order[bucket_starts]]])
    counts = np.append(len(member_indices), np.diff(bucket_starts, append=len(order)))
    payloads = _serialize_entries(np.hstack([members, entries]), counts)
    return pa.record_batch({"bucket": keys, "entries": payloads})


def _serialize_entries(entries: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Serialize entries into binary payloads of ``counts`` entries each.

    On a large corpus there is nearly one payload per entry.
    """
    values = np.empty(entries.size, np.int64)
    for field, indices in zip(entries, _iter_field_indices(counts)):
        values[indices] = field
    return batches.to_binary_array(
        values, _BYTES_PER_ENTRY * np.append(0, np.cumsum(counts))
    )


def _deserialize_entries(payloads: pa.Array) -> np.ndarray:
    data, offsets = batches.get_string_buffers(payloads)
    values = data.view(np.int64)
    counts = np.diff(offsets) // _BYTES_PER_ENTRY
    return np.stack([values[indices] for indices in _iter_field_indices(counts)])


def _iter_field_indices(counts: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the buffer indices of each field. Each payload uses a columnar layout."""
    base_indices = ranges(_FIELDS_PER_ENTRY * (np.cumsum(counts) - counts), counts)
    stride = np.repeat(counts, counts)
    return (base_indices + field * stride for field in range(_FIELDS_PER_ENTRY))


def _postings(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort (hash, text index) pairs. ``text_indices`` must already be ascending."""
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    text_indices = text_indices[order]
    is_new = np.ones(len(order), bool)
    is_new[1:] = (hashes[1:] != hashes[:-1]) | (text_indices[1:] != text_indices[:-1])
    return hashes[is_new], text_indices[is_new]


def _unpack_bucket(key: tuple, packed: pa.Table) -> pa.Table:
    """Return one row per holder of each shared shingle. Member rows (negative keys) pass through."""
    entries = _deserialize_entries(packed["entries"].combine_chunks())
    if key[0].as_py() < 0:
        columns = dict(zip(_MEMBER_COLUMNS, entries))
    else:
        columns = dict(zip(_RUN_COLUMNS, _find_shared_shingles(entries)))
    null_column = pa.nulls(len(columns["holder"]), pa.int64())
    return pa.table(
        {name: columns.get(name, null_column) for name in _UNPACKED_COLUMNS}
    )


def _find_shared_shingles(entries: np.ndarray) -> list[np.ndarray]:
    """Return the holder, frequency, run and anchor columns for shingles in multiple documents.

    The run id is the checksum of all rows that contain the run's shingles.
    """
    hashes, first_rows, other_counts, checksums = entries.take(
        np.argsort(entries[0]), axis=1
    )
    starts = find_run_starts(hashes)
    sizes = np.diff(starts, append=len(hashes))
    frequencies = np.add.reduceat(other_counts, starts) + sizes
    run_ids = np.add.reduceat(mix_hash64(first_rows) + checksums, starts)
    anchors = np.minimum.reduceat(first_rows, starts)
    is_shared = frequencies > 1
    holder_ids = (first_rows + checksums)[np.repeat(is_shared, sizes)]
    return [
        holder_ids,
        *(
            np.repeat(column[is_shared], sizes[is_shared])
            for column in (frequencies, run_ids, anchors)
        ),
    ]
