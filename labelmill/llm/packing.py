"""Pack token chunks into training sequences using shortest-pack-first (Krell et al., 2021).

The algorithm runs on the histogram of chunk lengths, whose size depends on the sequence length
rather than the corpus size. It produces length patterns and the number of sequences per pattern.
Chunks are then ranked within each length, and a join maps each rank to a sequence and offset.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelmill.cluster import collect_bounded, create_local_dataframe
from labelmill.llm.columns import unique_column_name, expand_struct
from labelmill.llm.frames import materialize
from labelmill.llm.token_pieces import TOKEN_ID_DTYPE

MAX_SLICES = 2**16
MIN_SLICE_ROWS = 256

PackingPattern = tuple[int, ...]


def shortest_pack_first(
    histogram: Mapping[int, int], max_length: int
) -> Counter[PackingPattern]:
    """Return the number of sequences per packing pattern for a histogram of chunk lengths.

    Chunks are placed longest first, each into the shortest pack with enough room, or into a new
    pack if none fits. Packs with the same pattern are updated in bulk, so large counts add no cost.
    """
    packs: list[tuple[int, PackingPattern, int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0][0] + length <= max_length:
            pack_length, pattern, count = heapq.heappop(packs)
            num_placed = min(count, remaining)
            heapq.heappush(
                packs, (pack_length + length, (*pattern, length), num_placed)
            )
            if count > num_placed:
                heapq.heappush(packs, (pack_length, pattern, count - num_placed))
            remaining -= num_placed
        while remaining:
            chunks_per_pack = min(max_length // length, remaining)
            count, remaining = divmod(remaining, chunks_per_pack)
            heapq.heappush(
                packs, (chunks_per_pack * length, (length,) * chunks_per_pack, count)
            )
    patterns: Counter[PackingPattern] = Counter()
    for _, pattern, count in sorted(packs, reverse=True):
        patterns[pattern] += count
    return patterns


def pack_pieces(chunks: DataFrame, max_length: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, both zero-based and without gaps.

    ``chunks`` must have ``doc_id``, ``start`` and a ``length`` from 1 to ``max_length``; any other
    length raises an error. Every row is assigned, including duplicates and rows with a null ID.
    The assignment is deterministic and independent of row order and partitioning.
    """
    chunks = materialize(chunks, "pieces")
    length_counts = collect_bounded(
        chunks.groupBy("length").count(), max_length, "piece lengths"
    )
    histogram = dict(zip(*length_counts.to_pydict().values()))
    if not all(length in range(1, max_length + 1) for length in histogram):
        raise ValueError(f"Every piece needs a length from 1 to {max_length}")
    slots = list(
        _iter_pattern_slots(shortest_pack_first(histogram, max_length), histogram)
    )

    # Each slot is a range of ranks. Replicating it into every bin it overlaps turns the range join
    # into an equi-join, using a lookup table with at most twice as many rows as there are slots.
    bin_width = sum(histogram.values()) // max(len(slots), 1) + 1
    binned_slots = create_local_dataframe(
        chunks.sparkSession,
        [
            (bin_id, start_rank, stop_rank, *position)
            for start_rank, stop_rank, *position in slots
            for bin_id in range(
                start_rank // bin_width, (stop_rank - 1) // bin_width + 1
            )
        ],
        "bin bigint, first bigint, stop bigint, sequence_id bigint, offset bigint",
    )
    rank_col = unique_column_name(chunks, "rank")
    slot_col = unique_column_name(chunks, "slot")
    rank, slot = F.col(rank_col), F.col(slot_col)
    assigned = _rank_by_length(chunks, histogram, rank_col).join(
        F.broadcast(binned_slots.select(F.struct("*").alias(slot_col))),
        (slot["bin"] == F.floor(rank / bin_width))
        & (slot["first"] <= rank)
        & (rank < slot["stop"]),
    )
    sequence_id = (slot["sequence_id"] + rank - slot["first"]).alias("sequence_id")
    position = F.struct(sequence_id, slot["offset"].alias("offset"))
    return expand_struct(assigned, position).drop(rank_col, slot_col)


def assemble_sequences(
    packed_chunks: DataFrame, max_length: int, pad_id: int
) -> DataFrame:
    """Concatenate the ``token_ids`` of packed chunks into one training row per ``sequence_id``.

    ``token_ids`` is padded to ``max_length``. ``doc_ids`` and ``lengths`` list the chunks in order,
    so that attention can be masked at chunk boundaries. ``n_tokens`` is the sum of the lengths.
    """
    chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(chunks.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.rpad(token_ids, TOKEN_ID_DTYPE.itemsize * max_length, padding).alias(
                "token_ids"
            ),
            "n_tokens",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _iter_pattern_slots(
    patterns: Counter[PackingPattern], histogram: Mapping[int, int]
) -> Iterator[tuple[int, ...]]:
    """Yield ``(start_rank, stop_rank, first_sequence_id, offset)`` for each pattern slot."""
    lengths = sorted(histogram)
    next_rank = dict(
        zip(lengths, accumulate((histogram[n] for n in lengths), initial=0))
    )
    for (pattern, count), first_sequence_id in zip(
        patterns.items(), accumulate(patterns.values(), initial=0)
    ):
        for length, offset in zip(pattern, accumulate(pattern, initial=0)):
            yield next_rank[length], next_rank[
                length
            ] + count, first_sequence_id, offset
            next_rank[length] += count


def _rank_by_length(
    chunks: DataFrame, histogram: Mapping[int, int], output_col: str
) -> DataFrame:
    """Assign each chunk a global zero-based rank, ordered by ascending length.

    To avoid skew, common lengths such as the maximum are hash-partitioned into slices. Each slice
    is ranked in its own task and offset by the total size of the preceding slices.
    """
    spark = chunks.sparkSession
    slice_col = unique_column_name(chunks, "slice")
    rows_per_slice = max(MIN_SLICE_ROWS, sum(histogram.values()) // MAX_SLICES + 1)
    lengths = sorted(histogram)
    slice_counts = [histogram[length] // rows_per_slice + 1 for length in lengths]

    def join_lookup(
        df: DataFrame, lookup_rows: Iterator[tuple], schema: str, join_key: str
    ) -> DataFrame:
        lookup_df = create_local_dataframe(
            spark, lookup_rows, f"key bigint, {schema}"
        ).select(F.struct("*"))
        return df.join(
            F.broadcast(lookup_df.toDF(output_col)),
            F.col(join_key) == F.col(output_col)["key"],
        )

    slice_ranges = zip(lengths, accumulate(slice_counts, initial=0), slice_counts)
    slice_id = F.col(output_col)["first"] + F.pmod(
        F.xxhash64("doc_id", "start"), F.col(output_col)["slices"]
    )
    sliced = join_lookup(chunks, slice_ranges, "first bigint, slices bigint", "length")
    sliced = sliced.withColumn(slice_col, slice_id).drop(output_col)
    slice_sizes = collect_bounded(
        sliced.groupBy(slice_col).count(), sum(slice_counts), "slices"
    )
    slice_ids, slice_sizes = slice_sizes.sort_by(slice_col).to_pydict().values()
    rank_in_slice = (
        F.row_number().over(Window.partitionBy(slice_col).orderBy("doc_id", "start"))
        - 1
    )
    slice_offsets = zip(slice_ids, accumulate(slice_sizes, initial=0))
    ranked = join_lookup(sliced, slice_offsets, "first bigint", slice_col)
    return ranked.withColumn(
        output_col, F.col(output_col)["first"] + rank_in_slice
    ).drop(slice_col)
