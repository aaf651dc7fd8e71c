"""Split CSV files into records using multiple tasks per file, with multiline field support.

Spark assigns each task a byte range of whole lines. Whether a range starts inside a quoted field
depends on all preceding data, so the first pass computes each range's quote state transition and
the driver applies those transitions in order. The second pass then splits the records. Only
fragments of records that span ranges or batches are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from labelmill.cluster import collect_bounded

# Allows about 250 TB of input at Spark's default split size of 128 MB.
MAX_RANGES = 2_000_000
MAX_RECORD_BYTES = 256 * 1024**2

_RANGE_STATS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        **dict.fromkeys(("start", "size", "lines", "bytes", "header_line"), pa.int64()),
        "ends_inside": pa.list_(pa.bool_()),
        "header": pa.binary(),
    }
)

# Match a line that ends inside a quoted field, given that it starts outside (OPENS) or inside (STAYS).
_QUOTED_TEXT_PATTERN = r'(?:[^"]|"")*'
_OPENS_QUOTE_PATTERN = (
    rf'(?:(?:"{_QUOTED_TEXT_PATTERN}"|[^",][^,]*)?,)*"{_QUOTED_TEXT_PATTERN}'
)
_STAYS_IN_QUOTE_PATTERN = rf'{_QUOTED_TEXT_PATTERN}(?:",{_OPENS_QUOTE_PATTERN})?'

_BYTE_ORDER_MARK_BYTES = 3


@dataclass
class FileLayout:
    """File metadata collected by the first pass.

    Attributes:
        header: The first record, which must be within the first range; None if there is none.
        header_line: The 1-based line number on which the header starts.
        open_line: The number of the last line, if it has no line terminator.
        ranges: Maps each range's start offset to (starts inside quotes, preceding line count).
    """

    header: bytes | None
    header_line: int | None
    open_line: int | None = None
    ranges: dict[int, tuple[bool, int]] = field(default_factory=dict)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as bytes, without LF or BOM, along with their ``file`` and range ``start``."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.expr("replace(_metadata.file_path, ':///', ':/')").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_size").alias("size"),
        F.col("value").cast("binary").alias("content"),
    )


def scan_file_layouts(lines_df: DataFrame) -> dict[str, FileLayout]:
    """Run the first pass and return the layout of each non-empty file, ordered by path."""
    range_stats = lines_df.mapInArrow(
        _compute_range_stats, from_arrow_schema(_RANGE_STATS_SCHEMA)
    )
    range_stats = collect_bounded(
        range_stats, MAX_RANGES, "CSV byte ranges"
    ).to_pylist()
    layouts = {}
    for file, ranges in groupby(
        sorted(range_stats, key=itemgetter("file", "start")), itemgetter("file")
    ):
        in_quotes, line_count, byte_count = False, 0, 0
        for stats in ranges:
            layout = layouts.setdefault(
                file, FileLayout(stats["header"], stats["header_line"])
            )
            layout.ranges[stats["start"]] = in_quotes, line_count
            in_quotes = stats["ends_inside"][in_quotes]
            line_count = line_count + stats["lines"]
            byte_count = byte_count + stats["bytes"]
        if stats["size"] - byte_count - (line_count - 1) in (0, _BYTE_ORDER_MARK_BYTES):
            layout.open_line = line_count
    return layouts


def split_records(
    lines_df: DataFrame, layouts: dict[str, FileLayout], headers: list[bytes]
) -> DataFrame:
    """Run the second pass and return each data record's ``content`` and starting ``line``.

    ``file_no`` and ``header_no`` are indices into ``layouts`` and ``headers``. A row is a record
    fragment unless both ``opens`` and ``closes`` are true; see :func:`merge_record_fragments`.
    """
    header_indices = {header: index for index, header in enumerate(headers)}
    indices_by_file = {
        file: (i, header_indices[layouts[file].header])
        for i, file in enumerate(layouts)
    }

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, start, _), chunks in _group_lines_by_range(batches):
            layout = layouts[file]
            in_quotes, line_offset = layout.ranges[start]
            header_end = layout.header_line + layout.header.count(b"\n")
            for _, content in chunks:
                quote_states = _ends_inside_quotes(content)[int(in_quotes)]
                fragments = _build_record_fragments(
                    content, in_quotes, quote_states, line_offset, layout.open_line
                )
                fragments = fragments.filter(pc.greater(fragments["line"], header_end))
                for name, index in zip(("file_no", "header_no"), indices_by_file[file]):
                    fragments = fragments.append_column(
                        name, pa.repeat(index, len(fragments))
                    )
                yield fragments
                in_quotes = quote_states[-1]
                line_offset = line_offset + len(content)

    schema = "line bigint, content binary, opens boolean, closes boolean"
    return lines_df.mapInArrow(
        split_partition, f"{schema}, file_no bigint, header_no bigint"
    )


def merge_record_fragments(fragments_df: DataFrame) -> DataFrame:
    """Reassemble records by grouping each fragment with the most recent opening fragment.

    Fragments that start beyond ``MAX_RECORD_BYTES`` are dropped, leaving the quote unclosed, so
    that the file is rejected instead of being aggregated in a single task.
    """
    file_window = Window.partitionBy("file_no").orderBy("line")
    size = F.length("content")
    size_before = (
        F.sum(size).over(Window.partitionBy("file_no", "first").orderBy("line")) - size
    )
    fragment = F.struct("line", F.col("content").cast("string").alias("text"))
    sorted_texts = F.sort_array(F.collect_list(fragment))["text"]
    return (
        fragments_df.withColumn(
            "first", F.max(F.when(F.col("opens"), F.col("line"))).over(file_window)
        )
        .withColumn("size_before", size_before)
        .where(F.col("size_before") <= MAX_RECORD_BYTES)
        .groupBy("file_no", "header_no", "first")
        .agg(F.array_join(sorted_texts, "\n").cast("binary").alias("content"))
        .withColumnRenamed("first", "line")
    )


def _group_lines_by_range(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Group a partition's lines into chunks keyed by (file, range start, file size)."""

    def iter_chunks() -> Iterator[tuple[tuple, pa.Array]]:
        for batch in batches:
            run_ends = [
                pc.run_end_encode(batch[name]).run_ends for name in ("file", "start")
            ]
            for first, stop in pairwise([0, *np.union1d(*run_ends).tolist()]):
                key = tuple(
                    batch[name][first].as_py() for name in ("file", "start", "size")
                )
                yield key, batch["content"][first:stop]

    return groupby(iter_chunks(), itemgetter(0))


def _compute_range_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file, start, size), chunks in _group_lines_by_range(batches):
        stats = {"file": file, "start": start, "size": size, "lines": 0, "bytes": 0}
        end_states, header_fragments, in_header = [False, True], [], start == 0
        for _, content in chunks:
            quote_states = _ends_inside_quotes(content)
            if in_header:
                fragments = _build_record_fragments(
                    content,
                    end_states[0],
                    quote_states[int(end_states[0])],
                    stats["lines"],
                )
                header_fragments += fragments[:1].to_pylist()
                in_header = not (header_fragments and header_fragments[-1]["closes"])
            end_states = [
                bool(quote_states[int(in_quotes), -1]) for in_quotes in end_states
            ]
            stats["lines"] += len(content)
            stats["bytes"] += pc.sum(pc.binary_length(content)).as_py()
        if header_fragments:
            stats["header"] = b"\n".join(
                fragment["content"] for fragment in header_fragments
            )
            stats["header_line"] = header_fragments[0]["line"]
        yield pa.RecordBatch.from_pylist(
            [{**stats, "ends_inside": end_states}], _RANGE_STATS_SCHEMA
        )


def _ends_inside_quotes(lines: pa.Array) -> np.ndarray:
    """Return whether each line ends inside quotes, for both possible initial states.

    Row 0 assumes the first line starts outside quotes, and row 1 inside. Each line preserves the
    quote state, toggles it, or resets it to a value independent of the previous state.
    """
    opens_quote, stays_in_quote = (
        pc.match_substring_regex(lines, rf"\A{pattern}\z").to_numpy(
            zero_copy_only=False
        )
        for pattern in (_OPENS_QUOTE_PATTERN, _STAYS_IN_QUOTE_PATTERN)
    )
    toggle_parity = np.logical_xor.accumulate(opens_quote & ~stays_in_quote)
    last_reset = np.maximum.accumulate(
        np.where(opens_quote == stays_in_quote, np.arange(len(lines)), -1)
    )
    return toggle_parity ^ np.where(
        last_reset < 0, [[False], [True]], (opens_quote ^ toggle_parity)[last_reset]
    )


def _build_record_fragments(
    lines: pa.Array,
    starts_in_quotes: bool,
    quote_states: np.ndarray,
    line_offset: int,
    unterminated_line: int | None = None,
) -> pa.RecordBatch:
    """Concatenate the lines of each record and strip the CR of a terminating CRLF."""
    boundaries = np.union1d([0, len(lines)], np.flatnonzero(~quote_states) + 1)
    content = pc.binary_join(
        pa.ListArray.from_arrays(boundaries, lines), pa.scalar(b"\n", lines.type)
    )
    opens = (boundaries[:-1] > 0) | (not starts_in_quotes)
    closes = ~quote_states[boundaries[1:] - 1]
    has_crlf = pc.and_(
        pc.ends_with(content, "\r"),
        closes & (line_offset + boundaries[1:] != unterminated_line),
    )
    content = pc.if_else(has_crlf, pc.binary_slice(content, 0, -1), content)
    columns = {
        "line": line_offset + boundaries[:-1] + 1,
        "content": content,
        "opens": opens,
        "closes": closes,
    }
    return pa.record_batch(columns).filter(
        (pc.binary_length(content).to_numpy() > 0) | ~opens
    )
