"""Read and write UTF-8 CSV with a header row, doubled-quote escaping and multiline fields.

The reader takes one file, or a folder of part files with the same columns, and fails on any
malformed input. To quarantine malformed files and continue with the rest, see
:mod:`labelmill.sources.deliveries`.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.cluster import (
    create_local_dataframe,
    new_staging_path,
    session_setting,
    small_batches,
    materialize_table,
)
from labelmill.functions.text import NULL_MARKERS, null_if_missing
from labelmill.sources import csv_ranges, files
from labelmill.sources.csv_format import (
    BAD_ENCODING,
    find_first_error,
    is_valid_record,
    raw_fields,
    unquote_field,
)
from labelmill.sources.csv_ranges import FileLayout
from labelmill.sources.scans import repartition_small_scan

LABELLED_COLUMNS = ("text", "label")
UNLABELLED_COLUMNS = ("text", "id")

_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_LINE_BITS = 40
_EXPORT_ENTRY_PATTERN = re.compile(r"\.?(part-.*\.csv|_SUCCESS)(\.crc)?|_temporary")


class MalformedCsvError(ValueError):
    """Raised when a CSV file fails validation. The entire file is rejected."""

    def __init__(
        self, file: str, fault: str, line: int | None = None, detail: str = ""
    ) -> None:
        location = "" if line is None else f" on line {line}"
        super().__init__(f"{unquote(file)}{detail} is refused: {fault}{location}")
        self.fault, self.line = fault, line


def read_csv(
    spark: SparkSession,
    path: str,
    required_columns: Sequence[str] = (),
    casts: Mapping[str, str] | None = None,
    null_markers: Sequence[str] = NULL_MARKERS,
    order_as: str | None = None,
) -> DataFrame:
    """Read CSV by column name. Values remain verbatim strings unless ``casts`` specifies a type.

    Empty fields, ``null_markers`` and the missing fields of a short record become null. If
    ``order_as`` is set and the files have no such column, one is added that increases with file
    name and line number.

    The files are parsed eagerly, one task per byte range, and staged as Parquet on shared storage.
    An error is therefore raised before any row is used if the path is missing, or if a file is
    empty, is not UTF-8, has invalid quoting, has a record with more fields than its header or
    lacks one of ``required_columns``.
    """
    files.require_path(spark, path, "CSV input")
    if not files.is_file(spark, path):
        hidden_file = (
            files.list_files_recursive(spark, path)
            .filter("hidden AND lower(path) LIKE '%.csv'")
            .first()
        )
        if hidden_file:
            raise MalformedCsvError(
                hidden_file.path, "Spark skips names that start with '_' or '.'"
            )
    # Pin the partition count so both passes get the same byte ranges, even if the cluster grows.
    parallelism = spark.sparkContext.defaultParallelism
    with session_setting(
        spark, "spark.sql.files.minPartitionNum", parallelism
    ), small_batches(spark):
        lines_df = csv_ranges.read_lines(spark, path)
        layouts = csv_ranges.scan_file_layouts(lines_df)
        for file in sorted(map(files.plain_uri, lines_df.inputFiles())) or [path]:
            if file not in layouts or layouts[file].header is None:
                raise MalformedCsvError(
                    file, "empty", detail=_format_missing_column(required_columns)
                )
        headers = _read_headers(spark, layouts, required_columns)
        records_df = _parse_records(
            csv_ranges.split_records(lines_df, layouts, list(headers)), headers
        )
    _raise_on_malformed_files(records_df, list(layouts))

    column_names = _resolve_column_names(headers)
    columns = [
        null_if_missing(F.col(f"field{i}"), null_markers)
        .cast((casts or {}).get(name, "string"))
        .alias(name)
        for i, name in enumerate(column_names)
    ]
    if order_as is not None and order_as not in column_names:
        columns.insert(
            0, (F.shiftleft("file_no", _LINE_BITS) + F.col("line")).alias(order_as)
        )
    return records_df.select(*columns)


def read_split(
    spark: SparkSession, path: str, required_columns: Sequence[str]
) -> DataFrame:
    """Read a train, dev or test split, with a ``row_id`` column that defines the row order.

    If the files already have a ``row_id`` column, it is used as is and must be unique.
    """
    df = read_csv(
        spark, path, required_columns, casts={"row_id": "bigint"}, order_as="row_id"
    )
    return repartition_small_scan(df, "row_id")


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as part files with headers. File name order preserves its sort order.

    Nulls are written as empty fields, and values are not trimmed. A previous export at ``path`` is
    overwritten; any other content is left untouched and raises ``FileExistsError``.
    """
    spark = df.sparkSession
    entries = files.list_names(spark, path)
    if files.is_file(spark, path) or not all(
        map(_EXPORT_ENTRY_PATTERN.fullmatch, entries)
    ):
        raise FileExistsError(
            f"{path} holds something other than an earlier CSV export"
        )
    df.write.options(**_WRITE_OPTIONS).mode("overwrite").csv(path)


def _format_missing_column(column_names: Sequence[str]) -> str:
    return f" has no column '{column_names[0]}' and" if column_names else ""


def _read_headers(
    spark: SparkSession,
    layouts: Mapping[str, FileLayout],
    required_columns: Sequence[str],
) -> dict[bytes, list[str]]:
    """Validate each distinct header and map it to its column names, in file order."""
    first_file_by_header = {
        layout.header: file for file, layout in reversed(layouts.items())
    }
    text = F.col("header").cast("string")
    is_valid = F.is_valid_utf8(text) & is_valid_record(text)
    parsed_df = create_local_dataframe(
        spark, first_file_by_header.items(), "header binary, file string"
    ).select(
        "file",
        F.when(is_valid, F.transform(raw_fields(text), unquote_field)),
        F.when(~is_valid, find_first_error(text, F.octet_length(text) + 1)),
    )
    headers = {}
    for file, column_names, error in sorted(parsed_df.collect()):
        if error:
            line = layouts[file].header_line + error.lines_before
            raise MalformedCsvError(file, error.fault, line)
        if missing := [name for name in required_columns if name not in column_names]:
            raise MalformedCsvError(
                file, f"missing_{missing[0]}", detail=_format_missing_column(missing)
            )
        headers[layouts[file].header] = column_names
        if set(column_names) != set(_resolve_column_names(headers)):
            raise MalformedCsvError(
                file, f"its columns are not {_resolve_column_names(headers)}"
            )
    return headers


def _resolve_column_names(headers: Mapping[bytes, list[str]]) -> list[str]:
    """Return the first header's column names, deduplicated by keeping the first occurrence."""
    return list(dict.fromkeys(next(iter(headers.values()))))


def _parse_records(
    fragments_df: DataFrame, headers: Mapping[bytes, list[str]]
) -> DataFrame:
    """Parse and stage records with ``file_no``, ``line``, one ``field<i>`` per column and ``broken``."""
    spark = fragments_df.sparkSession
    column_names = _resolve_column_names(headers)
    header_no = F.col("header_no")
    text = F.col("content").cast("string")
    fields = F.col("fields")
    max_fields = F.lit(list(map(len, headers.values())))[header_no]
    is_valid = (
        F.is_valid_utf8(text) & is_valid_record(text) & (F.size(fields) <= max_fields)
    )
    columns = {
        "broken": F.when(
            fields.isNotNull() & ~is_valid, find_first_error(text, max_fields)
        )
    }
    for i, name in enumerate(column_names):
        position = F.lit([header.index(name) for header in headers.values()])[header_no]
        columns[f"field{i}"] = F.nullif(
            unquote_field(F.get(fields, position)), F.lit("")
        )

    def parse_and_stage(df: DataFrame, is_complete: Column) -> DataFrame:
        parsed_df = df.withColumn(
            "fields", F.when(is_complete, raw_fields(text))
        ).withColumns(columns)
        parsed_df = parsed_df.withColumn(
            "content", F.when(~is_complete, F.col("content"))
        ).drop("fields")
        return materialize_table(parsed_df, new_staging_path(spark, "csv"))

    is_complete = F.col("opens") & F.col("closes")
    staged_df = parse_and_stage(fragments_df, is_complete)
    if staged_df.filter(~is_complete).isEmpty():
        return staged_df
    merged_df = parse_and_stage(
        csv_ranges.merge_record_fragments(staged_df.filter(~is_complete)), F.lit(True)
    )
    return staged_df.filter(is_complete).select(*merged_df.columns).union(merged_df)


def _raise_on_malformed_files(records_df: DataFrame, file_names: Sequence[str]) -> None:
    """Raise for the first malformed file, reporting bad encoding if any, else its first error."""
    fault = F.col("broken.fault")
    line = F.col("line") + F.col("broken.lines_before")
    errors_df = records_df.filter(fault.isNotNull()).orderBy(
        "file_no", fault != BAD_ENCODING, line
    )
    if first_error := errors_df.select("file_no", fault, line).first():
        raise MalformedCsvError(file_names[first_error[0]], *first_error[1:])
