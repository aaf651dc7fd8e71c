"""Load raw CSV files as one row per file, so that each is validated and rejected independently.

A *delivery* is a row of ``file_id``, ``file_path``, ``split_name``, ``modified_at`` and the
file's bytes as ``content``. Spark's CSV reader is unsuitable here: it applies one header to all
files, and it silently repairs invalid encodings and quoting instead of reporting them.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.functions.text import null_if_missing
from labelmill.operators.lookup import lookup_join
from labelmill.operators.ordering import latest_per_key, with_row_index
from labelmill.sources import csv_format, files
from labelmill.sources.csv_format import raw_fields, unquote_field
from labelmill.sources.scans import repartition_small_scan

OK = "ok"
MALFORMED = "malformed"
PASSED_OVER = "passed_over"
FILE_COLUMNS = ("file_id", "file_path", "split_name", "modified_at")
FILE_VERSION_COLUMNS = ("modified_at", "file_id")
RECORD_KEY = ("file_id", "record_no")
RECORD_FIELDS = ("id", "text", "label")

# Skips a byte order mark and empty lines. A malformed record consumes the rest of the file.
_NEXT_RECORD_PATTERN = rf"\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\z)({csv_format.RECORD_PATTERN}(?=\r?\n|\z)|(?s:.+))"

# Small row groups let multiple tasks read the records of one large delivery in parallel.
_ROW_GROUP_BYTES = 8 * 1024**2


def read_deliveries(
    spark: SparkSession, folder: str, split_name: str | None = None
) -> DataFrame:
    """Read all files under a folder as deliveries, assigning ``file_id`` in path order.

    Hidden files and files without a ``.csv`` extension (case-insensitive) have null content and
    therefore get the status ``passed_over``. If ``split_name`` is omitted, it is inferred from the
    first path segment below ``folder`` that begins with the word ``train``, ``dev`` or ``test``.
    For example, ``dev_full.csv`` is dev data and ``test/train_like.csv`` is test data.
    """
    files.require_path(spark, folder, "Delivery folder")
    path = F.col("file_path")
    listing_df = with_row_index(
        files.list_files_recursive(spark, folder).toDF("file_path", "hidden"),
        [path],
        "file_id",
    )
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.[cC][sS][vV]"}
    contents_df = spark.read.load(folder, "binaryFile", **options).selectExpr(
        "replace(_metadata.file_path, ':///', ':/') AS file_path",
        "modificationTime AS modified_at",
        "content",
    )
    # The scan also omits zero-byte files, which should be reported as empty rather than skipped.
    is_csv = ~F.col("hidden") & F.lower(path).endswith(".csv")
    unread_df = listing_df.join(contents_df, "file_path", "left_anti")
    depth = files.qualify_path(spark, folder).count("/") - files.is_file(spark, folder)
    inferred_split = F.regexp_extract(
        path, rf"^(?:[^/]*/){{{depth}}}.*?/(train|dev|test)(?![a-z])", 1
    )
    return (
        lookup_join(contents_df, listing_df, "file_path")
        .unionByName(
            unread_df.withColumn("content", F.when(is_csv, b"")),
            allowMissingColumns=True,
        )
        .withColumn(
            "split_name", inferred_split if split_name is None else F.lit(split_name)
        )
        .select(*FILE_COLUMNS, "content")
    )


def validate_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return each file's ``status`` and, for ``ok`` files, its ``record_count``.

    Statuses, in order of precedence: ``passed_over`` (null content), ``bad_encoding`` (not
    UTF-8), ``empty`` (no header), ``malformed`` (invalid quoting, or more fields than the
    header), ``missing_text``, ``missing_id`` (test files), ``missing_label`` (others) and ``ok``.
    """
    return _parse_files(deliveries_df).select(*FILE_COLUMNS, "status", "record_count")


def find_delivery_errors(deliveries_df: DataFrame) -> DataFrame:
    """Return the ``fault`` and, where applicable, the ``line_no`` for each rejected file.

    ``fault`` equals the status, except that ``malformed`` is replaced with the specific error
    from ``find_first_error``.
    """
    status = F.col("status")
    text = F.col("content").cast("string")
    without_bom = F.col("content").substr(F.lit(len(BOM_UTF8) + 1), F.length("content"))
    text = F.when(
        text.startswith(BOM_UTF8.decode()), without_bom.cast("string")
    ).otherwise(text)
    has_header = csv_format.is_valid_record(F.get("lines", 0))
    max_fields = F.when(has_header, F.size("header")).otherwise(F.length("content") + 1)
    has_location = status.isin(MALFORMED, csv_format.BAD_ENCODING)
    error_details = F.struct(
        status,
        F.when(has_location, csv_format.find_first_error(text, max_fields)).alias("at"),
    )
    # Use a generator because a filter would be pushed down, causing files to be parsed twice.
    errors = F.inline(F.when(status != OK, F.array(error_details)))
    rejected_df = _parse_files(deliveries_df).select(*FILE_COLUMNS, errors)
    error_type = F.coalesce("at.fault", status)
    line_no = F.col("at.lines_before") + 1
    return rejected_df.select(
        *FILE_COLUMNS, error_type.alias("fault"), line_no.alias("line_no")
    )


def extract_delivery_records(deliveries_df: DataFrame) -> DataFrame:
    """Extract ``record_no`` (0-based), ``id``, ``text`` and ``label`` from the ``ok`` files.

    Each field is read from the first column with a matching name. It is null if the column is
    absent, the record is too short or the value is a missing-value marker; other values are
    preserved verbatim.
    """
    return _select_records(_explode_records(deliveries_df))


@dataclass(frozen=True)
class ParsedDeliveries:
    """Deliveries parsed once into Parquet, for jobs that need both records and rejected files."""

    stored: DataFrame

    @classmethod
    def write(cls, deliveries_df: DataFrame, path: str) -> ParsedDeliveries:
        """Parse the deliveries and write the result to ``path``, which must not already exist."""
        exploded_df = _explode_records(deliveries_df)
        exploded_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
        return cls(
            deliveries_df.sparkSession.read.schema(exploded_df.schema).parquet(path)
        )

    def records(self) -> DataFrame:
        """Return the data records; see :func:`extract_delivery_records`."""
        return _select_records(self.stored)

    def current_records(self) -> DataFrame:
        """Return the records of each path's latest ``ok`` delivery, repartitioning small scans."""
        accepted_df = (
            self.files()
            .filter(F.col("status") == OK)
            .select("file_path", *FILE_VERSION_COLUMNS)
        )
        latest_df = latest_per_key(accepted_df, "file_path", FILE_VERSION_COLUMNS)
        superseded_df = accepted_df.select("file_id").join(
            latest_df, "file_id", "left_anti"
        )
        return lookup_join(
            repartition_small_scan(self.records(), *RECORD_KEY),
            superseded_df,
            "file_id",
            "left_anti",
        )

    def files(self) -> DataFrame:
        """Return each file's validation result; see :func:`validate_deliveries`."""
        is_first = F.col("record_no").isNull() | (F.col("record_no") == 0)
        return self.stored.filter(is_first).select(
            *FILE_COLUMNS, "status", "record_count"
        )

    def rejected(self) -> DataFrame:
        """Return the files that are not ``ok``, with their ``status`` and ``content``."""
        return self.stored.filter(F.col("status") != OK).select(
            *FILE_COLUMNS, "status", "content"
        )


def _parse_files(deliveries_df: DataFrame) -> DataFrame:
    """Add ``header``, ``rows`` (each record's raw fields), ``status`` and ``record_count``."""
    text = F.col("content").cast("string")
    lines = F.col("lines")
    rows = F.col("rows")

    def is_missing_column(name: str) -> Column:
        return ~F.array_contains("header", name)

    has_invalid_quoting = ~csv_format.is_valid_record(
        F.try_element_at(lines, F.lit(-1))
    )
    has_extra_fields = F.array_max(F.transform(rows, F.size)) > F.size("header")
    is_test = F.col("split_name").eqNullSafe("test")
    status = (
        F.when(text.isNull(), PASSED_OVER)
        .when(lines.isNull(), csv_format.BAD_ENCODING)
        .when(F.size(lines) == 0, "empty")
        .when(has_invalid_quoting | has_extra_fields, MALFORMED)
        .when(is_missing_column("text"), "missing_text")
        .when(is_test & is_missing_column("id"), "missing_id")
        .when(~is_test & is_missing_column("label"), "missing_label")
        .otherwise(OK)
    )
    records = F.regexp_extract_all(text, F.lit(_NEXT_RECORD_PATTERN))
    return (
        deliveries_df.withColumn("lines", F.when(F.is_valid_utf8(text), records))
        .withColumn("rows", F.transform(lines, raw_fields))
        .withColumn("header", F.transform(F.get(rows, 0), unquote_field))
        .withColumn("status", status)
        .withColumn(
            "record_count",
            F.when(F.col("status") == OK, F.size(rows) - 1).cast("bigint"),
        )
    )


def _explode_records(deliveries_df: DataFrame) -> DataFrame:
    """Return one row per accepted record, plus one with null ``record_no`` per file with none."""
    positions = [
        F.array_position("header", name).cast("int") - 1 for name in RECORD_FIELDS
    ]
    parsed_df = _parse_files(deliveries_df).select(
        *FILE_COLUMNS,
        "status",
        "record_count",
        F.when(F.col("status") != OK, F.col("content")).alias("content"),
        F.array(*positions).alias("positions"),
        F.slice("rows", 2, F.col("record_count").cast("int")).alias("records"),
    )
    exploded_df = parsed_df.select(
        "*", F.posexplode_outer("records").alias("record_no", "fields")
    )
    value_columns = [
        null_if_missing(unquote_field(F.get("fields", F.col("positions")[i]))).alias(
            name
        )
        for i, name in enumerate(RECORD_FIELDS)
    ]
    record_no = F.col("record_no").cast("bigint")
    return exploded_df.select(
        *FILE_COLUMNS, "status", "record_count", "content", record_no, *value_columns
    )


def _select_records(exploded_df: DataFrame) -> DataFrame:
    return exploded_df.filter(F.col("record_no").isNotNull()).drop(
        "status", "record_count", "content"
    )
