"""Streaming sources that read Parquet files as they arrive in a directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from labelmill.operators.run_logs import LOG_KEY
from labelmill.operators.schema import require_columns
from labelmill.sources import files
from labelmill.sources.csv_files import LABELLED_COLUMNS, UNLABELLED_COLUMNS

TEST_SCHEMA = "row_id bigint, id bigint, text string, received_at timestamp"
LABELLED_SCHEMA = "row_id bigint, text string, label string"
LOG_SCHEMA = (
    "run_id bigint, epoch int, row_id bigint, label_index int, logits array<float>"
)


def unlabelled_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a stream of unlabelled texts to score."""
    return _read_stream(
        spark, folder, TEST_SCHEMA, (*UNLABELLED_COLUMNS, "row_id"), files_per_batch
    )


def labelled_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a stream of labelled texts."""
    return _read_stream(
        spark, folder, LABELLED_SCHEMA, (*LABELLED_COLUMNS, "row_id"), files_per_batch
    )


def log_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a stream of the dev-split logits logged by training runs."""
    return _read_stream(
        spark, folder, LOG_SCHEMA, (*LOG_KEY, "label_index", "logits"), files_per_batch
    )


def _read_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    required_columns: Sequence[str],
    files_per_batch: int | None,
) -> DataFrame:
    """Open a Parquet stream after checking any existing files for the required columns.

    With an explicit schema, a missing column would otherwise be silently read as null.
    """
    files.require_path(spark, folder, "Stream source")
    try:
        require_columns(spark.read.parquet(folder), required_columns, folder)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(schema).options(**options).parquet(folder)
