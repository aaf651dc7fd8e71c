"""Queries over raw CSV deliveries and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelmill.cluster import new_staging_path
from labelmill.plans.workflows import predict_deliveries, train_and_predict
from labelmill.queries.sql_parts import (
    CSV_RECORDS_SQL,
    MISSING_MARKERS_SQL,
    RELEASE_SCORES_SQL,
)
from labelmill.sources.csv_files import read_csv, write_csv
from labelmill.sources.deliveries import (
    RECORD_FIELDS,
    RECORD_KEY,
    find_delivery_errors,
    extract_delivery_records,
    validate_deliveries,
)
from labelmill.sources.tables import Tables


def validate_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each delivered file is readable and has the columns its split requires."""
    validated = validate_deliveries(Tables(spark, folder).read_spread("csv_files"))
    return validated.select("file_id", "file_path", "status", "record_count")


FILE_STATUSES_SQL = f"""
WITH {CSV_RECORDS_SQL}
SELECT file_id, file_path, status, record_count FROM checked_files
"""


def reject_broken_split_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files that training or prediction would reject, with the error and line number."""
    errors = find_delivery_errors(Tables(spark, folder).read_spread("csv_files"))
    return errors.select("file_id", "file_path", "fault", "line_no")


def read_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the records of every valid delivered file, matching columns by name."""
    records = extract_delivery_records(Tables(spark, folder).read_spread("csv_files"))
    return records.select(*RECORD_KEY, "split_name", *RECORD_FIELDS)


DELIVERED_RECORDS_SQL = f"""
WITH {CSV_RECORDS_SQL}
SELECT file_id, record_no, split_name, id, text, label FROM file_records
"""


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the train split to CSV and read it back.

    The round trip is lossless, except that missing-value markers become null.
    """
    columns = ("row_id", "text", "label", "source_id")
    path = new_staging_path(spark, "export")
    write_csv(Tables(spark, folder).read("train_texts").select(*columns), path)
    return read_csv(
        spark, path, columns, casts={"row_id": "bigint", "source_id": "bigint"}
    )


EXPORTED_TRAIN_SQL = f"""
SELECT row_id, if(text IN {MISSING_MARKERS_SQL}, NULL, text) AS text,
       if(label IN {MISSING_MARKERS_SQL}, NULL, label) AS label, source_id
FROM train_texts
"""


def predict_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return predictions for the delivered test files, quarantining invalid files."""
    tables = Tables(spark, folder)
    output_path = new_staging_path(spark, "predictions")
    result = predict_deliveries(
        tables.read_spread("csv_files"), tables.model(), output_path
    )
    return result.submission.predictions


DELIVERED_TEST_LABELS_SQL = f"""
WITH {CSV_RECORDS_SQL},
texts AS (
    SELECT file_id, record_no, id, coalesce(text, 'nan') AS text
    FROM file_records WHERE split_name = 'test'
), {RELEASE_SCORES_SQL}
SELECT file_id, record_no, id, predicted AS label FROM texts JOIN scores USING (text)
"""


def train_and_predict_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the delivered files and return the reloaded model's dev and test predictions."""
    tables = Tables(spark, folder)
    output_path = new_staging_path(spark, "workflow")
    return train_and_predict(
        tables.read_spread("csv_files"), tables.backbone, output_path
    ).predictions
