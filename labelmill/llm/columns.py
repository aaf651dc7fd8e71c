"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``crc32(str(doc_id)) % num_folds`` equals ``fold``. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def fingerprint(*cols: Column | str) -> Column:
    """Return a 128-bit hash of the columns, wide enough to make collisions negligible at scale."""
    hex_hashes = [
        F.lpad(F.hex(F.xxhash64(F.lit(seed), *cols)), 16, "0") for seed in (1, 2)
    ]
    return F.unhex(F.concat(*hex_hashes))


def seeded_uniform(seed: int, *cols: Column | str) -> Column:
    """Return a uniform value in the open interval (0, 1), determined by the seed and columns."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 12) + 0.5) / 2.0**52


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, evaluating the struct only once."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in field_names}
    ).drop(temp_col)
