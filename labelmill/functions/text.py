"""Column expressions for null handling and word splitting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_TEXT = "nan"

# CSV field values treated as null: the empty string and pandas' default NA values.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Only these characters separate words; any other whitespace is part of a word.
WORD_SEPARATORS = " \t\r\n"


def as_text(value: Column) -> Column:
    """Cast to string and replace null with ``'nan'``, so every row has a text and a label."""
    return F.coalesce(value.cast("string"), F.lit(MISSING_TEXT))


def null_if_missing(field: Column, markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Replace values that exactly match one of ``markers`` with null."""
    return F.when(~field.isin(*markers), field) if markers else field


def words(text: Column) -> Column:
    """Split text into words, preserving order, case and punctuation."""
    return F.regexp_extract_all(text, F.lit(f"[^{WORD_SEPARATORS}]+"), 0)


def truncate_words(text: Column, max_words: int) -> Column:
    """Truncate text to its first ``max_words`` words, as defined by :func:`words`."""
    pattern = f"^(?:[{WORD_SEPARATORS}]*+[^{WORD_SEPARATORS}]++){{0,{max_words}}}+"
    may_exceed_limit = F.octet_length(text) > 2 * max_words
    return F.when(may_exceed_limit, F.regexp_extract(text, pattern, 0)).otherwise(text)
