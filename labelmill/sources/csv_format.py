"""CSV dialect rules, implemented as column expressions shared by all readers.

Records end at LF or CRLF, and commas separate fields. A field that starts with a double quote may
contain commas, line breaks and doubled quotes. Other quotes, and all backslashes, are literal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BAD_ENCODING = "bad_encoding"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|(?!")(?:[^,\r\n]++|\r(?!\n))*+)'
RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def is_valid_record(text: Column) -> Column:
    """Check that ``text``, given without a line terminator, is one correctly quoted record."""
    return text.rlike(rf"\A{RECORD_PATTERN}\z")


def raw_fields(record: Column) -> Column:
    """Split a valid record into fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})")
    )


def unquote_field(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def find_first_error(text: Column, max_fields: Column) -> Column:
    """Return the type and position of the first error in invalid CSV text.

    ``text`` must start at a record boundary. ``fault`` is ``bad_encoding`` for invalid UTF-8, and
    otherwise the first to occur of ``too_many_fields`` (more than ``max_fields``),
    ``text_after_quote`` and ``unclosed_quote``. ``lines_before`` counts the LF bytes before the
    invalid bytes, the extra comma, the closing quote or the opening quote, respectively.
    """
    leading_fields = f"(?:{_FIELD_PATTERN},){{0,%1$d}}+"
    prefix_pattern = rf"\A(?:{leading_fields}{_FIELD_PATTERN}\r?\n)*+{leading_fields}{_FIELD_PATTERN}?+"
    valid_prefix = F.regexp_extract_all(
        text, F.format_string(prefix_pattern, max_fields - 1), 0
    )[0]
    error_char = text.substr(F.length(valid_prefix) + 1, F.lit(1))
    error_type = F.when(error_char == ",", "too_many_fields").when(
        error_char == '"', "unclosed_quote"
    )

    def build_error(name: Column, prefix: Column) -> Column:
        newline_count = F.octet_length(prefix) - F.octet_length(
            F.replace(prefix, F.lit("\n"))
        )
        return F.struct(
            name.alias("fault"), newline_count.cast("bigint").alias("lines_before")
        )

    repaired = F.make_valid_utf8(F.replace(text, F.lit("�"), F.lit("?")))
    return F.when(
        F.is_valid_utf8(text),
        build_error(error_type.otherwise("text_after_quote"), valid_prefix),
    ).otherwise(build_error(F.lit(BAD_ENCODING), F.substring_index(repaired, "�", 1)))
