"""Parsing of raw cell text into nulls, integers and timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, timestamp_seconds, when

# The exact strings treated as null in CSV files and workbooks.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_WHOLE_NUMBER = r"\A(-?[0-9]+)(?:\.0)?\z"
_UPLOADED_NUMBER = r"\A-?[0-9]{1,18}(?:\.0)?\z"
DECIMAL = r"\A-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"

# The types that can be declared for a column, and the regex their values must match.
COLUMN_TYPES = {"whole": _UPLOADED_NUMBER, "decimal": DECIMAL}

# Spreadsheet serial dates count days from 1899-12-30. These are 0001-01-01, 1970-01-01 and 10000-01-01.
_FIRST_SERIAL = -693_593
_EPOCH_SERIAL = 25_569
_END_SERIAL = 2_958_466
_DAY_SECONDS = 86_400


def is_null_token(text: Column) -> Column:
    """Return whether the text is one of `NULL_TOKENS`. The text is not trimmed first."""
    return text.isin(*NULL_TOKENS)


def null_if_token(text: Column) -> Column:
    """Replace null tokens with null and leave other text unchanged."""
    return when(~is_null_token(text), text)


def whole_number(text: Column) -> Column:
    """Parse text such as `3`, `-1` or `3.0` as a bigint; return null for anything else or on 64-bit overflow."""
    return regexp_extract(text, _WHOLE_NUMBER, 1).try_cast("bigint")


def is_invalid_number(text: Column, column_type: str = "whole") -> Column:
    """Return whether non-missing text fails to match its pattern in `COLUMN_TYPES`. Never returns null."""
    return text.isNotNull() & ~(
        text.rlike(COLUMN_TYPES[column_type]) | is_null_token(text)
    )


def parse_serial_timestamp(text: Column) -> Column:
    """Parse a spreadsheet serial date as a UTC timestamp, to the nearest second; return null outside years 1-9999."""
    days = text.try_cast("double")
    epoch_seconds = (
        F.round(days * _DAY_SECONDS).cast("bigint") - _EPOCH_SERIAL * _DAY_SECONDS
    )
    return when(
        (days >= _FIRST_SERIAL) & (days < _END_SERIAL), timestamp_seconds(epoch_seconds)
    )
