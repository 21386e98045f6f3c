"""Parsing of CSV text stored in a column.

Spark's CSV reader expects files with one schema, and `from_csv` one record with a known schema. Uploads
are whole files in a column, each with its own header, so they are parsed with regexes instead. Every
quantifier is possessive, which keeps matching linear and stack depth constant on fields of any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,\r\n]*+'
_CLOSED_FIELD = rf'(?>"{_QUOTED_TEXT}"|(?!"))[^,\r\n]*+'
_BYTE_ORDER_MARK = r"(?:\A\ufeff)?+"
_BLANK_LINES = r"(?:[ \t]*+[\r\n])*+(?![ \t]*+\z)"


def split_records(content: Column) -> Column:
    """Split CSV content into records, skipping blank lines. An unclosed quote consumes the rest of the file."""
    pattern = rf"\G{_BYTE_ORDER_MARK}{_BLANK_LINES}({_FIELD}(?:,{_FIELD})*+)"
    return regexp_extract_all(content, lit(pattern), 1)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Nothing is trimmed, and backslashes are not escape characters."""
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), transform(fields, _unquote)).otherwise(
        split(record, ",")
    )


def get_field_at(record: Column, position: Column) -> Column:
    """Extract the unquoted field at a zero-based position without splitting the record; return null if out of range."""
    pattern = concat(
        lit(rf"\A(?:{_FIELD},){{"), position.cast("string"), lit(f"}}+({_FIELD})")
    )
    return when(
        position >= 0,
        get(transform(regexp_extract_all(record, pattern, 1), _unquote), 0),
    )


def has_unclosed_quote(record: Column) -> Column:
    """Return whether the record has a quoted field with no closing quote."""
    return record.contains('"') & record.rlike(
        rf'\A(?:{_CLOSED_FIELD}[,\r\n])*+"{_QUOTED_TEXT}\z'
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"?+(.*+)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(unescaped, regexp_extract(field, pattern, 2))
    ).otherwise(field)
