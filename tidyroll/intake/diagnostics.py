"""Data quality reports for parsed CSV uploads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, octet_length, trim, when

from tidyroll.functions.cells import (
    DECIMAL,
    NULL_TOKENS,
    is_invalid_number,
    is_null_token,
)
from tidyroll.functions.csv_text import has_unclosed_quote, split_fields
from tidyroll.functions.text import ascii_lower
from tidyroll.operators.combine import summarise
from tidyroll.operators.standardise import with_column_once
from tidyroll.sources.records import explode_lines, explode_raw_cells
from tidyroll.sources.uploads import filter_valid_files, integer_column_position
from tidyroll.storage import materialise

# Types that can be inferred for a column, from narrowest to widest.
VALUE_TYPES = ("none", "integer", "decimal", "text")

_INTEGER = r"\A-?[0-9]++\z"


def find_bad_records(files: DataFrame) -> DataFrame:
    """Return every record that prevents its file from loading, with the reason. The header is record 0."""
    lines = explode_lines(files.where("verdict != 'ok'"), "dataset", "header")
    parsed = lines.withColumn("fields", split_fields(col("line"))).withColumns(
        {
            "surplus": expr("bigint(size(fields) - size(header))"),
            "number": get("fields", integer_column_position()),
        }
    )
    error_reason = (
        when(has_unclosed_quote(col("line")), "unclosed_quote")
        .when(expr("surplus > 0"), "too_many_fields")
        .when(expr("record_no > 0") & is_invalid_number(col("number")), "bad_number")
    )
    bad_records = with_column_once(parsed, "problem", error_reason).where(
        "problem IS NOT NULL"
    )
    return bad_records.selectExpr(
        "file_id",
        "dataset",
        "record_no",
        "problem",
        "if(problem = 'too_many_fields', surplus, NULL) AS surplus_fields",
        "if(problem = 'bad_number', number, NULL) AS bad_value",
    )


def count_null_tokens(files: DataFrame) -> DataFrame:
    """Count null tokens in valid files, including case and whitespace variants that load as non-null text."""
    fields = (
        explode_raw_cells(filter_valid_files(files), "dataset")
        .where("record_no > 0")
        .withColumnRenamed("text", "token")
    )
    trimmed = trim("token")
    is_short = octet_length(trimmed) <= max(map(len, NULL_TOKENS))
    null_like_fields = fields.where(
        is_short & ascii_lower(trimmed).isin(*map(str.lower, NULL_TOKENS))
    )
    return summarise(
        null_like_fields.withColumn("becomes_null", is_null_token(col("token"))),
        ["dataset", "column_name", "token", "becomes_null"],
        cells="count(*)",
        files="count(DISTINCT file_id)",
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Profile each dataset's columns across readable files: first and last seen, header positions and inferred type."""
    readable_files = files.where(
        "verdict NOT IN ('missing_file', 'malformed', 'empty')"
    )
    column_stats = summarise(
        explode_raw_cells(readable_files, "dataset", "received_at").withColumn(
            "type_rank", _type_rank(col("text"))
        ),
        ["dataset", "column_name"],
        files="count_if(record_no = 0)",
        opens="count_if(record_no = 0 AND position = 0)",
        positions="count(DISTINCT position)",
        first_seen="min(received_at)",
        last_seen="max(received_at)",
        value_type=f"array{VALUE_TYPES}[max(if(record_no = 0, 0, type_rank))]",
    )
    column_stats = materialise(column_stats, "columns")
    # Each header has exactly one column at position 0, so summing those counts the files without a second scan.
    file_counts = summarise(column_stats, ["dataset"], all_files="sum(opens)")
    return column_stats.join(file_counts, "dataset").selectExpr(
        "dataset",
        "column_name",
        "files",
        "all_files - files AS files_without",
        "positions",
        "first_seen",
        "last_seen",
        "value_type",
    )


def _type_rank(text: Column) -> Column:
    """Return the index in `VALUE_TYPES` of the narrowest type that can represent a field."""
    is_missing = text.isNull() | is_null_token(text)
    return (
        when(is_missing, 0)
        .when(text.rlike(_INTEGER), 1)
        .when(text.rlike(DECIMAL), 2)
        .otherwise(3)
    )
