"""CSV outputs with headers that round-trip through any standard CSV reader."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidyroll.datasets import ROW_NO
from tidyroll.functions.dates import format_date, format_utc_timestamp
from tidyroll.functions.names import build_string_schema
from tidyroll.session import shuffle_partitions

# Spark reader options for standard CSV: quotes are escaped by doubling, with no other escape character.
_READER_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Part file numbers are padded to five digits, so path order matches numeric order only up to this limit.
_MAX_ORDERED_FILES = 100_000

_TIME_FORMATS = {"timestamp": format_utc_timestamp, "timestamp_ntz": format_date}


def write_csv(rows: DataFrame, path: str, ordered: bool = False) -> None:
    """Overwrite the folder `path` with `rows` as UTF-8 CSV, excluding `row_no`.

    Every file has a header. Whitespace is preserved, quotes are doubled, nulls and empty strings are
    written as empty fields, and timestamps are in UTC. `ordered` adds a sort, so that reading the
    files in path order yields the rows in source order.
    """
    if ordered:
        rows = _sort_by_row_no(rows)
    formatted_timestamps = {
        name: _TIME_FORMATS[dtype](name)
        for name, dtype in rows.dtypes
        if dtype in _TIME_FORMATS
    }
    output_df = rows.withColumns(formatted_timestamps).drop(ROW_NO)
    output_df.write.mode("overwrite").csv(
        path,
        header=True,
        escape='"',
        emptyValue="",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        # In a single-column file, an unquoted empty field would be a blank line, which readers skip.
        quoteAll=len(output_df.columns) == 1,
    )


def read_csv_output(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read the leading `columns` of a CSV output as strings, with empty fields as null.

    Each part file is read whole by one task, but holds no more than a single task wrote.
    """
    return spark.read.csv(
        path,
        build_string_schema(columns),
        header=True,
        multiLine=True,
        lineSep="\n",
        **_READER_OPTIONS,
    )


def count_records(spark: SparkSession, path: str) -> DataFrame:
    """Return a single-row DataFrame with a CSV output's record count in `records`."""
    return read_csv_output(spark, path, ["first_field"]).selectExpr(
        "count(*) AS records"
    )


def _sort_by_row_no(rows: DataFrame) -> DataFrame:
    if shuffle_partitions(rows.sparkSession) <= _MAX_ORDERED_FILES:
        return rows.orderBy(ROW_NO)
    return rows.repartitionByRange(_MAX_ORDERED_FILES, ROW_NO).sortWithinPartitions(
        ROW_NO
    )
