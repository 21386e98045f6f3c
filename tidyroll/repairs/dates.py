"""Parsing of dates in layouts other than year-month-day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array_position, coalesce, col, expr, lit

from tidyroll.functions.cells import null_if_token
from tidyroll.functions.csv_text import get_field_at
from tidyroll.functions.dates import (
    LAYOUTS,
    detect_layout,
    parse_with_guessed_layout,
    parse_with_layout,
)
from tidyroll.sources.records import explode_lines


def parse_dates_any_format(df: DataFrame, column: str) -> DataFrame:
    """Parse `column`, adding the first matching `layout`, the `parsed` timestamp and an `ambiguous` flag.

    A date is ambiguous if swapping day and month gives a different valid date.
    """
    candidates = df.withColumns(
        {f"_{layout}": parse_with_layout(column, layout) for layout in LAYOUTS}
    )
    candidate_cols_sql = ", ".join(f"_{layout}" for layout in LAYOUTS)
    first_match_sql = " ".join(
        f"WHEN _{layout} IS NOT NULL THEN '{layout}'" for layout in LAYOUTS
    )
    return candidates.selectExpr(
        f"* EXCEPT ({candidate_cols_sql})",
        f"CASE {first_match_sql} END AS layout",
        f"coalesce({candidate_cols_sql}) AS parsed",
        "(_month_first != _day_first) IS TRUE AS ambiguous",
    )


def parse_dates_inferred_format(files: DataFrame, column: str) -> DataFrame:
    """Parse `column` using the layout inferred from each file's first date, preferring month-first if ambiguous.

    Dates in another layout become null, so a file never mixes day-first and month-first parsing.
    If the first date matches no layout, `guessed_layout` is null and each date is parsed independently.
    The layout is inferred before the file is exploded into records, to avoid regrouping them.
    """

    def extract_date(line: Column) -> Column:
        return null_if_token(get_field_at(line, col("position")))

    first_date = aggregate(
        expr("slice(lines, 2, size(lines))"),
        lit(None).cast("string"),
        lambda acc, line: coalesce(acc, extract_date(line)),
    )
    with_layout = (
        files.withColumn("position", array_position("header", column) - 1)
        .withColumn("first_date", first_date)
        .withColumn("guessed_layout", detect_layout("first_date"))
    )
    records = explode_lines(with_layout, "position", "guessed_layout").where(
        "record_no > 0"
    )
    raw_dates = records.select(
        "file_id",
        "record_no",
        extract_date(col("line")).alias("raw_text"),
        "guessed_layout",
    )
    return raw_dates.withColumn(
        "parsed", parse_with_guessed_layout("raw_text", col("guessed_layout"))
    )
