"""Deduplication, filtering and standardisation rules for each dataset.

Deduplication runs on raw values, before standardisation. Rows that differ only in formatting, such as
`VARENU` and `Varenu`, are therefore both kept and have identical values in the output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from tidyroll.datasets import ROW_NO
from tidyroll.functions.dates import (
    DEFAULT_LAYOUTS,
    detect_layout,
    parse_date,
    parse_with_guessed_layout,
)
from tidyroll.functions.names import temp_column_name
from tidyroll.functions.phones import standardise_phone
from tidyroll.functions.text import title_case
from tidyroll.operators.dedup import drop_exact_duplicates, keep_first
from tidyroll.operators.lookups import look_up
from tidyroll.operators.row_sets import should_use_bitmap, split_unique_rows
from tidyroll.operators.standardise import drop_sentinel, fill_missing
from tidyroll.storage import materialise

# Placeholder for a missing centre code, sentinel week for invalid log rows, and cohort length in weeks.
UNKNOWN_CENTRE = "UNKNOWN"
SENTINEL_WEEK = 99
COHORT_WEEKS = 12

RESPONSE_KEY = ("fellow_id", "week")
INFERRED_DATE_LAYOUT = "iso_time"


def standardise_roster(
    fellows: DataFrame, date_layouts: Sequence[str] = DEFAULT_LAYOUTS
) -> DataFrame:
    """Title-case state names, fill missing centre codes and parse enrolment dates; invalid dates become null."""
    filled = fill_missing(fellows, "alc_code", UNKNOWN_CENTRE)
    parsed_date = parse_date("enrollment_date", date_layouts)
    return filled.withColumns(
        {"state": title_case("state"), "enrollment_date": parsed_date}
    )


def reformat_dates(fellows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Reformat enrolment dates as `INFERRED_DATE_LAYOUT`, inferring the input layout from the first non-null date.

    The layout is inferred per uploaded file and `partition_by` group. An ambiguous first date is treated
    as month-first. If it matches no layout, each date is parsed independently.
    """
    group_col = temp_column_name("part", fellows.columns)
    layout_col = temp_column_name("guess", fellows.columns)
    file_keys = (
        [f"{ROW_NO}.file_id"]
        if dict(fellows.dtypes)[ROW_NO].startswith("struct<file_id:")
        else []
    )
    grouped = fellows.withColumn(group_col, struct(lit(0), *partition_by, *file_keys))
    first_date = expr(
        f"min_by(enrollment_date, {ROW_NO}) FILTER (WHERE enrollment_date IS NOT NULL)"
    )
    layouts = (
        grouped.groupBy(group_col)
        .agg(first_date.alias(layout_col))
        .withColumn(layout_col, detect_layout(layout_col))
    )
    with_layout = look_up(
        grouped, materialise(layouts, "layouts"), [group_col], [ROW_NO]
    )
    formatted_date = parse_with_guessed_layout("enrollment_date", col(layout_col)).cast(
        "string"
    )
    return with_layout.withColumn("enrollment_date", formatted_date).drop(
        group_col, layout_col
    )


def standardise_weekly_log(alc: DataFrame) -> DataFrame:
    """Drop sentinel-week rows, fill missing centre codes and title-case state names."""
    filled = fill_missing(
        drop_sentinel(alc, "week_number", SENTINEL_WEEK), "alc_code", UNKNOWN_CENTRE
    )
    return filled.withColumn("state", title_case("state"))


def standardise_responses(survey: DataFrame) -> DataFrame:
    """Add `phone_std`, preserving the raw phone number."""
    return survey.withColumn("phone_std", standardise_phone("phone_number"))


def standardise_engagements(employer: DataFrame) -> DataFrame:
    """Fill missing centre codes."""
    return fill_missing(employer, "alc_code", UNKNOWN_CENTRE)


def clean_roster(
    fellows: DataFrame,
    date_layouts: Sequence[str] = DEFAULT_LAYOUTS,
    stored: bool = False,
) -> DataFrame:
    """Keep and standardise the first row for each fellow id. Null ids form one group.

    If the table is large and `stored` (cheap to rescan), only rows with duplicate ids are shuffled in full.
    """
    if stored and should_use_bitmap(fellows):
        unique_rows, remaining_rows = split_unique_rows(fellows, [["fellow_id"]])
        return clean_roster(remaining_rows, date_layouts).unionByName(
            standardise_roster(unique_rows, date_layouts)
        )
    return standardise_roster(keep_first(fellows, ["fellow_id"]), date_layouts)


def clean_weekly_log(alc: DataFrame) -> DataFrame:
    """Drop exact duplicate log rows, keeping the first, and standardise the result."""
    return standardise_weekly_log(drop_exact_duplicates(alc))


def clean_responses(survey: DataFrame) -> DataFrame:
    """Keep and standardise the first response per fellow and week, even if a later one corrects the phone."""
    return standardise_responses(keep_first(survey, RESPONSE_KEY))


def clean_engagements(employer: DataFrame) -> DataFrame:
    """Drop exact duplicate engagements, keeping the first, and standardise the result."""
    return standardise_engagements(drop_exact_duplicates(employer))
