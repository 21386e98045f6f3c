"""Strict date parsing and calendar periods. All results are independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    expr,
    find_in_set,
    isnotnull,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    replace,
    substring,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

from tidyroll.functions.names import ColumnOrName, quote_identifier

# English three-letter month names, in calendar order.
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_YEAR = "(?<year>(?!0000)[0-9]{4})"
_MONTH = "(?<month>[0-9]{1,2})"
_MONTH_NAME = f"(?<month>(?i:{'|'.join(MONTHS)}))"
_DAY = "(?<day>[0-9]{1,2})"
_TIME = "(?<time>(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])"

# Supported date layouts, in order of precedence.
LAYOUTS = {
    "iso": f"{_YEAR}-{_MONTH}-{_DAY}",
    "iso_time": f"{_YEAR}-{_MONTH}-{_DAY} {_TIME}",
    "year_slash": f"{_YEAR}/{_MONTH}/{_DAY}",
    "month_first": f"{_MONTH}/{_DAY}/{_YEAR}",
    "day_first": f"{_DAY}/{_MONTH}/{_YEAR}",
    "month_name": f"{_DAY} {_MONTH_NAME} {_YEAR}",
}
DEFAULT_LAYOUTS = ("iso",)

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS
WEEK_MICROS = 7 * DAY_MICROS

# Reporting weeks start on Monday at 06:00 UTC. This is the first week start after the epoch.
_FIRST_WEEK_START = 4 * DAY_MICROS + 6 * HOUR_MICROS


def parse_with_layout(text: ColumnOrName, layout: str) -> Column:
    """Parse the text as a `timestamp_ntz`; return null unless the whole string is a valid date in `layout`.

    Spark's datetime patterns accept trailing text and non-ASCII digits, or raise on dates that exist only
    in the Julian calendar. The text is therefore matched with a regex and converted to ISO format before casting.
    """
    pattern = rf"\A{LAYOUTS[layout]}\z"
    template = (
        "${year}-${month}-${day} ${time}"
        if _TIME in pattern
        else "${year}-${month}-${day}"
    )
    iso = regexp_replace(text, pattern, template)
    if _MONTH_NAME in pattern:
        month_name = substring(iso, 6, 3)
        iso = replace(
            iso,
            month_name,
            find_in_set(lower(month_name), lit(",".join(MONTHS))).cast("string"),
        )
    return when(regexp_like(text, lit(pattern)), iso.try_cast("timestamp_ntz"))


def parse_date(text: ColumnOrName, layouts: Sequence[str] = DEFAULT_LAYOUTS) -> Column:
    """Parse the text with the first of `layouts` that yields a valid date; return null if none does."""
    return coalesce(*(parse_with_layout(text, layout) for layout in layouts))


def detect_layout(text: ColumnOrName) -> Column:
    """Return the name of the first of `LAYOUTS` that parses the text, or null if none does."""
    return coalesce(
        *(
            when(isnotnull(parse_with_layout(text, layout)), layout)
            for layout in LAYOUTS
        )
    )


def parse_with_guessed_layout(text: ColumnOrName, guess: Column) -> Column:
    """Parse the text with the layout named by `guess`, or try all layouts if `guess` is null."""
    return coalesce(
        *(
            when(guess.isNull() | (guess == layout), parse_with_layout(text, layout))
            for layout in LAYOUTS
        )
    )


def period_number(column: str, period_micros: int, origin_micros: int = 0) -> Column:
    """Return the index of the period of length `period_micros` containing a timestamp, counted from `origin_micros`."""
    elapsed = f"(unix_micros({quote_identifier(column)}) - {origin_micros})"
    return expr(f"({elapsed} - pmod({elapsed}, {period_micros})) div {period_micros}")


def utc_day(column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return date_from_unix_date(period_number(column, DAY_MICROS).cast("int"))


def week_start(column: str) -> Column:
    """Truncate a timestamp column to the start of its reporting week (Monday 06:00 UTC)."""
    week_index = period_number(column, WEEK_MICROS, _FIRST_WEEK_START)
    return timestamp_micros(week_index * WEEK_MICROS + _FIRST_WEEK_START)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a `timestamp_ntz` holding its UTC wall-clock time."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def format_utc_timestamp(column: str) -> Column:
    """Format a timestamp column as `YYYY-MM-DD HH:MM:SS` in UTC, with fractional seconds only if non-zero."""
    return to_utc_ntz(col(quote_identifier(column))).cast("string")


def format_date(column: str) -> Column:
    """Format a `timestamp_ntz` column as `YYYY-MM-DD`, including the time unless it is midnight."""
    return expr(f"regexp_replace(string({quote_identifier(column)}), ' 00:00:00$', '')")
