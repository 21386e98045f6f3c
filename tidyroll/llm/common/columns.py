"""Column expressions over document text."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    inline,
    lit,
    regexp_replace,
    sha2,
    split,
    struct,
    transform,
    unhex,
)

# Words are delimited by ASCII whitespace only.
WHITE_SPACE = " \t\n\v\f\r"


def coalesce_empty(name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split text into words, in order. Splitting on one literal character is much faster than matching each word."""
    return array_remove(
        split(regexp_replace(text, f"[{WHITE_SPACE[1:]}]", " "), " "), ""
    )


def digest(text: Column) -> Column:
    """Return the binary SHA-256 digest of a text, for use as a grouping or join key."""
    return unhex(sha2(text, 256))


def bind_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Apply `function` to `value`, evaluating `value` once regardless of how often it is referenced."""
    return transform(array(value), function)[0]


def select_with_barrier(rows: DataFrame, *kept: str, **columns: Column) -> DataFrame:
    """Select the `kept` columns and compute new `columns` behind an optimisation barrier.

    Spark inlines a plain projection into downstream filters and lambda functions, where it is
    re-evaluated for every reference or element. Generator output is not inlined.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(*kept, inline(array(fields)))
