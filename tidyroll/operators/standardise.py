"""Row-level cleaning transformations and filters. None of them triggers a shuffle."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    equal_null,
    explode,
    expr,
    lit,
    raise_error,
    when,
)

from tidyroll.functions.cells import is_invalid_number, null_if_token, whole_number
from tidyroll.functions.names import quote_identifier


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate an expensive expression only once per row.

    The optimiser inlines a regular column's expression into every downstream filter and lambda that
    references it. It cannot inline the output of a generator.
    """
    return df.withColumn(name, explode(array(value)))


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast the string columns declared `whole` or `decimal` in `column_types`, so `3` and `3.0` compare equal.

    An invalid value fails the job. Declared columns that are missing or not strings are skipped.
    """
    cast_exprs = {}
    for name in [
        name for name, dtype in df.dtypes if name in column_types and dtype == "string"
    ]:
        raw_value = col(quote_identifier(name))
        target_type = column_types[name]
        parsed_value = (
            whole_number(raw_value)
            if target_type == "whole"
            else null_if_token(raw_value).cast("double")
        )
        cast_error = raise_error(
            f"{name} has a value that is not a {target_type} number"
        )
        cast_exprs[name] = when(
            is_invalid_number(raw_value, target_type), cast_error
        ).otherwise(parsed_value)
    return df.withColumns(cast_exprs)


def fill_missing(df: DataFrame, column: str, value: str) -> DataFrame:
    """Cast `column` to string and replace nulls with `value`. Blank strings are preserved."""
    return df.withColumn(
        column, coalesce(expr(f"string({quote_identifier(column)})"), lit(value))
    )


def drop_sentinel(df: DataFrame, column: str, sentinel: int | str) -> DataFrame:
    """Drop rows where `column` equals `sentinel`. Nulls are kept."""
    return df.where(~equal_null(quote_identifier(column), lit(sentinel)))


def drop_missing(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of `columns` is null."""
    return df.where(
        " AND ".join(f"{quote_identifier(column)} IS NOT NULL" for column in columns)
    )
