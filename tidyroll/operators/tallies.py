"""Audit counters stored as DataFrame columns.

A tally is an internal counter column. Deduplication sums each group's tallies into the retained
row, so every stage's count stays exact after any number of passes. Auditing therefore needs
neither a second scan nor accumulators, which can double-count when a task is retried.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyroll.datasets import ROW_NO
from tidyroll.functions.names import (
    temp_column_name,
    join_identifiers,
    quote_identifier,
)
from tidyroll.operators.dedup import NullKeyPolicy, dedup_key_exprs
from tidyroll.operators.row_sets import should_use_bitmap, split_unique_rows

# Metadata key that marks a column as a tally. Its value is the tally name.
_TALLY_METADATA_KEY = "tidyroll.tally"


def tally_columns(rows: DataFrame) -> dict[str, str]:
    """Return a mapping from tally name to column name."""
    return {
        column.metadata[_TALLY_METADATA_KEY]: column.name
        for column in rows.schema
        if _TALLY_METADATA_KEY in column.metadata
    }


def tally(rows: DataFrame, **count_exprs: str) -> DataFrame:
    """Add a tally per keyword argument. Each SQL expression gives the per-row count; true counts as 1."""
    tally_cols = (
        _make_tally_column(f"ifnull(bigint({count_expr}), 0)", name, rows)
        for name, count_expr in count_exprs.items()
    )
    return rows.select("*", *tally_cols)


def keep_first_with_tallies(
    rows: DataFrame,
    keys: Sequence[str],
    dropped_tally: str | None = None,
    null_policy: NullKeyPolicy = NullKeyPolicy.EQUAL,
    order: str = ROW_NO,
    lone: bool = False,
) -> DataFrame:
    """Deduplicate like `keep_first`, using an aggregation that sums tallies and also supports streaming.

    If `dropped_tally` is given, dropped rows are counted in a new tally of that name. Set `lone` to
    skip the shuffle when the rows are already known to be unique on `keys`.
    """
    if lone:
        return tally(rows, **{dropped_tally: "0"}) if dropped_tally else rows
    tally_exprs = {
        name: f"sum({column})" for name, column in tally_columns(rows).items()
    }
    if dropped_tally:
        tally_exprs[dropped_tally] = "count(*) - 1"
    data_cols = _data_columns(rows)
    first_row_col = temp_column_name("first", rows.columns)
    value_cols = [name for name in data_cols if name not in keys and name != order]
    aggregates = [
        F.min(quote_identifier(order)).alias(order),
        *(_make_tally_column(expr, name, rows) for name, expr in tally_exprs.items()),
    ]
    if value_cols:
        aggregates.append(
            F.expr(
                f"min_by(struct({join_identifiers(value_cols)}), {quote_identifier(order)}) AS {first_row_col}"
            )
        )
    deduped_df = rows.groupBy(
        *map(F.expr, dedup_key_exprs(keys, null_policy, order))
    ).agg(*aggregates)
    select_exprs = (
        (
            f"{first_row_col}.{quote_identifier(name)}"
            if name in value_cols
            else quote_identifier(name)
        )
        for name in data_cols
    )
    return deduped_df.selectExpr(*select_exprs, *tally_columns(deduped_df).values())


def drop_exact_duplicates_with_tallies(
    rows: DataFrame, dropped_tally: str, order: str = ROW_NO, lone: bool = False
) -> DataFrame:
    """Deduplicate like `drop_exact_duplicates`, summing tallies and counting dropped rows in `dropped_tally`."""
    keys = [name for name in _data_columns(rows) if name != order]
    return keep_first_with_tallies(rows, keys, dropped_tally, order=order, lone=lone)


def deduplicate_with_pruning(
    rows: DataFrame,
    key_sets: Sequence[Sequence[str]],
    dedup_fn: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Apply `dedup_fn` to a stored table, shuffling only rows that may be duplicates on a key in `key_sets`.

    `dedup_fn` takes a DataFrame and whether its rows are known to be unique. It may only merge rows
    that share one of those keys.
    """
    if not should_use_bitmap(rows):
        return dedup_fn(rows, False)
    unique_df, candidates_df = split_unique_rows(rows, key_sets)
    return dedup_fn(candidates_df, False).unionByName(dedup_fn(unique_df, True))


def drop_tallies(rows: DataFrame) -> DataFrame:
    """Drop the internal tally columns."""
    return rows.drop(*tally_columns(rows).values())


def sum_tallies(dfs: Iterable[DataFrame], within: Sequence[str] = ()) -> DataFrame:
    """Sum each tally across `dfs` into its own column, returning one row overall or one per `within` group."""
    tally_dfs = (
        df.selectExpr(
            *within,
            *(f"{column} AS {name}" for name, column in tally_columns(df).items()),
        )
        for df in dfs
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tally_dfs
    )
    sum_exprs = (
        f"ifnull(sum({name}), 0) AS {name}"
        for name in combined_df.columns[len(within) :]
    )
    return combined_df.groupBy(*within).agg(*map(F.expr, sum_exprs))


def _data_columns(rows: DataFrame) -> list[str]:
    return [
        column.name
        for column in rows.schema
        if _TALLY_METADATA_KEY not in column.metadata
    ]


def _make_tally_column(count_expr: str, name: str, rows: DataFrame) -> Column:
    return F.expr(count_expr).alias(
        temp_column_name(f"tally_{name}", _data_columns(rows)),
        metadata={_TALLY_METADATA_KEY: name},
    )
