"""Deterministic deduplication.

`dropDuplicates` keeps an arbitrary row; these functions keep the first by an explicit, unique order
column. Each task reduces its partition to one row per key before the shuffle, so even a heavily
skewed key sends only one row per task to its reducer.
"""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidyroll.datasets import ROW_NO
from tidyroll.functions.names import (
    temp_column_name,
    join_identifiers,
    quote_identifier,
)


class NullKeyPolicy(Enum):
    """Whether rows with a null key are duplicates of each other."""

    EQUAL = "equal"
    DISTINCT = "distinct"


def drop_exact_duplicates(df: DataFrame, order: str = ROW_NO) -> DataFrame:
    """Deduplicate on all columns except `order`, keeping the first row. Nulls compare equal."""
    data_cols = [quote_identifier(name) for name in df.columns if name != order]
    min_order = expr(f"min({quote_identifier(order)}) AS {quote_identifier(order)}")
    return (
        df.groupBy(*data_cols)
        .agg(min_order)
        .selectExpr(*map(quote_identifier, df.columns))
    )


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    null_policy: NullKeyPolicy = NullKeyPolicy.EQUAL,
    order: str = ROW_NO,
) -> DataFrame:
    """Keep the first row for each key."""
    return _top_row_per_group(
        df, dedup_key_exprs(keys, null_policy, order), quote_identifier(order)
    )


def keep_latest(
    df: DataFrame, keys: Sequence[str], by: Sequence[str], order: str = ROW_NO
) -> DataFrame:
    """Keep the row with the greatest `by` values for each key. Nulls rank last; the lowest `order` breaks ties."""
    sort_exprs = [
        *(f"{quote_identifier(name)} DESC NULLS LAST" for name in by),
        quote_identifier(order),
    ]
    return _top_row_per_group(
        df, dedup_key_exprs(keys, NullKeyPolicy.EQUAL, order), ", ".join(sort_exprs)
    )


def dedup_key_exprs(
    keys: Sequence[str], null_policy: NullKeyPolicy, order: str
) -> list[str]:
    """Build the SQL grouping expressions for deduplication.

    The leading hash does not affect grouping. It lets Spark resolve sort comparisons on the eight-byte
    prefix, even when IDs share a common prefix. With `NullKeyPolicy.DISTINCT`, rows with a null key
    are grouped by their unique `order` value, which also distributes them across partitions.
    """
    key_exprs = [f"xxhash64({join_identifiers(keys)})", *map(quote_identifier, keys)]
    if NullKeyPolicy(null_policy) is NullKeyPolicy.DISTINCT:
        any_null = " OR ".join(f"{quote_identifier(key)} IS NULL" for key in keys)
        key_exprs.append(f"if({any_null}, {quote_identifier(order)}, NULL)")
    return key_exprs


def _top_row_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: str
) -> DataFrame:
    # Filter directly on the rank so Spark plans a window group limit before the shuffle.
    rank_col = temp_column_name("rank", df.columns)
    ranked_df = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by}) AS {rank_col}",
    )
    return ranked_df.where(f"{rank_col} = 1").drop(rank_col)
