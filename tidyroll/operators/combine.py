"""Join, union and aggregation helpers for DataFrames."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, xxhash64

from tidyroll.functions.names import (
    temp_column_name,
    join_identifiers,
    quote_identifier,
)

# Keys are broadcast as eight-byte hashes, so at this limit the table takes about 60 MB per executor.
MAX_BROADCAST_KEYS = 1_000_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left side's key columns.

    The join keys are packed into one struct, which forces a new exchange on both sides. That plan shape
    lets adaptive query execution split skewed partitions, or broadcast a side based on its runtime size.
    """
    join_key = temp_column_name("key", [*left.columns, *right.columns])
    key_exprs = (
        f"xxhash64({join_identifiers(keys)}) AS {join_key}_hash",
        f"struct({join_identifiers(keys)}) AS {join_key}",
    )
    value_columns = (
        quote_identifier(name) for name in right.columns if name not in keys
    )
    joined = left.selectExpr(*key_exprs, "*").join(
        right.selectExpr(*key_exprs, *value_columns),
        [f"{join_key}_hash", join_key],
        how,
    )
    return joined.drop(f"{join_key}_hash", join_key)


class KeyFilter:
    """Filter rows with a null-safe semi-join on all columns of `keys`.

    The distinct keys are counted eagerly. Up to `max_broadcast` keys are broadcast as hashes to avoid
    shuffling the filtered rows, so a hash collision may let all rows of an extra key through. Larger
    key sets use a shuffle join.
    """

    def __init__(self, keys: DataFrame, max_broadcast: int = MAX_BROADCAST_KEYS):
        self.keys = keys.distinct()
        self._is_small = self.keys.count() <= max_broadcast

    def __call__(self, rows: DataFrame) -> DataFrame:
        return self._join(rows, "semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return exactly the rows that the filter excludes."""
        return self._join(rows, "anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        if not self._is_small:
            return join_null_safe(rows, self.keys, self.keys.columns, how)
        key_hash = xxhash64(*map(quote_identifier, self.keys.columns))
        hash_column = temp_column_name("key_hash", rows.columns)
        return rows.join(
            broadcast(self.keys.select(key_hash.alias(hash_column))),
            key_hash == col(hash_column),
            how,
        )


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union the DataFrames by name, prepending a `label_column` that holds each one's key in the mapping."""
    labelled = (
        df.select(lit(label).alias(label_column), "*") for label, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def summarise(
    rows: DataFrame, keys: Sequence[str] = (), /, **aggregates: str
) -> DataFrame:
    """Group by `keys` and compute each SQL aggregate as a column named after its keyword."""
    return rows.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
