"""Key salting and skew-resistant many-to-one joins."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tidyroll.functions.names import (
    temp_column_name,
    join_identifiers,
    quote_identifier,
)
from tidyroll.session import estimated_bytes, shuffle_partitions

# Each salt bucket holds at most a quarter of an average partition, or 1/10,000 of the table.
_SPLITS_PER_TASK = 4
_MAX_HOT_KEYS = 10_000
_MIN_SPLIT_ROWS = 64
_SAMPLE_FRACTION = 0.02


def salt_count(rows: DataFrame, keys: Sequence[str], size: str | None = None) -> Column:
    """Return the number of salts per key, which is 1 except for hot keys. Eagerly runs a job to count the keys.

    `rows` may be a sample of the table, or an aggregate whose `size` column holds the row count per key.
    """
    num_splits = _SPLITS_PER_TASK * shuffle_partitions(rows.sparkSession)
    key_hash = f"xxhash64({join_identifiers(keys)})"
    key_counts = (
        rows.groupBy(expr(key_hash))
        .agg(F.max(quote_identifier(size)) if size else count("*"))
        .toDF("key", "rows")
    )
    hot_keys = (
        key_counts.where(f"rows > {_MIN_SPLIT_ROWS}")
        .orderBy(desc("rows"))
        .take(min(num_splits, _MAX_HOT_KEYS))
    )
    rows_per_split = max(
        _MIN_SPLIT_ROWS, sum(hot_key.rows for hot_key in hot_keys) // num_splits
    )
    hashes_by_salt_count = defaultdict(list)
    for hot_key in hot_keys:
        if hot_key.rows > rows_per_split:
            hashes_by_salt_count[
                1 << (hot_key.rows // rows_per_split).bit_length()
            ].append(f"{hot_key.key}L")
    cases = (
        when(expr(f"{key_hash} IN ({', '.join(hashes)})"), num_salts)
        for num_salts, hashes in hashes_by_salt_count.items()
    )
    return coalesce(*cases, lit(1))


def is_hot_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Flag hot keys (thousands of rows). Estimated from a sample, so use it only to choose between equivalent plans."""
    return (
        salt_count(
            rows.select(*map(quote_identifier, keys)).sample(_SAMPLE_FRACTION, seed=0),
            keys,
        )
        > 1
    )


def look_up(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    size: str | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key. The join is null-safe; `how` is inner or left.

    `lookup_df` is broadcast if it fits the session's broadcast threshold. Otherwise hot keys are
    salted by hashing the `salt_by` columns, and only their lookup rows are replicated. Detecting hot
    keys takes an extra scan of the keys in `rows`, unless `size` names a lookup column that already
    holds the row count per key.
    """
    salt_col = temp_column_name("salt", [*rows.columns, *lookup_df.columns])
    can_broadcast = fits_broadcast(lookup_df)
    num_salts = (
        lit(1) if can_broadcast else salt_count(lookup_df if size else rows, keys, size)
    )
    key_aliases = {key: f"{salt_col}_key{i}" for i, key in enumerate([*keys, salt_col])}
    replicated_df = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    ).withColumnsRenamed(key_aliases)
    salted_df = rows.withColumn(
        salt_col, pmod(xxhash64(*map(quote_identifier, salt_by)), num_salts).cast("int")
    )
    join_conditions = [
        col(quote_identifier(key)).eqNullSafe(col(alias))
        for key, alias in key_aliases.items()
    ]
    output_cols = [
        *rows.columns,
        *(name for name in lookup_df.columns if name not in keys),
    ]
    return salted_df.join(
        broadcast(replicated_df) if can_broadcast else replicated_df,
        join_conditions,
        how,
    ).select(*map(quote_identifier, output_cols))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold
