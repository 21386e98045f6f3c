"""Skew-resistant joins that attach group-level aggregates to each row.

A window partitioned by the key would send a whole group to one task. Instead, each group is reduced
by partial aggregation, its rows are salted, and the aggregate is replicated once per salt in the
group. A two-row group needs at most two replicas, while a very large group is spread over all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tidyroll.datasets import ROW_NO
from tidyroll.functions.names import join_identifiers, quote_identifier
from tidyroll.session import shuffle_partitions

_SALTS_PER_PARTITION = 4
_JOIN_COLUMNS = ["_group_hash", "_group", "_salt"]


def find_duplicates(
    df: DataFrame, keys: Sequence[str], carry: Sequence[str] = (), order: str = ROW_NO
) -> DataFrame:
    """Return the rows that share their `keys` with another row. Nulls compare equal.

    Adds `group_size` and `first`, a struct of the `order` and `carry` columns of the group's first row.
    """
    return _join_groups(df, keys, carry, order, "inner")


def find_duplicates_after_first(
    df: DataFrame, keys: Sequence[str], carry: Sequence[str] = (), order: str = ROW_NO
) -> DataFrame:
    """Return `find_duplicates` without each group's first row: exactly the rows that `keep_first` drops."""
    return find_duplicates(df, keys, carry, order).where(
        f"{quote_identifier(order)} != first.{quote_identifier(order)}"
    )


def with_duplicate_group(
    df: DataFrame, keys: Sequence[str], carry: Sequence[str] = (), order: str = ROW_NO
) -> DataFrame:
    """Add the `find_duplicates` columns to every row. A unique row is its own `first`, with `group_size` 1."""
    return _join_groups(df, keys, carry, order, "left").withColumns(
        {
            "first": expr(
                f"ifnull(first, struct({join_identifiers([order, *carry])}))"
            ),
            "group_size": expr("ifnull(group_size, 1)"),
        }
    )


def join_in_tiles(
    left: DataFrame, right: DataFrame, key: str, size: str, rows_per_tile: int = 500
) -> DataFrame:
    """Run a many-to-many join on `key`, splitting large keys into tiles of about `rows_per_tile` rows per side.

    Both sides need a `size` column with the row count per key, which may be approximate but must match
    on both sides. The other columns must have distinct names, and their hash assigns a row to a tile.
    """
    num_tiles = ceil(col(size) / rows_per_tile)

    def assign_tiles(df: DataFrame, tile_col: str, other_tile_col: str) -> DataFrame:
        tiled_df = df.withColumn(
            tile_col, pmod(xxhash64(*map(quote_identifier, df.columns)), num_tiles)
        )
        return tiled_df.withColumn(
            other_tile_col, explode(sequence(lit(0), num_tiles - 1))
        ).drop(size)

    tile_cols = ["_left_tile", "_right_tile"]
    # Force a sort-merge join: Spark's size estimates ignore the explode, so it could wrongly choose a broadcast.
    return (
        assign_tiles(left, *tile_cols)
        .join(assign_tiles(right, *tile_cols[::-1]).hint("merge"), [key, *tile_cols])
        .drop(*tile_cols)
    )


def _join_groups(
    df: DataFrame, keys: Sequence[str], carry: Sequence[str], order: str, how: str
) -> DataFrame:
    num_salts = _SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    salted_df = df.selectExpr(
        f"xxhash64({join_identifiers(keys)}) AS _group_hash",
        f"struct({join_identifiers(keys)}) AS _group",
        f"pmod(xxhash64({quote_identifier(order)}), {num_salts}) AS _salt",
        "*",
    )
    group_stats = salted_df.groupBy("_group_hash", "_group").agg(
        expr(
            f"min_by(struct({join_identifiers([order, *carry])}), {quote_identifier(order)}) AS first"
        ),
        expr("count(*) AS group_size"),
        expr("collect_set(_salt) AS _salt"),
    )
    replicated_stats = group_stats.where("group_size > 1").withColumn(
        "_salt", explode("_salt")
    )
    return salted_df.join(replicated_stats, _JOIN_COLUMNS, how).drop(*_JOIN_COLUMNS)
