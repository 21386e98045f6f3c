"""Pairwise comparison within arbitrarily large buckets, using tiles of bounded size.

A bucket's rows are hash-partitioned into blocks by `node`. A tile holds either one block, compared
with itself, or two, compared with each other. Each pair of rows is compared in exactly one tile,
and the tiles of a large bucket are distributed across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, explode, lit, pmod, sequence, xxhash64

from tidyroll.session import shuffle_partitions

TILE_KEY = ("bucket", "low_block", "high_block")


def block_count(num_rows: Column, block_rows: int) -> Column:
    """Return the number of blocks needed for `num_rows` rows."""
    return ceil(num_rows / block_rows).cast("int")


def assign_block(num_blocks: Column) -> Column:
    """Assign each row to one of `num_blocks` blocks by hashing its `node`."""
    return pmod(xxhash64("node"), num_blocks).cast("int")


def block_range(num_blocks: Column, start: Column | int = 0) -> Column:
    """Return an array of `num_blocks` consecutive block ids beginning at `start`."""
    return sequence(lit(start), start + num_blocks - 1)


def replicate_to_tiles(
    members: DataFrame, block: Column, paired_blocks: Column, *passthrough_columns: str
) -> DataFrame:
    """Replicate each row to the tiles that pair its `block` with each of the `paired_blocks` in its `bucket`.

    Returns `TILE_KEY`, `block` and the `passthrough_columns`, partitioned by tile and sorted by tile and block.
    """
    replicated = members.select(
        "bucket",
        block.alias("block"),
        explode(paired_blocks).alias("partner"),
        *passthrough_columns
    )
    tiles = replicated.selectExpr(
        "bucket",
        "least(block, partner) AS low_block",
        "greatest(block, partner) AS high_block",
        "block",
        *passthrough_columns
    )
    return tiles.repartition(
        shuffle_partitions(members.sparkSession), *TILE_KEY
    ).sortWithinPartitions(*TILE_KEY, "block")
