"""Distributed lag and row numbering that avoid a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from tidyroll.functions.names import (
    temp_column_name,
    join_identifiers,
    quote_identifier,
)
from tidyroll.operators.lookups import is_hot_key
from tidyroll.session import shuffle_partitions
from tidyroll.storage import materialise


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    stored: bool = False,
) -> DataFrame:
    """Add `previous`, a struct of the `carry` columns from the preceding row in the group.

    It is null for a group's first row. `order` must be unique within a group. Rows are range
    partitioned, so a large group spans many partitions, and each partition gets a copy of the previous
    one's last row. Spark samples the range boundaries, so the result is materialised to keep them stable.

    If the input is `stored`, and therefore cheap to rescan, only hot keys are range partitioned. The
    other keys need one shuffle and are not materialised.
    """
    if stored:
        is_hot = is_hot_key(df, keys)
        lag_expr = f"lag(struct({join_identifiers(carry)})) OVER (PARTITION BY {join_identifiers(keys)} ORDER BY {join_identifiers(order)})"
        non_skewed_df = df.where(~is_hot).selectExpr("*", f"{lag_expr} AS previous")
        return non_skewed_df.unionByName(
            with_previous(df.where(is_hot), keys, order, carry)
        )
    sort_cols = [*keys, *order]
    partitioned_df = materialise(
        df.repartitionByRange(*map(quote_identifier, sort_cols)).withColumn(
            "_slice", spark_partition_id()
        ),
        "slices",
    )
    last_rows = partitioned_df.groupBy("_slice").agg(
        expr(
            f"max_by(struct({join_identifiers(df.columns)}), struct({join_identifiers(sort_cols)})) AS last_row"
        )
    )
    # Range boundaries come from actual rows, so only the last partition can be empty.
    boundary_rows = last_rows.selectExpr(
        "last_row.*", "_slice + 1 AS _slice", "true AS _borrowed"
    )
    window = f"PARTITION BY _slice, {join_identifiers(keys)} ORDER BY {join_identifiers(order)}"
    return (
        partitioned_df.selectExpr("*", "false AS _borrowed")
        .unionByName(boundary_rows)
        .repartitionById(shuffle_partitions(df.sparkSession), "_slice")
        .selectExpr(
            "*", f"lag(struct({join_identifiers(carry)})) OVER ({window}) AS previous"
        )
        .where("NOT _borrowed")
        .drop("_slice", "_borrowed")
    )


def with_row_index(
    df: DataFrame, order: Sequence[Column], output_col: str
) -> DataFrame:
    """Add `output_col`, a zero-based global row index in the given order.

    Each range partition numbers its own rows; only the per-partition counts are summed in a single task.
    """
    partition_col = temp_column_name("slice", df.columns)
    row_id_col = f"{partition_col}_place"
    offset_col = f"{partition_col}_before"
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered_df = sorted_df.withColumns(
        {partition_col: spark_partition_id(), row_id_col: monotonically_increasing_id()}
    )
    partitioned_df = materialise(numbered_df, "slices")
    partition_stats = partitioned_df.groupBy(partition_col).agg(
        count("*").alias("size"), F.min(row_id_col).alias("first")
    )
    offsets = partition_stats.selectExpr(
        partition_col,
        f"sum(size) OVER (ORDER BY {partition_col}) - size - first AS {offset_col}",
    )
    row_index = (col(offset_col) + col(row_id_col)).alias(output_col)
    return partitioned_df.join(broadcast(offsets), partition_col).select(
        *map(quote_identifier, df.columns), row_index
    )
