"""Near-duplicate clusters, computed as connected components over verified edges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from tidyroll.llm.common.tiles import (
    assign_block,
    block_count,
    block_range,
    replicate_to_tiles,
)
from tidyroll.operators.combine import summarise
from tidyroll.operators.components import connected_components
from tidyroll.operators.lookups import look_up
from tidyroll.storage import materialise


def compute_cluster_labels(edges: DataFrame) -> DataFrame:
    """Return the `label` of each `node` in `edges`. The label is a representative node of its cluster."""
    return materialise(connected_components(edges).toDF("node", "label"), "labels")


def add_cluster_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the cluster `label` of each row's `node`. An isolated node is labelled with its own id."""
    return df.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )


def find_dominant_labels(members: DataFrame) -> DataFrame:
    """Return each `bucket` with its `size`, its most frequent label (`main`) and that label's count (`main_size`)."""
    label_counts = members.groupBy("bucket", "label").count()
    return summarise(
        label_counts,
        ["bucket"],
        main="max_by(label, count)",
        main_size="max(count)",
        size="sum(count)",
    )


def filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets with multiple labels, adding the columns from `find_dominant_labels`."""
    mixed_buckets = materialise(
        find_dominant_labels(members).where("main_size < size"), "mixed"
    )
    return look_up(members, mixed_buckets, ["bucket"], ["node"], size="size")


def tiles_across_labels(mixed: DataFrame, block_rows: int, *carried: str) -> DataFrame:
    """Tile the output of `filter_mixed_buckets` to cover all pairs in a bucket, except those within its dominant label.

    Dominant-label rows are assigned the first blocks, which are paired only with the remaining blocks.
    """
    num_dominant_blocks = block_count(col("main_size"), block_rows)
    num_other_blocks = block_count(expr("size - main_size"), block_rows)
    is_dominant = expr("label = main")
    block = when(is_dominant, assign_block(num_dominant_blocks)).otherwise(
        num_dominant_blocks + assign_block(num_other_blocks)
    )
    all_blocks = block_range(num_dominant_blocks + num_other_blocks)
    paired_blocks = when(
        is_dominant, block_range(num_other_blocks, num_dominant_blocks)
    ).otherwise(all_blocks)
    return replicate_to_tiles(mixed, block, paired_blocks, "node", "label", *carried)
