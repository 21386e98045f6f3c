"""Assign row numbers in source file order, regardless of how Spark splits the input.

Records are numbered within each split, then offset using one summary row per split, so the records
themselves are never sorted. Split boundaries depend on the available executors, so the scan is
materialised once and both counting and numbering read that copy.
"""

from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    broadcast,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from tidyroll.datasets import ROW_NO
from tidyroll.operators.combine import summarise
from tidyroll.session import create_summary_df
from tidyroll.storage import materialise

LOCATION_COLUMNS = ("path", "start", "split")

# Each split needs only a few numbers. At the default split size, this covers 250 TB with a broadcast of about 150 MB.
_MAX_BROADCAST_SPLITS = 2_000_000


def with_source_row_no(scan: DataFrame) -> DataFrame:
    """Add `row_no` to an untransformed file scan, numbering from 1 across its files in path order."""
    staged = materialise(with_ids(with_source_location(scan, struct("*"))), "scan")
    splits = collect_splits(staged)
    cumulative_counts = accumulate(split.records for split in splits)
    offsets = [
        (split.split, last_row_no - split.last_id)
        for split, last_row_no in zip(splits, cumulative_counts)
    ]
    return join_split_values(staged, offsets, "shift bigint").selectExpr(
        f"id + shift AS {ROW_NO}", "record.*"
    )


def with_source_location(scan: DataFrame, record: Column) -> DataFrame:
    """Select `record` from an untransformed file scan, with its file `path`, `split` ID and split `start` offset."""
    metadata = scan.metadataColumn("_metadata")
    split_id = xxhash64(
        spark_partition_id(), metadata.file_path, metadata.file_block_start
    )
    return scan.select(
        metadata.file_path, metadata.file_block_start, split_id, record
    ).toDF(*LOCATION_COLUMNS, "record")


def with_ids(records: DataFrame) -> DataFrame:
    """Add an `id` that is consecutive within each split."""
    return records.withColumn("id", monotonically_increasing_id())


def collect_splits(records: DataFrame, **aggregates: str) -> list[Row]:
    """Collect one row per split in source order, with its `records` count, `first_id`, `last_id` and `aggregates`.

    The result has no more entries than the split list Spark builds when planning the scan.
    """
    splits = summarise(
        records,
        LOCATION_COLUMNS,
        records="count(*)",
        first_id="min(id)",
        last_id="max(id)",
        **aggregates,
    )
    return sorted(
        splits.collect(), key=lambda split: (unquote(split.path), split.start)
    )


def join_split_values(
    records: DataFrame, split_values: Sequence[tuple], schema: str
) -> DataFrame:
    """Join per-split values to the records. Each tuple is a split ID followed by values matching `schema`."""
    lookup = create_summary_df(
        records.sparkSession, split_values, f"split bigint, {schema}"
    )
    return records.join(
        broadcast(lookup) if len(split_values) <= _MAX_BROADCAST_SPLITS else lookup,
        "split",
    )
