"""Parquet tables written incrementally in numbered batches.

Each batch has its own folder. Rewriting a batch overwrites only that folder, which makes retries
idempotent, and readers see only folders with a `_SUCCESS` marker. A batch stores incremental
changes, not a full snapshot.

To avoid scanning the full history on read, tiered compaction merges batches into runs, and those
runs into larger ones. A run is hash-partitioned by a lookup column, and a batch too large for one
partition is compacted into a run of its own. A lookup therefore opens a logarithmic number of
folders and prunes each to the partitions its keys hash to. A batch that is known to be large is
partitioned on write, which avoids copying it into a run.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tidyroll.functions.names import temp_column_name, quote_identifier
from tidyroll.operators.combine import KeyFilter, summarise
from tidyroll.operators.dedup import keep_latest
from tidyroll.storage import SCRATCH_CODEC, glob_paths, stored_bytes

BATCH = "_batch"
DELETED = "_deleted"

_PART, _PARTS = "key_partition", "key_partitions"
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# A single batch with at most this many partitions is written without a shuffle.
_MAX_FILES_PER_TASK = 64
# Minimum assumed row size regardless of compression, which bounds the number of rows a lookup must decode.
_MIN_ROW_BYTES = 16


@dataclass(frozen=True)
class CompactionPolicy:
    """The number of folders compacted into one run, and the maximum average partition size in bytes."""

    every: int = 8
    partition_bytes: int = 64 << 20


class _BatchFolder(NamedTuple):
    """A folder holding batches `first` to `last`. `parts` is its partition count: a power of two, or 0 if unpartitioned."""

    path: str
    first: int
    last: int
    parts: int = 0


class BatchTable:
    """An append-only table. Reads include each row's batch number in `_batch`.

    Separate compacted runs are maintained for each lookup column in `searched_by`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        searched_by: Sequence[str],
        compaction: CompactionPolicy = CompactionPolicy(),
    ):
        self.spark = spark
        self.path = path
        self._searched_by = searched_by
        self._compaction = compaction
        self._schema: StructType | None = None

    def write(self, df: DataFrame, batch: int, expected_bytes: int = 0) -> None:
        """Write `df` as the given batch. Underestimating `expected_bytes` only costs an extra copy."""
        batch_df = df.selectExpr("*", f"bigint({batch}) AS {BATCH}")
        path = self._batch_folder(batch).path
        if (num_partitions := self._parts_for(expected_bytes)) > 1:
            partitioned_df = _with_partition_id(
                batch_df, self._searched_by[0], num_partitions
            )
            _write_parquet(
                partitioned_df.withColumn(_PARTS, lit(num_partitions)),
                path,
                _PARTS,
                _PART,
            )
        # A partitioned write of an empty DataFrame leaves no file to infer the schema from.
        if num_partitions == 1 or not self._in_batch(batch, f"{_PARTS}=*"):
            _write_parquet(batch_df, path)
        self._schema = batch_df.schema
        for column in self._searched_by:
            self._compact(column, batch)

    def batch(self, batch: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._load([self._batch_folder(batch)])

    def batch_bytes(self, batch: int) -> int:
        """Return the total size of a batch's files in bytes."""
        return stored_bytes(self.spark, self._batch_folder(batch).path)

    def next_batch(self) -> int:
        """Return the number following the last committed batch, or 0 if there is none."""
        return max(self._complete_batches(), default=-1) + 1

    def read(
        self, until: int | None = None, among: KeyFilter | None = None
    ) -> DataFrame:
        """Read the table as of batch `until` (the latest by default), optionally filtered by `among`."""
        lookup_column = next(
            (
                name
                for name in self._searched_by
                if among and name in among.keys.columns
            ),
            None,
        )
        folders = self._cover(lookup_column or self._searched_by[0], 0, until)
        num_partitions = max((folder.parts for folder in folders), default=0)
        partition_ids = None
        if lookup_column and num_partitions > 1:
            partition_ids = [
                part_id
                for (part_id,) in among.keys.select(
                    _partition_id(lookup_column, num_partitions)
                )
                .distinct()
                .collect()
            ]
        df = self._load(folders, partition_ids)
        return self._merge(among(df) if among else df, folders)

    def _merge(self, df: DataFrame, folders: Sequence[_BatchFolder]) -> DataFrame:
        """Merge rows read from consecutive folders. This is a no-op for an append-only table."""
        return df

    def _compact(self, column: str, batch: int) -> None:
        num_batches = 1
        while (batch + 1) % (num_batches * self._compaction.every) == 0:
            num_batches *= self._compaction.every
        first_batch = batch + 1 - num_batches
        source_folders = [
            *self._cover(column, first_batch, batch - 1),
            self._batch_folder(batch),
        ]
        source_df = self._load(source_folders)
        size = max(
            sum(stored_bytes(self.spark, folder.path) for folder in source_folders),
            source_df.count() * _MIN_ROW_BYTES,
        )
        # A retried batch overwrites the run left by its first attempt.
        existing_partition_counts = [
            run.parts
            for run in self._runs(column)
            if (run.first, run.last) == (first_batch, batch)
        ]
        num_partitions = (
            existing_partition_counts[0]
            if existing_partition_counts
            else self._parts_for(size)
        )
        if (
            num_batches > 1
            or existing_partition_counts
            or num_partitions > max(self._searchable(column, batch).parts, 1)
        ):
            compacted_df = _with_partition_id(
                self._merge(source_df, source_folders),
                column,
                num_partitions,
                rebalance=num_batches > 1,
            )
            _write_parquet(
                compacted_df,
                f"{self.path}/by-{column}/run-{first_batch:08d}-{batch:08d}-{num_partitions}",
                _PART,
            )

    def _parts_for(self, size: int) -> int:
        return 1 << (size // self._compaction.partition_bytes).bit_length()

    def _cover(self, column: str, first: int, last: int | None) -> list[_BatchFolder]:
        """Return the fewest folders that cover the committed batches from `first` to `last`."""
        batches = [
            batch
            for batch in self._complete_batches()
            if first <= batch and (last is None or batch <= last)
        ]
        eligible_batches = set(batches)
        longest_run_by_start = {
            run.first: run for run in self._runs(column) if run.last in eligible_batches
        }
        folders = []
        for batch in batches:
            if not folders or batch > folders[-1].last:
                folders.append(
                    longest_run_by_start.get(batch) or self._searchable(column, batch)
                )
        return folders

    def _load(
        self,
        folders: Sequence[_BatchFolder],
        partition_ids: Sequence[int] | None = None,
    ) -> DataFrame:
        if not folders:
            raise FileNotFoundError(f"no complete batch in {self.path}")
        latest_batch_path = self._batch_folder(folders[-1].last).path
        self._schema = (
            self._schema
            or self.spark.read.parquet(
                latest_batch_path, recursiveFileLookup=True
            ).schema
        )
        paths = []
        for folder in folders:
            if folder.parts and partition_ids is not None:
                partition_paths = {
                    f"{folder.path}/{_PART}={part_id % folder.parts}"
                    for part_id in partition_ids
                }
                paths += partition_paths.intersection(
                    glob_paths(self.spark, f"{folder.path}/{_PART}=*")
                )
            else:
                paths.append(folder.path)
        return self.spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _batch_folder(self, batch: int) -> _BatchFolder:
        return _BatchFolder(f"{self.path}/batch-{batch:08d}", batch, batch)

    def _searchable(self, column: str, batch: int) -> _BatchFolder:
        """Return a batch's folder, including its partition count if it is partitioned by `column`."""
        matches = (
            self._in_batch(batch, f"{_PARTS}=*")
            if column == self._searched_by[0]
            else []
        )
        return (
            _BatchFolder(matches[0], batch, batch, int(matches[0].rpartition("=")[2]))
            if matches
            else self._batch_folder(batch)
        )

    def _in_batch(self, batch: int, pattern: str) -> list[str]:
        return glob_paths(self.spark, f"{self._batch_folder(batch).path}/{pattern}")

    def _complete_batches(self) -> list[int]:
        return [int(path.rpartition("-")[2]) for path in self._complete("batch-*")]

    def _runs(self, column: str) -> list[_BatchFolder]:
        return [
            _BatchFolder(path, *map(int, path.split("-")[-3:]))
            for path in self._complete(f"by-{column}/run-*")
        ]

    def _complete(self, pattern: str) -> list[str]:
        markers = glob_paths(self.spark, f"{self.path}/{pattern}/_SUCCESS")
        return [marker.removesuffix("/_SUCCESS") for marker in markers]


class KeyedTable(BatchTable):
    """A table whose batches upsert and delete rows by key. Key matching is null-safe.

    Only key columns can be lookup columns; the default is the first key column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        searched_by: Sequence[str] = (),
        compaction: CompactionPolicy = CompactionPolicy(),
    ):
        super().__init__(spark, path, searched_by or keys[:1], compaction)
        self.keys = keys

    def write(self, df: DataFrame, batch: int, expected_bytes: int = 0) -> None:
        """Upsert one row per key. A row with `_deleted` set to true is a tombstone that deletes its key."""
        super().write(_with_deleted_flag(df), batch, expected_bytes)

    def replace(
        self, df: DataFrame, batch: int, among: KeyFilter | None = None
    ) -> None:
        """Replace the rows matching `among` (all rows by default) with `df`, storing only the `difference`."""
        self.write(difference(self.read(batch - 1, among), df) if batch else df, batch)

    def read(
        self, until: int | None = None, among: KeyFilter | None = None
    ) -> DataFrame:
        """Read the latest row per key. `among` is applied before the merge, so it must filter on key columns."""
        return self.stamped(until, among).drop(BATCH, DELETED)

    def stamped(
        self, until: int | None = None, among: KeyFilter | None = None
    ) -> DataFrame:
        """Like `read`, but include the `_batch` that wrote each row and `_deleted` (always false)."""
        return super().read(until, among)

    def _merge(self, df: DataFrame, folders: Sequence[_BatchFolder]) -> DataFrame:
        latest_df = (
            keep_latest(df, self.keys, by=[BATCH], order=DELETED)
            if len(folders) > 1
            else df
        )
        # Tombstones must be retained while there are earlier batches they apply to.
        return latest_df if folders[0].first else latest_df.where(f"NOT {DELETED}")


def difference(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the changes from `old_df` to `new_df`. An update yields the old row, with `_deleted` set, and the new row."""
    union_df = _with_deleted_flag(new_df).unionByName(
        old_df.withColumn(DELETED, lit(True))
    )
    count_column = temp_column_name("sides", new_df.columns)
    counts_df = summarise(
        union_df,
        [*map(quote_identifier, new_df.columns)],
        **{count_column: "count(*)", DELETED: f"any({DELETED})"},
    )
    return counts_df.where(f"{count_column} = 1").drop(count_column)


def _partition_id(column: str, num_partitions: int) -> Column:
    return pmod(xxhash64(quote_identifier(column)), lit(num_partitions))


def _with_partition_id(
    df: DataFrame, column: str, num_partitions: int, rebalance: bool = False
) -> DataFrame:
    df = df.withColumn(_PART, _partition_id(column, num_partitions))
    return (
        df.hint("rebalance", _PART)
        if rebalance or num_partitions > _MAX_FILES_PER_TASK
        else df
    )


def _write_parquet(df: DataFrame, path: str, *partition_columns: str) -> None:
    writer = df.write.mode("overwrite").option(_SUCCESS_MARKER_OPTION, True)
    writer.parquet(
        path, partitionBy=list(partition_columns) or None, compression=SCRATCH_CODEC
    )


def _with_deleted_flag(df: DataFrame) -> DataFrame:
    return df if DELETED in df.columns else df.withColumn(DELETED, lit(False))
