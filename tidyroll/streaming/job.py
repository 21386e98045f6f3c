"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tidyroll.sinks.batch_tables import KeyedTable


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables in one directory.

    After a restart, Spark replays any uncommitted micro-batch with the same batch ID. Table writes
    are idempotent on that ID, so no data is lost or duplicated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the writer for the input streams, ready for a trigger and `start()`."""
        return (
            self.updates(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self.store)
        )

    def updates(self, *streams: DataFrame) -> DataFrame:
        """Return the streaming DataFrame to write. Defaults to the single input stream, unchanged."""
        (stream,) = streams
        return stream

    @abstractmethod
    def store(self, rows: DataFrame, batch: int) -> None:
        """Write one micro-batch of `updates` to the output tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result as of the last completed batch."""


class KeyedStreamJob(StreamJob):
    """A streaming aggregation by `keys` that upserts updated rows into a table.

    Spark partially aggregates before the shuffle and keeps one state row per key, so the cost of a
    batch depends on its size, not on accumulated history or key skew.
    """

    keys: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = KeyedTable(spark, f"{folder}/table", self.keys)

    def store(self, rows: DataFrame, batch: int) -> None:
        self._table.write(rows, batch)

    def read(self) -> DataFrame:
        return self._table.read()
