"""Rebatching of Arrow record batches to bound a task's memory usage."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_MAX_ROWS = 512
_MAX_BYTES = 1 << 19
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python to about 512 KiB, since Spark buffers each batch off-heap."""
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES_CONF)
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, _MAX_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, previous_limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], *text_columns: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with up to about 512 KiB of `text_columns` data, not counting each slice's last row."""
    for batch in batches:
        row_bytes = sum(byte_lengths(batch[name]) for name in text_columns)
        effective_bytes = np.maximum(row_bytes, _MAX_BYTES // _MAX_ROWS)
        for start, end in pairwise(
            find_group_bounds(
                (np.cumsum(effective_bytes) - effective_bytes) // _MAX_BYTES
            )
        ):
            yield batch.slice(start, end - start)


def iter_group_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete groups with their group offsets. Input must be sorted by the integer `keys`."""
    pending_group = None
    for batch in filter(len, batches):
        rows = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        bounds = find_group_bounds(*(rows[key].to_numpy() for key in keys))[:-1]
        if bounds[-1]:
            yield rows.slice(0, bounds[-1]), bounds
        pending_group = rows.slice(bounds[-1])
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])


def find_group_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of rows equal in all columns, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
