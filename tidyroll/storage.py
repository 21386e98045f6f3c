"""Scratch storage and small-file utilities for any file system accessible to the cluster."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidyroll.errors import InputError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SCRATCH_CODEC = "zstd"

_scratch_name = ContextVar("scratch_name", default=f"tidyroll-{uuid.uuid4().hex}")


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="tidyroll-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{_scratch_name.get()}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    return f"{_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory, invalidating any DataFrames that read from it."""
    file_system, root = _get_fs_and_path(spark, _scratch_root(spark))
    file_system.delete(root, True)


@contextmanager
def temporary_scratch(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Use a separate scratch directory within the context, and delete it on exit.

    Yields a `materialise` bound to the outer scratch directory, for results that must outlive the context.
    """
    materialise_outer = partial(copy_context().run, materialise)
    token = _scratch_name.set(f"{_scratch_name.get()}/temporary-{uuid.uuid4().hex}")
    try:
        yield materialise_outer
    finally:
        try:
            clear_scratch(spark)
        finally:
            _scratch_name.reset(token)


def materialise(rows: DataFrame, label: str, by: str | None = None) -> DataFrame:
    """Write `rows` to a scratch table, optionally partitioned on the column `by`, and read it back.

    The table survives executor loss, allows column pruning for each reader, and gives Spark accurate
    size statistics for deciding whether to broadcast it.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, label)
    rows.write.parquet(path, partitionBy=by, compression=SCRATCH_CODEC)
    return spark.read.schema(rows.schema).parquet(path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating parent directories and overwriting any existing file."""
    file_system, target = _get_fs_and_path(spark, path)
    stream = file_system.create(target, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_first_bytes(spark: SparkSession, path: str, size: int) -> bytes:
    """Read the first `size` bytes of a file, decompressing it if its extension matches a codec."""
    file_system, source = _get_fs_and_path(spark, path)
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    )
    stream = file_system.open(source)
    try:
        if codec := codec_factory.getCodec(source):
            stream = codec.createInputStream(stream)
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()


def stored_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    file_system, root = _get_fs_and_path(spark, folder)
    return file_system.getContentSummary(root).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory. The target must not exist, but its parent directory must."""
    file_system, target_path = _get_fs_and_path(spark, target)
    if file_system.exists(target_path) or not file_system.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def require_input(spark: SparkSession, name: str, path: str) -> None:
    """Raise `InputError` if the named input's path, which may be a glob, does not exist."""
    file_system, glob = _get_fs_and_path(spark, path)
    if not file_system.globStatus(glob):
        raise InputError(f"{name} input does not exist: {path}")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, glob = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(glob) or ()
    )


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
