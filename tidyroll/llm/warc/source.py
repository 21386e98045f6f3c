"""A Spark data source for WARC archives on any file system that PyArrow supports."""

import io
import math
import operator
import os
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidyroll.llm.common.columns import select_with_barrier
from tidyroll.llm.warc.bodies import MAX_BODY_BYTES, decode_body
from tidyroll.llm.warc.records import (
    CorruptArchiveError,
    Record,
    encode_record,
    scan_records,
)

# Maps column names to WARC header field names.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
COLUMNS = {
    "file": "string",
    "offset": "bigint",
    **dict.fromkeys(HEADER_FIELDS, "string"),
    "content_length": "bigint",
    "http_status": "int",
    "http_content_type": "string",
    "headers": "map<string, string>",
    "payload": "binary",
    "body": "binary",
}
STORED_COLUMNS = tuple(name for name in COLUMNS if name != "body")

_CONTENT_COLUMNS = {"payload", "body"}
_SUFFIXES = (".warc", ".warc.gz")
_BATCH_ROWS = 2048
_BATCH_BYTES = 8 << 20
_BUFFER_BYTES = 1 << 20
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, members: value in members
    or (None if None in members else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    columns: Sequence[str] = STORED_COLUMNS,
    **options,
) -> DataFrame:
    """Read the records matching `where` from one archive or from all archives under a directory.

    `columns` selects a subset of `COLUMNS`, which `where` may reference. Comparisons between header
    columns and literals are pushed down to the reader, which skips the payloads of non-matching
    records. Payloads are only read if `payload` or `body` is selected. `headers` holds every WARC
    field by lowercase name, and missing fields are null. A directory without archives returns no
    rows; a corrupt archive fails the job with an error naming the file. The `partition_bytes`
    option limits the total size of the small files packed into one partition.

    `payload` is the complete raw payload. `body` is the payload after decoding HTTP chunking, gzip
    and deflate. It is null for any other encoding, for corrupt data, or if its decompressed size
    exceeds the `max_body_bytes` option.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    options = {
        "min_partitions": spark.sparkContext.defaultParallelism,
        **options,
        "push_filters": "true",
    }
    records = spark.read.load(
        path, WarcDataSource.name(), _schema(columns), **options
    ).where(where)
    # Spark 4.1 keeps one reader per loaded DataFrame, so a filter pushed down by one query would
    # also affect other queries on that DataFrame. The barrier blocks pushdown of later filters.
    return select_with_barrier(records, **{name: col(name) for name in columns})


def write_warc(
    records: DataFrame, output_dir: str, file_bytes: int = 128 << 20, level: int = 1
) -> None:
    """Append archives of up to roughly `file_bytes` each to a directory, gzipped at the given `level`.

    `records` has a binary `block`, any of the `HEADER_FIELDS` columns, and an optional map of extra
    `headers`. Null fields are omitted and a null block is written as empty. Files stay hidden until
    every task has succeeded, so failed or repeated task attempts add no extra records.
    """
    records.sparkSession.dataSource.register(WarcDataSource)
    records.write.save(
        output_dir, WarcDataSource.name(), "append", file_bytes=file_bytes, level=level
    )


class WarcDataSource(api.DataSource):
    """The `warc` format, registered and configured by `read_warc` and `write_warc`."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _schema(STORED_COLUMNS)

    def reader(self, schema: StructType) -> api.DataSourceReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> api.DataSourceArrowWriter:
        if overwrite:
            raise ValueError(
                "archives are only ever added to; write to another folder instead"
            )
        return WarcWriter(self.options)


class WarcReader(api.DataSourceReader):
    """Packs whole files into partitions by size and applies pushed-down filters to record headers."""

    def __init__(self, options: dict[str, str], schema: StructType):
        self._path, self._schema = options["path"], schema
        self._partition_bytes = int(options.get("partition_bytes", 128 << 20))
        self._min_partitions = int(options.get("min_partitions", 1))
        self._max_body_bytes = int(options.get("max_body_bytes", MAX_BODY_BYTES))
        self._takes_filters = options.get("push_filters") == "true"
        self._filters = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        self._filters = [
            condition
            for condition in filters
            if self._takes_filters and _is_header_filter(condition)
        ]
        return [condition for condition in filters if condition not in self._filters]

    def partitions(self) -> list[api.InputPartition]:
        filesystem, root = _resolve_filesystem(self._path)
        files = [filesystem.get_file_info(root)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            files = [
                file
                for file in entries
                if file.is_file and file.path.endswith(_SUFFIXES)
            ]
        target_bytes = min(
            self._partition_bytes,
            math.ceil(sum(file.size for file in files) / self._min_partitions),
        )
        groups, group_bytes = [[]], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if groups[-1] and group_bytes + file.size > target_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append((file.path, file.size))
            group_bytes += file.size
        return [api.InputPartition(group) for group in groups]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(
            self._wanted_rows(*file) for file in partition.value
        ):
            rows.append(row)
            buffered_bytes += sum(
                len(row.get(name) or b"") for name in _CONTENT_COLUMNS
            )
            if len(rows) == _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _wanted_rows(self, path: str, size: int) -> Iterator[dict]:
        with _resolve_filesystem(self._path)[0].open_input_file(path) as file:
            try:
                for record in scan_records(
                    io.BufferedReader(file, _BUFFER_BYTES), size
                ):
                    row = _header_columns(record, path)
                    if all(
                        _evaluate_filter(condition, row) for condition in self._filters
                    ):
                        yield row | self._contents(record)
            except (CorruptArchiveError, zlib.error) as error:
                raise CorruptArchiveError(f"{path}: {error}") from error

    def _contents(self, record: Record) -> dict[str, bytes | None]:
        if _CONTENT_COLUMNS.isdisjoint(self._schema.names):
            return {}
        contents = {"payload": record.payload()}
        if "body" in self._schema.names:
            contents["body"] = decode_body(
                contents["payload"], record.http_fields, self._max_body_bytes
            )
        return contents


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes hidden staging files per task attempt and renames those of successful attempts on commit."""

    def __init__(self, options: dict[str, str]):
        self._path = options["path"]
        self._file_bytes = int(options.get("file_bytes", 128 << 20))
        self._level = int(options.get("level", 1))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, output_dir = _resolve_filesystem(self._path)
        filesystem.create_dir(output_dir)
        members = chain.from_iterable(map(self._members, iterator))
        file_names = []
        for first_member in members:
            file_names.append(f"{uuid.uuid4().hex}.warc.gz")
            with filesystem.open_output_stream(
                _staging_path(output_dir, file_names[-1]), None, _BUFFER_BYTES
            ) as file:
                bytes_written = file.write(first_member)
                while bytes_written < self._file_bytes and (
                    member := next(members, None)
                ):
                    bytes_written += file.write(member)
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, output_dir = _resolve_filesystem(self._path)
        filesystem.create_dir(output_dir)
        for name in _written_file_names(messages):
            filesystem.move(_staging_path(output_dir, name), f"{output_dir}/{name}")

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, output_dir = _resolve_filesystem(self._path)
        for name in _written_file_names(messages):
            filesystem.delete_file(_staging_path(output_dir, name))

    def _members(self, batch: pa.RecordBatch) -> Iterator[bytes]:
        for row, block in zip(batch.drop_columns("block").to_pylist(), batch["block"]):
            fields = [
                *((field, row.get(name)) for name, field in HEADER_FIELDS.items()),
                *(row.get("headers") or ()),
            ]
            non_null_fields = {
                field: value for field, value in fields if value is not None
            }
            yield encode_record(non_null_fields, block.as_py() or b"", self._level)


def _schema(columns: Sequence[str]) -> str:
    return ", ".join(f"{name} {COLUMNS[name]}" for name in columns)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return (
        fs.FileSystem.from_uri(path)
        if ":/" in path
        else (fs.LocalFileSystem(), os.path.abspath(path))
    )


def _staging_path(output_dir: str, name: str) -> str:
    return f"{output_dir}/.{name}.open"


def _written_file_names(messages: list[_WarcCommitMessage | None]) -> list[str]:
    return [name for message in messages if message for name in message.names]


def _header_columns(record: Record, path: str) -> dict:
    return {
        "file": path,
        "offset": record.offset,
        **{
            name: record.fields.get(field.lower())
            for name, field in HEADER_FIELDS.items()
        },
        "content_length": record.length,
        "http_status": record.http_status,
        "http_content_type": record.http_fields.get("content-type"),
        "headers": record.fields,
    }


def _is_header_filter(condition: api.Filter) -> bool:
    if isinstance(condition, api.Not):
        return _is_header_filter(condition.child)
    is_supported = isinstance(
        condition, (*_COMPARISONS, api.IsNull, api.IsNotNull, api.EqualNullSafe)
    )
    return is_supported and condition.attribute[0] in COLUMNS.keys() - {
        "headers",
        *_CONTENT_COLUMNS,
    }


def _evaluate_filter(condition: api.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where a comparison with null is unknown (None)."""
    if isinstance(condition, api.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(condition, api.IsNull)
    if isinstance(condition, api.EqualNullSafe):
        return value == condition.value
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )
