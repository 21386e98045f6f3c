"""Read large CSV files with a common schema into a validated, typed dataset."""

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, when

from tidyroll.datasets import ROW_NO, DatasetSpec
from tidyroll.errors import InputError
from tidyroll.functions.cells import null_if_token, whole_number
from tidyroll.functions.csv_text import has_unclosed_quote, split_fields, split_records
from tidyroll.functions.names import deduplicate_names
from tidyroll.operators.standardise import with_column_once
from tidyroll.session import create_summary_df
from tidyroll.sources.csv_lines import (
    parse_multiline_records,
    parse_single_line_records,
    read_lines,
)
from tidyroll.sources.source_order import collect_splits, join_split_values
from tidyroll.storage import read_first_bytes, require_input

_PEEK_BYTES = 1 << 16


class LoadedDataset(NamedTuple):
    """A dataset's DataFrame and row count."""

    rows: DataFrame
    size: int


def read_csv_dataset(
    spark: SparkSession, path: str, dataset: DatasetSpec
) -> LoadedDataset:
    """Read a CSV file with a header, or a folder of files with the same header. Raise `InputError` if invalid.

    Parsing is the same as for uploads: records end at LF, CRLF or CR outside quotes. `row_no` numbers
    the records from 1 across the files in path order. Null tokens become null, short records are padded,
    and all columns except the dataset's integer column remain strings. Validation and counting share one pass.
    Quoted line breaks require a shuffle, and a reparse if the sample from the first file contains none.
    """
    require_input(spark, dataset.name, path)
    sample = _peek_header(spark, path)
    if sample is None:
        raise InputError(f"{dataset.name} input is empty: {path}")
    header = sample.header
    dataset.check(header)

    lines_df = read_lines(
        spark,
        path,
        "\r" if sample.text.count("\r") > sample.text.count("\n") + 1 else "\n",
    )
    is_multiline = any("\n" in record or "\r" in record for record in sample.records)
    for parse_records in (
        [parse_multiline_records]
        if is_multiline
        else [parse_single_line_records, parse_multiline_records]
    ):
        records_df = with_column_once(
            parse_records(lines_df), "fields", split_fields(col("record"))
        )
        splits = _collect_split_stats(records_df, header, dataset)
        if not any(split.unclosed for split in splits):
            break
    offsets, row_count = _validate_splits(splits, dataset)

    data_df = join_split_values(
        records_df, offsets, "shift bigint, header_id bigint"
    ).where("NOT id <=> header_id")
    columns = [null_if_token(get("fields", index)) for index in range(len(header))]
    if dataset.whole_number:
        index = header.index(dataset.whole_number)
        columns[index] = whole_number(get("fields", index))
    return LoadedDataset(
        data_df.select(expr("id + shift"), *columns).toDF(
            ROW_NO, *_deduplicate_column_names(header, dataset)
        ),
        row_count,
    )


def _peek_header(spark: SparkSession, path: str) -> Row | None:
    """Sample the start of the first file with a record, and return its `text`, `records` and complete `header`."""
    for file_path in sorted(map(unquote, spark.read.text(path).inputFiles())):
        sample_size = _PEEK_BYTES
        while True:
            sample_bytes = read_first_bytes(spark, file_path, sample_size)
            text_df = create_summary_df(
                spark, [(sample_bytes.decode(errors="replace"),)], "text string"
            )
            records_df = text_df.withColumn("records", split_records(col("text")))
            [sample] = records_df.withColumn(
                "header", split_fields(get("records", 0))
            ).collect()
            if len(sample.records) > 1 or len(sample_bytes) < sample_size:
                break
            sample_size *= 4
        if sample.records:
            return sample
    return None


def _collect_split_stats(
    records_df: DataFrame, header: Sequence[str], dataset: DatasetSpec
) -> list[Row]:
    """Collect each split's validation errors (`faults`), and whether it starts with the header or has an unclosed quote."""
    error_reason = when(F.size("fields") > len(header), "more fields than the header")
    if dataset.whole_number:
        integer_field = get("fields", header.index(dataset.whole_number))
        is_invalid_integer = (
            null_if_token(integer_field).isNotNull()
            & whole_number(integer_field).isNull()
        )
        error_reason = error_reason.when(
            is_invalid_integer, f"a {dataset.whole_number} that is not a whole number"
        )
    validated_df = with_column_once(records_df, "problem", error_reason).withColumns(
        {
            "fault": expr("if(problem IS NULL, NULL, struct(id, problem))"),
            "like_header": col("fields") == lit(list(header)),
            "unclosed": has_unclosed_quote(col("record")),
        }
    )
    # A header row can fail validation, so track it separately to avoid masking a real error.
    # It only counts as an error if it is not the first record in its file.
    errors_sql = "array_compact(array(min(fault) FILTER (WHERE NOT like_header), max(fault) FILTER (WHERE like_header)))"
    return collect_splits(
        validated_df,
        headed="min_by(like_header, id)",
        unclosed="any(unclosed)",
        faults=errors_sql,
    )


def _validate_splits(
    splits: Sequence[Row], dataset: DatasetSpec
) -> tuple[list[tuple], int]:
    """Return each split's row offset and header id, and the total row count. Raise `InputError` at the first error."""
    offsets, row_count = [], 0
    for path, file_splits in groupby(splits, lambda split: split.path):
        for index, split in enumerate(file_splits):
            if index == 0 and not split.headed:
                raise InputError(
                    f"{dataset.name} files do not share one header: {path} differs"
                )
            header_id = split.first_id if index == 0 else None
            row_count += split.records - (index == 0)
            offset = row_count - split.last_id
            for record_id, error_reason in sorted(split.faults):
                if record_id != header_id:
                    raise InputError(
                        f"{dataset.name} record {record_id + offset} has {error_reason}: {path}"
                    )
            offsets.append((split.split, offset, header_id))
    return offsets, row_count


def _deduplicate_column_names(header: Sequence[str], dataset: DatasetSpec) -> list[str]:
    """Number conflicting column names to make them unique. Required columns always keep their names."""
    required_by_index = {header.index(name): name for name in dataset.required}
    optional_names = [
        name for index, name in enumerate(header) if index not in required_by_index
    ]
    unique_names = iter(
        deduplicate_names(
            optional_names, (ROW_NO, *dataset.required, *dataset.reserved)
        )
    )
    return [
        required_by_index.get(index) or next(unique_names)
        for index in range(len(header))
    ]
