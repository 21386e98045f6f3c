"""Parse and validate uploaded files.

An upload is a row with an entire file in `content`. Parsing replaces `content` with:

- `lines`: the CSV text of the header and of each record,
- `header`: the column names,
- `verdict`: `ok`, or the rejection reason,
- `missing`: the missing required columns, if the file was rejected for that reason,
- `records`: the number of data records, if the file is valid.

Each file is validated in the task that reads it, so validation needs no shuffle, and an invalid file
is an ordinary row. Splitting records into fields is deferred until they are distributed across the cluster.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    exists,
    expr,
    get,
    isnull,
    lit,
    size,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from tidyroll.datasets import ALC, EMPLOYER, FELLOWS, SURVEY, DatasetSpec
from tidyroll.functions.cells import is_invalid_number
from tidyroll.functions.csv_text import (
    get_field_at,
    has_unclosed_quote,
    split_fields,
    split_records,
)
from tidyroll.operators.standardise import with_column_once
from tidyroll.session import repartition_small_scan
from tidyroll.sources.xlsx import unpack_workbooks

# Datasets that are uploaded as CSV. CSV files for any other dataset have no required columns.
CSV_DATASETS = (FELLOWS, ALC, EMPLOYER)


def parse_csv_uploads(
    uploads: DataFrame, datasets: Sequence[DatasetSpec] = CSV_DATASETS
) -> DataFrame:
    """Split each CSV upload into lines and validate it against the spec named in its `dataset` column."""
    files = _with_header(
        with_column_once(uploads, "lines", split_records(col("content")))
    )
    is_unterminated = has_unclosed_quote(try_element_at("lines", lit(-1)))
    has_extra_fields = exists(
        "lines", lambda line: get_field_at(line, size("header")).isNotNull()
    )
    flagged_files = files.withColumns(
        {"lost": isnull("content"), "malformed": is_unterminated | has_extra_fields}
    )
    return _validate_files(flagged_files.drop("content"), datasets)


def parse_workbook_uploads(
    uploads: DataFrame, dataset: DatasetSpec = SURVEY, header_row: int = 2
) -> DataFrame:
    """Run `parse_workbooks` on an uploads table, repartitioning small scans as one file can hold many workbooks."""
    return parse_workbooks(
        repartition_small_scan(uploads, "file_id"), dataset, header_row
    )


def parse_workbooks(
    workbooks: DataFrame, dataset: DatasetSpec = SURVEY, header_row: int = 2
) -> DataFrame:
    """Parse the first sheet of each workbook, starting at `header_row`, and validate it against `dataset`."""
    tagged_workbooks = workbooks.selectExpr(
        "*", f"'{dataset.name}' AS dataset", "content IS NULL AS lost"
    )
    schema = StructType(
        [
            *tagged_workbooks.drop("content").schema,
            *StructType.fromDDL("lines array<string>"),
        ]
    )
    date_exempt_cols = (
        {dataset.whole_number, *dataset.serial_times, *dataset.declared}
        if dataset.date_cells
        else None
    )
    unpack = partial(
        unpack_workbooks,
        header_row=header_row,
        numeric=dataset.serial_times,
        undated=date_exempt_cols,
    )
    files = tagged_workbooks.mapInArrow(unpack, schema)
    return _validate_files(
        _with_header(files).withColumn("malformed", isnull("lines")), [dataset]
    )


def filter_valid_files(
    files: DataFrame, dataset: DatasetSpec | None = None
) -> DataFrame:
    """Return the parsed files that passed validation, optionally restricted to one dataset."""
    if dataset:
        files = files.where(col("dataset") == dataset.name)
    return files.where("verdict = 'ok'")


def refused(files: DataFrame) -> DataFrame:
    """Return the parsed files that failed validation, without their contents."""
    return files.where("verdict != 'ok'").drop("lines", "header", "records")


def integer_column_position(datasets: Sequence[DatasetSpec] = CSV_DATASETS) -> Column:
    """Return the zero-based position of the dataset's integer column in a file's header, or -1 if absent."""
    integer_cols_sql = _dataset_columns_sql(
        datasets, lambda dataset: filter(None, [dataset.whole_number])
    )
    return expr(
        f"ifnull(int(array_position(header, get({integer_cols_sql}, 0))), 0) - 1"
    )


def _with_header(files: DataFrame) -> DataFrame:
    return with_column_once(files, "header", split_fields(get("lines", 0)))


def _validate_files(files: DataFrame, datasets: Sequence[DatasetSpec]) -> DataFrame:
    missing_cols_sql = f"array_except({_dataset_columns_sql(datasets, lambda dataset: sorted(dataset.required))}, header)"
    reserved_cols_sql = _dataset_columns_sql(datasets, lambda dataset: dataset.reserved)
    structural_error = expr(f"""
        CASE WHEN lost THEN 'missing_file'
             WHEN malformed THEN 'malformed'
             WHEN header IS NULL THEN 'empty'
             WHEN size({missing_cols_sql}) > 0 THEN 'missing_columns'
             WHEN arrays_overlap(header, {reserved_cols_sql}) THEN 'reserved_column'
        END""")
    numeric_error = when(
        _has_invalid_number(integer_column_position(datasets), "whole"), "bad_number"
    )
    for name, numeric_type in dict.fromkeys(
        declaration for dataset in datasets for declaration in dataset.declared.items()
    ):
        is_declared = col("dataset").isin(
            [
                dataset.name
                for dataset in datasets
                if dataset.declared.get(name) == numeric_type
            ]
        )
        is_invalid = array_contains("header", name) & _has_invalid_number(
            array_position("header", name) - 1, numeric_type
        )
        numeric_error = numeric_error.when(
            is_declared & is_invalid, f"bad_number in {name}"
        )
    verdict = coalesce(structural_error, numeric_error, lit("ok"))
    return with_column_once(files, "verdict", verdict).selectExpr(
        "* EXCEPT (lost, malformed)",
        f"if(verdict = 'missing_columns', array_join({missing_cols_sql}, ','), NULL) AS missing",
        "if(verdict = 'ok', size(lines) - 1L, NULL) AS records",
    )


def _has_invalid_number(position: Column, numeric_type: str) -> Column:
    values = transform(
        expr("slice(lines, 2, size(lines))"), lambda line: get_field_at(line, position)
    )
    return exists(values, lambda text: is_invalid_number(text, numeric_type))


def _dataset_columns_sql(
    datasets: Sequence[DatasetSpec], get_columns: Callable[[DatasetSpec], Iterable[str]]
) -> str:
    """Build SQL for the array of names `get_columns` returns for a row's dataset; empty for unlisted datasets."""
    cases = (
        f"WHEN '{dataset.name}' THEN array({', '.join(map(repr, get_columns(dataset)))})"
        for dataset in datasets
    )
    return f"(CASE dataset {' '.join(cases)} ELSE CAST(array() AS array<string>) END)"
