"""Load a dataset from a user-supplied input path."""

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.functions import coalesce, col

from tidyroll.datasets import ROW_NO, DatasetSpec
from tidyroll.errors import InputError
from tidyroll.functions.cells import parse_serial_timestamp
from tidyroll.functions.dates import to_utc_ntz
from tidyroll.sources.csv_files import LoadedDataset, read_csv_dataset
from tidyroll.sources.records import (
    build_dataset_table,
    select_file_metadata,
    split_into_chunks,
    collect_dataset_stats,
)
from tidyroll.sources.source_order import with_source_row_no
from tidyroll.sources.uploads import parse_workbooks, refused
from tidyroll.storage import materialise, require_input


def load_dataset(spark: SparkSession, dataset: DatasetSpec, path: str) -> LoadedDataset:
    """Read a file, folder or glob as `dataset`, or raise `InputError` with the cause.

    The extension selects the format: `.parquet` for a table, `.xlsx` for workbooks, and CSV
    otherwise. The result includes `row_no`, which is generated unless a Parquet table already has it.
    """
    extension = path.rstrip("/").rpartition(".")[2].lower()
    reader = {"parquet": _read_table, "xlsx": _read_workbooks}.get(
        extension, read_csv_dataset
    )
    return reader(spark, path, dataset)


def _read_table(spark: SparkSession, path: str, dataset: DatasetSpec) -> LoadedDataset:
    require_input(spark, dataset.name, path)
    df = spark.read.parquet(path)
    dataset.check(df.columns)
    return LoadedDataset(
        df if ROW_NO in df.columns else with_source_row_no(df), df.count()
    )


def _read_workbooks(
    spark: SparkSession, path: str, dataset: DatasetSpec
) -> LoadedDataset:
    """Read and validate Excel workbooks.

    Timestamps are pass-through columns, so serial dates are formatted as strings and other text is left unchanged.
    """
    require_input(spark, dataset.name, path)
    untyped_spec = replace(dataset, serial_times=())
    uploads_df = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("path AS file_id", "content")
    )
    files_df = materialise(
        split_into_chunks(parse_workbooks(uploads_df, untyped_spec)), "workbooks"
    )
    stats = collect_dataset_stats(files_df)[dataset.name]
    if stats.refused:
        first_rejected = (
            refused(select_file_metadata(files_df)).orderBy("file_id").first()
        )
        cause = (
            f"{first_rejected.verdict} {first_rejected.missing}"
            if first_rejected.missing
            else first_rejected.verdict
        )
        raise InputError(
            f"{dataset.name} workbook is refused ({cause}): {first_rejected.file_id}"
        )
    if not stats.names:
        raise InputError(f"{dataset.name} input is empty: {path}")

    df = build_dataset_table(files_df, untyped_spec, stats.names)
    timestamp_columns = set(dataset.serial_times).intersection(df.columns)
    formatted_timestamps = {
        name: coalesce(
            to_utc_ntz(parse_serial_timestamp(col(name))).cast("string"), name
        )
        for name in timestamp_columns
    }
    return LoadedDataset(df.withColumns(formatted_timestamps), stats.records)
