"""Write the records of valid files to one table per dataset."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidyroll.datasets import ROW_NO
from tidyroll.session import run_concurrently
from tidyroll.sources.records import (
    build_dataset_table,
    collect_header_names,
    parse_field_maps,
    merge_with_default_columns,
)
from tidyroll.sources.uploads import CSV_DATASETS, filter_valid_files

OTHER_DATASETS = "other_datasets"


def store_datasets(files: DataFrame, output_dir: str) -> None:
    """Write parsed CSV records to a Parquet table named after each dataset, overwriting existing data.

    Each table has `file_id`, `record_no` and one column per header name. Records of datasets that
    are not expected as CSV go to `other_datasets`, with their dataset name and a map of their fields.
    `files` is scanned several times.
    """
    header_names = collect_header_names(files)
    unexpected_files = filter_valid_files(files).where(
        ~col("dataset").isin([dataset.name for dataset in CSV_DATASETS])
    )
    tables = {OTHER_DATASETS: parse_field_maps(unexpected_files, "dataset")}
    for dataset in CSV_DATASETS:
        records = build_dataset_table(
            files,
            dataset,
            merge_with_default_columns(dataset, header_names[dataset.name]),
        )
        tables[dataset.name] = records.select(f"{ROW_NO}.*", "*").drop(ROW_NO)

    def write_table(name: str) -> None:
        tables[name].write.mode("overwrite").parquet(f"{output_dir}/{name}")

    list(run_concurrently(files.sparkSession, write_table, tables))
