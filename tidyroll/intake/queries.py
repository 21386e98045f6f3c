"""Validation and ingestion queries for the uploads in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tidyroll.datasets import DATASETS, ROW_NO, SURVEY
from tidyroll.intake import diagnostics
from tidyroll.intake.loading import store_datasets
from tidyroll.intake.resends import compare_resends
from tidyroll.operators.combine import union_with_label, summarise
from tidyroll.sources.inputs import load_dataset
from tidyroll.sources.records import explode_cells, build_dataset_table
from tidyroll.sources.tables import read_table, table_path
from tidyroll.sources.uploads import (
    filter_valid_files,
    parse_csv_uploads,
    parse_workbook_uploads,
)
from tidyroll.storage import materialise, scratch_folder


def csv_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded CSV file against its dataset and report the reason for any rejection."""
    return _load_csv_uploads(spark, data_dir).select(
        "file_id", "dataset", "verdict", "missing", "records"
    )


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid CSV files into one table per dataset and return every loaded cell."""
    valid_files = materialise(
        filter_valid_files(_load_csv_uploads(spark, data_dir)), "uploads"
    )
    store_datasets(valid_files, scratch_folder(spark, "datasets"))
    return explode_cells(valid_files, "dataset")


def csv_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that prevent CSV files from loading."""
    return diagnostics.find_bad_records(_load_csv_uploads(spark, data_dir))


def null_token_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null-like tokens in the uploaded files and report which load as non-null text."""
    return diagnostics.count_null_tokens(_load_csv_uploads(spark, data_dir))


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each uploaded column was seen, its number of distinct header positions and its inferred type."""
    return diagnostics.detect_schema_drift(_load_csv_uploads(spark, data_dir))


def resent_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each resent CSV file's previous and current validation status and how many records changed."""
    return compare_resends(materialise(_load_csv_uploads(spark, data_dir), "uploads"))


def workbook_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded survey workbook and report the reason for any rejection."""
    return _load_workbook_uploads(spark, data_dir).select(
        "file_id", "verdict", "missing", "records"
    )


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses from valid workbooks, typed and numbered in sheet order."""
    return build_dataset_table(_load_workbook_uploads(spark, data_dir), SURVEY).select(
        f"{ROW_NO}.*", *SURVEY.columns
    )


def table_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the four input tables as a pipeline run would, counting total rows and rows with all required values."""
    reports = {
        name: summarise(
            load_dataset(spark, dataset, table_path(data_dir, name)).rows,
            row_count="count(*)",
            complete_rows=f"count({', '.join(dataset.required)})",
        )
        for name, dataset in DATASETS.items()
    }
    return union_with_label(reports, "dataset")


def _load_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_csv_uploads(read_table(spark, data_dir, "csv_files"))


def _load_workbook_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_workbook_uploads(read_table(spark, data_dir, "workbook_files"))
