"""Pipeline entry points for the tables in a data directory. Each writes to a new directory in shared scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyroll.datasets import DATASETS, FELLOWS, ROW_NO
from tidyroll.operators.combine import union_with_label
from tidyroll.plans import cleaning
from tidyroll.plans.audited import CleaningRules
from tidyroll.plans.identities import CONTACT_COLUMNS
from tidyroll.runs.backfill import backfill_weekly_runs
from tidyroll.runs.deliveries import run_deliveries
from tidyroll.runs.weekly import (
    run_dataset_cleaning,
    run_identity_resolution,
    run_weekly_cleaning,
)
from tidyroll.session import create_summary_df
from tidyroll.sinks.csv_outputs import count_records, read_csv_output, write_csv
from tidyroll.sources.source_order import with_source_row_no
from tidyroll.sources.tables import dataset_paths, read_table, table_path
from tidyroll.storage import scratch_folder

# Run log keys whose values vary between runs on the same data.
_VOLATILE_KEYS = frozenset(
    {"ts", "run_timestamp", "inputs", "output_dir", "processing_time_seconds"}
)

# Numeric columns in the programme's source files.
_INTEGER_COLUMNS = (
    "cohort_number",
    "week_number",
    "week",
    "attendance",
    "openings",
    "rating",
    "batch.no",
)
TYPED_RULES = CleaningRules(
    guess_dates=True,
    date_cells=True,
    column_types=dict.fromkeys(_INTEGER_COLUMNS, "whole") | {"stipend": "decimal"},
)


def clean_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the roster: deduplicate by fellow id, standardise states, fill centre codes and parse dates."""
    return _clean_dataset(spark, data_dir, "fellows")


def clean_weekly_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and write the centres' log: drop duplicates and sentinel weeks, fill codes and standardise states."""
    return _clean_dataset(spark, data_dir, "alc")


def clean_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and write the survey: keep the first response per fellow and week, and standardise phone numbers."""
    return _clean_dataset(spark, data_dir, "survey")


def clean_engagements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and write the employer engagements: drop duplicates and fill centre codes."""
    return _clean_dataset(spark, data_dir, "employer")


def resolve_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the final roster: join the latest contact details and deduplicate people."""
    paths = dataset_paths(data_dir)
    return run_identity_resolution(
        spark, paths["fellows"], paths["survey"], scratch_folder(spark, "run")
    )


def weekly_run_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each Monday's run from the uploads; store and return what it would have read, published and changed."""
    return backfill_weekly_runs(
        spark, *_upload_paths(data_dir), scratch_folder(spark, "history")
    )


def delivery_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline for each delivery, and report its row counts or failure cause."""
    results_df = run_deliveries(
        spark, *_upload_paths(data_dir), scratch_folder(spark, "run")
    )
    return results_df.selectExpr(
        "delivery_id",
        "status",
        "failed_dataset",
        "cause",
        " + ".join(f"{name}_raw_rows" for name in DATASETS) + " AS rows_in",
        "dedup_final_rows AS fellows_out",
        *(f"{name}_clean_rows AS {name}_out" for name in ("alc", "survey", "employer")),
    )


def _clean_dataset(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return run_dataset_cleaning(
        spark, dataset, table_path(data_dir, dataset), scratch_folder(spark, "run")
    )


def _upload_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "csv_files"), table_path(data_dir, "workbook_files")
