"""Backfill each streaming job from a data directory, starting with empty state in shared scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from tidyroll.datasets import ROW_NO
from tidyroll.plans.cleaning import clean_roster
from tidyroll.sources.tables import read_table, read_tables
from tidyroll.storage import scratch_folder
from tidyroll.streaming.backfill import backfill
from tidyroll.streaming.cleaning import CleanResponses, CleanWeeklyLog, FinalRoster
from tidyroll.streaming.monitoring import DailySurveyQuality, SharedPhoneAlerts
from tidyroll.streaming.uploads import CsvIngestion, DeliveryReadiness


def stream_csv_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV uploads, loading valid files and quarantining invalid ones; return the weekly counts."""
    job = CsvIngestion(spark, scratch_folder(spark, "stream"))
    return backfill(job, read_table(spark, data_dir, "csv_files"), by="file_id")


def stream_delivery_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor CSV and workbook uploads, and report when each delivery has all four required files."""
    job = DeliveryReadiness(spark, scratch_folder(spark, "stream"))
    return backfill(
        job, *read_tables(spark, data_dir, "csv_files", "workbook_files"), by="file_id"
    )


def stream_clean_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the cleaned survey as responses arrive."""
    job = CleanResponses(spark, scratch_folder(spark, "stream"))
    return backfill(job, read_table(spark, data_dir, "survey"), by=ROW_NO)


def stream_clean_weekly_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the centres' weekly log as rows arrive, deduplicating across batches."""
    job = CleanWeeklyLog(spark, scratch_folder(spark, "stream"))
    return backfill(job, read_table(spark, data_dir, "alc"), by=ROW_NO)


def stream_final_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the deduplicated roster with the latest contact details as responses arrive."""
    fellows, survey = read_tables(spark, data_dir, "fellows", "survey")
    return backfill(
        FinalRoster(spark, scratch_folder(spark, "stream"), clean_roster(fellows)),
        survey,
        by=ROW_NO,
    )


def stream_daily_survey_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing IDs, missing emails and unparseable phone numbers in incoming responses by day."""
    job = DailySurveyQuality(spark, scratch_folder(spark, "stream"))
    return backfill(job, read_table(spark, data_dir, "survey"), by=ROW_NO)


def stream_shared_phone_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a phone number is reused by another fellow ID within seven days."""
    job = SharedPhoneAlerts(spark, scratch_folder(spark, "stream"))
    return backfill(job, read_table(spark, data_dir, "survey"), by=ROW_NO)
