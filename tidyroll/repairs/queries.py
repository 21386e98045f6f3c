"""Repair suggestions for the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tidyroll.datasets import FELLOWS, ROW_NO
from tidyroll.operators.combine import union_with_label
from tidyroll.plans.cleaning import clean_responses, clean_roster, clean_weekly_log
from tidyroll.repairs.centres import impute_centres
from tidyroll.repairs.dates import parse_dates_any_format, parse_dates_inferred_format
from tidyroll.repairs.phones import suggest_phone_repairs
from tidyroll.repairs.spelling import suggest_spellings
from tidyroll.sources.tables import read_table, read_tables
from tidyroll.sources.uploads import filter_valid_files, parse_csv_uploads


def parse_dates_declared_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse enrolment and engagement dates in any supported layout, flagging ambiguous day/month order."""
    fellows, employer = read_tables(spark, data_dir, "fellows", "employer")
    dates = {
        "fellows": fellows.selectExpr(ROW_NO, "enrollment_date AS raw_text"),
        "employer": employer.selectExpr(ROW_NO, "engagement_date AS raw_text"),
    }
    return parse_dates_any_format(union_with_label(dates, "dataset"), "raw_text")


def parse_dates_guessed_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the enrolment dates in each valid roster file, using the layout inferred from its first date."""
    files = parse_csv_uploads(read_table(spark, data_dir, "csv_files"))
    return parse_dates_inferred_format(
        filter_valid_files(files, FELLOWS), "enrollment_date"
    )


def phone_repair_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest repairs for invalid phone numbers, flagging those confirmed by the fellow's other responses."""
    return suggest_phone_repairs(clean_responses(read_table(spark, data_dir, "survey")))


def state_spelling_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for rare state names that are still misspelt after title-casing."""
    fellows, alc = read_tables(spark, data_dir, "fellows", "alc")
    states = (
        clean_roster(fellows)
        .select("state")
        .union(clean_weekly_log(alc).select("state"))
    )
    return suggest_spellings(states, "state")


def learned_centre_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a centre for each fellow with a missing code, and for a 20% holdout of the others."""
    return impute_centres(clean_roster(read_table(spark, data_dir, "fellows")))
