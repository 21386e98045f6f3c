"""Audit queries over the tables in a data directory. None of them writes cleaned output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyroll.audit import estimates, lineage
from tidyroll.audit.counts import counts_to_ledger, compute_run_counts
from tidyroll.audit.profile import profile_columns
from tidyroll.datasets import DATASETS, ROW_NO
from tidyroll.operators.combine import union_with_label
from tidyroll.operators.tallies import sum_tallies
from tidyroll.plans.audited import audit_dataset, audit_responses
from tidyroll.plans.cleaning import (
    RESPONSE_KEY,
    clean_engagements,
    clean_weekly_log,
    standardise_responses,
)
from tidyroll.sources.tables import read_datasets, read_table, read_tables
from tidyroll.storage import scratch_folder


def audit_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered audit ledger of a cleaning run, with each data quality metric measured at its own stage."""
    return counts_to_ledger(compute_run_counts(read_datasets(spark, data_dir)))


def audit_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that a run would read and write, per dataset."""
    output_metrics = {name: f"{name}_clean_rows" for name in DATASETS} | {
        "fellows": "dedup_final_rows"
    }
    stack_args = ", ".join(
        f"'{name}', {name}_raw_rows, {metric}"
        for name, metric in output_metrics.items()
    )
    counts = compute_run_counts(read_datasets(spark, data_dir))
    return counts.selectExpr(
        f"stack({len(output_metrics)}, {stack_args}) AS (dataset, rows_in, rows_out)"
    )


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each dataset before and after cleaning, and in the final roster."""
    ledger = audit_steps(spark, data_dir)
    return ledger.where("metric IN ('raw_rows', 'clean_rows', 'final_rows')").drop(
        "seq"
    )


def count_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates dropped by fellow id, by fellow and week, by email and by phone."""
    ledger = audit_steps(spark, data_dir)
    return ledger.where(
        "metric IN ('duplicate_keys', 'email_drops', 'phone_drops')"
    ).drop("seq")


def count_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact duplicates dropped from each dataset that is checked for them."""
    return _metric(spark, data_dir, "duplicate_rows", "fellows", "alc", "employer")


def count_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing centre codes that cleaning fills, per dataset."""
    return _metric(spark, data_dir, "codes_filled", "fellows", "alc", "employer")


def count_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct log rows with the sentinel week number."""
    return _metric(spark, data_dir, "sentinel_rows", "alc")


def count_bad_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct roster rows whose enrolment date is null after parsing."""
    return _metric(spark, data_dir, "dates_unparsed", "fellows")


def phone_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned responses with a phone number, and how many of those pass or fail standardisation."""
    survey = read_table(spark, data_dir, "survey").select(
        ROW_NO, *RESPONSE_KEY, "phone_number"
    )
    return sum_tallies([audit_responses(survey).tallied]).selectExpr(
        "survey_phones_present AS present",
        "survey_phones_standardised AS standardised",
        "survey_phones_present - survey_phones_standardised AS lost",
    )


def dropped_row_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw row that a run drops, with the rule that drops it and the row kept instead."""
    return lineage.find_dropped_rows(read_datasets(spark, data_dir))


def cell_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value that cleaning changes, so that the changes can be reviewed or reverted."""
    return lineage.find_changed_cells(read_datasets(spark, data_dir))


def roster_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field in which a dropped roster row differs from the row kept for its id."""
    return lineage.find_id_conflicts(read_table(spark, data_dir, "fellows"))


def duplicates_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log and engagement rows that only become duplicates after cleaning, and so remain in the output."""
    alc, employer = read_tables(spark, data_dir, "alc", "employer")
    cleaned_dfs = {
        "alc": clean_weekly_log(alc),
        "employer": clean_engagements(employer),
    }
    return union_with_label(
        {
            name: lineage.find_duplicates_after_cleaning(df)
            for name, df in cleaned_dfs.items()
        },
        "dataset",
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, blank, padded, distinct and top-value counts for every raw column."""
    return union_with_label(
        {
            name: profile_columns(df)
            for name, df in read_datasets(spark, data_dir).items()
        },
        "dataset",
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct rows, ids, emails and phones in the raw datasets."""
    raw_dfs = read_datasets(spark, data_dir)
    keys = {
        name: {"whole_row": df.drop(ROW_NO).columns} for name, df in raw_dfs.items()
    }
    keys["fellows"]["fellow_id"] = ["fellow_id"]
    keys["survey"] = {
        "fellow_week": RESPONSE_KEY,
        **{name: [name] for name in ("fellow_id", "email", "phone_std")},
    }
    raw_dfs["survey"] = standardise_responses(raw_dfs["survey"])
    return union_with_label(
        {
            name: estimates.estimate_distinct_keys(df, keys[name])
            for name, df in raw_dfs.items()
        },
        "dataset",
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prefilled ids and placeholder emails or phones that are frequent enough to merge unrelated people."""
    survey = standardise_responses(read_table(spark, data_dir, "survey"))
    return estimates.estimate_frequent_values(
        survey, ["fellow_id", "email", "phone_std"]
    )


def approx_cumulative_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct respondents and phones using stored weekly sketches."""
    return estimates.append_weekly_sketches(
        read_table(spark, data_dir, "survey"), scratch_folder(spark, "weekly-sketches")
    )


def approx_range_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of every bigint and timestamp column to expose sentinel values and outliers."""
    raw_dfs = read_datasets(spark, data_dir)
    return union_with_label(
        {name: estimates.estimate_quantiles(df) for name, df in raw_dfs.items()},
        "dataset",
    )


def _metric(
    spark: SparkSession, data_dir: str, metric: str, *datasets: str
) -> DataFrame:
    """Compute one audit metric, reading only the given datasets."""
    dfs = read_tables(spark, data_dir, *datasets)
    counts = sum_tallies(
        audit_dataset(name, df).tallied for name, df in zip(datasets, dfs)
    )
    metric_counts = counts.selectExpr(
        *(f"{name}_{metric} AS {name}" for name in datasets)
    )
    return metric_counts.unpivot([], list(datasets), "dataset", metric)
