"""Reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tidyroll.operators.dedup import NullKeyPolicy
from tidyroll.plans.cleaning import (
    clean_engagements,
    clean_responses,
    clean_roster,
    clean_weekly_log,
    standardise_roster,
    standardise_weekly_log,
)
from tidyroll.plans.identities import resolve_identities
from tidyroll.plans.queries import roster_and_responses
from tidyroll.reports import centres, contacts, roster
from tidyroll.sources.tables import read_datasets, read_table, read_tables


def centre_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank centres by the number of rows dropped during cleaning."""
    raw = read_datasets(spark, data_dir)
    return centres.build_quality_scorecard(
        raw, {name: df for name, df in _build_outputs(raw).items() if name != "survey"}
    )


def centre_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of weeks with no valid log row. Duplicates do not affect gaps, so deduplication is skipped."""
    return centres.find_reporting_gaps(
        standardise_weekly_log(read_table(spark, data_dir, "alc"))
    )


def centre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the four cleaned outputs per centre."""
    return centres.summarise_centre_activity(
        *_build_outputs(read_datasets(spark, data_dir)).values()
    )


def phone_recovery_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the phone standardisation success rate for each input format."""
    return contacts.summarise_phone_recovery(
        clean_responses(read_table(spark, data_dir, "survey"))
    )


def shared_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails and phones shared by multiple fellows, distinguishing concurrent from sequential use."""
    return contacts.find_shared_contacts(
        clean_responses(read_table(spark, data_dir, "survey"))
    )


def contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fellow's contact history, with the weeks in which each version was valid."""
    return contacts.build_contact_history(
        clean_responses(read_table(spark, data_dir, "survey"))
    )


def discarded_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses that fixed or changed a phone but are dropped because deduplication keeps the first."""
    return contacts.find_discarded_corrections(read_table(spark, data_dir, "survey"))


def roster_counts_before_and_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare headcounts by state, cohort, track and outcome before and after cleaning and deduplication."""
    fellows, survey = read_tables(spark, data_dir, "fellows", "survey")
    cleaned = clean_roster(fellows)
    return roster.compute_headcounts(
        standardise_roster(fellows),
        cleaned,
        resolve_identities(cleaned, clean_responses(survey)),
    )


def weekly_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response rates per cohort and week over the deduplicated roster, including non-respondents."""
    cleaned, responses = roster_and_responses(spark, data_dir)
    return roster.compute_response_rates(
        resolve_identities(cleaned, responses, NullKeyPolicy.DISTINCT), responses
    )


def unreachable_fellows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fellows with no resolved email, who are at risk of being dropped as duplicates."""
    return roster.find_fellows_without_email(*roster_and_responses(spark, data_dir))


def orphan_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fellow ids in the survey output that have no match in the final roster."""
    return roster.find_orphan_responses(*roster_and_responses(spark, data_dir))


def _build_outputs(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    responses = clean_responses(raw["survey"])
    return {
        "fellows": resolve_identities(clean_roster(raw["fellows"]), responses),
        "alc": clean_weekly_log(raw["alc"]),
        "survey": responses,
        "employer": clean_engagements(raw["employer"]),
    }
