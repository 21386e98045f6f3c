"""Queries that apply individual cleaning steps to the raw tables, to inspect each rule in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidyroll.datasets import ROW_NO
from tidyroll.functions.cells import null_if_token
from tidyroll.functions.dates import parse_date
from tidyroll.functions.names import quote_identifier
from tidyroll.functions.text import title_case
from tidyroll.operators.dedup import (
    NullKeyPolicy,
    drop_exact_duplicates,
    keep_first,
    keep_latest,
)
from tidyroll.operators.standardise import drop_missing, drop_sentinel, fill_missing
from tidyroll.plans.cleaning import (
    RESPONSE_KEY,
    SENTINEL_WEEK,
    UNKNOWN_CENTRE,
    clean_responses,
    clean_roster,
    standardise_responses,
)
from tidyroll.plans.identities import (
    CONTACT_COLUMNS,
    attach_contacts,
    latest_contacts,
    resolve_identities,
)
from tidyroll.sources.tables import read_table, read_tables


def responses_without_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses with null tokens, such as `N/A`, replaced by nulls."""
    survey = read_table(spark, data_dir, "survey")
    string_cols = [name for name, dtype in survey.dtypes if dtype == "string"]
    return survey.withColumns(
        {name: null_if_token(col(quote_identifier(name))) for name in string_cols}
    )


def filled_centre_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster with missing centre codes filled."""
    return fill_missing(
        read_table(spark, data_dir, "fellows"), "alc_code", UNKNOWN_CENTRE
    )


def log_without_sentinel_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly log without sentinel-week rows."""
    return drop_sentinel(
        read_table(spark, data_dir, "alc"), "week_number", SENTINEL_WEEK
    )


def tidied_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and title-cased state for each roster row."""
    return read_table(spark, data_dir, "fellows").select(
        ROW_NO, "state", title_case("state").alias("tidied")
    )


def parsed_enrolment_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed enrolment date for each roster row."""
    fellows = read_table(spark, data_dir, "fellows")
    return fellows.select(
        ROW_NO, "enrollment_date", parse_date("enrollment_date").alias("parsed")
    )


def standardised_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every response with its standardised phone number."""
    return standardise_responses(read_table(spark, data_dir, "survey"))


def response_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and contact columns of every response."""
    return standardised_phones(spark, data_dir).select(
        ROW_NO, *RESPONSE_KEY, *CONTACT_COLUMNS
    )


def contacts_with_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contact details of responses that have a valid phone."""
    return drop_missing(response_contacts(spark, data_dir), "phone_std")


def distinct_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster without exact duplicate rows."""
    return drop_exact_duplicates(read_table(spark, data_dir, "fellows"))


def first_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first raw roster row for each fellow id."""
    return keep_first(read_table(spark, data_dir, "fellows"), ["fellow_id"])


def first_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first raw response for each fellow and week."""
    return keep_first(read_table(spark, data_dir, "survey"), RESPONSE_KEY)


def first_use_of_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first response for each email. Null emails form one group."""
    return keep_first(
        response_contacts(spark, data_dir), ["email"], NullKeyPolicy.EQUAL
    )


def first_use_of_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first response for each valid phone, plus every response without one."""
    return keep_first(
        response_contacts(spark, data_dir), ["phone_std"], NullKeyPolicy.DISTINCT
    )


def latest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fellow's latest response by week."""
    return keep_latest(
        read_table(spark, data_dir, "survey"), ["fellow_id"], by=["week"]
    )


def latest_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the contact lookup: each respondent's phone and email from the latest week with a valid phone."""
    responses = clean_responses(read_table(spark, data_dir, "survey"))
    return latest_contacts(responses).select(ROW_NO, *RESPONSE_KEY, *CONTACT_COLUMNS)


def roster_with_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean roster with each fellow's latest contact, before deduplication by email and phone."""
    return attach_contacts(*roster_and_responses(spark, data_dir))


def roster_keeping_no_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final roster, treating null emails as distinct during deduplication."""
    return resolve_identities(
        *roster_and_responses(spark, data_dir), NullKeyPolicy.DISTINCT
    )


def roster_and_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the clean roster and the clean responses, the shared inputs of person-level queries."""
    fellows, survey = read_tables(spark, data_dir, "fellows", "survey")
    return clean_roster(fellows), clean_responses(survey)
