"""Reports on the phone numbers and emails in survey responses."""

from pyspark.sql import DataFrame

from tidyroll.datasets import ROW_NO
from tidyroll.functions.text import shape
from tidyroll.operators.combine import summarise
from tidyroll.operators.ordered import with_previous
from tidyroll.operators.standardise import drop_missing
from tidyroll.plans.cleaning import RESPONSE_KEY, standardise_responses
from tidyroll.plans.identities import unpivot_contacts


def summarise_phone_recovery(responses: DataFrame) -> DataFrame:
    """Count the phone numbers that pass and fail standardisation, per input format."""
    format_counts = summarise(
        drop_missing(responses, "phone_number").withColumn(
            "shape", shape("phone_number")
        ),
        ["shape"],
        present="count(*)",
        standardised="count(phone_std)",
        lost_example=f"min_by(phone_number, {ROW_NO}) FILTER (WHERE phone_std IS NULL)",
    )
    return format_counts.selectExpr(
        "shape",
        "present",
        "standardised",
        "present - standardised AS lost",
        "standardised / present AS recovery_rate",
        "lost_example",
    )


def find_shared_contacts(responses: DataFrame) -> DataFrame:
    """Find emails and phones shared by multiple fellows, flagging those with overlapping usage intervals.

    If any two intervals overlap, so does some adjacent pair in start order, so each interval is
    compared only with the previous one.
    """
    intervals = summarise(
        unpivot_contacts(responses, ROW_NO, "submitted_at"),
        ["kind", "value", "fellow_id"],
        responses="count(*)",
        first_row_no=f"min({ROW_NO})",
        since="min(submitted_at)",
        until="max(submitted_at)",
    )
    contact_usage = summarise(
        with_previous(
            intervals, ["kind", "value"], ["since", "first_row_no"], carry=["until"]
        ),
        ["kind", "value"],
        fellows="count(*)",
        responses="sum(responses)",
        first_fellow_id="min_by(fellow_id, first_row_no)",
        overlapping="count_if(previous.until >= since) > 0",
    )
    return contact_usage.where("fellows > 1")


def build_contact_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each fellow's phone and email, with validity ranges in weeks.

    Clean responses have one row per fellow and week, so each window partition is bounded by the
    number of weeks, however often an id was used.
    """
    week_window = "OVER (PARTITION BY fellow_id ORDER BY week)"
    weekly_contacts = drop_missing(
        responses, "fellow_id", "week", "phone_std"
    ).selectExpr(
        "fellow_id",
        "week",
        "phone_std",
        "email",
        f"NOT struct(phone_std, email) <=> lag(struct(phone_std, email)) {week_window} AS changed",
        f"count(*) OVER (PARTITION BY fellow_id) - row_number() {week_window} + 1 AS remaining",
    )
    return weekly_contacts.where("changed").selectExpr(
        "fellow_id",
        f"bigint(row_number() {week_window}) AS version",
        "phone_std",
        "email",
        "week AS from_week",
        f"lead(week) {week_window} AS to_week",
        f"remaining - lead(remaining, 1, 0) {week_window} AS responses",
    )


def find_discarded_corrections(survey: DataFrame) -> DataFrame:
    """Find each fellow and week whose last valid phone differs from that of the first (retained) response."""
    # No need to exclude the retained row: if it has the last valid phone, the two phones are equal.
    # Cast phones to bigint so that Spark can use hash aggregation instead of sort aggregation.
    weekly_phones = summarise(
        standardise_responses(drop_missing(survey, *RESPONSE_KEY)),
        RESPONSE_KEY,
        kept_row_no=f"min({ROW_NO})",
        kept_phone=f"string(min_by(bigint(phone_std), {ROW_NO}))",
        correction_row_no=f"max({ROW_NO}) FILTER (WHERE phone_std IS NOT NULL)",
        correction_phone=f"string(max_by(bigint(phone_std), {ROW_NO}) FILTER (WHERE phone_std IS NOT NULL))",
        repeats="count(*) - 1",
    )
    corrections = weekly_phones.where(
        "correction_phone IS NOT NULL AND NOT correction_phone <=> kept_phone"
    )
    return corrections.selectExpr(
        "*", "if(kept_phone IS NULL, 'recovered', 'changed') AS kind"
    )
