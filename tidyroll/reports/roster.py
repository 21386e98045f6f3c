"""Reports on fellows dropped from the roster and survey completeness for those retained."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, trim

from tidyroll.datasets import ROW_NO
from tidyroll.functions.text import ascii_lower
from tidyroll.operators.combine import join_null_safe, union_with_label, summarise
from tidyroll.operators.standardise import drop_missing
from tidyroll.plans.cleaning import COHORT_WEEKS
from tidyroll.plans.identities import drop_duplicate_people, resolve_identities
from tidyroll.storage import materialise

DIMENSIONS = (
    "state",
    "cohort_number",
    "track",
    "completion_status",
    "certification_status",
)


def compute_headcounts(
    standardised: DataFrame, roster: DataFrame, final_roster: DataFrame
) -> DataFrame:
    """Count rows per dimension value at each stage: raw, deduplicated by id, and deduplicated by person."""
    stages = {"raw": standardised, "clean": roster, "final": final_roster}
    all_stages = union_with_label(
        {name: df.select(*DIMENSIONS) for name, df in stages.items()}, "stage"
    )
    stack_args = ", ".join(f"'{name}', string({name})" for name in DIMENSIONS)
    counts = summarise(
        all_stages.selectExpr(
            "stage", f"stack({len(DIMENSIONS)}, {stack_args}) AS (dimension, value)"
        ),
        ["dimension", "value"],
        **{f"{name}_rows": f"count_if(stage = '{name}')" for name in stages},
    )
    return counts.selectExpr("*", "final_rows / raw_rows AS kept_share")


def compute_response_rates(final_roster: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute the share of fellows who responded, per cohort and week.

    Each fellow's weeks are packed into bitmasks before the join, so both sides have one row per fellow.
    """
    week_bitmasks = summarise(
        responses.where(f"week BETWEEN 1 AND {COHORT_WEEKS}"),
        ["fellow_id"],
        answered="bit_or(shiftleft(1L, int(week)))",
        phoned="bit_or(shiftleft(1L, int(week))) FILTER (WHERE phone_std IS NOT NULL)",
    )
    fellows = drop_missing(final_roster, "fellow_id", "cohort_number").join(
        week_bitmasks, "fellow_id", "left"
    )
    return summarise(
        fellows.selectExpr("*", f"explode(sequence(1L, {COHORT_WEEKS}L)) AS week"),
        ["cohort_number", "week"],
        fellows="count(*)",
        respondents="count_if(getbit(answered, int(week)) = 1)",
        with_phone="count_if(getbit(phoned, int(week)) = 1)",
    ).selectExpr("*", "respondents / fellows AS response_rate")


def find_fellows_without_email(roster: DataFrame, responses: DataFrame) -> DataFrame:
    """Return fellows with no resolved email, the reason, whether they are dropped, and any email they submitted."""
    # Wrap week in a struct so that nulls sort lowest; max_by ignores rows with a null ordering key.
    response_summary = summarise(
        responses,
        ["fellow_id"],
        responses="count(*)",
        contact="max_by(struct(phone_std, email), struct(week)) FILTER (WHERE phone_std IS NOT NULL)",
        other_email="max_by(email, struct(week)) FILTER (WHERE email IS NOT NULL)",
    )
    with_contacts = join_null_safe(
        roster.select(ROW_NO, "fellow_id"), response_summary, ["fellow_id"]
    )
    with_contacts = materialise(
        with_contacts.select("*", "contact.*").drop("contact"), "contacts"
    )
    # Null emails form one group, so this has at most one row and is safe to broadcast.
    retained = (
        drop_duplicate_people(with_contacts)
        .where("email IS NULL")
        .selectExpr(ROW_NO, "true AS kept")
    )
    reason_sql = "if(responses IS NULL, 'no_response', if(phone_std IS NULL, 'no_valid_phone', 'no_email'))"
    return (
        with_contacts.where("email IS NULL")
        .join(broadcast(retained), ROW_NO, "left")
        .selectExpr(
            ROW_NO,
            "fellow_id",
            f"{reason_sql} AS reason",
            "ifnull(responses, 0) AS responses",
            "other_email",
            "kept IS NULL AS removed",
        )
    )


def find_orphan_responses(roster: DataFrame, responses: DataFrame) -> DataFrame:
    """Return ids in the clean responses that are missing from the final roster, with the reason and any likely match."""
    final_roster = materialise(
        resolve_identities(roster, responses).select(ROW_NO, "fellow_id"), "people"
    )
    respondents = summarise(
        drop_missing(responses, "fellow_id"),
        ["fellow_id"],
        responses="count(*)",
        first_week="min(week)",
        last_week="max(week)",
    )
    normalised_id = ascii_lower(trim("fellow_id"))
    id_lookup = summarise(
        final_roster.withColumn("loose_id", normalised_id),
        ["loose_id"],
        likely_id=f"min_by(fellow_id, {ROW_NO})",
    )
    return (
        respondents.join(final_roster, "fellow_id", "anti")
        .join(roster.selectExpr("fellow_id", "true AS enrolled"), "fellow_id", "left")
        .withColumn("loose_id", normalised_id)
        .transform(join_null_safe, id_lookup, ["loose_id"])
        .selectExpr(
            "fellow_id",
            "if(enrolled, 'removed_as_duplicate', 'not_on_roster') AS reason",
            "responses",
            "first_week",
            "last_week",
            "likely_id",
        )
    )
