"""Map fellows removed by deduplication to their surviving records."""

from pyspark.sql import DataFrame

from tidyroll.datasets import ROW_NO
from tidyroll.functions.text import normalise_key
from tidyroll.operators.combine import join_null_safe, summarise
from tidyroll.operators.dedup import NullKeyPolicy
from tidyroll.operators.groups import find_duplicates, with_duplicate_group
from tidyroll.operators.standardise import with_column_once, drop_missing
from tidyroll.plans.identities import CONTACT_COLUMNS, attach_contacts
from tidyroll.storage import materialise


def resolve_survivors(
    roster: DataFrame,
    responses: DataFrame,
    *extra_columns: str,
    null_emails: NullKeyPolicy = NullKeyPolicy.DISTINCT,
) -> DataFrame:
    """Map each clean roster row to its survivor, recording the matching steps in `via`.

    A row resolves to the first row with its email, and then to the first row with that row's phone.
    Null phones never match. Null emails match only if the `null_emails` policy treats them as equal.
    """
    with_contacts = attach_contacts(roster, responses).select(
        ROW_NO, "fellow_id", *extra_columns, *CONTACT_COLUMNS
    )
    by_email = with_duplicate_group(
        materialise(with_contacts, "contacts"),
        ["email"],
        carry=["fellow_id", "phone_std"],
    )
    skip_email_sql = (
        "email IS NULL"
        if NullKeyPolicy(null_emails) is NullKeyPolicy.DISTINCT
        else "false"
    )
    email_resolved = by_email.selectExpr(
        f"struct({', '.join([ROW_NO, 'fellow_id', *extra_columns])}) AS own",
        f"if({skip_email_sql}, struct({ROW_NO}, fellow_id, phone_std), first) AS stand_in",
    )
    # Order rows by their email survivor. The original row number keeps the sort key unique, which spreads the salts.
    sort_key = "struct(stand_in.row_no, own.row_no AS own_row_no) AS place"
    with_sort_key = email_resolved.selectExpr(
        "own", "stand_in.fellow_id", "stand_in.phone_std", sort_key
    )
    by_phone = with_duplicate_group(
        with_sort_key, ["phone_std"], carry=["fellow_id"], order="place"
    )
    resolved = by_phone.selectExpr(
        "own",
        "place",
        "if(phone_std IS NULL, struct(place, fellow_id), first) AS survivor",
    )
    steps_sql = "if(place.row_no != own.row_no, 'email', NULL), if(survivor.place.row_no != place.row_no, 'phone', NULL)"
    return resolved.selectExpr(
        "own.*",
        "survivor.place.row_no AS survivor_row_no",
        "survivor.fellow_id AS survivor_id",
        f"ifnull(nullif(concat_ws('_then_', {steps_sql}), ''), 'none') AS via",
    )


def rekey_responses(roster: DataFrame, responses: DataFrame) -> DataFrame:
    """Rekey responses to their survivor ids, keeping the first per person, cohort and week."""
    crosswalk = resolve_survivors(roster, responses, "cohort_number").select(
        "fellow_id", "cohort_number", "survivor_id"
    )
    deduplicated = summarise(
        join_null_safe(responses, crosswalk, ["fellow_id"], "inner"),
        ["survivor_id", "cohort_number", "week"],
        kept=f"min_by(struct({ROW_NO}, fellow_id, phone_std, email, rating), {ROW_NO})",
        merged="count(*)",
    )
    return deduplicated.selectExpr(
        "kept.row_no",
        "survivor_id",
        "kept.fellow_id AS original_id",
        "cohort_number",
        "week",
        "kept.phone_std",
        "kept.email",
        "kept.rating",
        "merged",
    )


def find_loose_duplicates(roster: DataFrame) -> DataFrame:
    """Find rows of a final roster with a duplicate id or email, ignoring case and surrounding whitespace."""
    keys = roster.selectExpr(
        ROW_NO,
        "fellow_id",
        "stack(2, 'fellow_id', fellow_id, 'email', email) AS (kind, exact)",
    )
    normalised = drop_missing(
        with_column_once(keys, "loose_key", normalise_key("exact")), "loose_key"
    ).drop("exact")
    return find_duplicates(
        materialise(normalised, "loose-keys"), ["kind", "loose_key"]
    ).selectExpr(
        "kind",
        ROW_NO,
        "fellow_id",
        "loose_key",
        "group_size",
        "first.row_no AS first_row_no",
    )
