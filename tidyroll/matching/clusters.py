"""Cluster fellows transitively by shared contact details and build a golden record for each cluster."""

from pyspark.sql import DataFrame

from tidyroll.datasets import ROW_NO
from tidyroll.operators.combine import summarise
from tidyroll.operators.components import connected_components
from tidyroll.operators.groups import find_duplicates_after_first, with_duplicate_group
from tidyroll.operators.standardise import drop_missing
from tidyroll.plans.cleaning import UNKNOWN_CENTRE
from tidyroll.plans.identities import unpivot_contacts
from tidyroll.storage import materialise

# An email or phone shared by more fellows than this is treated as a placeholder and ignored for matching.
MAX_FELLOWS_PER_CONTACT = 20


def cluster_by_contact(roster: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each fellow that has an ID, with their cluster's lowest `row_no` and size."""
    members = _members(roster.select(ROW_NO, "fellow_id"), responses)
    return with_duplicate_group(members, ["component"]).selectExpr(
        ROW_NO,
        "fellow_id",
        "first.row_no AS cluster_row_no",
        "group_size AS cluster_size",
    )


def build_golden_records(roster: DataFrame, responses: DataFrame) -> DataFrame:
    """Merge each cluster into one record, using each field's first populated value and the latest contact details."""

    def latest_non_null_sql(column: str) -> str:
        return f"max(struct(submitted_at, {ROW_NO}, {column})) FILTER (WHERE {column} IS NOT NULL)"

    def first_populated_sql(column: str, placeholder: str = "") -> str:
        return f"min_by({column}, {ROW_NO}) FILTER (WHERE {column} NOT IN ('', '{placeholder}'))"

    details = roster.select(
        ROW_NO,
        "fellow_id",
        "full_name",
        "birth_date",
        "state",
        "alc_code",
        "enrollment_date",
    )
    contacts = summarise(
        responses,
        ["fellow_id"],
        last_phone=latest_non_null_sql("phone_std"),
        last_email=latest_non_null_sql("email"),
    )
    return summarise(
        _members(details, responses).join(contacts, "fellow_id", "left"),
        ["component"],
        cluster_row_no=f"min({ROW_NO})",
        cluster_size="count(*)",
        fellow_id=f"min_by(fellow_id, {ROW_NO})",
        full_name=first_populated_sql("full_name"),
        birth_date=first_populated_sql("birth_date"),
        state=first_populated_sql("state"),
        alc_code=f"ifnull({first_populated_sql('alc_code', UNKNOWN_CENTRE)}, '{UNKNOWN_CENTRE}')",
        enrollment_date="min(enrollment_date)",
        phone_std="max(last_phone).phone_std",
        email="max(last_email).email",
    ).drop("component")


def with_components(fellows: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each fellow's connected `component` label, given `edges` as pairs of `row_no`."""
    labels = connected_components(edges).selectExpr(f"node AS {ROW_NO}", "component")
    return fellows.join(labels, ROW_NO, "left").selectExpr(
        "* EXCEPT (component)", f"ifnull(component, {ROW_NO}) AS component"
    )


def _members(roster: DataFrame, responses: DataFrame) -> DataFrame:
    """Assign fellows to connected components based on shared contact values.

    Linking each fellow to the first one with the same value connects the group without generating all pairs.
    """
    fellows = materialise(drop_missing(roster, "fellow_id"), "fellows")
    contacts = unpivot_contacts(responses).distinct()
    fellow_contacts = materialise(
        contacts.join(fellows, "fellow_id").select(ROW_NO, "kind", "value"), "holdings"
    )
    shared_contacts = find_duplicates_after_first(
        fellow_contacts, ["kind", "value"]
    ).where(f"group_size <= {MAX_FELLOWS_PER_CONTACT}")
    return with_components(
        fellows, shared_contacts.selectExpr(ROW_NO, "first.row_no AS first_row_no")
    )
