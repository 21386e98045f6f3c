"""Identity resolution: deduplicate the roster from one row per fellow id to one row per person."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidyroll.datasets import ROW_NO
from tidyroll.functions.names import temp_column_name
from tidyroll.operators.combine import join_null_safe, summarise
from tidyroll.operators.dedup import NullKeyPolicy, keep_first, keep_latest
from tidyroll.operators.row_sets import should_use_bitmap, filter_by_row_no
from tidyroll.operators.standardise import drop_missing

CONTACT_COLUMNS = ("phone_std", "email")


def latest_contacts(
    responses: DataFrame, partition_by: Sequence[str] = (), stored: bool = False
) -> DataFrame:
    """Return each fellow's latest clean response with a valid phone, ordered by week with nulls lowest.

    If the table is large and `stored` (cheap to rescan), responses are ranked without their contact columns.
    """
    if stored and should_use_bitmap(responses):
        valid = drop_missing(responses, "phone_std")
        latest = summarise(
            valid,
            [*partition_by, "fellow_id"],
            latest=f"max(struct(week, ~{ROW_NO} AS inverted))",
        )
        return filter_by_row_no(
            responses, latest.selectExpr(f"~latest.inverted AS {ROW_NO}")
        )
    # Filter after ranking; otherwise predicate pushdown would repeat phone standardisation for every row.
    has_phone = temp_column_name("has_phone", responses.columns)
    flagged = responses.selectExpr("*", f"phone_std IS NOT NULL AS {has_phone}")
    return (
        keep_latest(flagged, [*partition_by, "fellow_id"], by=[has_phone, "week"])
        .where(has_phone)
        .drop(has_phone)
    )


def attach_contacts(
    roster: DataFrame,
    responses: DataFrame,
    partition_by: Sequence[str] = (),
    stored: bool = False,
) -> DataFrame:
    """Join `phone_std` and `email` from each fellow's latest contact onto the clean roster.

    A fellow without a valid phone also gets a null email. Both sides are unique on the join key,
    so the join has no fan-out or skew.
    """
    join_keys = [*partition_by, "fellow_id"]
    return join_null_safe(
        roster,
        latest_contacts(responses, partition_by, stored).select(
            *join_keys, *CONTACT_COLUMNS
        ),
        join_keys,
    )


def drop_duplicate_people(
    fellows: DataFrame, null_email_policy: NullKeyPolicy = NullKeyPolicy.EQUAL
) -> DataFrame:
    """Deduplicate fellows by email and then by phone, keeping the first row at each step.

    `NullKeyPolicy.EQUAL` treats all fellows without an email as one person; `NullKeyPolicy.DISTINCT`
    treats them as distinct. Matching is not transitive: a phone shared with a dropped fellow is not a match.
    """
    return keep_first(
        keep_first(fellows, ["email"], null_email_policy),
        ["phone_std"],
        NullKeyPolicy.DISTINCT,
    )


def resolve_identities(
    roster: DataFrame,
    responses: DataFrame,
    null_email_policy: NullKeyPolicy = NullKeyPolicy.EQUAL,
) -> DataFrame:
    """Build the final roster from the clean roster and the clean responses."""
    return drop_duplicate_people(attach_contacts(roster, responses), null_email_policy)


def unpivot_contacts(responses: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot emails and valid phones into `kind` and `value` rows, dropping missing fellow ids and values."""
    stack_sql = "stack(2, 'email', email, 'phone', phone_std) AS (kind, value)"
    return drop_missing(
        responses.selectExpr("fellow_id", *passthrough_cols, stack_sql),
        "fellow_id",
        "value",
    )
