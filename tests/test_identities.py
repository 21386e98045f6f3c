"""Tests for identity resolution rules using one worked example. All people and contacts are synthetic."""

import pytest

from tidyroll.operators.dedup import NullKeyPolicy
from tidyroll.operators.tallies import sum_tallies
from tidyroll.plans.audited import AuditedDataset, CleaningRules, audit_identities
from tidyroll.plans.identities import resolve_identities
from tidyroll.session import create_summary_df

RESPONSES = [
    # A's contact is from week 10: week 11 has no valid phone, and a null week ranks lowest.
    ("A", 9, "p0", "old@example.com"),
    ("A", 10, "p1", "a@example.com"),
    ("A", 11, None, "new@example.com"),
    ("A", None, "p9", "undated@example.com"),
    # B duplicates A's email. C shares a phone only with B, which email dedup drops first. D duplicates A's phone.
    ("B", 1, "p2", "a@example.com"),
    ("C", 1, "p2", "c@example.com"),
    ("D", 1, "p1", "d@example.com"),
    # E has no responses, F has no valid phone and G has no email, so all three resolve to a null email.
    ("F", 1, None, "f@example.com"),
    ("G", 1, "p3", None),
    # Emails are case-sensitive, the id join is null-safe, and Z is not on the roster.
    ("H", 1, "p4", "A@example.com"),
    (None, 1, "p5", "n@example.com"),
    ("Z", 1, "p6", "z@example.com"),
]
SURVIVORS = {"A": "p1", "C": "p2", "E": None, "H": "p4", None: "p5"}


@pytest.mark.parametrize(
    ("null_emails", "phones", "counts"),
    [
        (NullKeyPolicy.EQUAL, SURVIVORS, (3, 2, 1, 5)),
        (NullKeyPolicy.DISTINCT, SURVIVORS | {"F": None, "G": "p3"}, (1, 0, 1, 7)),
    ],
)
def test_deduplicates_identities_and_counts_dropped_rows(
    spark, null_emails, phones, counts
):
    roster_df = create_summary_df(
        spark, list(enumerate([*"ABCDEFGH", None])), "row_no bigint, fellow_id string"
    )
    responses_df = create_summary_df(
        spark,
        [(row_no, *response) for row_no, response in enumerate(RESPONSES)],
        "row_no bigint, fellow_id string, week bigint, phone_std string, email string",
    )
    audited = audit_identities(
        AuditedDataset(roster_df), responses_df, CleaningRules(null_emails)
    )
    for resolved_df in (
        resolve_identities(roster_df, responses_df, null_emails),
        audited.rows,
    ):
        assert dict(resolved_df.select("fellow_id", "phone_std").collect()) == phones
    metric_names = (
        "dedup_email_drops",
        "dedup_null_email_drops",
        "dedup_phone_drops",
        "dedup_final_rows",
    )
    assert sum_tallies([audited.tallied]).head().asDict() == dict(
        zip(metric_names, counts)
    )
