"""Test every audit and report against hand-computed results for a small synthetic programme.

A has two enrolments and an exact duplicate row. C shares A's email and D shares B's phone. E has no
responses, and F's corrected phone is in a later duplicate response. The final roster is A, B and E.
"""

from datetime import datetime, timezone

import pytest

from tests.support.tables import add_row_numbers, write_tables
from tidyroll.audit import queries as audit

P1, P2, P3, P4, P5, P6 = (f"234512000000{number}" for number in range(1, 7))
MAIL_A, MAIL_B, MAIL_D, MAIL_F = (f"{name}@example.com" for name in "abdf")


def make_rows(columns, *rows):
    return add_row_numbers(dict(zip(columns.split(), row)) for row in rows)


def day(day_of_month):
    return datetime(2025, 1, day_of_month, tzinfo=timezone.utc)


TABLES = {
    "fellows": make_rows(
        "fellow_id state alc_code cohort_number track enrollment_date",
        ("A", " kelu ", "C1", 1, "Data", "2025-1-6"),
        ("A", " kelu ", "C1", 1, "Data", "2025-1-6"),
        ("A", "Kelu", "C2", 1, "Data", "2025-01-06"),
        ("B", "Kelu", None, 1, "Data", "soon"),
        ("C", "Dara", "C1", 1, "Art", "2025-02-01"),
        ("D", "Dara", "C2", 2, "Art", "2025-02-01"),
        ("E", "Dara", "C2", 2, "Art", "2025-02-01"),
        ("F", "Dara", "C2", 2, "Art", "2025-02-01"),
    ),
    "survey": make_rows(
        "fellow_id week phone_number email submitted_at",
        ("A", 1, P1, MAIL_A, day(1)),
        ("A", 2, "0512 000 0002", MAIL_A, day(8)),
        ("A", 2, P3, MAIL_A, day(9)),
        ("B", 1, P4, MAIL_B, day(1)),
        ("C", 1, P5, MAIL_A, day(3)),
        ("D", 1, P4, MAIL_D, day(2)),
        ("F", 1, "none", MAIL_F, day(1)),
        ("F", 1, P6, MAIL_F, day(2)),
        (" a", 3, None, None, day(15)),
    ),
    "alc": make_rows(
        "week_number alc_code state cohort_number",
        (1, "C1", "kelu", 1),
        (1, "C1", "kelu", 1),
        (1, "C1", "Kelu", 1),
        (4, "C1", "Dara", 1),
        (99, "C2", "Dara", 2),
        (2, None, "Dara", 1),
    ),
    "employer": make_rows("alc_code", ["C1"], ["C1"], [None], ["UNKNOWN"]),
}

_EXPECTED_RESPONSE_RATES = {
    (1, 1): (2, 2, 1.0),
    (1, 2): (1, 1, 0.5),
    (2, 1): (1, 0, 0.5),
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **TABLES)


def test_audit_steps_reports_counts_for_each_stage(spark, example_dir):
    counts = [
        row.value for row in sorted(audit.audit_steps(spark, example_dir).collect())
    ]
    assert counts == [
        *(8, 6, 9, 4),
        *(1, 1, 1, 1, 6),
        *(1, 1, 1, 4),
        *(2, 6, 5, 7),
        *(1, 1, 3),
        *(2, 1, 1, 3),
    ]


def test_column_profile(spark, example_dir):
    profile = {
        row[:2]: row[2:] for row in audit.column_profile(spark, example_dir).collect()
    }
    assert profile["fellows", "state"] == (8, 0, 3, 4, 0, 2, 6)
    assert profile["survey", "week"] == (9, 0, 3, 6, None, None, None)
    assert profile["employer", "alc_code"] == (4, 1, 2, 2, 0, 0, 7)
    assert profile["alc", "notes"] == (6, 6, 0, 0, 0, 0, None)
