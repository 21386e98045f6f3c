"""Test identity resolution on staged tables, which avoids shuffling fellows with no shared contact."""

import pytest

from tests.support.tables import assert_same_rows
from tidyroll.plans.audited import (
    AuditedDataset,
    audit_identities,
    audit_responses,
    audit_roster,
)
from tidyroll.sources.tables import read_tables
from tidyroll.storage import materialise


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_staged_identity_resolution_matches_default_rows_and_counts(
    spark, many_tasks, request, tables
):
    fellows, survey = read_tables(
        spark, request.getfixturevalue(tables), "fellows", "survey"
    )
    roster = AuditedDataset(materialise(audit_roster(fellows).tallied, "fellows"))
    responses = materialise(audit_responses(survey).rows, "survey")
    staged_result = audit_identities(roster, responses, stored=True)
    assert any("/bitmap-" in file for file in staged_result.tallied.inputFiles())
    assert_same_rows(staged_result.tallied, audit_identities(roster, responses).tallied)
    assert staged_result.rows.columns == [*fellows.columns, "phone_std", "email"]
