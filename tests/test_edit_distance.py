"""Tests that the fuzzy self-join matches a cross join and skips indexing small blocks. All strings are synthetic."""

import random

import pytest

from tests.support.tables import assert_same_rows
from tidyroll.operators import edit_distance
from tidyroll.operators.edit_distance import fuzzy_self_join
from tidyroll.session import create_summary_df


@pytest.fixture(scope="module")
def spellings(spark):
    rng = random.Random(0)
    blocks = ["large"] * 150 + ["small", None] * 40
    rows = {
        (block, "".join(rng.choices("abcdé! 😀", k=rng.randint(0, 6)))): None
        for block in blocks
    }
    edge_cases = [("small", None), ("small", "wxyz"), ("small", "wpyq")]
    return create_summary_df(spark, [*rows, *edge_cases], "born string, form string")


def test_returns_each_matching_pair_once_for_mixed_block_sizes(spellings, many_tasks):
    def normalise_pair_order(pairs_df):
        form_columns = "left.form, right.form"
        return pairs_df.selectExpr(
            "left.born",
            f"least({form_columns}) AS one",
            f"greatest({form_columns}) AS other",
            "distance",
        )

    all_pairs_df = spellings.selectExpr("struct(*) AS left").crossJoin(
        spellings.selectExpr("struct(*) AS right")
    )
    distances_df = all_pairs_df.selectExpr(
        "*", "levenshtein(left.form, right.form) AS distance"
    )
    expected_df = distances_df.where(
        "left.born <=> right.born AND left.form < right.form AND distance <= 2"
    )
    assert_same_rows(
        normalise_pair_order(
            fuzzy_self_join(spellings, "form", ["born"], small_block=50)
        ),
        normalise_pair_order(expected_df),
    )


def test_small_blocks_skip_signature_indexing(spellings, monkeypatch):
    monkeypatch.setattr(
        edit_distance, "candidates", lambda *_: pytest.fail("a small block was indexed")
    )
    assert fuzzy_self_join(spellings, "form", ["born"], small_block=150).count() > 0
