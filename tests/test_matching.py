"""Test fuzzy and model-based matching against brute-force results and held-out labels."""

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support.brute_force import edit_distance
from tests.support.tables import (
    assert_same_rows,
    add_row_numbers,
    collect_rows,
    run_reference_query,
    read_table_rows,
    write_tables,
)
from tidyroll.matching import crowds, linkage, queries
from tidyroll.matching.comparison import build_profiles
from tidyroll.matching.linkage import candidate_pairs, learn_without_labels
from tidyroll.matching.scorer import score_candidate_pairs
from tidyroll.plans.queries import roster_and_responses
from tidyroll.sources.tables import read_table


def brute_force_similar_names(data_dir):
    fellows_by_birth_date = defaultdict(list)
    for row in collect_rows(run_reference_query(data_dir, "clean_roster")):
        name_key = " ".join(
            sorted(re.findall("[^ ,.]+", (row["full_name"] or "").lower()))
        )
        if name_key and row["birth_date"] is not None:
            fellows_by_birth_date[row["birth_date"]].append(
                (row["row_no"], row["fellow_id"], name_key)
            )
    columns = (
        "left_row_no",
        "right_row_no",
        "left_fellow_id",
        "right_fellow_id",
        "distance",
    )
    return [
        dict(zip(columns, (left[0], right[0], left[1], right[1], distance)))
        for fellows in fellows_by_birth_date.values()
        for left, right in itertools.combinations(sorted(fellows), 2)
        if (distance := edit_distance(left[2], right[2])) <= 2
    ]


def test_scorer_meets_auc_threshold_on_held_out_labels(spark, sample_dir):
    scored = collect_rows(queries.learned_duplicate_scorer(spark, sample_dir))
    fellow_ids = {row["fellow_id"] for row in read_table_rows(sample_dir, "fellows")}
    assert {
        row["review_id"]: (row["held_out"], row["same_person"]) for row in scored
    } == {
        row["review_id"]: (
            row["reviewed_at"] >= queries.HELD_OUT_FROM,
            row["same_person"],
        )
        for row in read_table_rows(sample_dir, "pair_reviews")
        if {row["left_fellow_id"], row["right_fellow_id"]} <= fellow_ids
    }
    assert all(0 <= row["score"] <= 1 for row in scored)
    held_out = [row for row in scored if row["held_out"]]
    pos_scores, neg_scores = (
        [row["score"] for row in held_out if row["same_person"] is label]
        for label in (True, False)
    )
    concordance = [
        (pos > neg) + (pos == neg) / 2 for pos in pos_scores for neg in neg_scores
    ]
    assert sum(concordance) / len(concordance) >= 0.9


def test_scores_are_independent_of_pair_order_and_held_out_labels(spark, awkward_dir):
    profiles = build_profiles(*roster_and_responses(spark, awkward_dir))
    reviews_df = read_table(spark, awkward_dir, "pair_reviews")

    def compute_scores(*columns):
        variant_df = reviews_df.selectExpr("review_id", "reviewed_at", *columns)
        return dict(
            score_candidate_pairs(variant_df, profiles, queries.HELD_OUT_FROM)
            .select("review_id", "score")
            .collect()
        )

    id_columns = ("left_fellow_id", "right_fellow_id")
    swapped_ids = (
        "left_fellow_id AS right_fellow_id",
        "right_fellow_id AS left_fellow_id",
    )
    flipped_label = f"same_person != (reviewed_at >= TIMESTAMP '{queries.HELD_OUT_FROM}') AS same_person"
    baseline_scores = compute_scores(*id_columns, "same_person")
    assert len(set(baseline_scores.values())) > 1
    assert compute_scores(*swapped_ids, flipped_label) == baseline_scores
    assert set(compute_scores(*id_columns, "true AS same_person").values()) == {0.5}


def get_person_by_fellow(spark, data_dir):
    people = collect_rows(queries.probabilistic_roster_linkage(spark, data_dir))
    assert sorted(row["row_no"] for row in people) == sorted(
        run_reference_query(data_dir, "clean_roster")["row_no"].to_pylist()
    )
    cluster_sizes = Counter(row["person_row_no"] for row in people)
    for row in people:
        assert (
            row["person_row_no"] <= row["row_no"]
            and row["person_size"] == cluster_sizes[row["person_row_no"]]
        )
        assert (row["person_size"] > 1) == ((row["match_probability"] or 0) >= 0.5)
    return {row["fellow_id"]: row["person_row_no"] for row in people}


def test_true_match_is_a_candidate_when_first_row_in_block_is_unrelated(
    spark, tmp_path
):
    # Synthetic data: the three records share only a phone number and a birth date.
    names = ["Unrelated Stranger", "Ada Maiden", "Adaeze Married"]
    fellows = add_row_numbers(
        {"fellow_id": name, "full_name": name, "birth_date": "1999-09-09"}
        for name in names
    )
    survey = add_row_numbers(
        {"fellow_id": name, "phone_number": "5120000001"} for name in names
    )
    profiles = build_profiles(
        *roster_and_responses(
            spark, write_tables(tmp_path, fellows=fellows, survey=survey)
        )
    )
    assert sorted(candidate_pairs(profiles).collect()) == [(1, 2), (1, 3), (2, 3)]


@pytest.mark.parametrize("holders", [2, 30])
def test_all_pairs_sharing_only_a_contact_are_candidates(spark, tmp_path, holders):
    # Synthetic data: one shared phone number, no names and distinct birth dates.
    fellows = add_row_numbers(
        {"fellow_id": str(i), "birth_date": f"{1960 + i}-01-01"} for i in range(holders)
    )
    survey = add_row_numbers(
        {"fellow_id": str(i), "phone_number": "5120000001"} for i in range(holders)
    )
    profiles = build_profiles(
        *roster_and_responses(
            spark, write_tables(tmp_path, fellows=fellows, survey=survey)
        )
    )
    assert sorted(candidate_pairs(profiles).collect()) == list(
        itertools.combinations(range(1, holders + 1), 2)
    )


@pytest.mark.parametrize("size", [160, 4_000])
def test_placeholder_date_and_phone_have_same_rarity_at_any_dataset_size(
    spark, tmp_path, size
):
    id_value_pairs = [(str(i), 0 if i % 8 == 0 else i) for i in range(size)]
    fellows = add_row_numbers(
        {"fellow_id": fellow_id, "birth_date": f"day {value}"}
        for fellow_id, value in id_value_pairs
    )
    survey = add_row_numbers(
        {"fellow_id": fellow_id, "phone_number": str(5120000000 + value)}
        for fellow_id, value in id_value_pairs
    )
    profiles = build_profiles(
        *roster_and_responses(
            spark, write_tables(tmp_path, fellows=fellows, survey=survey)
        )
    )
    common_row, unique_row = sorted(profiles.where("row_no <= 2").collect())
    assert (common_row.birth_date, common_row.birth_date_rarity, common_row.phones) == (
        "day 0",
        3,
        [("2345120000000", 3)],
    )
    assert unique_row.birth_date_rarity == unique_row.phones[0].rarity >= 7


def test_hot_contact_linkage_matches_full_pair_enumeration(
    spark, tmp_path, monkeypatch
):
    # All people and contact details are synthetic.
    rng = random.Random(0)
    names = [
        f"{first} {last}"
        for first in ("Ada", "Adda", "A.", "Zoë")
        for last in ("Obi", "Obbi", "Lawal", "Eze")
    ]
    names += [None, "", "Obi, Ada", "Eze Eze"]
    dates = [
        None,
        "1999-01-02",
        "1999-02-01",
        "1999-1-02",
        "1999-01-03",
        "2000-07-09",
        "2001-05-05",
        "1980-12-12",
        "?",
    ]
    column_values = {
        "full_name": names,
        "birth_date": dates,
        "town": [None, "North", "South", "West"],
    }
    fellows = add_row_numbers(
        {
            "fellow_id": str(i),
            **{name: rng.choice(values) for name, values in column_values.items()},
        }
        for i in range(300)
    )
    survey = add_row_numbers(
        {
            "fellow_id": str(i),
            "week": week,
            "phone_number": str(5120000000 + rng.choice([0, 0, 0, 0, 1, 2 + i // 2])),
            "email": rng.choice(
                [None, None, "none@example.com", f"{i // 2}@example.com"]
            ),
        }
        for i in range(290)
        for week in range(rng.randint(1, 2))
    )
    profiles = build_profiles(
        *roster_and_responses(
            spark, write_tables(tmp_path, fellows=fellows, survey=survey)
        )
    )
    candidate_dfs, training_patterns = [], []

    def spy_candidate_pairs(df):
        candidate_dfs.append(candidate_pairs(df))
        return candidate_dfs[-1]

    def spy_learn_without_labels(patterns, *args):
        training_patterns.append(patterns.tolist())
        return learn_without_labels(patterns, *args)

    monkeypatch.setattr(linkage, "candidate_pairs", spy_candidate_pairs)
    monkeypatch.setattr(linkage, "learn_without_labels", spy_learn_without_labels)
    monkeypatch.setattr(crowds, "_BLOCK_ROWS", 150)
    optimised_df = linkage.link_people(profiles)
    monkeypatch.setattr(linkage, "_CROWD_HOLDERS", 1_000)
    assert_same_rows(optimised_df, linkage.link_people(profiles))
    assert training_patterns[0] == training_patterns[1]
    assert candidate_dfs[0].count() < candidate_dfs[1].count() / 5


def test_warns_when_weights_do_not_converge():
    candidate_patterns = np.array(
        [
            [5, 4, 2, 2, 2, 9, 9, 9, 40],
            [2, 1, 2, 1, 2, 0, 0, 9, 30],
            [5, 1, 2, 1, 1, 0, 0, 0, 20],
        ]
    )
    non_match_patterns = np.array(
        [[1, 1, 1, 1, 1, 0, 0, 0, 900], [2, 2, 2, 1, 1, 0, 0, 0, 100]]
    )
    with pytest.warns(RuntimeWarning, match="did not settle"):
        learn_without_labels(
            candidate_patterns, non_match_patterns, 1e6, max_iterations=1
        )
