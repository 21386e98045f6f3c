"""Deduplicate the roster with unsupervised probabilistic record linkage.

Implements the model of Fellegi and Sunter, "A theory for record linkage" (JASA 1969), with Winkler's
third class of pairs. Household members share a surname, town and phone, so a two-class model would
merge them into one person. Agreement rates for non-matches (u-probabilities) are estimated from
random pairs, or derived from the rarity of the shared value. Agreement rates and class sizes for
matches and household pairs are learned from the candidate pairs by expectation maximisation (EM).
"""

import warnings

import numpy as np
from pyspark.sql import DataFrame

from tidyroll.datasets import ROW_NO
from tidyroll.matching.clusters import with_components
from tidyroll.matching.comparison import (
    LEVEL_COUNTS,
    MISSING,
    RARITIES,
    MIN_SAME_NAME_LEVEL,
    compare_profiles,
    with_profiles,
)
from tidyroll.matching.crowds import HotContactPairs, with_hot_contacts
from tidyroll.matching.weights import Weights, match_probability
from tidyroll.operators.combine import summarise
from tidyroll.operators.dedup import keep_first
from tidyroll.operators.edit_distance import fuzzy_self_join
from tidyroll.operators.groups import (
    join_in_tiles,
    find_duplicates,
    with_duplicate_group,
)
from tidyroll.operators.lookups import look_up
from tidyroll.operators.standardise import drop_missing
from tidyroll.storage import materialise

_COMPARED_FIELDS = ("pieces", *LEVEL_COUNTS)
_RANDOM_BUCKET_ROWS = 1_000
# Approximate frequency from which a contact's pairs are compared without being materialised. Does not affect results.
_CROWD_HOLDERS = 64
# For up to this many spellings per birth date, pairwise comparison is cheaper than indexing.
_SMALL_BLOCK_ROWS = 4_096


def link_people(profiles: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Cluster fellows into people by linking pairs with a match probability of at least `threshold`.

    Returns each fellow's `person_row_no` (the lowest in the cluster), `person_size` and `match_probability`.
    The probability is that of their best candidate, accepted or not, or null if they have no candidates.
    """
    num_fellows = profiles.count()
    flagged = with_hot_contacts(profiles, num_fellows, _CROWD_HOLDERS)
    hot_profiles = materialise(
        keep_first(flagged.where("size(crowds) > 0"), _COMPARED_FIELDS), "crowds"
    )
    hot_pairs = (
        None if hot_profiles.isEmpty() else HotContactPairs(hot_profiles, num_fellows)
    )
    pairs = with_profiles(
        materialise(candidate_pairs(flagged), "pairs"), flagged, ROW_NO
    )
    is_exact_duplicate = " AND ".join(
        f"a.{field} <=> b.{field}" for field in _COMPARED_FIELDS
    )
    remaining_pairs = pairs.where(
        f"arrays_overlap(a.crowds, b.crowds) IS NOT TRUE OR {is_exact_duplicate}"
    )
    candidates = materialise(compare_profiles(remaining_pairs), "candidates")

    patterns = (
        _merge_pattern_counts(_count_patterns(candidates), hot_pairs.patterns())
        if hot_pairs
        else _count_patterns(candidates)
    )
    random_pairs = compare_profiles(_sample_random_pairs(profiles, num_fellows))
    probability = match_probability(
        *learn_without_labels(
            patterns, _count_patterns(random_pairs), num_fellows * (num_fellows - 1) / 2
        )
    )
    scored = candidates.select(
        "left_row_no", "right_row_no", probability.alias("probability")
    )
    if hot_pairs:
        scored = scored.unionByName(
            materialise(hot_pairs.scored(probability, threshold), "crowds")
        )

    edges = scored.where(
        f"probability >= {threshold} AND right_row_no IS NOT NULL"
    ).drop("probability")
    people = with_duplicate_group(
        with_components(profiles.select(ROW_NO, "fellow_id"), edges), ["component"]
    )
    row_scores = scored.selectExpr(
        f"explode(array(left_row_no, right_row_no)) AS {ROW_NO}", "probability"
    )
    best_scores = summarise(row_scores, [ROW_NO], match_probability="max(probability)")
    return people.join(best_scores, ROW_NO, "left").selectExpr(
        ROW_NO,
        "fellow_id",
        "first.row_no AS person_row_no",
        "group_size AS person_size",
        "match_probability",
    )


def candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Generate candidate pairs by blocking, with `left_row_no` < `right_row_no`.

    Candidates share a contact, however frequent; or a birth date and an equal, abbreviated or
    misspelled name; or a town and a name. Exact duplicates are paired only with their first row, which
    represents them during blocking. All remaining pairs within a block are generated by a tiled join.
    """
    grouped = materialise(with_duplicate_group(profiles, _COMPARED_FIELDS), "alike")
    duplicate_pairs = grouped.where(f"{ROW_NO} != first.row_no").selectExpr(
        "first.row_no", ROW_NO
    )
    members = materialise(
        find_duplicates(_blocks(grouped.where(f"{ROW_NO} = first.row_no")), ["block"]),
        "blocks",
    )
    sides = (
        members.selectExpr("block", "group_size", f"{ROW_NO} AS {side}_row_no")
        for side in ("left", "right")
    )
    pairs = join_in_tiles(*sides, "block", "group_size").where(
        "left_row_no < right_row_no"
    )
    return pairs.drop("block").distinct().union(duplicate_pairs)


def learn_without_labels(
    candidate_patterns: np.ndarray,
    random_patterns: np.ndarray,
    total_pairs: float,
    max_iterations: int = 100_000,
) -> list[Weights]:
    """Estimate match and household weights by EM, from tables of levels, rarities and pair counts.

    Non-candidate pairs are assumed to be non-matches. To separate the two classes, a candidate is
    initialised as a match if its names may be variants of each other, and as a household pair otherwise.
    If EM does not converge within `max_iterations`, the latest weights are returned with a `RuntimeWarning`.
    """
    num_fields = len(LEVEL_COUNTS)
    levels = candidate_patterns[:, :num_fields]
    rarities = candidate_patterns[:, num_fields:-1]
    counts = candidate_patterns[:, -1]
    u_log_probs = _level_log_probabilities(
        random_patterns[:, :num_fields], random_patterns[:, -1]
    )
    for field, log_probs in zip(LEVEL_COUNTS, u_log_probs):
        if field in RARITIES:
            log_probs[-1] = 0
    same_name = levels[:, list(LEVEL_COUNTS).index("name")] >= MIN_SAME_NAME_LEVEL
    expected_counts = counts * np.array([same_name, ~same_name], dtype=float)
    for _ in range(max_iterations):
        class_weights = [
            Weights(
                float(
                    np.log(
                        (class_counts.sum() + 0.5)
                        / (total_pairs - expected_counts.sum() + 0.5)
                    )
                ),
                [
                    (log_m - log_u).tolist()
                    for log_m, log_u in zip(
                        _level_log_probabilities(levels, class_counts), u_log_probs
                    )
                ],
                [float(np.log(2))] * len(RARITIES),
            )
            for class_counts in expected_counts
        ]
        odds = np.exp(
            [
                weights.prior
                + sum(map(np.take, weights.fields, levels.T))
                + rarities @ weights.rarities
                for weights in class_weights
            ]
        )
        previous_counts, expected_counts = expected_counts, counts * odds / (
            1 + odds.sum(axis=0)
        )
        if np.allclose(previous_counts, expected_counts):
            return class_weights
    warnings.warn(
        f"the linkage weights did not settle in {max_iterations} iterations",
        RuntimeWarning,
        stacklevel=2,
    )
    return class_weights


def _blocks(profiles: DataFrame) -> DataFrame:
    """Return a (`row_no`, `block`) row for each of a fellow's blocking keys."""
    contacts = profiles.selectExpr(ROW_NO, "explode(shared_contacts) AS contact")
    with_birth_date = drop_missing(
        profiles.selectExpr("*", "'born:' || birth_date AS anchor"), "anchor"
    )
    words_sql = "filter(ifnull(pieces, array()), piece -> length(piece) > 1)"
    name_keys_sql = f"array_append(transform({words_sql}, word -> initials || ' ' || word), 'name:' || name)"
    keys = with_birth_date.selectExpr(
        ROW_NO, "anchor", f"explode({name_keys_sql}) AS detail"
    ).union(profiles.selectExpr(ROW_NO, "'town:' || town", "name"))
    exact_blocks = drop_missing(keys, "anchor", "detail").selectExpr(
        ROW_NO, "xxhash64(anchor, detail) AS block"
    )

    # A typo in a first letter or a space can reorder the sorted name key, so also match on the original token order.
    variants = with_birth_date.selectExpr(
        ROW_NO, "anchor", "explode(array(name, array_join(pieces, ' '))) AS form"
    )
    spellings = materialise(
        variants.where("form != ''").select("anchor", "form").distinct(), "spellings"
    )
    fuzzy_pairs = fuzzy_self_join(
        spellings, "form", block=["anchor"], small_block=_SMALL_BLOCK_ROWS
    )
    typo_keys = materialise(
        fuzzy_pairs.selectExpr(
            "inline(array(left, right))", "xxhash64(left, right) AS block"
        ),
        "spellings",
    )
    fuzzy_blocks = look_up(variants, typo_keys, ["anchor", "form"], [ROW_NO]).select(
        ROW_NO, "block"
    )
    contact_blocks = contacts.selectExpr(ROW_NO, "xxhash64(contact) AS block")
    return materialise(
        exact_blocks.union(fuzzy_blocks).union(contact_blocks).distinct(), "blocks"
    )


def _level_log_probabilities(
    levels: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Return the smoothed log probability of each level, per field. Missing values get zero weight."""
    log_probs = []
    for column, num_levels in zip(levels.T, LEVEL_COUNTS.values()):
        smoothed_counts = (
            np.bincount(column, weights=counts, minlength=num_levels) + 0.5
        )
        smoothed_counts[MISSING] = smoothed_counts.sum() - smoothed_counts[MISSING]
        log_probs.append(np.log(smoothed_counts / smoothed_counts[MISSING]))
    return log_probs


def _count_patterns(comparisons: DataFrame) -> np.ndarray:
    """Count pairs per agreement pattern: a combination of levels and rarities, all small integers."""
    pattern_counts = comparisons.groupBy("levels", "rarities").count().collect()
    rows = sorted(
        [*levels, *rarities, count] for levels, rarities, count in pattern_counts
    )
    return np.array(rows, dtype=np.int64).reshape(
        -1, len(LEVEL_COUNTS) + len(RARITIES) + 1
    )


def _merge_pattern_counts(*tables: np.ndarray) -> np.ndarray:
    """Merge tables in the format of `_count_patterns`, summing the counts for each pattern."""
    rows = np.vstack(tables)
    patterns, inverse = np.unique(rows[:, :-1], axis=0, return_inverse=True)
    counts = np.zeros(len(patterns), np.int64)
    np.add.at(counts, inverse.ravel(), rows[:, -1])
    return np.column_stack([patterns, counts])


def _sample_random_pairs(profiles: DataFrame, fellows: int) -> DataFrame:
    """Pair each fellow with the previous one in a deterministic pseudo-random ordering of the roster."""
    row_hash = f"xxhash64({ROW_NO})"
    window = f"PARTITION BY pmod({row_hash}, {fellows // _RANDOM_BUCKET_ROWS + 1}) ORDER BY {row_hash}, {ROW_NO}"
    return profiles.selectExpr(
        "struct(*) AS a", f"lag(struct(*)) OVER ({window}) AS b"
    ).where("b IS NOT NULL")
