"""Use clerical review verdicts to correct the roster and evaluate deduplication rules."""

from pyspark.sql import DataFrame

from tidyroll.datasets import ROW_NO
from tidyroll.functions.text import normalise_name
from tidyroll.matching.clusters import cluster_by_contact, with_components
from tidyroll.matching.comparison import with_profiles
from tidyroll.matching.crosswalk import resolve_survivors
from tidyroll.operators.combine import summarise
from tidyroll.operators.dedup import NullKeyPolicy
from tidyroll.operators.edit_distance import MAX_EDITS
from tidyroll.operators.groups import with_duplicate_group
from tidyroll.operators.lookups import look_up
from tidyroll.storage import materialise

# SQL predicate for each rule, true when it treats fellows `a` and `b` as the same person.
_MERGE_CONDITIONS = {
    "keep_no_email": "a.survivor = b.survivor",
    "weekly_run": "a.weekly_survivor = b.weekly_survivor",
    "contact_chains": "a.cluster_row_no = b.cluster_row_no",
    "name_and_birth": f"a.birth_date = b.birth_date AND levenshtein(a.name, b.name, {MAX_EDITS}) >= 0",
}


def apply_verdicts(
    roster: DataFrame, responses: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Assign each clean roster row to a person, with review verdicts overriding deduplication.

    A person's lowest-numbered row is `kept`, or `restored` if deduplication had removed it. The other
    rows are `dropped`, or `merged` if deduplication had missed them. A person is `disputed` if two
    fellows reviewed as different people are still linked transitively.
    """
    crosswalk = materialise(
        resolve_survivors(roster, responses).select(
            ROW_NO, "fellow_id", "survivor_row_no"
        ),
        "crosswalk",
    )
    verdicts = with_profiles(
        _latest_verdicts(reviews), crosswalk, "fellow_id"
    ).selectExpr(
        "least(a.row_no, b.row_no) AS left_row_no",
        "greatest(a.row_no, b.row_no) AS right_row_no",
        "same_person",
    )
    verdicts = materialise(verdicts, "verdicts")
    pair_keys = ["left_row_no", "right_row_no"]
    dedup_edges = (
        crosswalk.where(f"survivor_row_no < {ROW_NO}")
        .select("survivor_row_no", ROW_NO)
        .toDF(*pair_keys)
    )
    edges = dedup_edges.join(verdicts, pair_keys, "anti").union(
        verdicts.where("same_person").select(pair_keys)
    )

    people = with_duplicate_group(
        with_components(crosswalk, edges), ["component"]
    ).selectExpr(
        *crosswalk.columns, "first.row_no AS person_row_no", "group_size AS person_size"
    )
    people = materialise(people, "people")
    non_matches = with_profiles(
        verdicts.where("NOT same_person"),
        people.select(ROW_NO, "person_row_no"),
        ROW_NO,
    )
    disputes = non_matches.where("a.person_row_no = b.person_row_no").selectExpr(
        "a.person_row_no", "true AS disputed"
    )
    outcome_sql = f"""CASE WHEN {ROW_NO} = person_row_no THEN if({ROW_NO} = survivor_row_no, 'kept', 'restored')
                       ELSE if({ROW_NO} = survivor_row_no, 'merged', 'dropped') END AS outcome"""
    return look_up(
        people, disputes.distinct(), ["person_row_no"], [ROW_NO], "left"
    ).selectExpr(
        ROW_NO,
        "fellow_id",
        "person_row_no",
        "person_size",
        outcome_sql,
        "disputed IS TRUE AS disputed",
    )


def evaluate_rule_accuracy(
    roster: DataFrame, responses: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute the confusion matrix, precision and recall of each deduplication rule.

    Rules are evaluated on reviewed pairs only, so no fuzzy join on names is needed.
    """
    normalised = roster.select(
        ROW_NO, "fellow_id", "birth_date", normalise_name("full_name").alias("name")
    )
    roster = materialise(normalised, "roster")
    responses = materialise(
        responses.select(ROW_NO, "fellow_id", "week", "phone_std", "email"), "responses"
    )
    fellows = roster.join(
        cluster_by_contact(roster, responses).select(ROW_NO, "cluster_row_no"), ROW_NO
    )
    for name, null_policy in (
        ("survivor", NullKeyPolicy.DISTINCT),
        ("weekly_survivor", NullKeyPolicy.EQUAL),
    ):
        survivors = resolve_survivors(
            roster, responses, null_emails=null_policy
        ).selectExpr(ROW_NO, f"survivor_row_no AS {name}")
        fellows = fellows.join(survivors, ROW_NO)

    def confusion_matrix_sql(condition: str) -> str:
        return f"""struct(count_if(({condition}) AND same_person) AS right_merges,
                          count_if(({condition}) AND NOT same_person) AS wrong_merges,
                          count_if(({condition}) IS NOT TRUE AND same_person) AS missed,
                          count_if(({condition}) IS NOT TRUE AND NOT same_person) AS right_apart)"""

    pairs = with_profiles(
        _latest_verdicts(reviews), materialise(fellows, "fellows"), "fellow_id"
    )
    counts = summarise(
        pairs,
        **{
            rule: confusion_matrix_sql(condition)
            for rule, condition in _MERGE_CONDITIONS.items()
        },
    )
    return counts.unpivot([], list(_MERGE_CONDITIONS), "rule", "counts").selectExpr(
        "rule",
        "counts.*",
        "try_divide(counts.right_merges, counts.right_merges + counts.wrong_merges) AS merge_precision",
        "try_divide(counts.right_merges, counts.right_merges + counts.missed) AS merge_recall",
    )


def _latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null verdict for each unordered pair of distinct ids."""
    verdicts = reviews.where(
        "same_person IS NOT NULL AND left_fellow_id != right_fellow_id"
    ).selectExpr(
        "least(left_fellow_id, right_fellow_id) AS left_fellow_id",
        "greatest(left_fellow_id, right_fellow_id) AS right_fellow_id",
        "struct(reviewed_at, review_id, same_person) AS review",
    )
    return summarise(
        verdicts,
        ["left_fellow_id", "right_fellow_id"],
        same_person="max(review).same_person",
    )
