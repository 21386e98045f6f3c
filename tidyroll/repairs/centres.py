"""Impute missing centre codes for fellows.

The number of centres grows with the data, so scoring every centre for every fellow does not scale,
even when limited to the fellow's town. Instead, a few simple predictors each propose the most
frequent centre among fellows with matching feature values, and naive Bayes ranks these candidates.
The model is a single sparse table of counts, and each prediction requires a fixed number of
lookups regardless of town size.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tidyroll.datasets import ROW_NO
from tidyroll.operators.combine import summarise
from tidyroll.operators.lookups import look_up
from tidyroll.plans.cleaning import UNKNOWN_CENTRE
from tidyroll.storage import materialise

FEATURE_COLUMNS = ("town", "state", "track", "cohort_number")

# The features each predictor groups by. The last is a global fallback that always yields a candidate.
PREDICTORS = (
    ("town", "track", "cohort_number"),
    ("town", "track"),
    ("town", "cohort_number"),
    ("town",),
    ("state", "track", "cohort_number"),
    (),
)

# Hold out one in every N labelled rows as a test set, so that every run reports its accuracy.
TEST_EVERY = 5

# Pseudo-count used to smooth each centre's feature distribution towards the overall distribution.
_SMOOTHING = 2

_EVIDENCE_GROUPINGS = ((), *((feature,) for feature in FEATURE_COLUMNS))
_GROUPING_SETS = tuple(dict.fromkeys(PREDICTORS + _EVIDENCE_GROUPINGS))


def impute_centres(roster_df: DataFrame) -> DataFrame:
    """Return each cleaned roster row with its `role`, plus `predicted_code` and `confidence` for non-training rows."""
    role_expr = f"""CASE WHEN alc_code = '{UNKNOWN_CENTRE}' THEN 'missing'
                    WHEN {ROW_NO} % {TEST_EVERY} = 0 THEN 'test' ELSE 'train' END AS role"""
    fellows_df = materialise(
        roster_df.selectExpr(
            ROW_NO, "fellow_id", "alc_code", role_expr, *FEATURE_COLUMNS
        ),
        "fellows",
    )
    predictions_df = predict_centres(
        fellows_df.where("role = 'train'"), fellows_df.where("role != 'train'")
    )
    return fellows_df.drop(*FEATURE_COLUMNS).join(predictions_df, ROW_NO, "left")


def predict_centres(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Predict the most likely centre for each `row_no` in `inference_df`.

    The confidence is the predicted centre's share of the total odds across all candidates.
    Each distinct feature combination is scored once. Some lookups, such as by cohort, have
    low-cardinality join keys, so all lookups are salted to avoid skew.
    """
    fellows_df = inference_df.select(ROW_NO, *FEATURE_COLUMNS)
    predictions_df = _predict_by_traits(
        train_df,
        materialise(summarise(fellows_df, FEATURE_COLUMNS, alike="count(*)"), "traits"),
    )
    scored_df = look_up(
        fellows_df,
        materialise(predictions_df, "predictions"),
        FEATURE_COLUMNS,
        [ROW_NO],
        size="alike",
    )
    return scored_df.select(ROW_NO, "predicted_code", "confidence")


def _predict_by_traits(train_df: DataFrame, features_df: DataFrame) -> DataFrame:
    join_keys = ["context", "values"]
    counts_df = materialise(
        summarise(
            _explode_contexts(train_df, _GROUPING_SETS),
            [*join_keys, "alc_code"],
            seen="count(*)",
        ),
        "counts",
    )
    top_centres_df = summarise(
        counts_df,
        join_keys,
        usual_code="min_by(alc_code, struct(-seen, alc_code))",
        fellows="sum(seen)",
    )

    candidate_sets_df = summarise(
        look_up(
            _explode_contexts(features_df, _GROUPING_SETS),
            top_centres_df,
            join_keys,
            FEATURE_COLUMNS,
        ),
        features_df.columns,
        named=f"collect_set(usual_code) FILTER (WHERE context < {len(PREDICTORS)})",
        overall=_trait_counts_sql("fellows"),
    )
    candidates_df = materialise(
        candidate_sets_df.selectExpr("* EXCEPT (named)", "explode(named) AS alc_code"),
        "named",
    )
    candidate_counts_df = summarise(
        look_up(
            _explode_contexts(candidates_df, _EVIDENCE_GROUPINGS),
            counts_df,
            [*join_keys, "alc_code"],
            FEATURE_COLUMNS,
            "left",
        ),
        [*features_df.columns, "alc_code", "overall"],
        own=_trait_counts_sql("seen"),
    )
    # Town determines state, so use state only when the town is null or absent from the training data.
    location_lift_expr = (
        f"if(overall.town IS NULL, {_lift_sql('state')}, {_lift_sql('town')})"
    )
    odds_expr = f"own.total * {location_lift_expr} * {_lift_sql('track')} * {_lift_sql('cohort_number')} AS odds"
    return summarise(
        candidate_counts_df.selectExpr(*features_df.columns, "alc_code", odds_expr),
        features_df.columns,
        predicted_code="min_by(alc_code, struct(-odds, alc_code))",
        confidence="round(max(odds) / sum(odds), 6)",
    )


def _explode_contexts(
    rows: DataFrame, grouping_sets: Iterable[tuple[str, ...]]
) -> DataFrame:
    """Explode each row into one row per grouping set, skipping sets in which it has a null feature.

    Adds `context` (the index of the grouping set) and `values` (the row's feature values for that set).
    """
    struct_exprs = (
        f"struct({_GROUPING_SETS.index(features)}, CAST(array({', '.join(f'string({c})' for c in features)}) AS array<string>))"
        for features in grouping_sets
    )
    exploded_df = rows.selectExpr(
        "*", f"inline(array({', '.join(struct_exprs)})) AS (context, values)"
    )
    return exploded_df.where("size(array_compact(values)) = size(values)")


def _trait_counts_sql(count: str) -> str:
    """Build SQL that pivots the evidence groupings into a struct with `total` and one count per feature."""
    field_exprs = (
        f"max({count}) FILTER (WHERE context = {_GROUPING_SETS.index(features)}) AS {features[0] if features else 'total'}"
        for features in _EVIDENCE_GROUPINGS
    )
    return f"struct({', '.join(field_exprs)})"


def _lift_sql(feature: str) -> str:
    """Build SQL for the smoothed lift, P(value | centre) / P(value), defaulting to 1 for null or unseen values."""
    scaled_count_expr = f"ifnull(own.{feature}, 0) / overall.{feature} * overall.total"
    return (
        f"ifnull(({scaled_count_expr} + {_SMOOTHING}) / (own.total + {_SMOOTHING}), 1)"
    )
