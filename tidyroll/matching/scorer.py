"""Supervised match scoring for pairs of roster rows, trained on clerical review verdicts."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tidyroll.matching.comparison import (
    LEVEL_COUNTS,
    RARITIES,
    compare_profiles,
    with_profiles,
)
from tidyroll.matching.weights import Weights, match_probability
from tidyroll.operators.combine import summarise
from tidyroll.storage import materialise

# Enough regularisation to keep weights finite for levels observed with only one label.
_REGULARISATION = 0.01


def score_candidate_pairs(
    candidates: DataFrame, profiles: DataFrame, held_out_from: datetime
) -> DataFrame:
    """Score every candidate pair of known fellows, training only on verdicts before `held_out_from`."""
    pairs = compare_profiles(with_profiles(candidates, profiles, "fellow_id"))
    pairs = materialise(
        pairs.withColumn("held_out", col("reviewed_at") >= lit(held_out_from)),
        "suspects",
    )
    weights = fit_match_weights(pairs.where("NOT held_out AND same_person IS NOT NULL"))
    return pairs.select(
        "review_id",
        "held_out",
        "same_person",
        match_probability(weights).alias("score"),
    )


def fit_match_weights(labelled_pairs: DataFrame) -> Weights:
    """Fit a logistic regression on levels and rarities, or return zero weights (even odds) if a class is absent.

    The features are small integers with a bounded number of combinations, so pairs are counted once per
    combination and the model is fitted on those weighted rows in a deterministic order.
    """
    pattern_columns = ["levels", "rarities", "same_person"]
    patterns = summarise(labelled_pairs, pattern_columns, pairs="count(*)")
    patterns = materialise(
        patterns.repartition(1).sortWithinPartitions(pattern_columns), "patterns"
    )
    if patterns.select("same_person").distinct().count() < 2:
        return Weights(
            0.0,
            [[0.0] * num_levels for num_levels in LEVEL_COUNTS.values()],
            [0.0] * len(RARITIES),
        )

    indicators = (
        f"double(levels[{i}] = {level})"
        for i, num_levels in enumerate(LEVEL_COUNTS.values())
        for level in range(num_levels)
    )
    features = array_to_vector(
        expr(f"concat(array({', '.join(indicators)}), rarities)")
    )
    training_data = patterns.withColumns(
        {"features": features, "label": expr("double(same_person)")}
    )
    model = LogisticRegression(
        weightCol="pairs", regParam=_REGULARISATION, tol=1e-4
    ).fit(training_data)
    coefficients = iter(model.coefficients.toArray().tolist())
    field_weights = [
        [next(coefficients) for _ in range(num_levels)]
        for num_levels in LEVEL_COUNTS.values()
    ]
    return Weights(model.intercept, field_weights, list(coefficients))
