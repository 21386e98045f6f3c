"""Spelling suggestions for rare values, based on edit distance and frequency."""

from pyspark.sql import DataFrame

from tidyroll.operators.combine import summarise
from tidyroll.operators.edit_distance import fuzzy_join
from tidyroll.storage import materialise


def suggest_spellings(df: DataFrame, column: str, min_ratio: int = 10) -> DataFrame:
    """For each distinct value, suggest the closest match within two edits that is at least `min_ratio` times as frequent.

    Ties are broken by highest frequency, then by code point order.
    """
    spellings = materialise(
        summarise(df.where(f"{column} != ''"), [column], occurrences="count(*)"),
        "spellings",
    )
    matches = fuzzy_join(
        spellings, spellings.where(f"occurrences >= {min_ratio}"), column
    )
    candidates = matches.where(
        f"right.occurrences >= {min_ratio} * left.occurrences"
    ).selectExpr(
        f"left.{column}",
        f"struct(distance, -right.occurrences, right.{column} AS suggestion) AS candidate",
    )
    best_matches = summarise(candidates, [column], best="min(candidate)")
    return spellings.join(best_matches, column, "left").select(
        column, "occurrences", "best.suggestion", "best.distance"
    )
