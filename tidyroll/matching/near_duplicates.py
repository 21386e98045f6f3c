"""Find likely duplicate enrolments by exact birth date and fuzzy name matching."""

from pyspark.sql import DataFrame

from tidyroll.datasets import ROW_NO
from tidyroll.functions.text import normalise_name
from tidyroll.operators.edit_distance import fuzzy_self_join
from tidyroll.operators.groups import with_duplicate_group
from tidyroll.operators.standardise import with_column_once, drop_missing
from tidyroll.storage import materialise


def find_similar_names(roster: DataFrame, tile_rows: int = 1_000) -> DataFrame:
    """Return all pairs of roster rows with equal birth dates and normalised names at most two edits apart.

    Each distinct spelling is matched once, by signature, so a default birth date does not cause an
    all-pairs comparison. Matches are then expanded to fellows in tiles of about `tile_rows` rows per
    side, so that no single task generates all pairs for a common name.
    """
    normalised = with_column_once(roster, "name", normalise_name("full_name")).select(
        ROW_NO, "fellow_id", "birth_date", "name"
    )
    grouped = with_duplicate_group(
        drop_missing(normalised, "birth_date", "name"), ["birth_date", "name"]
    )
    group_exprs = (
        "first.row_no AS spelling",
        "group_size",
        f"ceil(group_size / {tile_rows}) AS tiles",
    )
    fellows = materialise(
        grouped.selectExpr(*normalised.columns, *group_exprs), "spellings"
    )
    spellings = fellows.where(f"{ROW_NO} = spelling").drop(ROW_NO, "fellow_id")
    exact_matches = spellings.where("group_size > 1").selectExpr(
        "struct(*) AS left", "struct(*) AS right", "0 AS distance"
    )

    pairs = fuzzy_self_join(spellings, "name", block=["birth_date"]).unionByName(
        exact_matches
    )
    for side in ("left", "right"):
        tiles = pairs.selectExpr(
            "*", f"{side}.spelling", f"explode(sequence(0L, {side}.tiles - 1)) AS tile"
        )
        members = fellows.selectExpr(
            "spelling",
            f"pmod(xxhash64({ROW_NO}), tiles) AS tile",
            f"struct({ROW_NO}, fellow_id) AS {side}_fellow",
        )
        pairs = tiles.join(members.hint("merge"), ["spelling", "tile"]).drop(
            "spelling", "tile"
        )
    ordered_pairs = pairs.where(
        "distance > 0 OR left_fellow.row_no < right_fellow.row_no"
    ).selectExpr(
        "least(left_fellow, right_fellow) AS low",
        "greatest(left_fellow, right_fellow) AS high",
        "distance",
    )
    return ordered_pairs.selectExpr(
        "low.row_no AS left_row_no",
        "high.row_no AS right_row_no",
        "low.fellow_id AS left_fellow_id",
        "high.fellow_id AS right_fellow_id",
        "distance",
    )
