"""Exact similarity join for strings within a Levenshtein distance of two.

Each string is split into five segments. Two edits affect at most two segments, so the other three
appear unchanged in any match: before the edits, between them (shifted by at most one position) or
after them. Both sides hash the unchanged segments into signatures, and only strings that share a
signature are compared. This extends the partition scheme of Li, Deng, Wang and Feng, "Pass-Join"
(VLDB 2012), to longer, more selective signatures.

Many strings may share a signature, for example through a common prefix. For a pair to match, the
remaining two segments must also be within two edits, so these remainders are split recursively.
Cost therefore scales with the number of matches rather than quadratically with block size, and no
match is missed.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame

from tidyroll.functions.names import join_identifiers, quote_identifier
from tidyroll.operators.combine import summarise
from tidyroll.operators.groups import join_in_tiles
from tidyroll.operators.lookups import look_up
from tidyroll.storage import materialise

MAX_EDITS = 2

_SEGMENTS = 5
# Each case holds the indices of the two edited segments and the shift of the text between them.
_SIGNATURE_CASES = tuple(
    (low, high, shift)
    for low, high in combinations(range(_SEGMENTS), 2)
    for shift in ((0,) if high == low + 1 else (-1, 0, 1))
)
# A signature is hot if its pairs per string outnumber the signatures that another split would generate.
_MAX_PAIRS_PER_TEXT = len(_SIGNATURE_CASES)


def fuzzy_join(
    left: DataFrame, right: DataFrame, text: str, block: Sequence[str] = ()
) -> DataFrame:
    """Join rows that share the blocking key `block` and whose `text` values are one or two edits apart.

    Returns the matched rows as structs `left` and `right`, plus `distance` in code points. On each
    side, `text` must be unique within a block. Both inputs are scanned several times.
    """
    return _verify_candidates(
        candidates(left, right, text, block, -MAX_EDITS), left, right, text, block
    )


def fuzzy_self_join(
    rows: DataFrame, text: str, block: Sequence[str] = (), small_block: int = 0
) -> DataFrame:
    """Match a DataFrame against itself as in `fuzzy_join`, returning each unordered pair once.

    Blocks of at most `small_block` rows are joined without signatures. The result is the same, but
    each string is shuffled instead of its dozens of signatures.
    """
    if small_block:
        keyed_df = rows.selectExpr(
            f"xxhash64({join_identifiers(block) or 0}) AS block", "struct(*) AS row"
        )
        large_blocks = materialise(
            summarise(keyed_df, ["block"], size="count(*)").where(
                f"size > {small_block}"
            ),
            "blocks",
        )
        sized_df = look_up(
            keyed_df, large_blocks, ["block"], ["row"], "left", size="size"
        )
        pairs = _pairs_in_small_blocks(
            sized_df.where("size IS NULL").select("row.*"), text, block
        )
        if large_blocks.isEmpty():
            return pairs
        return pairs.union(
            fuzzy_self_join(
                materialise(sized_df.where("size > 0").select("row.*"), "blocks"),
                text,
                block,
            )
        )
    candidate_pairs = candidates(rows, rows, text, block, 0)
    canonical_pairs = candidate_pairs.selectExpr(
        "least(left_id, right_id) AS left_id", "greatest(left_id, right_id) AS right_id"
    )
    return _verify_candidates(canonical_pairs, rows, rows, text, block)


def candidates(
    left: DataFrame,
    right: DataFrame,
    text: str,
    block: Sequence[str],
    min_length_diff: int,
) -> DataFrame:
    """Generate candidate ID pairs where left is at least `min_length_diff` longer than right. May contain duplicates."""

    def prepare_side(
        rows: DataFrame, is_edited: bool, length_diff_expr: str
    ) -> DataFrame:
        return rows.selectExpr(
            f"{_row_fingerprint(text, block)} AS id",
            f"{is_edited} AS edited",
            f"xxhash64({join_identifiers(block) or 0}) AS signature",
            f"{quote_identifier(text)} AS rest",
            f"{length_diff_expr} AS growth",
        )

    texts_df = prepare_side(
        left, True, f"explode(sequence({min_length_diff}, {MAX_EDITS}))"
    ).union(prepare_side(right, False, "0"))
    candidate_dfs = []
    while True:
        signatures_df = _expand_signatures(texts_df)
        signature_counts = summarise(
            signatures_df,
            ["signature"],
            size="count(*)",
            pairs="double(count_if(edited)) * count_if(!edited)",
        )
        hot_signatures = materialise(
            signature_counts.where(f"pairs > {_MAX_PAIRS_PER_TEXT} * size").drop(
                "pairs"
            ),
            "signatures",
        )
        if hot_signatures.isEmpty():
            return reduce(
                DataFrame.union,
                candidate_dfs,
                _join_on_signature(signatures_df.selectExpr("*", "1 AS size")),
            )
        sized_df = look_up(
            signatures_df, hot_signatures, ["signature"], ["id"], "left", size="size"
        ).fillna({"size": 1})
        # Remainders that are too short to split are all within two edits of each other.
        needs_split = f"size > 1 AND length(rest) - growth > {MAX_EDITS}"
        candidate_dfs.append(_join_on_signature(sized_df.where(f"NOT ({needs_split})")))
        texts_df = materialise(sized_df.where(needs_split).drop("size"), "rests")


def _expand_signatures(texts_df: DataFrame) -> DataFrame:
    """Emit a row per string and feasible case, hashing three segments into `signature` and leaving two in `rest`."""

    def segment_start(segment: str) -> str:
        return f"int(({segment}) * base_length div {_SEGMENTS})"

    low_start, low_end, high_start, high_end = map(
        segment_start, ("low", "low + 1", "high", "high + 1")
    )
    middle = f"substr(rest, {low_end} + shift + 1, {high_start} - {low_end})"
    unchanged = (
        f"left(rest, {low_start}), {middle}, substr(rest, {high_end} + growth + 1)"
    )
    edited_span = f"substr(rest, {low_start} + 1, {high_end} + growth - {low_start})"
    remainder = f"overlay({edited_span} PLACING '' FROM {low_end} - {low_start} + shift + 1 FOR {high_start} - {low_end})"
    is_feasible = f"""
        if(edited, high = low + 1 OR abs(growth - shift) <= 1, shift = 0) AND {high_end} + growth >= {low_start}
        AND (high = low + 1 OR {low_end} + shift >= {low_start} AND {high_end} + growth >= {high_start} + shift)"""
    cases = ", ".join(f"struct{case}" for case in _SIGNATURE_CASES)
    return (
        texts_df.selectExpr("*", "bigint(length(rest)) - growth AS base_length")
        .where("base_length >= 0")
        .selectExpr("*", f"inline(array({cases})) AS (low, high, shift)")
        .where(is_feasible)
        .selectExpr(
            "id",
            "edited",
            f"xxhash64(signature, base_length, low, high, {unchanged}) AS signature",
            f"{remainder} AS rest",
            "growth",
        )
    )


def _join_on_signature(signatures_df: DataFrame) -> DataFrame:
    left = signatures_df.where("edited").selectExpr(
        "signature", "size", "id AS left_id"
    )
    right = signatures_df.where("NOT edited").selectExpr(
        "signature", "size", "id AS right_id"
    )
    return (
        join_in_tiles(left, right, "signature", "size")
        .where("left_id != right_id")
        .select("left_id", "right_id")
    )


def _pairs_in_small_blocks(
    rows: DataFrame, text: str, block: Sequence[str]
) -> DataFrame:
    """Compare pairs within each block, pruning most with a character bitmask: an edit flips at most two bits."""
    char_mask = f"aggregate(split({quote_identifier(text)}, ''), 0L, (bits, letter) -> bits | shiftleft(1L, ascii(letter) % 64))"
    features_df = rows.selectExpr(
        f"xxhash64({join_identifiers(block) or 0})",
        char_mask,
        _row_fingerprint(text, block),
        "struct(*)",
    )
    left, right = (
        features_df.toDF("block", f"{side}_letters", f"{side}_id", side)
        for side in ("left", "right")
    )
    is_candidate = f"bit_count(left_letters ^ right_letters) <= {2 * MAX_EDITS} AND left_id < right_id"
    distance = f"if({is_candidate}, levenshtein(left.{quote_identifier(text)}, right.{quote_identifier(text)}, {MAX_EDITS}), -1) AS distance"
    return (
        left.join(right.hint("merge"), "block")
        .selectExpr("left", "right", distance)
        .where("distance > 0")
    )


def _verify_candidates(
    candidate_pairs: DataFrame,
    left: DataFrame,
    right: DataFrame,
    text: str,
    block: Sequence[str],
) -> DataFrame:
    pairs = candidate_pairs.distinct()
    for side, df in (("left", left), ("right", right)):
        keyed_df = df.selectExpr(
            f"{_row_fingerprint(text, block)} AS {side}_id", f"struct(*) AS {side}"
        )
        pairs = pairs.join(keyed_df, f"{side}_id")
    distance = f"levenshtein(left.{quote_identifier(text)}, right.{quote_identifier(text)}, {MAX_EDITS}) AS distance"
    return pairs.selectExpr("left", "right", distance).where("distance > 0")


def _row_fingerprint(text: str, block: Sequence[str]) -> str:
    """Build the SQL for a 128-bit fingerprint, shuffled with the signatures instead of the full row."""
    columns = join_identifiers([*block, text])
    return f"named_struct('high', xxhash64({columns}), 'low', xxhash64(1, {columns}))"
