"""Compare all fellows sharing a hot contact, such as a placeholder phone, without materialising the pairs.

Each agreement condition in `comparison` is expressed as a shared match key. A key's grade is its
agreement level plus its value's rarity, and a pair's grade for a field is the highest among their
shared keys. The fellows sharing a hot contact (a `crowd`) are split into tiles, and a task grades a
tile's pairs as a matrix, in batches of rows. Tasks return only pattern counts, each fellow's
highest match probability and the accepted pairs.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_except, expr

from tidyroll.datasets import ROW_NO
from tidyroll.matching.comparison import LEVEL_COUNTS, RARITIES
from tidyroll.operators.combine import summarise
from tidyroll.operators.edit_distance import fuzzy_self_join
from tidyroll.operators.lookups import look_up
from tidyroll.session import shuffle_partitions, create_summary_df
from tidyroll.storage import materialise

_BLOCK_ROWS = 1 << 15
_PAIRS_PER_BATCH = 1 << 20
_TILE_KEY = ("crowd", "low_block", "high_block")

_WORDS = "filter(pieces, piece -> length(piece) > 1)"
_YEAR = "year(try_cast(birth_date AS date))"
_DATE_POSITIONS = "sequence(0, length(birth_date))"

# Per-field SQL triples: an array of values, the key components for each `value`, and the key's grade.
_MATCH_KEYS = {
    "name": (
        (_WORDS, "'word', value", "2"),
        (
            _WORDS,
            "'initials', initials, value",
            "if(exists(pieces, piece -> length(piece) = 1), 3, 2)",
        ),
        ("typos", "'typo', value", "4"),
        ("array(name)", "'whole', value", "5"),
    ),
    "birth_date": (
        (f"array({_YEAR}, {_YEAR} + 1)", "'age', value", "2"),
        # Strings within one edit share the prefix and suffix around the edit position.
        (
            _DATE_POSITIONS,
            "'slip', left(birth_date, value), substr(birth_date, value + 1)",
            "3",
        ),
        (
            _DATE_POSITIONS,
            "'slip', left(birth_date, value), substr(birth_date, value + 2)",
            "3",
        ),
        ("array(birth_date)", "'parts', sort_array(split(value, '-'))", "3"),
        ("array(birth_date)", "'whole', value", "4 + birth_date_rarity"),
    ),
    "town": (("array(town)", "value", "2"),),
    "emails": (("emails", "value.value", "2 + value.rarity"),),
    "phones": (("phones", "value.value", "2 + value.rarity"),),
}


def with_hot_contacts(
    profiles: DataFrame, fellows: int, min_frequency: int
) -> DataFrame:
    """Move `shared_contacts` used by roughly `min_frequency` or more fellows to a new `crowds` column."""
    max_rarity = math.floor(math.log2(max(fellows, 1) / min_frequency))
    hot_contacts_sql = ", ".join(
        f"ifnull(transform(filter({kind}s, one -> one.rarity <= {max_rarity}), one -> '{kind}:' || one.value), array())"
        for kind in ("email", "phone")
    )
    flagged = profiles.withColumn(
        "crowds", expr(f"array_intersect(shared_contacts, concat({hot_contacts_sql}))")
    )
    return flagged.withColumn(
        "shared_contacts", array_except("shared_contacts", "crowds")
    )


class HotContactPairs:
    """All pairs of `members` that share a hot contact in `crowds`. `fellows` is the roster's row count."""

    def __init__(self, members: DataFrame, fellows: int):
        self._spark = members.sparkSession
        self._shape = [
            num_levels + fellows.bit_length() * (field in RARITIES)
            for field, num_levels in LEVEL_COUNTS.items()
        ]
        self._tiles = (
            _tiles(_with_match_keys(members))
            .repartition(shuffle_partitions(self._spark), *_TILE_KEY)
            .groupBy(*_TILE_KEY)
        )
        tile_counts = self._tiles.applyInArrow(
            _make_tile_func(_count_tile_patterns, self._shape),
            "code bigint, pairs bigint",
        )
        totals = summarise(tile_counts, ["code"], pairs="sum(pairs)").toArrow()
        self._codes, self._counts = (column.to_numpy() for column in totals.columns)
        grades = np.column_stack(np.unravel_index(self._codes, self._shape))
        self._levels = np.minimum(
            grades, [num_levels - 1 for num_levels in LEVEL_COUNTS.values()]
        )
        self._rarities = (grades - self._levels)[
            :, [list(LEVEL_COUNTS).index(field) for field in RARITIES]
        ]

    def patterns(self) -> np.ndarray:
        """Return one row per agreement pattern: its levels, rarities and pair count."""
        return np.column_stack([self._levels, self._rarities, self._counts])

    def scored(self, probability: Column, threshold: float) -> DataFrame:
        """Return pairs with `probability` >= `threshold`, plus each fellow's best score with a null `right_row_no`."""
        rows = list(
            zip(self._codes.tolist(), self._levels.tolist(), self._rarities.tolist())
        )
        patterns = create_summary_df(
            self._spark, rows, "code bigint, levels array<int>, rarities array<int>"
        )
        probability_by_code = dict(patterns.select("code", probability).collect())
        return self._tiles.applyInArrow(
            _make_tile_func(
                partial(_score_tile, chances=probability_by_code, threshold=threshold),
                self._shape,
            ),
            "left_row_no bigint, right_row_no bigint, probability double",
        )


def _with_match_keys(members: DataFrame) -> DataFrame:
    """Return one row per member and `crowd`, with each field's graded match keys, or null if the field is missing."""
    variants = members.selectExpr(
        ROW_NO, "posexplode(array(name, array_join(pieces, ' '))) AS (way, form)"
    )
    spellings = materialise(
        variants.where("form != ''").select("way", "form").distinct(), "spellings"
    )
    fuzzy_pairs = fuzzy_self_join(spellings, "form", block=["way"])
    typo_keys = materialise(
        fuzzy_pairs.selectExpr(
            "inline(array(left, right))", "xxhash64(left, right) AS typo"
        ),
        "spellings",
    )
    typos = summarise(
        look_up(variants, typo_keys, ["way", "form"], [ROW_NO]),
        [ROW_NO],
        typos="collect_list(typo)",
    )
    field_exprs = (
        f"if({field} IS NULL, NULL, concat({', '.join(_graded_keys_sql(*spec) for spec in key_specs)})) AS {field}"
        for field, key_specs in _MATCH_KEYS.items()
    )
    keyed = members.join(typos, ROW_NO, "left").selectExpr(
        ROW_NO, *field_exprs, "crowds", "explode(crowds) AS crowd"
    )
    earlier_contact_keys = expr(
        _graded_keys_sql("filter(crowds, other -> other < crowd)", "value", "2")
    )
    return materialise(
        keyed.withColumn("earlier_crowds", earlier_contact_keys).drop("crowds"),
        "crowds",
    )


def _graded_keys_sql(values: str, key: str, grade: str) -> str:
    entry = f"named_struct('key', xxhash64({key}), 'grade', tinyint({grade}))"
    return f"ifnull(transform(filter({values}, value -> value IS NOT NULL), value -> {entry}), array())"


def _tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each `crowd` into blocks, and replicate each row to every tile (block pair) with its `block`."""
    group_sizes = materialise(summarise(members, ["crowd"], size="count(*)"), "crowds")
    num_blocks_sql = f"ceil(size / {_BLOCK_ROWS})"
    replicated = look_up(
        members, group_sizes, ["crowd"], [ROW_NO], size="size"
    ).selectExpr(
        "*",
        f"pmod(xxhash64({ROW_NO}), {num_blocks_sql}) AS block",
        f"explode(sequence(0, {num_blocks_sql} - 1)) AS partner",
    )
    return replicated.selectExpr(
        "* EXCEPT (size, partner)",
        "least(block, partner) AS low_block",
        "greatest(block, partner) AS high_block",
    )


def _make_tile_func(
    func: Callable[[pa.Table, list[int]], pa.Table], shape: list[int]
) -> Callable[[pa.Table], pa.Table]:
    return lambda tile: func(tile.sort_by("block"), shape)


class _FieldIndex:
    """One field's match keys in a tile, with an inverted index over the right rows, which start at `right_start`."""

    def __init__(self, lists: pa.ChunkedArray, right_start: int):
        lists = lists.combine_chunks()
        keys, self._grades = (column.to_numpy() for column in lists.flatten().flatten())
        self._rows = pc.list_parent_indices(lists).to_numpy()
        self._present = lists.is_valid().to_numpy(zero_copy_only=False).astype(np.int8)
        self._first_right, self._common = right_start, {}

        right_indices = np.flatnonzero(self._rows >= right_start)
        right_indices = right_indices[np.argsort(keys[right_indices], kind="stable")]
        self._columns, self._right_grades = (
            self._rows[right_indices] - right_start,
            self._grades[right_indices],
        )
        self._starts = np.searchsorted(keys[right_indices], keys)
        self._sizes = (
            np.searchsorted(keys[right_indices], keys, side="right") - self._starts
        )

    def grades(self, first: int, end: int) -> np.ndarray:
        """Return the grade matrix of rows `first:end` against all right rows."""
        grades = self._present[first:end, None] * self._present[self._first_right :]
        key_indices = np.arange(*np.searchsorted(self._rows, [first, end]))
        is_common = self._sizes[key_indices] > grades.shape[1] // 8 + 64
        for i in key_indices[is_common]:
            row = grades[self._rows[i] - first]
            np.maximum(
                row,
                self._holders(self._starts[i], self._sizes[i], self._grades[i]),
                out=row,
            )
        key_indices = key_indices[~is_common]
        sizes = self._sizes[key_indices]
        hits = np.repeat(
            self._starts[key_indices] + sizes - np.cumsum(sizes), sizes
        ) + np.arange(sizes.sum())
        cells = (
            np.repeat((self._rows[key_indices] - first) * grades.shape[1], sizes)
            + self._columns[hits]
        )
        np.maximum.at(
            grades.ravel(),
            cells,
            np.maximum(
                np.repeat(self._grades[key_indices], sizes), self._right_grades[hits]
            ),
        )
        return grades

    def _holders(self, start: int, size: int, grade: int) -> np.ndarray:
        """Return a common key's grade against each right row. Few keys are common, so all results are cached."""
        if (start, grade) not in self._common:
            row = self._common[start, grade] = np.zeros(
                len(self._present) - self._first_right, np.int8
            )
            row[self._columns[start : start + size]] = np.maximum(
                self._right_grades[start : start + size], grade
            )
        return self._common[start, grade]


def _codes(
    tile: pa.Table, shape: list[int]
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield the left row slice, right row slice and matrix of pattern codes for each batch.

    A code packs a pair's grades into a flat index into `shape`; excluded pairs get `prod(shape)`.
    Each pair is counted once: in one order, and under the first hot contact it shares.
    """
    blocks = tile["block"].to_numpy()
    num_left_rows = int(
        np.searchsorted(blocks, tile["low_block"][0].as_py(), side="right")
    )
    right = slice(
        int(np.searchsorted(blocks, tile["high_block"][0].as_py())), len(tile)
    )
    if right.start == right.stop:
        return
    *field_indexes, earlier_contacts = (
        _FieldIndex(tile[name], right.start)
        for name in (*LEVEL_COUNTS, "earlier_crowds")
    )
    batch_size = _PAIRS_PER_BATCH // (right.stop - right.start) + 1
    for start in range(0, num_left_rows, batch_size):
        end = min(start + batch_size, num_left_rows)
        codes = np.zeros((end - start, right.stop - right.start), np.int32)
        for field_index, size in zip(field_indexes, shape):
            codes *= size
            codes += field_index.grades(start, end)
        is_excluded = (earlier_contacts.grades(start, end) > 1) | np.tri(
            *codes.shape, start - right.start, dtype=bool
        )
        codes[is_excluded] = math.prod(shape)
        yield slice(start, end), right, codes


def _count_tile_patterns(tile: pa.Table, shape: list[int]) -> pa.Table:
    counts = np.zeros(math.prod(shape) + 1, np.int64)
    for _, _, codes in _codes(tile, shape):
        counts += np.bincount(codes.ravel(), minlength=len(counts))
    observed_codes = np.flatnonzero(counts[:-1])
    return pa.table({"code": observed_codes, "pairs": counts[observed_codes]})


def _score_tile(
    tile: pa.Table, shape: list[int], chances: dict[int, float], threshold: float
) -> pa.Table:
    probability_by_code = np.full(math.prod(shape) + 1, -np.inf)
    probability_by_code[list(chances)] = list(chances.values())
    row_nos = tile[ROW_NO].to_numpy().astype(np.int64)
    best_scores = np.full(len(tile), -np.inf)
    batches = []
    for left, right, codes in _codes(tile, shape):
        probabilities = probability_by_code.take(codes)
        row_max = probabilities.max(axis=1)
        best_scores[left] = np.maximum(best_scores[left], row_max)
        best_scores[right] = np.maximum(best_scores[right], probabilities.max(axis=0))
        matched = np.flatnonzero(row_max >= threshold)
        rows, columns = np.nonzero(probabilities[matched] >= threshold)
        batches.append(
            [
                row_nos[left][matched[rows]],
                row_nos[right][columns],
                probabilities[matched[rows], columns],
            ]
        )
    scored_rows = np.flatnonzero(best_scores >= 0)
    batches.append(
        [
            row_nos[scored_rows],
            pa.nulls(len(scored_rows), pa.int64()),
            best_scores[scored_rows],
        ]
    )
    tables = (
        pa.table(batch, ["left_row_no", "right_row_no", "probability"])
        for batch in batches
    )
    return pa.concat_tables(tables).combine_chunks()
