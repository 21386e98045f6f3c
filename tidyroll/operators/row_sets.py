"""Bitmap filters that select rows of a stored table by a few columns, without shuffling full rows.

The selected row numbers are broadcast as a bitmap of 64-bit words, and the table is rescanned.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tidyroll.datasets import ROW_NO
from tidyroll.functions.names import temp_column_name, join_identifiers
from tidyroll.operators.combine import summarise
from tidyroll.operators.lookups import fits_broadcast
from tidyroll.storage import materialise

_MAX_BITMAP_WORDS = 2_000_000
_WORD = f"shiftright({ROW_NO}, 6)"
_BIT = f"shiftleft(1L, int({ROW_NO} & 63))"


def should_use_bitmap(df: DataFrame) -> bool:
    """Return whether the table is too large to shuffle cheaply and has unique row numbers that fit a broadcast bitmap."""
    if dict(df.dtypes)[ROW_NO] not in ("int", "bigint") or fits_broadcast(df):
        return False
    num_words, is_unique = (
        _build_bitmap(df)
        .selectExpr("count(*)", "every(bit_count(bits) <=> size)")
        .head()
    )
    return bool(is_unique) and num_words <= _MAX_BITMAP_WORDS


def filter_by_row_no(df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return the rows whose `row_no` appears in `selected_df`."""
    flag_col = temp_column_name("chosen", df.columns)
    return (
        _with_membership_flag(df, selected_df, flag_col).where(flag_col).drop(flag_col)
    )


def split_unique_rows(
    df: DataFrame, key_sets: Sequence[Sequence[str]]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that are unique on every key in `key_sets`, and candidate duplicates.

    Only hashes are compared, so a collision may make a unique row a candidate, but no duplicate is missed.
    """
    flagged_df = df
    flag_cols = [temp_column_name(f"lone{i}", df.columns) for i in range(len(key_sets))]
    for keys, flag_col in zip(key_sets, flag_cols):
        hashed_df = df.selectExpr(f"xxhash64({join_identifiers(keys)}) AS key", ROW_NO)
        key_counts = summarise(
            hashed_df, ["key"], size="count(*)", **{ROW_NO: f"min({ROW_NO})"}
        )
        flagged_df = _with_membership_flag(
            flagged_df, key_counts.where("size = 1"), flag_col
        )
    is_unique = expr(" AND ".join(flag_cols))
    return flagged_df.where(is_unique).drop(*flag_cols), flagged_df.where(
        ~is_unique
    ).drop(*flag_cols)


def _build_bitmap(df: DataFrame) -> DataFrame:
    bits_df = df.selectExpr(f"{_WORD} AS word", f"{_BIT} AS bit")
    return summarise(bits_df, ["word"], bits="bit_or(bit)", size="count(*)")


def _with_membership_flag(
    df: DataFrame, selected_df: DataFrame, flag_col: str
) -> DataFrame:
    word_col = f"{flag_col}_word"
    bits_col = f"{flag_col}_bits"
    bitmap = materialise(_build_bitmap(selected_df).drop("size"), "bitmap").toDF(
        word_col, bits_col
    )
    joined_df = df.join(broadcast(bitmap), expr(f"{_WORD} = {word_col}"), "left")
    return joined_df.withColumn(
        flag_col, expr(f"ifnull({bits_col} & {_BIT}, 0) != 0")
    ).drop(word_col, bits_col)
