"""Temporal deduplication of rows with validity intervals, across all points in time at once.

A row is valid over the half-open interval [`since`, `until`); both bounds are integers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidyroll.functions.names import join_identifiers
from tidyroll.operators.combine import summarise

END_OF_TIME = 2**63 - 1


def first_row_intervals(
    df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Return the intervals in which each row ranks first by `order` among the valid rows for its `key`.

    Null keys form one group. Rows with the same key and interval are pre-aggregated before the shuffle,
    so the data collected per key depends on the number of interval boundaries, not on its row count.
    """
    intervals_df = summarise(
        df,
        [key, "since", "until"],
        best=f"min(struct({join_identifiers([*order, *carry])}))",
    )
    grouped_df = summarise(
        intervals_df, [key], spans="collect_list(struct(since, until, best))"
    )
    boundaries_df = grouped_df.selectExpr(
        "*", "sort_array(array_union(spans.since, spans.until)) AS moments"
    )
    first_rows_expr = """transform(moments, (moment, at) -> struct(
        moment AS since,
        get(moments, at + 1) AS until,
        array_min(filter(spans, span -> span.since <= moment AND moment < span.until).best) AS best))"""
    first_rows_df = boundaries_df.selectExpr(key, f"inline({first_rows_expr})").where(
        "best IS NOT NULL"
    )
    return first_rows_df.select(key, "since", "until", "best.*")
