"""Approximate profiling of raw data with mergeable sketches: a single scan, and only sketches are shuffled."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import get, lit

from tidyroll.datasets import ROW_NO
from tidyroll.functions.dates import week_start
from tidyroll.functions.names import quote_identifier
from tidyroll.operators.combine import summarise
from tidyroll.operators.standardise import drop_missing
from tidyroll.plans.cleaning import standardise_responses
from tidyroll.sinks.batch_tables import BatchTable

QUANTILES_PER_MILLE = (1, 10, 250, 500, 750, 990, 999)

# HyperLogLog with 2^16 registers has a standard error of 0.4%.
_HLL_BITS = 16
# A KLL sketch of this size has a rank error below 0.01%, and only returns values present in its input.
_KLL_SIZE = 32_768
# Tracking this many values keeps the frequency error below 0.03% of the row count.
_MAX_TRACKED_VALUES = 10_000


def estimate_distinct_keys(
    df: DataFrame, keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Estimate the distinct count of each named key. Null counts as a value."""

    def distinct_count_expr(columns: Sequence[str]) -> str:
        # xxhash64 skips nulls, so hash a null indicator for each column as well.
        hash_args = ", ".join(
            f"{quote_identifier(name)}, {quote_identifier(name)} IS NULL"
            for name in columns
        )
        return f"least(count(*), hll_sketch_estimate(hll_sketch_agg(xxhash64({hash_args}), {_HLL_BITS})))"

    estimates = summarise(
        df,
        row_count="count(*)",
        **{name: distinct_count_expr(key) for name, key in keys.items()},
    )
    unpivoted = estimates.unpivot(
        "row_count", list(keys), "key_name", "distinct_estimate"
    )
    return unpivoted.select("key_name", "row_count", "distinct_estimate")


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.005
) -> DataFrame:
    """Estimate which non-null values of `columns` occur in at least a `min_support` fraction of the rows.

    The threshold is 75% of `min_support` to allow for sketch error in both directions: no value
    that reaches `min_support` is missed, and no value below half of it is reported.
    """
    # Add one to k, since null may take one of the top-k slots.
    top_k_exprs = {
        name: f"approx_top_k({name}, {int(1 / min_support) + 1}, {_MAX_TRACKED_VALUES})"
        for name in columns
    }
    top_k = summarise(df, total_rows="count(*)", **top_k_exprs).unpivot(
        "total_rows", list(columns), "kind", "top"
    )
    value_counts = top_k.selectExpr(
        "kind", "inline(top) AS (value, rows_estimate)", "total_rows"
    )
    return value_counts.where(
        f"value IS NOT NULL AND rows_estimate >= {0.75 * min_support} * total_rows"
    )


def estimate_quantiles(
    df: DataFrame, per_mille: Sequence[int] = QUANTILES_PER_MILLE
) -> DataFrame:
    """Return approximate quantiles and exact min/max of each bigint and timestamp column (timestamps in epoch seconds)."""
    templates = {"bigint": "{}", "timestamp": "unix_seconds({})"}
    exprs = {
        name: templates[dtype].format(quote_identifier(name))
        for name, dtype in df.dtypes
        if dtype in templates and name != ROW_NO
    }
    summary_exprs = (
        f"""named_struct('sketch', kll_sketch_agg_bigint({expr}, {_KLL_SIZE}), 'value_count', count({expr}),
                         'min_value', min({expr}), 'max_value', max({expr}))"""
        for expr in exprs.values() or ["bigint(NULL)"]
    )
    summaries = summarise(
        df, summaries=f"array({', '.join(summary_exprs)})"
    ).selectExpr("posexplode(summaries)")
    column_stats = summaries.select(
        get(lit(list(exprs)), "pos").cast("string").alias("column_name"), "col.*"
    )
    stack_args = ", ".join(
        f"{rank}, kll_sketch_get_quantile_bigint(sketch, {rank / 1000}D)"
        for rank in per_mille
    )
    return column_stats.where("value_count > 0").selectExpr(
        "column_name",
        f"stack({len(per_mille)}, {stack_args}) AS (per_mille, estimate)",
        "value_count",
        "min_value",
        "max_value",
    )


def build_weekly_sketches(survey: DataFrame) -> DataFrame:
    """Build a response count and HLL sketches per reporting week. Results for the same week can be merged."""
    responses = standardise_responses(drop_missing(survey, "submitted_at"))
    # Sketches ignore empty strings, so ids are hashed first.
    return summarise(
        responses.withColumn("week_start", week_start("submitted_at")),
        ["week_start"],
        responses="count(*)",
        fellows=f"hll_sketch_agg(xxhash64(fellow_id), {_HLL_BITS}) FILTER (WHERE fellow_id IS NOT NULL)",
        phones=f"hll_sketch_agg(phone_std, {_HLL_BITS})",
    )


def append_weekly_sketches(survey: DataFrame, folder: str) -> DataFrame:
    """Append a load's weekly sketches to the stored table and return cumulative respondent estimates for all loads.

    Responses from earlier loads are not rescanned.
    """
    sketch_table = BatchTable(survey.sparkSession, folder, searched_by=["week_start"])
    sketch_table.write(build_weekly_sketches(survey), sketch_table.next_batch())
    return estimate_cumulative_respondents(sketch_table.read())


def estimate_cumulative_respondents(sketches: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct fellows and phones by merging `build_weekly_sketches` output across loads."""
    weekly_sketches = summarise(
        sketches,
        ["week_start"],
        responses="sum(responses)",
        fellows="hll_union_agg(fellows)",
        phones="hll_union_agg(phones)",
    )
    # The unpartitioned window is small: one row per calendar week.
    return weekly_sketches.selectExpr(
        "week_start",
        "responses",
        "hll_sketch_estimate(fellows) AS fellows_estimate",
        "hll_sketch_estimate(phones) AS phones_estimate",
        "hll_sketch_estimate(hll_union_agg(fellows) OVER (ORDER BY week_start)) AS fellows_to_date",
        "hll_sketch_estimate(hll_union_agg(phones) OVER (ORDER BY week_start)) AS phones_to_date",
    )
