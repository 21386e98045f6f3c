"""Data quality and activity reports per centre."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tidyroll.operators.combine import join_null_safe, union_with_label, summarise
from tidyroll.operators.standardise import fill_missing
from tidyroll.plans.cleaning import COHORT_WEEKS, UNKNOWN_CENTRE


def build_quality_scorecard(
    raw: Mapping[str, DataFrame], cleaned: Mapping[str, DataFrame]
) -> DataFrame:
    """Count input and dropped rows per centre for each dataset in `cleaned`, and rank centres by rows dropped."""

    def count_by_centre(name: str) -> DataFrame:
        input_rows = fill_missing(raw[name], "alc_code", UNKNOWN_CENTRE).selectExpr(
            "alc_code", "1 AS sign"
        )
        signed_rows = input_rows.union(cleaned[name].selectExpr("alc_code", "-1"))
        return summarise(
            signed_rows,
            ["alc_code"],
            rows_in="count_if(sign > 0)",
            rows_dropped="sum(sign)",
        )

    centres = union_with_label(
        {name: count_by_centre(name) for name in cleaned}, "dataset"
    )
    # Rank the distinct drop counts to avoid sending every centre to a single task. With at most N dropped
    # rows there are at most about sqrt(2N) distinct counts, which also bounds the broadcast size.
    drop_counts = summarise(
        centres, ["dataset", "rows_dropped"], centres="count(rows_in)"
    )
    rank_offset_sql = (
        "sum(centres) OVER (PARTITION BY dataset ORDER BY rows_dropped DESC) - centres"
    )
    ranks = drop_counts.selectExpr(
        "dataset", "rows_dropped", f"{rank_offset_sql} + 1 AS drop_rank"
    )
    return centres.join(broadcast(ranks), ["dataset", "rows_dropped"]).selectExpr(
        "dataset",
        "alc_code",
        "rows_in",
        "rows_dropped",
        "rows_dropped / rows_in AS drop_rate",
        "drop_rank",
    )


def find_reporting_gaps(weekly_log: DataFrame) -> DataFrame:
    """Return the ranges of weeks missing from the standardised log, per known centre and cohort."""
    valid_rows = weekly_log.where(
        f"alc_code != '{UNKNOWN_CENTRE}' AND cohort_number IS NOT NULL"
    )
    logged_weeks_sql = f"collect_set(week_number) FILTER (WHERE week_number BETWEEN 1 AND {COHORT_WEEKS})"
    missing_weeks = summarise(
        valid_rows,
        ["alc_code", "cohort_number"],
        weeks=f"array_except(sequence(1L, {COHORT_WEEKS}L), {logged_weeks_sql})",
    )
    starts_sql = "filter(weeks, week -> NOT array_contains(weeks, week - 1))"
    ends_sql = "filter(weeks, week -> NOT array_contains(weeks, week + 1))"
    gaps = missing_weeks.selectExpr(
        "* EXCEPT (weeks)",
        f"inline(arrays_zip({starts_sql}, {ends_sql})) AS (from_week, to_week)",
    )
    return gaps.selectExpr("*", "to_week - from_week + 1 AS weeks_missing")


def summarise_centre_activity(
    final_roster: DataFrame,
    weekly_log: DataFrame,
    responses: DataFrame,
    engagements: DataFrame,
) -> DataFrame:
    """Return each centre's row counts in the four outputs, most frequent state, and whether all datasets contain it."""
    with_response_counts = join_null_safe(
        final_roster,
        summarise(responses, ["fellow_id"], responses="count(*)"),
        ["fellow_id"],
    )
    counts_by_dataset = {
        "fellows": summarise(
            with_response_counts,
            ["alc_code"],
            state="NULL",
            row_count="count(*)",
            responses="sum(responses)",
        ),
        "alc": summarise(
            weekly_log, ["alc_code", "state"], row_count="count(*)", responses="NULL"
        ),
        "employer": summarise(
            engagements,
            ["alc_code"],
            state="NULL",
            row_count="count(*)",
            responses="NULL",
        ),
    }
    centres = summarise(
        union_with_label(counts_by_dataset, "dataset"),
        ["alc_code"],
        state="min_by(state, struct(-row_count, state)) FILTER (WHERE state != '')",
        fellows="sum(if(dataset = 'fellows', row_count, 0))",
        responses="ifnull(sum(responses), 0)",
        log_rows="sum(if(dataset = 'alc', row_count, 0))",
        engagements="sum(if(dataset = 'employer', row_count, 0))",
    )
    return centres.selectExpr(
        "*", "least(fellows, log_rows, engagements) > 0 AS in_all"
    )
