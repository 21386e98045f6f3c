"""Tests that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from tests.support.made_up import MONDAY
from tests.support.tables import (
    assert_same_rows,
    collect_rows,
    run_reference_query,
    read_table_rows,
)
from tidyroll.audit import estimates, queries
from tidyroll.datasets import DATASETS
from tidyroll.sources.tables import read_table

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@pytest.fixture(params=["awkward_dir", "sample_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def responses(data_dir):
    return collect_rows(run_reference_query(data_dir, "standardised_phones"))


def test_distinct_keys(spark, data_dir):
    actual = collect_rows(queries.approx_distinct_keys(spark, data_dir))
    assert (
        len({(row["dataset"], row["key_name"]) for row in actual}) == len(actual) == 8
    )
    for row in actual:
        dataset, key = row["dataset"], row["key_name"]
        records = (
            responses(data_dir)
            if dataset == "survey"
            else read_table_rows(data_dir, dataset)
        )
        columns = {
            "whole_row": DATASETS[dataset].columns,
            "fellow_week": ("fellow_id", "week"),
        }.get(key, (key,))
        exact_count = len(
            {tuple(record[name] for name in columns) for record in records}
        )
        assert row["distinct_estimate"] == pytest.approx(exact_count, rel=0.03, abs=2)
        assert row["distinct_estimate"] <= row["row_count"] == len(records)


def test_frequent_keys(spark, data_dir):
    records = responses(data_dir)
    exact_counts = Counter(
        (column, row[column])
        for row in records
        for column in ("fellow_id", "email", "phone_std")
    )
    actual = {
        (row["kind"], row["value"]): row
        for row in collect_rows(queries.approx_frequent_keys(spark, data_dir))
    }
    assert {
        key
        for key, count in exact_counts.items()
        if key[1] is not None and count >= 0.005 * len(records)
    } <= set(actual)
    for key, row in actual.items():
        assert (
            key[1] is not None
            and exact_counts[key] >= 0.0025 * len(records)
            and row["total_rows"] == len(records)
        )
        assert row["rows_estimate"] == pytest.approx(
            exact_counts[key], abs=0.0025 * len(records)
        )


def test_weekly_and_cumulative_respondents(spark, data_dir):
    rows_by_week = defaultdict(list)
    for row in responses(data_dir):
        if row["submitted_at"]:
            rows_by_week[
                row["submitted_at"]
                - (row["submitted_at"] - MONDAY) % timedelta(weeks=1)
            ].append(row)
    actual = {
        row["week_start"]: row
        for row in collect_rows(queries.approx_cumulative_respondents(spark, data_dir))
    }
    assert {week: row["responses"] for week, row in actual.items()} == {
        week: len(rows) for week, rows in rows_by_week.items()
    }
    for metric, column in (("fellows", "fellow_id"), ("phones", "phone_std")):
        cumulative_values = set()
        for week in sorted(rows_by_week):
            weekly_values = {row[column] for row in rows_by_week[week]} - {None}
            cumulative_values |= weekly_values
            assert actual[week][f"{metric}_estimate"] == pytest.approx(
                len(weekly_values), rel=0.05, abs=2
            )
            assert actual[week][f"{metric}_to_date"] == pytest.approx(
                len(cumulative_values), rel=0.05, abs=2
            )


def test_merged_sketches_match_full_load(spark, awkward_dir):
    survey_df = read_table(spark, awkward_dir, "survey")
    earlier_df, later_df = (
        estimates.build_weekly_sketches(survey_df.where(f"row_no {operator} 2000"))
        for operator in ("<", ">=")
    )
    merged_df, full_df = map(
        estimates.estimate_cumulative_respondents,
        (earlier_df.union(later_df), estimates.build_weekly_sketches(survey_df)),
    )
    assert sorted(merged_df.collect()) == sorted(full_df.collect())


def test_value_ranges(spark, data_dir):
    values_by_column = defaultdict(list)
    for dataset in DATASETS:
        for row in read_table_rows(data_dir, dataset):
            for column, value in row.items():
                if column != "row_no" and isinstance(value, int | datetime):
                    values_by_column[dataset, column].append(
                        value
                        if isinstance(value, int)
                        else (value - EPOCH) // timedelta(0, 1)
                    )
    actual = collect_rows(queries.approx_range_profile(spark, data_dir))
    assert Counter(
        (row["dataset"], row["column_name"]) for row in actual
    ) == dict.fromkeys(values_by_column, 7)
    for row in actual:
        values = sorted(values_by_column[row["dataset"], row["column_name"]])
        assert (row["value_count"], row["min_value"], row["max_value"]) == (
            len(values),
            values[0],
            values[-1],
        )
        min_rank = bisect_left(values, row["estimate"]) + 1
        max_rank = bisect_right(values, row["estimate"])
        tolerance = len(values) / 2_000 + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= len(values) * row["per_mille"] / 1_000
            <= max_rank + tolerance
        )


def test_error_bounds_hold_beyond_sketch_capacity(spark):
    row_count = 1_000_000
    label_expr = "CASE WHEN id % 200 = 0 THEN 'frequent' WHEN id % 401 = 1 THEN 'rare' ELSE string(id) END AS label"
    df = spark.range(row_count, numPartitions=8).selectExpr("id", label_expr)
    assert estimates.estimate_distinct_keys(
        df, {"ids": ["id"]}
    ).head().distinct_estimate == pytest.approx(row_count, rel=0.03)
    (frequent,) = estimates.estimate_frequent_values(df, ["label"]).collect()
    assert (frequent.value, frequent.rows_estimate) == (
        "frequent",
        pytest.approx(row_count / 200, abs=row_count / 400),
    )
    for row in estimates.estimate_quantiles(df).collect():
        assert row.estimate == pytest.approx(
            row_count * row.per_mille / 1_000, abs=row_count / 2_000
        )


def test_incremental_load_extends_sketches_without_rereading_earlier_rows(
    spark, awkward_dir, tmp_path
):
    survey_df = read_table(spark, awkward_dir, "survey")
    estimates.append_weekly_sketches(survey_df.where("row_no % 2 = 0"), str(tmp_path))
    merged_df = estimates.append_weekly_sketches(
        survey_df.where("row_no % 2 != 0"), str(tmp_path)
    )
    assert all(str(tmp_path) in file for file in merged_df.inputFiles())
    assert_same_rows(
        merged_df, queries.approx_cumulative_respondents(spark, awkward_dir)
    )
