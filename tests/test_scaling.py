"""Test the query plan properties required to run at scale."""

import re

import pytest

from tidyroll.intake.queries import csv_admission
from tidyroll.operators.combine import join_null_safe
from tidyroll.operators.edit_distance import candidates, fuzzy_self_join
from tidyroll.operators.groups import with_duplicate_group
from tidyroll.operators.lookups import look_up
from tidyroll.operators.ordered import with_previous
from tidyroll.plans.queries import roster_keeping_no_email
from tidyroll.repairs import centres
from tidyroll.reports.queries import centre_reporting_gaps
from tidyroll.storage import materialise

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark, many_tasks):
    """Return a skewed DataFrame in which 90% of rows share one key."""
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id AS row_no", "if(id % 10 = 0, id, -1) AS key"
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df, required_column):
    tasks = df.selectExpr("spark_partition_id() AS task", required_column).toPandas()
    return tasks.task.value_counts(normalize=True).max()


def test_every_ranking_window_applies_group_limit_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(roster_keeping_no_email(spark, sample_dir))
    assert (
        len(re.findall(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan))
        == plan.count(" Window [")
        == 5
    )


def test_with_previous_on_stored_input_matches_lag_and_splits_only_hot_key(
    skewed, monkeypatch
):
    materialised_dfs = []

    def spy_materialise(df, label):
        materialised_dfs.append(materialise(df, label))
        return materialised_dfs[-1]

    monkeypatch.setattr("tidyroll.operators.ordered.materialise", spy_materialise)
    df = skewed.selectExpr("row_no", "nullif(key % 1000, 0) AS key")
    actual_df = with_previous(df, ["key"], ["row_no"], ["row_no"], stored=True)
    expected_df = df.selectExpr(
        "row_no", "lag(row_no) OVER (PARTITION BY key ORDER BY row_no)"
    )
    assert sorted(actual_df.select("row_no", "previous.row_no").collect()) == sorted(
        expected_df.collect()
    )
    assert materialised_dfs[0].select("key").distinct().collect() == [(-1,)]
    assert largest_task_share(actual_df, "previous") < 0.25


def test_identity_resolution_prunes_free_text_and_standardises_phones_once(
    spark, sample_dir
):
    plan = get_executed_plan(roster_keeping_no_email(spark, sample_dir))
    assert "reflection" not in plan
    assert plan.count("regexp_replace(phone_number") == 1


def test_csv_admission_needs_no_shuffle_or_python_and_parses_each_file_once(
    spark, sample_dir
):
    plan = get_executed_plan(csv_admission(spark, sample_dir).where("verdict != 'ok'"))
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("regexp_extract_all(content") == 1


def test_filters_are_pushed_down_to_scan(spark, settings, sample_dir):
    settings({"spark.sql.maxMetadataStringLength": 1_000})
    plan = get_executed_plan(centre_reporting_gaps(spark, sample_dir))
    assert re.search(r"PushedFilters: .*EqualNullSafe\(week_number,99\)", plan)


def test_with_duplicate_group_spreads_hot_key_across_partitions(skewed):
    assert (
        largest_task_share(with_duplicate_group(skewed, ["key"]), "group_size") < 1 / 3
    )


def test_look_up_spreads_hot_key_across_partitions(skewed):
    assert (
        largest_task_share(
            look_up(skewed, skewed.groupBy("key").count(), ["key"], ["row_no"]), "count"
        )
        < 1 / 3
    )


def test_with_previous_spreads_hot_key_across_partitions(skewed):
    assert (
        largest_task_share(
            with_previous(skewed, ["key"], ["row_no"], ["row_no"]), "previous.row_no"
        )
        < 1 / 4
    )


def test_adaptive_execution_splits_skewed_join_to_aggregate(skewed, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    joined_df = join_null_safe(skewed, skewed.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == NUM_ROWS
    assert "skew=true" in get_executed_plan(joined_df)


def test_fuzzy_self_join_avoids_all_pairs_comparison_in_large_block(spark):
    # Comparing all 450 million pairs would take many minutes. Only rows 2n and 2n + 1 are fuzzy matches.
    names_df = spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "'same' AS block", "md5(string(id div 2)) || id % 2 AS name"
    )
    assert fuzzy_self_join(names_df, "name", ["block"]).count() == NUM_ROWS / 2


def test_candidate_count_grows_roughly_linearly_for_names_with_shared_prefix(spark):
    # Rows 2n and 2n + 1 are fuzzy matches. Blocking on one shared signature alone would produce 16 million pairs.
    name_expr = "'a long shared prefix ' || left(base64(unhex(md5(string(id div 2)))), 11) || id % 2 AS name"
    small_df, large_df = (
        spark.range(size).selectExpr(name_expr) for size in (1_000, 4_000)
    )
    small_count, large_count = (
        candidates(df, df, "name", [], 0).count() for df in (small_df, large_df)
    )
    assert large_count < 5 * small_count and large_count < 50 * 4_000


def test_centre_prediction_lookups_avoid_partition_skew(spark, many_tasks, monkeypatch):
    task_shares = []

    def spy_look_up(*args, **kwargs):
        joined_df = look_up(*args, **kwargs)
        task_shares.append(largest_task_share(joined_df, joined_df.columns[-1]))
        return joined_df

    monkeypatch.setattr(centres, "look_up", spy_look_up)
    fellows = spark.range(6_000, numPartitions=8).selectExpr(
        "id AS row_no",
        "if(id % 2 = 0, 'capital', string(id)) AS town",
        "'one' AS state",
        "'one' AS track",
        "1 AS cohort_number",
        "'online' AS alc_code",
    )
    assert centres.predict_centres(fellows, fellows).count() == 6_000
    assert len(task_shares) == 3 and max(task_shares) < 1 / 4
