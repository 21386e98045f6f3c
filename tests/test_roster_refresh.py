"""Test shuffle behaviour when loading large response batches into the stored roster. All responses are synthetic."""

import pyarrow.parquet as pq
from tidyroll.incremental import roster
from tidyroll.incremental.queries import refresh_final_roster
from tidyroll.operators.combine import KeyFilter, join_null_safe
from tidyroll.plans.cleaning import clean_responses
from tidyroll.sinks.batch_tables import CompactionPolicy, KeyedTable


def test_only_hot_key_responses_are_shuffled_before_write(spark, tmp_path, monkeypatch):
    shuffled_ids = []

    def spy_clean_responses(survey):
        shuffled_ids.extend(
            row.fellow_id for row in survey.select("fellow_id").distinct().collect()
        )
        return clean_responses(survey)

    monkeypatch.setattr(roster, "clean_responses", spy_clean_responses)
    survey = spark.range(10_000, numPartitions=1).selectExpr(
        "id AS row_no",
        "if(id < 50, string(id), 'prefilled') AS fellow_id",
        "id % 2 AS week",
        "string(5120000000 + id) AS phone_number",
        "id || '@example.com' AS email",
    )
    store = roster.RosterStore(
        spark, str(tmp_path), survey.where("row_no <= 50").select("row_no", "fellow_id")
    )
    store.add_responses(survey, 0)
    assert shuffled_ids == ["prefilled"]
    assert spark.read.parquet(f"{tmp_path}/responses/batch-00000000").count() == 52
    assert {row.email for row in store.people.read().collect()} == {
        f"{i}@example.com" for i in [*range(50), 51]
    }


def test_large_loads_are_written_once_and_shuffle_only_changed_fellows(
    spark, many_tasks, tmp_path, monkeypatch
):
    join_input_counts = []

    def spy_join_null_safe(fellows, *args):
        join_input_counts.append(fellows.count())
        return join_null_safe(fellows, *args)

    survey = spark.range(4_000, numPartitions=1).selectExpr(
        "id AS row_no",
        "string(id % 2000) AS fellow_id",
        "id div 2000 AS week",
        "string(5120000000 + if(id < 3990, id % 2000, id)) AS phone_number",
        "id % 2000 || '@example.com' AS email",
    )
    monkeypatch.setattr(roster, "join_null_safe", spy_join_null_safe)
    fellows = survey.where("week = 0").select("row_no", "fellow_id")
    store = roster.RosterStore(
        spark,
        str(tmp_path),
        fellows,
        compaction=CompactionPolicy(partition_bytes=10_000),
    )
    for week in (0, 1):
        store.add_responses(survey.where(survey.week == week), week)
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("responses/**/*.parquet")
        )
        == 4_000
    )
    assert join_input_counts == [2_000, 10]
    assert sorted(row.row_no for row in store.changes(1).collect()) == list(
        range(1_990, 2_000)
    )


def test_batch_can_be_overwritten_with_any_size_estimate(spark, tmp_path):
    def open_table():
        return KeyedTable(
            spark,
            str(tmp_path),
            ["id"],
            compaction=CompactionPolicy(partition_bytes=5_000),
        )

    for attempt, (num_rows, expected_bytes) in enumerate(
        [(100, 30_000), (0, 30_000), (9_000, 0), (100, 30_000)]
    ):
        open_table().write(
            spark.range(num_rows, numPartitions=1).selectExpr(
                "id", f"{attempt} AS attempt"
            ),
            0,
            expected_bytes,
        )
        filtered_df = open_table().read(among=KeyFilter(spark.range(7, 8)))
        assert filtered_df.collect() == ([(7, attempt)] if num_rows else [])
        assert len({file.rpartition("/")[0] for file in filtered_df.inputFiles()}) == 1
        assert open_table().read().count() == open_table().batch(0).count() == num_rows
