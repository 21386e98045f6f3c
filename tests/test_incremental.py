"""Tests that incrementally stored results match a full recompute."""

from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.brute_force import load_uploads_by_dataset, get_admitted_records
from tests.support.tables import (
    assert_same_rows,
    select_contact_columns,
    add_row_numbers,
    collect_rows,
    run_reference_query,
    read_table_rows,
    write_tables,
)
from tests.support.workbooks import build_workbook
from tidyroll.incremental import queries
from tidyroll.incremental.contacts import ContactStore
from tidyroll.incremental.roster import RosterStore
from tidyroll.operators.combine import KeyFilter
from tidyroll.operators.dedup import keep_first
from tidyroll.plans.cleaning import clean_roster
from tidyroll.session import create_summary_df
from tidyroll.sinks.batch_tables import BatchTable, CompactionPolicy, KeyedTable
from tidyroll.streaming.monitoring import SharedPhoneAlerts


def load_rows_with_uploads(data_dir, dataset):
    """Return a table's rows followed by its admitted upload records, renumbered from 1."""
    base_rows = sorted(
        read_table_rows(data_dir, dataset), key=lambda row: row["row_no"]
    )
    return add_row_numbers(
        base_rows + get_admitted_records(load_uploads_by_dataset(data_dir)[dataset])
    )


def test_upserted_contacts_match_full_recompute(spark, awkward_dir, tmp_path):
    survey = load_rows_with_uploads(awkward_dir, "survey")
    existing_ids = set(
        run_reference_query(awkward_dir, "latest_contact")["fellow_id"].to_pylist()
    )
    expected = collect_rows(
        run_reference_query(
            write_tables(tmp_path, survey=select_contact_columns(survey)),
            "latest_contact",
        )
    )
    for row in expected:
        row["file_id"] = survey[row.pop("row_no") - 1].get("file_id")
        row["action"] = (
            "kept"
            if row["file_id"] is None
            else "updated" if row["fellow_id"] in existing_ids else "inserted"
        )
    assert {row["action"] for row in expected} == {"kept", "updated", "inserted"}
    assert_same_rows(queries.upsert_delivered_contacts(spark, awkward_dir), expected)


def test_upsert_retry_recovers_from_partial_write(spark, tmp_path):
    def make_upload(file_id, *rows):
        # The responses are synthetic.
        content = build_workbook(["fellow_id", "week", "phone_number", "email"], rows)
        return create_summary_df(
            spark, [(file_id, content)], "file_id bigint, content binary"
        )

    store = ContactStore(spark, str(tmp_path))
    store.start(
        create_summary_df(
            spark,
            [],
            "row_no int, fellow_id string, week bigint, phone_std string, email string",
        )
    )
    first_upload_df = make_upload(1, ["A", None, 5120000001], ["A", 2, "lost"])
    store.upsert(first_upload_df)
    max(tmp_path.glob("weeks_without_phone/*/_SUCCESS")).unlink()
    store.upsert(first_upload_df)
    store.upsert(make_upload(2, ["A", 2, 5120000002], ["A", None, 5120000003]))
    assert store.read().collect() == [("A", None, "2345120000001", None, 1, "inserted")]


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark,
        str(tmp_path),
        ["key"],
        compaction=CompactionPolicy(every=2, partition_bytes=1_000),
    )


def changes(spark, *rows):
    return create_summary_df(spark, rows, "key string, value int, _deleted boolean")


def test_applies_upserts_and_deletes_across_compactions(spark, table):
    table.write(changes(spark, ("a", 1, False), (None, 1, False), ("b", 1, False)), 0)
    table.write(changes(spark, ("a", 2, False), ("b", None, True)), 1)
    table.write(changes(spark, (None, 3, False)), 2)
    table.write(changes(spark, ("b", 4, False), ("a", None, True)), 3)
    reopened = KeyedTable(spark, table.path, ["key"])
    assert dict(reopened.read(until=1).collect()) == {"a": 2, None: 1}
    assert dict(reopened.read().collect()) == {None: 3, "b": 4}
    table.write(changes(spark, (None, None, True)), 4)
    table.write(changes(spark, ("c", 5, False)), 5)
    assert dict(reopened.read().collect()) == {"b": 4, "c": 5}
    assert len({Path(file).parents[1] for file in reopened.read().inputFiles()}) == 2
    key_filter = KeyFilter(
        changes(spark, ("b", 0, False), (None, 0, False), ("unknown", 0, False)).select(
            "key"
        )
    )
    assert dict(reopened.read(among=key_filter).collect()) == {"b": 4}


def test_uncommitted_batch_is_ignored_until_retried(spark, table):
    table.write(changes(spark, ("a", 1, False)), 0)
    table.write(changes(spark, ("a", 2, False), ("torn", 2, False)), 1)
    max(Path(table.path).glob("batch-*/_SUCCESS")).unlink()
    assert (dict(table.read().collect()), table.next_batch()) == ({"a": 1}, 1)
    table.write(changes(spark, ("a", 2, False)), 1)
    assert dict(table.read().collect()) == {"a": 2}


def test_replace_writes_only_changed_rows(spark, table):
    def make_df(**values):
        return create_summary_df(spark, list(values.items()), "key string, value int")

    table.replace(make_df(same=1, changed=1, gone=1, elsewhere=1), 0)
    affected_keys = KeyFilter(make_df(same=0, changed=0, gone=0, new=0).select("key"))
    table.replace(make_df(same=1, changed=2, new=2), 1, among=affected_keys)
    assert dict(table.read().collect()) == {
        "same": 1,
        "changed": 2,
        "new": 2,
        "elsewhere": 1,
    }
    assert sorted(row.key for row in table.batch(1).collect()) == [
        "changed",
        "changed",
        "gone",
        "new",
    ]


@pytest.fixture
def scanned(spark, monkeypatch):
    """Record the total row count of the table files scanned by each `BatchTable.read` call."""
    row_counts, original_read = [], BatchTable.read

    def spy_read(table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        files = [
            file.removeprefix("file://")
            for file in df.inputFiles()
            if f"{table.path}/" in file
        ]
        row_counts.append(sum(pq.read_metadata(file).num_rows for file in files))
        return df

    monkeypatch.setattr(BatchTable, "read", spy_read)
    return row_counts


def make_hourly_responses(spark, start, end):
    """Generate one synthetic response per hour. Every fifth response has a null email."""
    return spark.range(start, end, numPartitions=1).selectExpr(
        "id AS row_no",
        "string(id) AS fellow_id",
        "1L AS week",
        "string(5120000000 + id) AS phone_number",
        "if(id % 5 = 0, NULL, id || '@example.com') AS email",
        "timestamp_seconds(3600 * id) AS submitted_at",
    )


def test_large_batch_deduplicates_by_week_only_when_duplicates_could_change_contact(
    spark, tmp_path, monkeypatch
):
    ranked_ids = set()

    def spy_keep_first(df, keys, *args):
        if "week" in keys:
            ranked_ids.update(row.fellow_id for row in df.collect())
        return keep_first(df, keys, *args)

    def make_survey(*rows):
        df = create_summary_df(
            spark,
            rows,
            "row_no bigint, fellow_id string, week bigint, has_phone boolean",
        )
        phone_expr = "if(has_phone, string(5120000000 + row_no), NULL) AS phone_number"
        return df.selectExpr("*", phone_expr, "row_no || '@example.com' AS email")

    # The fellows are synthetic, and each response's phone and email are derived from its row number.
    monkeypatch.setattr("tidyroll.incremental.roster.keep_first", spy_keep_first)
    roster_df = create_summary_df(
        spark, list(enumerate([*"ABC", None])), "row_no bigint, fellow_id string"
    )
    store = RosterStore(spark, str(tmp_path), roster_df)
    initial_rows = (
        (11, "A", 1, True),
        (12, "A", 2, True),
        (13, "B", 2, True),
        (14, "C", -1, False),
        (15, None, None, True),
    )
    late_rows = (
        (1, "A", 2, False),
        (2, "B", 2, True),
        (3, "B", 3, False),
        (4, "C", -1, True),
        (5, None, None, False),
    )
    store.add_responses(make_survey(*initial_rows), 0)
    store.add_responses(make_survey(*late_rows), 1)
    emails = dict(store.people.read().select("fellow_id", "email").collect())
    assert emails == {
        "A": "11@example.com",
        "B": "2@example.com",
        "C": "4@example.com",
        None: None,
    }
    assert ranked_ids == {"A", "C", None}


def test_small_batch_after_large_batches_prunes_partitions_by_key(
    spark, tmp_path, scanned
):
    roster_df = make_hourly_responses(spark, 0, 24_002).select("row_no", "fellow_id")
    store = RosterStore(
        spark,
        str(tmp_path),
        roster_df,
        compaction=CompactionPolicy(every=2, partition_bytes=20_000),
    )
    for batch_id, (start, end) in enumerate(
        pairwise([0, 8_000, 16_000, 24_001, 24_002])
    ):
        scanned.clear()
        store.add_responses(make_hourly_responses(spark, start, end), batch_id)
    assert max(scanned) < 24_000 / 6
    assert [(row.fellow_id, row.change) for row in store.changes(3).collect()] == [
        ("24001", "insert")
    ]


def test_shared_phone_alerts_scan_only_nearby_weeks_for_small_batch(
    spark, tmp_path, scanned
):
    job = SharedPhoneAlerts(
        spark, str(tmp_path), CompactionPolicy(every=2, partition_bytes=8_000)
    )
    for batch_id, (start, end) in enumerate(
        pairwise([0, 8_000, 16_000, 24_000, 24_001])
    ):
        job.store(job.updates(make_hourly_responses(spark, start, end)), batch_id)
    assert scanned[-1] < 24_000 / 8
