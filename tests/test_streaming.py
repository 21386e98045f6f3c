"""Test late data, restarts and crash recovery in streaming jobs. All data is synthetic and failures are simulated."""

from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import from_arrow_schema

from tests.support.made_up import MONDAY
from tests.support.tables import SCHEMAS
from tidyroll.operators.combine import KeyFilter
from tidyroll.session import create_summary_df
from tidyroll.streaming import monitoring
from tidyroll.streaming.cleaning import FinalRoster
from tidyroll.streaming.monitoring import DailySurveyQuality, SharedPhoneAlerts
from tidyroll.streaming.uploads import CsvIngestion


@pytest.fixture
def deliver(spark, settings, tmp_path):
    """Return a helper that writes rows to the source directory and runs a job on all available data.

    With `crash=True`, the job fails after writing the batch but before committing it to the checkpoint.
    """
    settings({"spark.sql.shuffle.partitions": "2"})
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()

    def run_job(job, rows, table="survey", crash=False):
        def store_and_crash(batch_df, batch_id):
            job.store(batch_df, batch_id)
            raise OSError("lost before the progress was saved")

        if rows:
            pq.write_table(
                pa.Table.from_pylist(rows, SCHEMAS[table]),
                source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
            )
        writer = job.writer(
            spark.readStream.schema(from_arrow_schema(SCHEMAS[table])).parquet(
                str(source_dir)
            )
        )
        if crash:
            writer = writer.foreachBatch(store_and_crash)
        writer.trigger(availableNow=True).start().awaitTermination()
        return job.read()

    return run_job


def make_response(row_no, fellow_id, hours=0, week=1, phone=1, email=None):
    submitted_at = MONDAY + timedelta(hours=hours)
    fields = {
        "phone_number": f"0512000000{phone}",
        "email": email and f"{email}@example.com",
        "submitted_at": submitted_at,
    }
    return {"row_no": row_no, "fellow_id": fellow_id, "week": week, **fields}


def test_late_rows_insert_update_and_retract_alerts(spark, deliver, tmp_path):
    def run_alerts_job(*rows):
        result_df = deliver(SharedPhoneAlerts(spark, str(tmp_path)), list(rows))
        return dict(result_df.select("row_no", "previous_row_no").collect())

    assert run_alerts_job(
        make_response(1, "A"),
        make_response(2, "B", hours=168),
        make_response(3, "C", hours=337),
    ) == {2: 1}
    assert run_alerts_job(
        make_response(4, "B", hours=100), make_response(5, "B", hours=169)
    ) == {4: 1, 3: 5}
    assert run_alerts_job(make_response(0, "D", hours=100)) == {0: 1, 4: 0, 3: 5}


def test_batch_over_broadcast_limit_filters_by_period_only(
    spark, deliver, tmp_path, monkeypatch
):
    filter_columns = []

    def spy_key_filter(keys):
        filter_columns.append(keys.columns)
        return KeyFilter(keys)

    monkeypatch.setattr(monitoring, "KeyFilter", spy_key_filter)
    monkeypatch.setattr(monitoring, "MAX_BROADCAST_KEYS", 1)
    job = SharedPhoneAlerts(spark, str(tmp_path))
    deliver(
        job,
        [
            make_response(1, "A"),
            make_response(2, "B", hours=168),
            make_response(3, "C", phone=2),
            make_response(4, "D", phone=2),
        ],
    )
    result_df = deliver(job, [make_response(5, "B", hours=100)])
    assert dict(result_df.select("row_no", "previous_row_no").collect()) == {5: 1, 4: 3}
    assert filter_columns == [["period"], ["period"]]


def test_late_response_removes_and_restores_fellows_after_restart(
    spark, deliver, tmp_path
):
    roster = create_summary_df(
        spark, list(enumerate("ABC")), "row_no bigint, fellow_id string"
    )

    def run_roster_job(*rows, crash=False):
        result_df = deliver(
            FinalRoster(spark, str(tmp_path), roster), list(rows), crash=crash
        )
        return {row.fellow_id for row in result_df.collect()}

    # B is dropped as an email duplicate of A. When an earlier response replaces A's,
    # B is restored and C is dropped as a phone duplicate of B.
    first_batch = (
        make_response(5, "A", email="a"),
        make_response(6, "B", phone=2, email="a"),
        make_response(7, "C", phone=2, email="c"),
    )
    assert run_roster_job(*first_batch) == {"A", "C"}
    with pytest.raises(StreamingQueryException):
        run_roster_job(make_response(1, "A", email="earlier"), crash=True)
    assert run_roster_job() == {"A", "B"}


def test_replayed_batch_is_counted_once(spark, deliver, tmp_path):
    with pytest.raises(StreamingQueryException):
        deliver(
            DailySurveyQuality(spark, str(tmp_path)),
            [make_response(1, "A"), make_response(2, None)],
            crash=True,
        )
    result_df = deliver(
        DailySurveyQuality(spark, str(tmp_path)), [make_response(3, "B", phone="?")]
    )
    assert result_df.collect() == [(MONDAY.date(), 3, 1, 3, 3, 2, 1)]


def test_ingestion_loads_each_file_once_and_quarantines_invalid_files(
    spark, deliver, tmp_path
):
    valid_file, invalid_file, reuploaded_file = (
        {
            "file_id": file_id,
            "dataset": "employer",
            "received_at": MONDAY,
            "content": content,
        }
        for file_id, content in enumerate(
            ["alc_code,x\nA,NA", "x\n1", "alc_code,x\nA,NA"]
        )
    )
    with pytest.raises(StreamingQueryException):
        deliver(
            CsvIngestion(spark, str(tmp_path)),
            [valid_file, invalid_file],
            "csv_files",
            crash=True,
        )
    job = CsvIngestion(spark, str(tmp_path))
    assert deliver(job, [valid_file, reuploaded_file], "csv_files").select(
        "files", "refused", "records"
    ).collect() == [(3, 1, 2)]
    assert sorted(job.records().collect()) == [
        ("employer", file_id, 1, {"alc_code": "A", "x": None}) for file_id in (0, 2)
    ]
    assert job.refused().select("file_id", "verdict", "missing").collect() == [
        (1, "missing_columns", "alc_code")
    ]
