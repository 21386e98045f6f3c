"""Data quality monitoring and alerts for incoming survey responses."""

from pyspark.sql import DataFrame, SparkSession

from tidyroll.datasets import ROW_NO
from tidyroll.functions.dates import WEEK_MICROS, period_number, utc_day
from tidyroll.operators.combine import MAX_BROADCAST_KEYS, KeyFilter, summarise
from tidyroll.operators.ordered import with_previous
from tidyroll.operators.standardise import drop_missing
from tidyroll.plans.cleaning import standardise_responses
from tidyroll.sinks.batch_tables import (
    BATCH,
    DELETED,
    BatchTable,
    CompactionPolicy,
    KeyedTable,
)
from tidyroll.storage import temporary_scratch
from tidyroll.streaming.job import KeyedStreamJob, StreamJob

_PHONE_EVENT_COLUMNS = (ROW_NO, "phone_std", "fellow_id", "submitted_at")


class DailySurveyQuality(KeyedStreamJob):
    """Counts missing IDs and emails, and present, standardised and unparseable phone numbers, per UTC day."""

    keys = ("day",)

    def updates(self, survey: DataFrame) -> DataFrame:
        return summarise(
            standardise_responses(survey).withColumn("day", utc_day("submitted_at")),
            self.keys,
            responses="count(*)",
            missing_ids="count(*) - count(fellow_id)",
            missing_emails="count(*) - count(email)",
            phones_present="count(phone_number)",
            phones_standardised="count(phone_std)",
            phones_lost="count(phone_number) - count(phone_std)",
        )


class SharedPhoneAlerts(StreamJob):
    """Alerts on each response whose phone number was last used by another fellow ID at most seven days earlier.

    A new response can only affect itself and the next response with that number within seven days.
    Each batch therefore reprocesses only its own numbers in the same and adjacent weeks, so a
    placeholder number's full history is never held in one state entry or task. A batch with too many
    numbers to broadcast reprocesses those weeks in full, since filtering would shuffle them anyway.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        compaction: CompactionPolicy = CompactionPolicy(),
    ):
        super().__init__(spark, folder)
        self._sightings = BatchTable(
            spark, f"{folder}/sightings", ["period"], compaction
        )
        self._alerts = KeyedTable(
            spark, f"{folder}/alerts", [ROW_NO], compaction=compaction
        )

    def updates(self, survey: DataFrame) -> DataFrame:
        phone_events = drop_missing(
            standardise_responses(survey).select(*_PHONE_EVENT_COLUMNS),
            *_PHONE_EVENT_COLUMNS,
        )
        return phone_events.withColumn(
            "period", period_number("submitted_at", WEEK_MICROS)
        )

    def store(self, rows: DataFrame, batch: int) -> None:
        self._sightings.write(rows, batch)
        with temporary_scratch(self.spark):
            self._alerts.write(self._changes(batch), batch)

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _changes(self, batch: int) -> DataFrame:
        new_events = self._sightings.batch(batch)
        affected_keys = new_events.selectExpr(
            "phone_std", "explode(sequence(period - 1, period + 1)) AS period"
        )
        if exceeds_broadcast_limit := 3 * new_events.count() > MAX_BROADCAST_KEYS:
            affected_keys = affected_keys.drop("phone_std")
        event_pairs = with_previous(
            self._sightings.read(batch, among=KeyFilter(affected_keys)),
            keys=["phone_std"],
            order=["submitted_at", ROW_NO],
            carry=[ROW_NO, "fellow_id", "submitted_at", BATCH],
            stored=exceeds_broadcast_limit,
        )
        pairs_within_week = event_pairs.where(
            f"unix_micros(submitted_at) - unix_micros(previous.submitted_at) <= {WEEK_MICROS}"
        )
        alert_condition = f"fellow_id != previous.fellow_id AND {batch} IN ({BATCH}, previous.{BATCH})"
        retraction_condition = f"fellow_id = previous.fellow_id AND {BATCH} < {batch} AND previous.{BATCH} = {batch}"
        return pairs_within_week.where(
            f"({alert_condition}) OR ({retraction_condition})"
        ).selectExpr(
            *_PHONE_EVENT_COLUMNS,
            "previous.row_no AS previous_row_no",
            "previous.fellow_id AS previous_fellow_id",
            f"{retraction_condition} AS {DELETED}",
        )
