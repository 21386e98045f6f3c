"""Streaming ingestion of uploaded files."""

from pyspark.sql import DataFrame, SparkSession

from tidyroll.datasets import DATASETS, SURVEY
from tidyroll.functions.dates import DAY_MICROS, week_start
from tidyroll.operators.combine import summarise
from tidyroll.sinks.batch_tables import BATCH, BatchTable
from tidyroll.sources.records import parse_field_maps
from tidyroll.sources.uploads import filter_valid_files, parse_csv_uploads, refused
from tidyroll.streaming.job import KeyedStreamJob, StreamJob


class CsvIngestion(StreamJob):
    """Loads records from valid CSV uploads, quarantines invalid uploads, and counts both per reporting week.

    Uploads are deduplicated by `file_id`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._records = BatchTable(spark, f"{folder}/records", searched_by=["file_id"])
        self._refused = BatchTable(spark, f"{folder}/refused", searched_by=["file_id"])
        self._counts = BatchTable(spark, f"{folder}/counts", searched_by=["week_start"])

    def updates(self, csv_uploads: DataFrame) -> DataFrame:
        return parse_csv_uploads(csv_uploads.dropDuplicates(["file_id"]))

    def store(self, rows: DataFrame, batch: int) -> None:
        files = rows.persist()
        try:
            self._records.write(
                parse_field_maps(filter_valid_files(files), "dataset"), batch
            )
            self._refused.write(refused(files), batch)
            counts = summarise(
                files.withColumn("week_start", week_start("received_at")),
                ["dataset", "week_start"],
                files="count(*)",
                refused="count_if(verdict != 'ok')",
                records="ifnull(sum(records), 0)",
            )
            self._counts.write(counts, batch)
        finally:
            files.unpersist()

    def read(self) -> DataFrame:
        aggregates = {name: f"sum({name})" for name in ("files", "refused", "records")}
        return summarise(self._counts.read(), ["dataset", "week_start"], **aggregates)

    def records(self) -> DataFrame:
        """Return all loaded records: `dataset`, `file_id`, `record_no` and `fields` keyed by header name."""
        return self._records.read().drop(BATCH)

    def refused(self) -> DataFrame:
        """Return all rejected uploads, with the rejection reason in `verdict`."""
        return self._refused.read().drop(BATCH)


class DeliveryReadiness(KeyedStreamJob):
    """Tracks when each delivery has a file for all four datasets, and whether that took more than a day.

    The two streams are unioned rather than joined, so the state per delivery is only five timestamps.
    """

    keys = ("delivery_id",)

    def updates(self, csv_uploads: DataFrame, workbook_uploads: DataFrame) -> DataFrame:
        common_exprs = ("delivery_id", "received_at", "content IS NOT NULL AS arrived")
        surveys = workbook_uploads.selectExpr(
            *common_exprs, f"'{SURVEY.name}' AS dataset"
        )
        uploads = csv_uploads.selectExpr(*common_exprs, "dataset").union(surveys)
        dataset_names = sorted(DATASETS)
        arrivals = summarise(
            uploads,
            self.keys,
            first_received_at="min(received_at)",
            **{
                name: f"min(if(arrived AND dataset = '{name}', received_at, NULL))"
                for name in dataset_names
            },
        )
        missing_datasets_sql = ", ".join(
            f"if({name} IS NULL, '{name}', NULL)" for name in dataset_names
        )
        readiness = arrivals.selectExpr(
            "*",
            f"nullif(concat_ws(',', {missing_datasets_sql}), '') AS waiting_for",
            f"greatest({', '.join(dataset_names)}) AS last_arrival",
        )
        return readiness.selectExpr(
            "delivery_id",
            "first_received_at",
            "if(waiting_for IS NULL, last_arrival, NULL) AS ready_at",
            "waiting_for",
            f"""CASE WHEN waiting_for IS NOT NULL THEN 'incomplete'
                     WHEN unix_micros(last_arrival) - unix_micros(first_received_at) <= {DAY_MICROS} THEN 'on_time'
                     ELSE 'late' END AS status""",
        )
