"""Persisted cleaned roster, with new fellows appended from uploaded roster files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidyroll.datasets import FELLOWS, ROW_NO
from tidyroll.functions.dates import DEFAULT_LAYOUTS
from tidyroll.operators.combine import KeyFilter, join_null_safe
from tidyroll.plans.cleaning import clean_roster
from tidyroll.sinks.batch_tables import BATCH, BatchTable
from tidyroll.sources.records import build_dataset_table
from tidyroll.sources.uploads import parse_csv_uploads
from tidyroll.storage import materialise, temporary_scratch


class EnrolmentStore:
    """Stores one row per fellow id, with the source `file_id` and `record_no` for uploaded rows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        date_layouts: Sequence[str] = DEFAULT_LAYOUTS,
    ):
        self._date_layouts = date_layouts
        self._table = BatchTable(spark, folder, searched_by=["fellow_id"])

    def start(self, roster: DataFrame) -> None:
        """Initialise the store with a cleaned roster."""
        null_source_exprs = ("bigint(NULL) AS file_id", "bigint(NULL) AS record_no")
        self._table.write(
            roster.selectExpr(*FELLOWS.columns, *null_source_exprs), batch=0
        )

    def merge(self, csv_uploads: DataFrame) -> None:
        """Insert the first record for each new id in the accepted roster files. Existing rows are never updated."""
        records = build_dataset_table(parse_csv_uploads(csv_uploads), FELLOWS)
        with temporary_scratch(csv_uploads.sparkSession):
            incoming = materialise(
                clean_roster(records, self._date_layouts), "enrolments"
            )
            existing = self._table.read(among=KeyFilter(incoming.select("fellow_id")))
            inserts = join_null_safe(
                incoming, existing.select("fellow_id"), ["fellow_id"], "anti"
            )
            self._table.write(
                inserts.select(*FELLOWS.columns, f"{ROW_NO}.*"),
                self._table.next_batch(),
            )

    def read(self) -> DataFrame:
        """Return the stored roster."""
        return self._table.read().drop(BATCH)
