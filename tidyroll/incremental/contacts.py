"""Persisted contact lookup, updated incrementally from uploaded survey workbooks."""

from pyspark.sql import DataFrame, SparkSession

from tidyroll.datasets import ROW_NO, SURVEY
from tidyroll.operators.combine import KeyFilter, join_null_safe
from tidyroll.plans.cleaning import RESPONSE_KEY, clean_responses
from tidyroll.plans.identities import CONTACT_COLUMNS, latest_contacts
from tidyroll.sinks.batch_tables import BatchTable, KeyedTable
from tidyroll.sources.records import build_dataset_table
from tidyroll.sources.uploads import parse_workbook_uploads
from tidyroll.storage import materialise, temporary_scratch

_DETAIL_COLUMNS = (*RESPONSE_KEY, *CONTACT_COLUMNS)


class ContactStore:
    """Stores each fellow's latest contact, with its source `file_id` and the `action` that was applied.

    Uploads must arrive in source order, because deduplication keeps the first response for a week.
    Earlier responses need not be stored: a week that had a valid phone can never supersede the stored
    contact, so only the weeks whose first response had no valid phone are tracked.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._contacts = KeyedTable(spark, f"{folder}/contacts", ["fellow_id"])
        self._spent_weeks = BatchTable(
            spark, f"{folder}/weeks_without_phone", searched_by=["fellow_id"]
        )

    def start(self, responses: DataFrame) -> None:
        """Initialise the store with the latest contacts from cleaned responses."""
        with temporary_scratch(responses.sparkSession):
            responses = materialise(
                responses.select(ROW_NO, *_DETAIL_COLUMNS), "responses"
            )
            contacts = latest_contacts(responses).selectExpr(
                *_DETAIL_COLUMNS, "bigint(NULL) AS file_id", "'kept' AS action"
            )
            self._commit(contacts, responses, batch=0)

    def upsert(self, workbook_uploads: DataFrame) -> None:
        """Upsert contacts from accepted workbooks. Only a valid phone in a later, unseen week replaces a contact."""
        records = build_dataset_table(
            parse_workbook_uploads(workbook_uploads), SURVEY, SURVEY.required
        )
        with temporary_scratch(workbook_uploads.sparkSession):
            self._apply(
                materialise(
                    clean_responses(records).select(ROW_NO, *_DETAIL_COLUMNS),
                    "responses",
                )
            )

    def read(self) -> DataFrame:
        """Return the stored contact lookup."""
        return self._contacts.read()

    def _apply(self, incoming: DataFrame) -> None:
        batch = self._spent_weeks.next_batch()
        key_filter = KeyFilter(incoming.select("fellow_id"))
        new_responses = join_null_safe(
            incoming,
            self._spent_weeks.read(batch - 1, key_filter),
            RESPONSE_KEY,
            "anti",
        )
        existing = self._contacts.read(batch - 1, key_filter).selectExpr(
            "fellow_id", "struct(week, action) AS stored"
        )
        candidates = join_null_safe(
            latest_contacts(new_responses), existing, ["fellow_id"]
        )
        upserts = candidates.where(
            "stored IS NULL OR ifnull(week > stored.week, week IS NOT NULL)"
        )
        action_expr = "if(stored IS NULL OR stored.action = 'inserted', 'inserted', 'updated') AS action"
        self._commit(
            upserts.selectExpr(*_DETAIL_COLUMNS, f"{ROW_NO}.file_id", action_expr),
            new_responses,
            batch,
        )

    def _commit(self, contacts: DataFrame, responses: DataFrame, batch: int) -> None:
        # The second write commits the batch; if it does not complete, the next call retries both writes.
        self._contacts.write(contacts, batch)
        self._spent_weeks.write(
            responses.where("phone_std IS NULL").select(*RESPONSE_KEY), batch
        )
