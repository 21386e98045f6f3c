"""Incremental jobs over the tables in a data directory. Each creates a new store in the shared scratch space."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, ifnull, lit

from tidyroll.incremental.contacts import ContactStore
from tidyroll.incremental.enrolments import EnrolmentStore
from tidyroll.incremental.roster import RosterStore
from tidyroll.plans.cleaning import clean_responses, clean_roster
from tidyroll.sinks.batch_tables import BATCH
from tidyroll.sources.tables import read_tables
from tidyroll.storage import scratch_folder

LAST_REFRESH = datetime(2025, 9, 22, 6, tzinfo=timezone.utc)


def merge_delivered_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned roster, merge the uploaded roster files into it, and return the stored table."""
    fellows, uploads = read_tables(spark, data_dir, "fellows", "csv_files")
    store = EnrolmentStore(spark, scratch_folder(spark, "enrolments"))
    store.start(clean_roster(fellows))
    for batch in _simulate_at_least_once_delivery(uploads):
        store.merge(batch)
    return store.read()


def upsert_delivered_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the contact lookup, upsert contacts from the uploaded workbooks, and return the stored table."""
    survey, uploads = read_tables(spark, data_dir, "survey", "workbook_files")
    store = ContactStore(spark, scratch_folder(spark, "contacts"))
    store.start(clean_responses(survey))
    for batch in _simulate_at_least_once_delivery(uploads):
        store.upsert(batch)
    return store.read()


def refresh_final_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the final roster as of `LAST_REFRESH`, apply the responses submitted since, and return the changes.

    The changes are applied to the stored roster a second time to simulate a retry after a lost acknowledgement.
    """
    fellows, survey = read_tables(spark, data_dir, "fellows", "survey")
    is_before_refresh = ifnull(col("submitted_at") < lit(LAST_REFRESH), lit(False))
    store = RosterStore(
        spark, scratch_folder(spark, "roster"), clean_roster(fellows, stored=True)
    )
    store.add_responses(survey.where(is_before_refresh), batch=0)
    store.add_responses(survey.where(~is_before_refresh), batch=1)
    store.people.write(store.people.batch(1).drop(BATCH), batch=2)
    return store.changes(batch=1)


def _simulate_at_least_once_delivery(uploads: DataFrame) -> list[DataFrame]:
    """Split the uploads into two batches by ascending file id, repeating the second to simulate a retry."""
    min_id, max_id = uploads.selectExpr(
        "ifnull(min(file_id), 0)", "ifnull(max(file_id), 0)"
    ).head()
    midpoint = (min_id + max_id) // 2
    first_batch = uploads.where(f"file_id <= {midpoint}")
    second_batch = uploads.where(f"file_id > {midpoint}")
    return [first_batch, second_batch, second_batch]
