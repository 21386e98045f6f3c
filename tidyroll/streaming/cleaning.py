"""Streaming jobs that incrementally maintain the cleaned datasets.

`dropDuplicates` would keep the first row to arrive. These jobs deduplicate by keeping the lowest
`row_no`, so a late-arriving row can replace a stored one.
"""

from pyspark.sql import DataFrame, SparkSession

from tidyroll.datasets import ROW_NO, SURVEY
from tidyroll.functions.names import join_identifiers
from tidyroll.incremental.roster import RosterStore
from tidyroll.operators.dedup import NullKeyPolicy, drop_exact_duplicates
from tidyroll.operators.standardise import drop_sentinel
from tidyroll.operators.tallies import keep_first_with_tallies
from tidyroll.plans.cleaning import (
    RESPONSE_KEY,
    SENTINEL_WEEK,
    standardise_responses,
    standardise_weekly_log,
)
from tidyroll.streaming.job import KeyedStreamJob, StreamJob


class CleanResponses(KeyedStreamJob):
    """Maintains the first response per fellow and week, with a standardised phone number."""

    keys = RESPONSE_KEY

    def updates(self, survey: DataFrame) -> DataFrame:
        return standardise_responses(keep_first_with_tallies(survey, RESPONSE_KEY))


class CleanWeeklyLog(KeyedStreamJob):
    """Maintains the cleaned weekly log, keyed by raw values because cleaning can make distinct rows identical."""

    keys = ("raw_values",)

    def updates(self, alc: DataFrame) -> DataFrame:
        # Drop sentinel rows before deduplicating to keep them out of the state store.
        deduplicated = drop_exact_duplicates(
            drop_sentinel(alc, "week_number", SENTINEL_WEEK)
        )
        raw_values_sql = (
            f"struct({join_identifiers(alc.drop(ROW_NO).columns)}) AS raw_values"
        )
        return standardise_weekly_log(deduplicated.selectExpr("*", raw_values_sql))

    def read(self) -> DataFrame:
        return super().read().drop(*self.keys)


class FinalRoster(StreamJob):
    """Maintains the final roster from a static cleaned roster and the responses received so far."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        roster: DataFrame,
        null_emails: NullKeyPolicy = NullKeyPolicy.EQUAL,
    ):
        super().__init__(spark, folder)
        self._stored = RosterStore(spark, folder, roster, null_emails)

    def updates(self, survey: DataFrame) -> DataFrame:
        # Select columns here, since Spark cannot prune the source scan from inside `foreachBatch`.
        return survey.select(ROW_NO, *SURVEY.required)

    def store(self, rows: DataFrame, batch: int) -> None:
        self._stored.add_responses(rows, batch)

    def read(self) -> DataFrame:
        return self._stored.people.read()
