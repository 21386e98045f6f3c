"""Persisted final roster, updated incrementally as responses arrive in any order."""

from pyspark.sql import DataFrame, SparkSession

from tidyroll.datasets import ROW_NO
from tidyroll.functions.names import join_identifiers
from tidyroll.operators.combine import KeyFilter, join_null_safe, summarise
from tidyroll.operators.dedup import NullKeyPolicy, keep_first
from tidyroll.operators.lookups import is_hot_key
from tidyroll.operators.row_sets import should_use_bitmap, filter_by_row_no
from tidyroll.plans.cleaning import RESPONSE_KEY, clean_responses, standardise_responses
from tidyroll.plans.identities import CONTACT_COLUMNS, attach_contacts
from tidyroll.sinks.batch_tables import (
    BATCH,
    DELETED,
    BatchTable,
    CompactionPolicy,
    KeyedTable,
    difference,
)
from tidyroll.storage import materialise, temporary_scratch

# Contact columns are part of the row key, so tables can be looked up by any of these columns.
_ROW_KEY = (ROW_NO, "fellow_id", *CONTACT_COLUMNS)
# A batch with more responses than this fraction of the roster affects too many groups for key filtering to help.
_LARGE_BATCH_FRACTION = 0.25
# Approximate stored size of an id and its contact columns.
_CONTACT_BYTES = 24


class RosterStore:
    """Incrementally maintained result of `resolve_identities` for a fixed, cleaned roster.

    Each resolution stage has its own table. A batch recomputes only the groups changed by the previous
    stage: the ids that responded, the emails they gained or lost, then the phones of the fellows who
    became or stopped being the first row for an email. Only the deltas are written. A batch that
    affects much of the roster recomputes all groups in one pass. The stages carry only ids and
    contacts; the remaining roster columns are joined onto the final changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        roster: DataFrame,
        null_emails: NullKeyPolicy = NullKeyPolicy.EQUAL,
        compaction: CompactionPolicy = CompactionPolicy(),
    ):
        def create_table(name: str, *lookup_columns: str) -> KeyedTable:
            return KeyedTable(
                spark, f"{folder}/{name}", _ROW_KEY, lookup_columns, compaction
            )

        self._roster = roster
        self._null_emails = null_emails
        self._fellows = BatchTable(
            spark, f"{folder}/fellows", ["fellow_id"], compaction
        )
        self._responses = BatchTable(
            spark, f"{folder}/responses", ["fellow_id"], compaction
        )
        self._enrolled = create_table("enrolled", "fellow_id", "email")
        self._email_holders = create_table("email_holders", "email", "phone_std")
        self.people = create_table("people", "phone_std")

    def add_responses(self, survey: DataFrame, batch: int) -> None:
        """Ingest raw survey rows under the given batch number. Batches are numbered sequentially from 0."""
        response_count = survey.count()
        if not batch:
            self._fellows.write(self._roster, batch)
        fellow_count = self._fellows.batch(0).count()
        is_large = not batch or response_count > _LARGE_BATCH_FRACTION * fellow_count
        responses = (_prune_hot_key_responses if is_large else clean_responses)(survey)
        self._responses.write(
            responses.select(ROW_NO, *RESPONSE_KEY, *CONTACT_COLUMNS),
            batch,
            response_count * _CONTACT_BYTES,
        )
        respondent_filter = (
            None
            if is_large
            else KeyFilter(self._responses.batch(batch).select("fellow_id"))
        )

        # In the first batch, each stage writes roughly one row per fellow.
        stage_bytes, roster_bytes = (
            (0, 0)
            if batch
            else (fellow_count * _CONTACT_BYTES, self._fellows.batch_bytes(0))
        )
        compute_changes = (
            _recompute_first_row_changes if is_large else _first_row_changes
        )
        with temporary_scratch(survey.sparkSession):
            self._enrolled.write(
                self._contact_changes(batch, respondent_filter), batch, stage_bytes
            )
            email_changes = compute_changes(
                self._enrolled, self._email_holders, "email", self._null_emails, batch
            )
            self._email_holders.write(email_changes, batch, stage_bytes)
            phone_changes = compute_changes(
                self._email_holders,
                self.people,
                "phone_std",
                NullKeyPolicy.DISTINCT,
                batch,
            )
            self.people.write(
                self._with_details(phone_changes, batch, is_large),
                batch,
                stage_bytes + roster_bytes,
            )

    def changes(self, batch: int) -> DataFrame:
        """Return the inserts, updates and deletes that a batch applied to the final roster."""
        version_filters = {"old": DELETED, "new": f"NOT {DELETED}"}
        return summarise(
            self.people.batch(batch),
            [ROW_NO, "fellow_id"],
            change=f"CASE WHEN count(*) > 1 THEN 'update' WHEN any({DELETED}) THEN 'delete' ELSE 'insert' END",
            **{
                f"{version}_{name}": f"max({column}) FILTER (WHERE {condition})"
                for version, condition in version_filters.items()
                for name, column in (("phone", "phone_std"), ("email", "email"))
            },
        )

    def _with_details(
        self, changes: DataFrame, batch: int, is_large: bool
    ) -> DataFrame:
        """Join the remaining roster columns onto the changes. After the first batch, only changed fellows are shuffled."""
        if batch:
            changes = materialise(changes, "changes")
        fellows = self._fellows.read(
            0, None if is_large else KeyFilter(changes.select("fellow_id"))
        ).drop(BATCH)
        if batch and is_large and should_use_bitmap(fellows):
            fellows = filter_by_row_no(fellows, changes)
        return join_null_safe(fellows, changes.drop(ROW_NO), ["fellow_id"], "inner")

    def _contact_changes(self, batch: int, ids: KeyFilter | None) -> DataFrame:
        responses = self._responses.read(batch, ids).drop(BATCH)
        responses = (
            keep_first(responses, RESPONSE_KEY)
            if ids
            else _drop_conflicting_duplicates(responses)
        )
        if not batch:
            return attach_contacts(
                self._fellows.batch(batch).select(ROW_NO, "fellow_id"), responses
            )
        contact_expr = f"struct({join_identifiers(CONTACT_COLUMNS)})"
        previous = self._enrolled.read(batch - 1, ids).selectExpr(
            ROW_NO, "fellow_id", f"{contact_expr} AS old"
        )
        old_and_new = attach_contacts(previous, responses).selectExpr(
            *previous.columns, f"{contact_expr} AS new"
        )
        return _to_change_rows(old_and_new)


def _prune_hot_key_responses(survey: DataFrame) -> DataFrame:
    """Standardise responses, shuffling and deduplicating only hot keys to avoid storing their many duplicates."""
    is_hot = is_hot_key(survey, ["fellow_id"])
    return clean_responses(survey.where(is_hot)).unionByName(
        standardise_responses(survey.where(~is_hot))
    )


def _drop_conflicting_duplicates(responses: DataFrame) -> DataFrame:
    """Deduplicate responses only for fellows whose latest contact could be affected by duplicates.

    The latest contacts match those from keeping the first response of every week. The first of several
    valid phones in a week is selected anyway, so duplicates matter only if a fellow's latest week with
    a valid phone also has a response without one. Only those fellows' rows are shuffled.
    """
    week_bit = "shiftleft(1L, int(ifnull({}, 0) % 64))".format
    week_summary = summarise(
        responses,
        ["fellow_id"],
        latest="max(week) FILTER (WHERE phone_std IS NOT NULL)",
        without_phone=f"bit_or({week_bit('week')}) FILTER (WHERE phone_std IS NULL)",
    )
    ids = week_summary.where(f"without_phone & {week_bit('latest')} != 0").select(
        "fellow_id"
    )
    conflict_filter = KeyFilter(materialise(ids, "doubtful"))
    return keep_first(conflict_filter(responses), RESPONSE_KEY).unionByName(
        conflict_filter.others(responses)
    )


def _recompute_first_row_changes(
    source: KeyedTable,
    target: KeyedTable,
    column: str,
    nulls: NullKeyPolicy,
    batch: int,
) -> DataFrame:
    """Compute `_first_row_changes` from `source` only, finding each group's old and new first row in one aggregation."""
    if not batch:
        return keep_first(source.read(batch), [column], nulls)
    is_grouped = _is_grouped(column, nulls)
    changes = source.batch(batch)
    row_expr = (
        f"struct({join_identifiers([name for name in _ROW_KEY if name != column])})"
    )
    first_rows = summarise(
        source.stamped(batch).unionByName(changes.where(DELETED)).where(is_grouped),
        [column],
        old=f"min({row_expr}) FILTER (WHERE {DELETED} OR {BATCH} < {batch})",
        new=f"min({row_expr}) FILTER (WHERE NOT {DELETED})",
    )
    return _to_change_rows(first_rows).unionByName(
        changes.drop(BATCH).where(f"NOT ({is_grouped})")
    )


def _first_row_changes(
    source: KeyedTable,
    target: KeyedTable,
    column: str,
    nulls: NullKeyPolicy,
    batch: int,
) -> DataFrame:
    """Compute the changes a `source` batch makes to `target`, which holds the first source row per `column` value.

    An inserted row only needs comparing with its group's first row. The rest of the group, which is
    large for null emails, is read only if that first row was deleted.
    """
    is_grouped = _is_grouped(column, nulls)
    changes = source.batch(batch).drop(BATCH)
    grouped = changes.where(is_grouped)
    first_rows = materialise(
        target.read(batch - 1, KeyFilter(grouped.select(column))).select(*_ROW_KEY),
        "firsts",
    )
    deletes = grouped.where(DELETED).select(*_ROW_KEY)
    inserts = grouped.where(f"NOT {DELETED}").drop(DELETED)
    rescan_filter = KeyFilter(
        join_null_safe(first_rows, deletes, _ROW_KEY, "semi").select(column)
    )
    retained = join_null_safe(first_rows, deletes, _ROW_KEY, "anti")
    candidates = retained.unionByName(inserts).unionByName(
        source.read(batch, rescan_filter)
    )
    return difference(first_rows, keep_first(candidates, [column])).unionByName(
        changes.where(f"NOT ({is_grouped})")
    )


def _is_grouped(column: str, nulls: NullKeyPolicy) -> str:
    return (
        "true"
        if NullKeyPolicy(nulls) is NullKeyPolicy.EQUAL
        else f"{column} IS NOT NULL"
    )


def _to_change_rows(rows: DataFrame) -> DataFrame:
    """Emit a delete for the `old` struct and an insert for the `new` struct wherever they differ."""
    unpivot_expr = f"stack(2, old, true, new, false) AS (side, {DELETED})"
    changed = (
        rows.where("NOT old <=> new")
        .selectExpr("* EXCEPT (old, new)", unpivot_expr)
        .where("side IS NOT NULL")
    )
    return changed.select("*", "side.*").select(*_ROW_KEY, DELETED)
