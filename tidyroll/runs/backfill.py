"""Backfill of the weekly run history, based on the uploads received before each Monday's run.

Runs are not replayed individually. Each record is valid from the first run after its upload, and the
cleaning rules are applied once to validity intervals, so a year of runs costs about as much as one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, unix_micros

from tidyroll.datasets import DATASETS, ROW_NO
from tidyroll.functions.dates import WEEK_MICROS, week_start
from tidyroll.functions.names import join_identifiers
from tidyroll.operators.combine import join_null_safe, union_with_label, summarise
from tidyroll.operators.standardise import drop_sentinel
from tidyroll.operators.timelines import END_OF_TIME, first_row_intervals
from tidyroll.plans.cleaning import RESPONSE_KEY, SENTINEL_WEEK, standardise_responses
from tidyroll.plans.identities import CONTACT_COLUMNS
from tidyroll.runs.uploads import load_uploads, stage_uploads, upload_datasets
from tidyroll.sources.records import select_file_metadata
from tidyroll.sources.uploads import filter_valid_files
from tidyroll.storage import materialise, temporary_scratch

_INTERVAL_COLUMNS = (ROW_NO, "since", "until")


def backfill_weekly_runs(
    spark: SparkSession, csv_uploads: str, workbook_uploads: str, history_path: str
) -> DataFrame:
    """Overwrite a Parquet table with the row counts of every run triggered by an upload, and return it.

    A run is scheduled for the first Monday at 06:00 UTC after an upload, even a rejected one. Per `run_at`
    and `dataset` the table has `rows_in`, `rows_out`, and the output rows `added` and `removed` since
    the previous run.
    """
    next_run_at = unix_micros(week_start("received_at")) + WEEK_MICROS
    uploads = load_uploads(
        spark, {"csv_files": csv_uploads, "workbook_files": workbook_uploads}
    )
    with temporary_scratch(spark):
        files = stage_uploads(
            *(table.withColumn("run_at", next_run_at) for table in uploads)
        )
        outputs = _build_output_intervals(upload_datasets(files, carry=["run_at"]))
        _build_run_history(select_file_metadata(files), outputs).write.parquet(
            history_path, "overwrite"
        )
    return spark.read.parquet(history_path)


def _build_output_intervals(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the intervals during which each `row_no` is in the output, per dataset."""
    weekly_log = drop_sentinel(raw["alc"], "week_number", SENTINEL_WEEK)
    responses = _deduplicate_over_time(
        raw["survey"], RESPONSE_KEY, "phone_number", "email"
    )
    responses = materialise(
        standardise_responses(responses).select(
            "key.*", *_INTERVAL_COLUMNS, *CONTACT_COLUMNS
        ),
        "responses",
    )
    return {
        "fellows": _resolve_identities_over_time(
            _deduplicate_over_time(raw["fellows"], ["fellow_id"]).select(
                "key.*", *_INTERVAL_COLUMNS
            ),
            responses,
        ),
        "alc": _deduplicate_over_time(
            weekly_log, weekly_log.drop(ROW_NO, "run_at").columns
        ),
        "survey": responses,
        "employer": _deduplicate_over_time(
            raw["employer"], raw["employer"].drop(ROW_NO, "run_at").columns
        ),
    }


def _deduplicate_over_time(
    records: DataFrame, keys: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    interval_exprs = (ROW_NO, "run_at AS since", f"{END_OF_TIME} AS until")
    return first_row_intervals(
        records.selectExpr(
            f"struct({join_identifiers(keys)}) AS key",
            *interval_exprs,
            *passthrough_cols,
        ),
        "key",
        [ROW_NO],
        passthrough_cols,
    )


def _resolve_identities_over_time(roster: DataFrame, responses: DataFrame) -> DataFrame:
    """Resolve identities per interval using the latest week with a valid phone, falling back to a null contact."""
    valid_contacts = responses.where("phone_std IS NOT NULL").selectExpr(
        "*", "int(week IS NULL) AS rank", "~week AS age"
    )
    candidates = valid_contacts.unionByName(
        roster.selectExpr("*", "2 AS rank"), allowMissingColumns=True
    )
    contacts = first_row_intervals(
        candidates, "fellow_id", ["rank", "age"], CONTACT_COLUMNS
    )
    contacts = contacts.withColumnsRenamed({"since": "given", "until": "replaced"})
    with_contacts = join_null_safe(roster, contacts, ["fellow_id"], "inner").selectExpr(
        ROW_NO,
        "greatest(since, given) AS since",
        "least(until, replaced) AS until",
        *CONTACT_COLUMNS,
    )
    deduped_by_email = first_row_intervals(
        with_contacts.where("since < until"), "email", [ROW_NO], ["phone_std"]
    )
    keyed_by_phone = deduped_by_email.selectExpr(
        f"struct(phone_std, if(phone_std IS NULL, {ROW_NO}, NULL)) AS key",
        *_INTERVAL_COLUMNS,
    )
    return first_row_intervals(keyed_by_phone, "key", [ROW_NO])


def _build_run_history(files: DataFrame, outputs: dict[str, DataFrame]) -> DataFrame:
    # When a row has adjacent intervals, the -1 and +1 deltas at their boundary cancel out.
    intervals = union_with_label(
        {name: output.select(*_INTERVAL_COLUMNS) for name, output in outputs.items()},
        "dataset",
    )
    deltas = intervals.selectExpr(
        "dataset", ROW_NO, "stack(2, since, 1, until, -1) AS (run_at, step)"
    )
    net_deltas = summarise(
        deltas.where(f"run_at < {END_OF_TIME}"),
        ["dataset", "run_at", ROW_NO],
        step="sum(step)",
    )
    runs = (
        files.select("run_at")
        .distinct()
        .select(explode(lit(list(DATASETS))).alias("dataset"), "run_at")
    )
    loads = (
        filter_valid_files(files)
        .where(col("dataset").isin(*DATASETS))
        .select("dataset", "run_at", "records")
    )
    events = net_deltas.unionByName(runs, allowMissingColumns=True).unionByName(
        loads, allowMissingColumns=True
    )
    changes = summarise(
        events,
        ["run_at", "dataset"],
        loaded="ifnull(sum(records), 0)",
        added="count_if(step > 0)",
        removed="count_if(step < 0)",
    )
    # Each window partition has at most one row per calendar week.
    cumulative_window = "OVER (PARTITION BY dataset ORDER BY run_at)"
    return changes.selectExpr(
        "timestamp_micros(run_at) AS run_at",
        "dataset",
        f"sum(loaded) {cumulative_window} AS rows_in",
        f"sum(added - removed) {cumulative_window} AS rows_out",
        "added",
        "removed",
    )
