"""Data quality metrics for a cleaning run."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tidyroll.datasets import DATASETS, ROW_NO, SURVEY
from tidyroll.operators.tallies import sum_tallies
from tidyroll.plans.audited import (
    AuditedDataset,
    audit_engagements,
    audit_identities,
    audit_responses,
    audit_roster,
    audit_weekly_log,
)
from tidyroll.storage import materialise

_STAGE_METRICS = {
    "fellows": (
        "duplicate_rows",
        "codes_filled",
        "dates_unparsed",
        "duplicate_keys",
        "clean_rows",
    ),
    "alc": ("duplicate_rows", "sentinel_rows", "codes_filled", "clean_rows"),
    "survey": ("duplicate_keys", "phones_present", "phones_standardised", "clean_rows"),
    "employer": ("duplicate_rows", "codes_filled", "clean_rows"),
    "dedup": ("email_drops", "null_email_drops", "phone_drops", "final_rows"),
}

# All (stage, metric) pairs in pipeline order. Each count column is named `<stage>_<metric>`.
LEDGER_METRICS = (
    *((dataset, "raw_rows") for dataset in DATASETS),
    *(
        (stage, metric)
        for stage, metrics in _STAGE_METRICS.items()
        for metric in metrics
    ),
)


def compute_run_counts(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single-row DataFrame of all counts that cleaning the four raw datasets would produce."""
    audited_survey_df = audit_responses(
        raw_dfs["survey"].select(ROW_NO, *SURVEY.required)
    ).tallied
    responses = AuditedDataset(
        materialise(audited_survey_df.drop("phone_number"), "responses")
    )
    people = audit_identities(audit_roster(raw_dfs["fellows"]), responses.rows)
    outputs = (
        people,
        audit_weekly_log(raw_dfs["alc"]),
        responses,
        audit_engagements(raw_dfs["employer"]),
    )
    return sum_tallies(output.tallied for output in outputs)


def counts_to_ledger(counts_df: DataFrame) -> DataFrame:
    """Unpivot a row of counts into one row per metric, with columns `seq`, `dataset`, `metric` and `value`."""
    struct_exprs = (
        f"named_struct('seq', {seq}, 'dataset', '{stage}', 'metric', '{metric}', 'value', {stage}_{metric})"
        for seq, (stage, metric) in enumerate(LEDGER_METRICS, start=1)
    )
    return counts_df.selectExpr(f"inline(array({', '.join(struct_exprs)}))")
