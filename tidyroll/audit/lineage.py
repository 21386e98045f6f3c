"""Row-level and cell-level lineage for the data that cleaning drops or changes."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, posexplode, struct

from tidyroll.datasets import ROW_NO
from tidyroll.functions.dates import format_date
from tidyroll.functions.names import quote_identifier
from tidyroll.operators.combine import union_with_label
from tidyroll.operators.dedup import drop_exact_duplicates, keep_first
from tidyroll.operators.groups import find_duplicates_after_first
from tidyroll.operators.standardise import drop_missing
from tidyroll.plans.cleaning import (
    RESPONSE_KEY,
    SENTINEL_WEEK,
    clean_engagements,
    clean_responses,
    clean_roster,
    clean_weekly_log,
    standardise_roster,
)
from tidyroll.plans.identities import CONTACT_COLUMNS, attach_contacts
from tidyroll.storage import materialise

# Dataset name -> (cleaning function, {raw column it modifies: SQL for the cleaned value as a string}).
_CLEANING_TRANSFORMS = {
    "fellows": (
        clean_roster,
        {
            "state": "state",
            "alc_code": "alc_code",
            "enrollment_date": "string(date(enrollment_date))",
        },
    ),
    "alc": (clean_weekly_log, {"state": "state", "alc_code": "alc_code"}),
    "survey": (clean_responses, {"phone_number": "phone_std"}),
    "employer": (clean_engagements, {"alc_code": "alc_code"}),
}


def find_dropped_rows(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return every raw row that a run drops, with the first rule that drops it and the row kept instead."""
    fellows, alc, survey, employer = (
        raw_dfs[name] for name in ("fellows", "alc", "survey", "employer")
    )
    roster_with_contacts = attach_contacts(
        clean_roster(fellows), clean_responses(survey)
    )
    contacts = materialise(
        roster_with_contacts.select(ROW_NO, *CONTACT_COLUMNS), "contacts"
    )
    email_deduped = drop_missing(keep_first(contacts, ["email"]), "phone_std")
    sentinel_rows = drop_exact_duplicates(alc.where(f"week_number = {SENTINEL_WEEK}"))
    dropped = {
        "fellows": [
            _find_dropped_duplicates(
                fellows, _data_columns(fellows), "'duplicate_row'"
            ),
            _find_dropped_duplicates(
                drop_exact_duplicates(fellows), ["fellow_id"], "'duplicate_key'"
            ),
            _find_dropped_duplicates(
                contacts,
                ["email"],
                "if(email IS NULL, 'missing_email', 'duplicate_email')",
            ),
            _find_dropped_duplicates(email_deduped, ["phone_std"], "'duplicate_phone'"),
        ],
        "alc": [
            _find_dropped_duplicates(alc, _data_columns(alc), "'duplicate_row'"),
            sentinel_rows.selectExpr(
                ROW_NO, "'sentinel_week' AS reason", "NULL AS kept_row_no"
            ),
        ],
        "survey": [_find_dropped_duplicates(survey, RESPONSE_KEY, "'duplicate_key'")],
        "employer": [
            _find_dropped_duplicates(
                employer, _data_columns(employer), "'duplicate_row'"
            )
        ],
    }
    return union_with_label(
        {name: reduce(DataFrame.unionByName, dfs) for name, dfs in dropped.items()},
        "dataset",
    )


def find_changed_cells(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the old and new value of every cell that cleaning changes in a retained row.

    Raw values pass through cleaning in an extra struct column, which avoids a join back to the input.
    """
    comparisons = {}
    for name, (clean_fn, cleaned_exprs) in _CLEANING_TRANSFORMS.items():
        cleaned = clean_fn(raw_dfs[name].withColumn("_raw", struct(*cleaned_exprs)))
        cell_exprs = (
            f"named_struct('column_name', '{column}', 'old_value', _raw.{column}, 'new_value', {new_value})"
            for column, new_value in cleaned_exprs.items()
        )
        comparisons[name] = cleaned.selectExpr(
            ROW_NO, f"inline(array({', '.join(cell_exprs)}))"
        )
    change_type = "CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'nulled' ELSE 'rewritten' END"
    return (
        union_with_label(comparisons, "dataset")
        .where("NOT old_value <=> new_value")
        .selectExpr("*", f"{change_type} AS change")
    )


def find_id_conflicts(fellows: DataFrame) -> DataFrame:
    """Return each standardised field in which a dropped duplicate differs from the first row for its fellow id."""
    columns = [name for name in _data_columns(fellows) if name != "fellow_id"]
    roster = standardise_roster(drop_exact_duplicates(fellows)).withColumn(
        "enrollment_date", format_date("enrollment_date")
    )
    casts = ", ".join(f"string({quote_identifier(name)})" for name in columns)
    dropped = find_duplicates_after_first(
        roster.selectExpr(ROW_NO, "fellow_id", f"array({casts}) AS texts"),
        ["fellow_id"],
        ["texts"],
    )
    comparisons = dropped.select("*", posexplode(lit(columns))).selectExpr(
        "fellow_id",
        "first.row_no AS kept_row_no",
        "row_no AS dropped_row_no",
        "col AS column_name",
        "first.texts[pos] AS kept_value",
        "texts[pos] AS dropped_value",
    )
    return comparisons.where("NOT kept_value <=> dropped_value")


def find_duplicates_after_cleaning(cleaned: DataFrame) -> DataFrame:
    """Return the cleaned log or engagement rows that duplicate an earlier row."""
    duplicates = find_duplicates_after_first(cleaned, _data_columns(cleaned))
    return duplicates.selectExpr(
        ROW_NO, "first.row_no AS first_row_no", "group_size AS copies", "alc_code"
    )


def _find_dropped_duplicates(
    df: DataFrame, keys: Sequence[str], reason_expr: str
) -> DataFrame:
    return find_duplicates_after_first(df, keys).selectExpr(
        ROW_NO, f"{reason_expr} AS reason", "first.row_no AS kept_row_no"
    )


def _data_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name != ROW_NO]
