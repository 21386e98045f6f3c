"""Cleaning plans that also record audit counts.

These return the same rows as `plans.cleaning` and `plans.identities`, and record each data quality
count at the stage it applies to. A `stored` input is scanned several times so that only candidate
duplicates need to be shuffled as full rows.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame

from tidyroll.datasets import DATASETS, DatasetSpec
from tidyroll.functions.dates import DEFAULT_LAYOUTS
from tidyroll.operators.dedup import NullKeyPolicy
from tidyroll.operators.row_sets import should_use_bitmap
from tidyroll.operators.standardise import cast_columns
from tidyroll.operators.tallies import (
    drop_exact_duplicates_with_tallies,
    keep_first_with_tallies,
    deduplicate_with_pruning,
    tally,
    tally_columns,
    drop_tallies,
)
from tidyroll.plans.cleaning import (
    INFERRED_DATE_LAYOUT,
    RESPONSE_KEY,
    SENTINEL_WEEK,
    reformat_dates,
    standardise_engagements,
    standardise_responses,
    standardise_roster,
    standardise_weekly_log,
)
from tidyroll.plans.identities import attach_contacts
from tidyroll.storage import materialise


@dataclass(frozen=True)
class CleaningRules:
    """Configuration for a cleaning run.

    `null_emails` controls whether fellows with a null email are treated as duplicates. `date_layouts`
    lists the accepted enrolment date formats; `guess_dates` infers the format from the first date
    instead. Each `within` group is cleaned independently. `column_types` declares additional columns
    as `whole` or `decimal` in every dataset, and `date_cells` reads workbook date cells as
    timestamps. Values are cast before rows are compared.
    """

    null_emails: NullKeyPolicy = NullKeyPolicy.EQUAL
    date_layouts: tuple[str, ...] = DEFAULT_LAYOUTS
    within: tuple[str, ...] = ()
    guess_dates: bool = False
    column_types: Mapping[str, str] = field(default_factory=dict)
    date_cells: bool = False

    def dataset(self, name: str) -> DatasetSpec:
        """Return the named dataset's spec with these rules' read options applied."""
        return replace(
            DATASETS[name], declared=self.column_types, date_cells=self.date_cells
        )


DEFAULT_RULES = CleaningRules()


@dataclass(frozen=True)
class AuditedDataset:
    """A DataFrame with tallies, plus an optional final row-level step, deferred because it would lose tallies."""

    tallied: DataFrame
    finish: Callable[[DataFrame], DataFrame] | None = None

    @property
    def rows(self) -> DataFrame:
        df = drop_tallies(self.tallied)
        return self.finish(df) if self.finish else df


def audit_roster(
    fellows: DataFrame, rules: CleaningRules = DEFAULT_RULES, stored: bool = False
) -> AuditedDataset:
    """Apply the `clean_roster` rules, counting exact duplicates, filled codes, null dates and duplicate IDs."""
    layouts = rules.date_layouts
    if rules.guess_dates:
        fellows, layouts = reformat_dates(fellows, rules.within), [INFERRED_DATE_LAYOUT]
    keys = [*rules.within, "fellow_id"]

    def deduplicate(df: DataFrame, is_unique: bool = False) -> DataFrame:
        distinct_df = drop_exact_duplicates_with_tallies(
            tally(df, fellows_raw_rows="1"), "fellows_duplicate_rows", lone=is_unique
        )
        standardised_df = standardise_roster(
            tally(distinct_df, fellows_codes_filled="alc_code IS NULL"), layouts
        )
        tallied_df = tally(
            standardised_df, fellows_dates_unparsed="enrollment_date IS NULL"
        )
        return keep_first_with_tallies(
            tallied_df, keys, "fellows_duplicate_keys", lone=is_unique
        )

    deduped_df = (
        deduplicate_with_pruning(fellows, [keys], deduplicate)
        if stored
        else deduplicate(fellows)
    )
    return AuditedDataset(tally(deduped_df, fellows_clean_rows="1"))


def audit_weekly_log(alc: DataFrame) -> AuditedDataset:
    """Apply the `clean_weekly_log` rules, counting exact duplicates, sentinel rows and filled codes."""
    is_sentinel = f"week_number <=> {SENTINEL_WEEK}"
    tallied_df = tally(
        drop_exact_duplicates_with_tallies(
            tally(alc, alc_raw_rows="1"), "alc_duplicate_rows"
        ),
        alc_sentinel_rows=is_sentinel,
        alc_codes_filled=f"alc_code IS NULL AND NOT {is_sentinel}",
        alc_clean_rows=f"NOT {is_sentinel}",
    )
    return AuditedDataset(tallied_df, standardise_weekly_log)


def audit_responses(
    survey: DataFrame, rules: CleaningRules = DEFAULT_RULES, stored: bool = False
) -> AuditedDataset:
    """Apply the `clean_responses` rules, counting duplicate responses and non-null and standardised phone numbers."""
    keys = [*rules.within, *RESPONSE_KEY]

    def deduplicate(df: DataFrame, is_unique: bool = False) -> DataFrame:
        return keep_first_with_tallies(
            tally(df, survey_raw_rows="1"),
            keys,
            "survey_duplicate_keys",
            lone=is_unique,
        )

    deduped_df = (
        deduplicate_with_pruning(survey, [keys], deduplicate)
        if stored
        else deduplicate(survey)
    )
    tallied_df = tally(
        standardise_responses(deduped_df),
        survey_phones_present="phone_number IS NOT NULL",
        survey_phones_standardised="phone_std IS NOT NULL",
        survey_clean_rows="1",
    )
    return AuditedDataset(tallied_df)


def audit_engagements(employer: DataFrame) -> AuditedDataset:
    """Apply the `clean_engagements` rules, counting exact duplicates and filled codes."""
    distinct_df = drop_exact_duplicates_with_tallies(
        tally(employer, employer_raw_rows="1"), "employer_duplicate_rows"
    )
    tallied_df = tally(
        distinct_df, employer_codes_filled="alc_code IS NULL", employer_clean_rows="1"
    )
    return AuditedDataset(tallied_df, standardise_engagements)


def audit_dataset(
    name: str,
    raw_df: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    stored: bool = False,
) -> AuditedDataset:
    """Clean and audit the named dataset. Only key-based deduplication needs `within`; full rows already include it."""
    audit_fns = {
        "fellows": partial(audit_roster, rules=rules, stored=stored),
        "alc": audit_weekly_log,
        "survey": partial(audit_responses, rules=rules, stored=stored),
        "employer": audit_engagements,
    }
    return audit_fns[name](cast_columns(raw_df, rules.column_types))


def audit_identities(
    roster: AuditedDataset,
    responses: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    stored: bool = False,
) -> AuditedDataset:
    """Apply the `resolve_identities` rules, counting rows dropped by email and by phone. Roster tallies are preserved."""
    email_keys = [*rules.within, "email"]
    phone_keys = [*rules.within, "phone_std"]

    def deduplicate(df: DataFrame, is_unique: bool = False) -> DataFrame:
        email_deduped_df = keep_first_with_tallies(
            df, email_keys, "dedup_email_drops", rules.null_emails, lone=is_unique
        )
        email_drops_col = tally_columns(email_deduped_df)["dedup_email_drops"]
        tallied_df = tally(
            email_deduped_df,
            dedup_null_email_drops=f"if(email IS NULL, {email_drops_col}, 0)",
        )
        return keep_first_with_tallies(
            tallied_df,
            phone_keys,
            "dedup_phone_drops",
            NullKeyPolicy.DISTINCT,
            lone=is_unique,
        )

    enriched_df = attach_contacts(roster.tallied, responses, rules.within, stored)
    if stored and should_use_bitmap(roster.tallied):
        resolved_df = deduplicate_with_pruning(
            materialise(enriched_df, "enrolled"), [email_keys, phone_keys], deduplicate
        )
    else:
        resolved_df = deduplicate(enriched_df)
    return AuditedDataset(tally(resolved_df, dedup_final_rows="1"))
