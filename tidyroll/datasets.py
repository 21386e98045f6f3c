"""Specifications of the programme's four datasets and the columns their input files or tables must have."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from tidyroll.errors import InputError

# A row's position in its source: unique, sortable and never null. "First" always means lowest.
ROW_NO = "row_no"
# The date-typed cells of a workbook row, as `column_name` and `moment`. Like `row_no`, it is not exported.
DATE_CELLS = "date_cells"


@dataclass(frozen=True)
class DatasetSpec:
    """Column specification for one dataset. The schema is open: unlisted columns pass through.

    `optional` columns are expected but not required. `whole_number` names the column that must be
    an integer in input files, and `serial_times` are stored in workbooks as spreadsheet serial dates.
    `reserved` columns are added by cleaning, so an input must not have them.

    A run may set `declared` types, which uploaded values must match, and may enable `date_cells`
    to read a workbook's date cells as timestamps in every untyped column.
    """

    name: str
    output_name: str
    required: tuple[str, ...]
    optional: tuple[str, ...]
    whole_number: str | None = None
    serial_times: tuple[str, ...] = ()
    reserved: tuple[str, ...] = ()
    declared: Mapping[str, str] = field(default_factory=dict, hash=False)
    date_cells: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        return self.required + self.optional

    def check(self, columns: Collection[str]) -> None:
        """Raise `InputError` listing any missing required columns, or else any reserved columns present."""
        missing = sorted(set(self.required).difference(columns))
        if missing:
            raise InputError(
                f"{self.name} lacks required columns: {', '.join(missing)}"
            )
        conflicts = sorted(set(self.reserved).intersection(columns))
        if conflicts:
            raise InputError(
                f"{self.name} already has columns that cleaning adds: {', '.join(conflicts)}"
            )


# Data contract: upstream producers and downstream consumers rely on these names, outputs and columns.
FELLOWS = DatasetSpec(
    name="fellows",
    output_name="fellows_cohort_clean",
    required=(
        "fellow_id",
        "state",
        "alc_code",
        "cohort_number",
        "track",
        "enrollment_date",
        "completion_status",
        "certification_status",
    ),
    optional=("full_name", "birth_date", "town"),
    whole_number="cohort_number",
    reserved=("phone_std", "email"),
)
ALC = DatasetSpec(
    name="alc",
    output_name="alc_weekly_log_clean",
    required=("week_number", "alc_code", "state"),
    optional=("cohort_number", "logged_at", "attendance", "notes"),
    whole_number="week_number",
)
SURVEY = DatasetSpec(
    name="survey",
    output_name="reflection_survey_clean",
    required=("fellow_id", "week", "phone_number", "email"),
    optional=("submitted_at", "rating", "reflection"),
    whole_number="week",
    serial_times=("submitted_at",),
)
EMPLOYER = DatasetSpec(
    name="employer",
    output_name="employer_engagement_clean",
    required=("alc_code",),
    optional=(
        "employer_name",
        "sector",
        "engagement_type",
        "engagement_date",
        "openings",
        "notes",
    ),
)

# Listed in the order in which a run loads, logs and writes them.
DATASETS = {dataset.name: dataset for dataset in (FELLOWS, ALC, SURVEY, EMPLOYER)}
