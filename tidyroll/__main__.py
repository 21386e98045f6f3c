"""Command-line entry point for the weekly run. See `python -m tidyroll --help`."""

import argparse
import sys
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from tidyroll.datasets import DATASETS
from tidyroll.errors import RunFailed
from tidyroll.functions.cells import COLUMN_TYPES
from tidyroll.functions.dates import DEFAULT_LAYOUTS, LAYOUTS
from tidyroll.operators.dedup import NullKeyPolicy
from tidyroll.plans.audited import CleaningRules
from tidyroll.runs.log import LOG_NAME
from tidyroll.runs.weekly import DEFAULT_OUTPUT_DIR, run_weekly_cleaning
from tidyroll.session import build_session
from tidyroll.sinks.csv_outputs import write_csv
from tidyroll.storage import clear_scratch


def parse_arguments(arguments: Sequence[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="tidyroll", description="Check, clean and write the four datasets."
    )
    for name in DATASETS:
        parser.add_argument(
            f"--{name}",
            required=True,
            metavar="PATH",
            help="CSV, .xlsx or .parquet input",
        )
    parser.add_argument(
        "--output",
        default=DEFAULT_OUTPUT_DIR,
        metavar="FOLDER",
        help="default: %(default)s",
    )
    parser.add_argument(
        "--keep-no-email",
        action="store_true",
        help="keep every fellow who has no email",
    )
    date_group = parser.add_mutually_exclusive_group()
    date_group.add_argument(
        "--date-layouts",
        nargs="+",
        choices=LAYOUTS,
        default=DEFAULT_LAYOUTS,
        help="how enrolment dates are written",
    )
    date_group.add_argument(
        "--guess-dates",
        action="store_true",
        help="read enrolment dates in the layout of the first",
    )
    parser.add_argument(
        "--types",
        nargs="+",
        type=_parse_column_type,
        default=(),
        metavar="COLUMN=TYPE",
        help=f"further columns to read as one of: {', '.join(COLUMN_TYPES)}",
    )
    parser.add_argument(
        "--date-cells",
        action="store_true",
        help="write all date cells of workbooks as dates",
    )
    parser.add_argument(
        "--ordered", action="store_true", help="write rows in source order"
    )
    return parser.parse_args(arguments)


def run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the weekly cleaning job, print the outcome and return the exit code."""
    try:
        run_log = run_weekly_cleaning(
            spark,
            {name: getattr(options, name) for name in DATASETS},
            options.output,
            rules=_build_rules(options),
            write=partial(write_csv, ordered=options.ordered),
        )
    except RunFailed as error:
        print(f"tidyroll: {error}", file=sys.stderr)
        return 1
    for name in DATASETS:
        print(
            f"{name}: {run_log['rows_in'][name]} rows in, {run_log['rows_out'][name]} out"
        )
    for issue in run_log["issues_summary"]:
        print(f"- {issue}")
    print(
        f"Finished in {run_log['processing_time_seconds']} s; see {options.output}/{LOG_NAME}"
    )
    return 0


def main() -> int:
    options = parse_arguments(sys.argv[1:])
    spark = build_session()
    try:
        return run(spark, options)
    finally:
        clear_scratch(spark)


def _parse_column_type(text: str) -> tuple[str, str]:
    column, _, type_name = text.rpartition("=")
    if not column or type_name not in COLUMN_TYPES:
        raise argparse.ArgumentTypeError(f"not a column and a known type: {text}")
    return column, type_name


def _build_rules(options: argparse.Namespace) -> CleaningRules:
    return CleaningRules(
        null_emails=(
            NullKeyPolicy.DISTINCT if options.keep_no_email else NullKeyPolicy.EQUAL
        ),
        date_layouts=tuple(options.date_layouts),
        guess_dates=options.guess_dates,
        column_types=dict(options.types),
        date_cells=options.date_cells,
    )


if __name__ == "__main__":
    sys.exit(main())
