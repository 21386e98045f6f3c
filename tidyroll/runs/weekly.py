"""Run the weekly cleaning pipeline on all four datasets or on a subset."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tidyroll.datasets import DATASETS, FELLOWS, ROW_NO, SURVEY
from tidyroll.errors import InputError
from tidyroll.plans.audited import DEFAULT_RULES, CleaningRules
from tidyroll.runs.log import RunLog, logged_run, raw_step
from tidyroll.runs.outputs import Stager, Writer, publish, stage_outputs
from tidyroll.session import run_concurrently
from tidyroll.sinks.csv_outputs import write_csv
from tidyroll.sources.inputs import load_dataset
from tidyroll.storage import materialise, temporary_scratch

DEFAULT_OUTPUT_DIR = "./cleaned"


def run_weekly_cleaning(
    spark: SparkSession,
    input_paths: Mapping[str, str],
    output_dir: str = DEFAULT_OUTPUT_DIR,
    *,
    rules: CleaningRules = DEFAULT_RULES,
    stage: Stager = materialise,
    write: Writer = write_csv,
) -> dict:
    """Validate, clean and write the four datasets, and return the run log record.

    `input_paths` maps each dataset name to its path. The outputs and log are overwritten, so
    reruns and restarts are idempotent. Any failure is logged with the steps completed so far
    and raised as `RunFailed`.
    """
    with logged_run(spark, input_paths, output_dir) as log, temporary_scratch(spark):
        if set(input_paths) != set(DATASETS):
            raise InputError(f"a run needs exactly these inputs: {', '.join(DATASETS)}")
        publish(
            stage_outputs(spark, _load(spark, log, rules), rules, log, stage),
            output_dir,
            write,
        )
    return log.record


def run_dataset_cleaning(
    spark: SparkSession,
    dataset: str,
    path: str,
    output_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Validate, clean, log and write a single dataset, and return the cleaned DataFrame.

    The cleaned roster is not written: it has one row per id, while the published roster has one per person.
    """
    with logged_run(spark, {dataset: path}, output_dir) as log:
        outputs = stage_outputs(spark, _load(spark, log, rules), rules, log)
        if dataset != FELLOWS.name:
            publish(outputs, output_dir)
    return outputs[dataset].rows


def run_identity_resolution(
    spark: SparkSession,
    fellows_path: str,
    survey_path: str,
    output_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Build, write and log only the final roster, and return it."""
    with logged_run(
        spark, {"fellows": fellows_path, "survey": survey_path}, output_dir
    ) as log:
        raw_dfs = _load(spark, log, rules)
        raw_dfs["survey"] = raw_dfs["survey"].select(
            ROW_NO, *rules.within, *SURVEY.required
        )
        roster = stage_outputs(spark, raw_dfs, rules, log)["fellows"]
        publish({"fellows": roster}, output_dir)
    return roster.rows


def _load(
    spark: SparkSession, log: RunLog, rules: CleaningRules
) -> dict[str, DataFrame]:
    """Load the run's inputs concurrently, and log them in order up to the first rejected input."""
    paths = log.record["inputs"]
    raw_dfs = dict.fromkeys(name for name in DATASETS if name in paths)

    def load_input(name: str) -> tuple[str, int]:
        raw_dfs[name], row_count = load_dataset(spark, rules.dataset(name), paths[name])
        log.finished(raw_step(name))
        return name, row_count

    log.loaded(run_concurrently(spark, load_input, list(raw_dfs)))
    return raw_dfs
