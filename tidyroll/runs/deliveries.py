"""Run the cleaning pipeline independently for each delivery in a single set of Spark jobs.

The delivery id is part of every key, so deliveries are isolated from each other and a large delivery
is distributed across the cluster like any other data.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit, when

from tidyroll.audit.issues import issue_list
from tidyroll.datasets import DATASETS
from tidyroll.operators.combine import summarise
from tidyroll.operators.tallies import sum_tallies
from tidyroll.plans.audited import DEFAULT_RULES, CleaningRules
from tidyroll.runs.log import STAGES, RunLog, raw_step
from tidyroll.runs.outputs import publish, stage_outputs
from tidyroll.runs.uploads import load_uploads, stage_uploads, upload_datasets
from tidyroll.sources.records import select_file_metadata
from tidyroll.storage import materialise, temporary_scratch

RUN_LOGS_DIR = "run_logs"


def run_deliveries(
    spark: SparkSession,
    csv_uploads_path: str,
    workbook_uploads_path: str,
    output_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean the latest file per delivery and dataset, and return one result row per delivery.

    A delivery fails at the first dataset whose file is missing or rejected, and none of its data is
    written. Outputs of successful deliveries include `delivery_id`, and `run_logs` gets one JSON record
    for every delivery. The result contains `status`, `failed_dataset`, `cause` and all data quality metrics.
    """
    inputs = {"csv_files": csv_uploads_path, "workbook_files": workbook_uploads_path}
    log = RunLog(inputs, output_dir)
    with temporary_scratch(spark) as persist_result:
        files_df = stage_uploads(*load_uploads(spark, inputs), rules)
        deliveries_df = materialise(
            _validate_deliveries(select_file_metadata(files_df)), "deliveries"
        )
        for name in DATASETS:
            log.finished(raw_step(name))

        selected_files_df = deliveries_df.where("status = 'SUCCESS'").selectExpr(
            "inline(files)"
        )
        raw_dfs = upload_datasets(
            files_df.join(selected_files_df, ["dataset", "file_id"], "semi"),
            rules,
            carry=["delivery_id"],
        )
        outputs = stage_outputs(
            spark, raw_dfs, replace(rules, within=("delivery_id", *rules.within)), log
        )
        publish(outputs, output_dir)

        metrics_df = sum_tallies(
            (output.tallied for output in outputs.values()), within=["delivery_id"]
        )
        metric_exprs = (
            f"if(status = 'SUCCESS', ifnull({name}, 0), NULL) AS {name}"
            for name in metrics_df.columns[1:]
        )
        results_df = deliveries_df.join(metrics_df, "delivery_id", "left").selectExpr(
            *deliveries_df.columns, *metric_exprs
        )
        results_df = persist_result(results_df, "delivery-results")
    log.close()
    _build_run_logs(results_df, log).write.mode("overwrite").json(
        f"{output_dir}/{RUN_LOGS_DIR}"
    )
    return results_df.drop("files")


def _validate_deliveries(files_df: DataFrame) -> DataFrame:
    """Return each delivery's latest file per dataset, in load order, and its first validation failure."""

    def latest_value_sql(column: str, dataset: str) -> str:
        return f"max_by({column}, file_id) FILTER (WHERE dataset = '{dataset}')"

    file_structs = (
        f"""named_struct('dataset', '{name}', 'file_id', {latest_value_sql("file_id", name)},
                         'file_name', {latest_value_sql("file_name", name)}, 'records', {latest_value_sql("records", name)},
                         'verdict', ifnull({latest_value_sql("verdict", name)}, 'missing_file'))"""
        for name in DATASETS
    )
    deliveries_df = summarise(
        files_df, ["delivery_id"], files=f"array({', '.join(file_structs)})"
    )
    validated_df = deliveries_df.selectExpr(
        "*", "get(filter(files, file -> file.verdict != 'ok'), 0) AS refusal"
    )
    return validated_df.selectExpr(
        "delivery_id",
        "if(refusal IS NULL, 'SUCCESS', 'FAILED') AS status",
        "refusal.dataset AS failed_dataset",
        "refusal.verdict AS cause",
        "files",
    )


def _build_run_logs(results_df: DataFrame, log: RunLog) -> DataFrame:
    """Build one run log record per delivery. All deliveries share the timings of the overall job."""
    succeeded = col("status") == "SUCCESS"
    output_count_columns = {stage.output: stage.size for stage in STAGES.values()}

    def count_map_if_succeeded(count_columns: dict[str, str]) -> Column:
        map_entries = ", ".join(
            f"'{name}', {column}" for name, column in count_columns.items()
        )
        return expr(f"if(status = 'SUCCESS', map({map_entries}), map())")

    with_issues_df = results_df.withColumn(
        "issues", when(succeeded, issue_list(results_df.columns)).otherwise(array())
    )
    return with_issues_df.select(
        "delivery_id",
        lit(log.record["run_timestamp"]).alias("run_timestamp"),
        expr("map_from_arrays(files.dataset, files.file_name) AS inputs"),
        lit(log.record["output_dir"]).alias("output_dir"),
        _completed_steps(log.times).alias("steps"),
        count_map_if_succeeded({name: f"{name}_raw_rows" for name in DATASETS}).alias(
            "rows_in"
        ),
        count_map_if_succeeded(output_count_columns).alias("rows_out"),
        col("issues.message").alias("issues_summary"),
        "status",
        lit(log.record["processing_time_seconds"]).alias("processing_time_seconds"),
        expr("failed_dataset || ' file is refused: ' || cause AS error"),
    )


def _completed_steps(timestamps: dict[str, str]) -> Column:
    """Build the array of completed steps. Each has a different key, so they are variants rather than structs."""
    entries = [
        (raw_step(name), f"files[{i}].records", timestamps[raw_step(name)])
        for i, name in enumerate(DATASETS)
    ]
    for stage in STAGES.values():
        messages_sql = (
            f"filter(issues, issue -> issue.dataset = '{stage.name}').message"
        )
        entries += [
            (f"{stage.name}_issues", messages_sql, timestamps[stage.step]),
            (stage.step, stage.size, timestamps[stage.step]),
        ]
    step_exprs = (
        f"to_variant_object(named_struct('{key}', {value}, 'ts', '{ts}'))"
        for key, value, ts in entries
    )
    completed_count_sql = f"ifnull(int(array_position(files.dataset, failed_dataset)) - 1, {len(entries)})"
    return expr(f"slice(array({', '.join(step_exprs)}), 1, {completed_count_sql})")
