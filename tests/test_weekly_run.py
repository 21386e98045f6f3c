"""Test the weekly run from input files to outputs and the run log. All people, contacts and errors are synthetic."""

import json
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tests.support.tables import add_row_numbers, write_tables
from tests.support.workbooks import build_workbook
from tidyroll.__main__ import parse_arguments, run
from tidyroll.datasets import DATASETS
from tidyroll.errors import InputError, RunFailed
from tidyroll.plans.cleaning import reformat_dates
from tidyroll.runs.weekly import run_identity_resolution
from tidyroll.sinks.csv_outputs import write_csv
from tidyroll.sources.inputs import load_dataset
from tidyroll.sources.tables import dataset_paths, read_table
from tidyroll.storage import scratch_folder

FILES = {
    "fellows.csv": b"""\
fellow_id,state,alc_code,cohort_number,track,enrollment_date,completion_status,certification_status,batch.no
F1, kelu-dara ,A1,1,Data,2025-1-6,done,yes,01
F1, kelu-dara ,A1,1.0,Data,2025-1-6,done,yes,01
F2,VARENU,NA,2,"Art, 2D",soon,done,no
F3,varenu,A1,2,Data,2025-02-01,left,no,02
F4,varenu,A1,2,Data,2025-02-01,left,no,02
F5,varenu,A1,2,Data,2025-02-01,left,no,02
""",
    "alc.csv": b"week_number,alc_code,state\n1,A1,varenu\n99,A1,varenu\n,,VARENU\n",
    "survey.xlsx": build_workbook(
        ["email", "fellow_id", "week", "phone_number", "mood", "submitted_at"],
        [
            ["one@example.com", "F1", 1, 5120000001, "fine", 45666.25],
            ["other@example.com", "F1", 1, 5120000009],
            ["two@example.com", "F2", 1, "0512 000 0002", None, "last night"],
            ["one@example.com", "F3", 1, "0512 000 0003"],
            ["four@example.com", "F4", 1, "none"],
        ],
    ),
    "employer.csv": b'alc_code,notes\nA1,"two\nlines"\nA1,"two\nlines"\n,x\n',
}


def make_run_options(tmp_path, files, *extra_args):
    arguments = ["--output", str(tmp_path / "new" / "folder"), "--ordered", *extra_args]
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
        arguments += [f"--{Path(name).stem}", str(tmp_path / name)]
    return parse_arguments(arguments)


@pytest.mark.parametrize(
    ("content", "cause"),
    [
        (b"", "is empty"),
        (b"not a workbook", "malformed"),
        (build_workbook(["week", "email"], []), "fellow_id,phone_number"),
    ],
    ids=["no bytes", "damaged", "columns absent"],
)
def test_invalid_workbook_error_includes_cause(spark, tmp_path, content, cause):
    (tmp_path / "answers.xlsx").write_bytes(content)
    with pytest.raises(InputError, match=cause):
        load_dataset(spark, DATASETS["survey"], f"{tmp_path}/*.xlsx")


def test_roster_with_contact_columns_is_rejected(spark, awkward_dir, tmp_path):
    paths = dataset_paths(awkward_dir)
    spark.read.parquet(paths["fellows"]).withColumn("email", lit("")).write.parquet(
        f"{tmp_path}/fellows.parquet"
    )
    with pytest.raises(
        RunFailed, match="already has columns that cleaning adds: email"
    ):
        run_identity_resolution(
            spark, f"{tmp_path}/fellows.parquet", paths["survey"], f"{tmp_path}/out"
        )


def test_date_format_is_inferred_per_roster_group(spark, tmp_path):
    dates = [
        ("a", "13/01/2025"),
        ("a", "02/01/2025"),
        ("b", "02/01/2025"),
        (None, "soon"),
        (None, "3 Jan 2025"),
    ]
    fellows = add_row_numbers(
        {"town": town, "enrollment_date": date} for town, date in dates
    )
    data_dir = write_tables(tmp_path, fellows=fellows)
    roster = reformat_dates(read_table(spark, data_dir, "fellows"), ["town"])
    parsed = [
        row.enrollment_date and row.enrollment_date[5:10]
        for row in sorted(roster.collect())
    ]
    assert parsed == ["01-13", "01-02", "02-01", None, "01-03"]
