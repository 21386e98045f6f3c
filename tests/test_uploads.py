"""Test parsing and loading of uploaded files. All workbooks and their contents are synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.support.brute_force import (
    load_uploads_by_dataset,
    load_parsed_uploads,
    get_admitted_records,
)
from tests.support.tables import assert_same_rows
from tests.support.workbooks import RawCell, build_workbook
from tidyroll.datasets import DATASETS, EMPLOYER, SURVEY
from tidyroll.intake.loading import OTHER_DATASETS, store_datasets
from tidyroll.intake.queries import workbook_admission, workbook_ingest
from tidyroll.session import create_summary_df
from tidyroll.sources.records import (
    LINES_PER_CHUNK,
    DatasetStats,
    build_dataset_table,
    select_file_metadata,
    collect_header_names,
    split_into_chunks,
    collect_dataset_stats,
)
from tidyroll.sources.tables import read_table
from tidyroll.sources.uploads import parse_csv_uploads
from tidyroll.sources.xlsx import read_sheet_lines
from tidyroll.storage import materialise

ERROR = RawCell('t="e"><v>#DIV/0!</v>')


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        (' a\r\n<"b> ', '" a\r\n<""b> "'),
        (RawCell("><v>5.123456789E+9</v>"), "5123456789"),
        (RawCell("><v>3.0</v>"), "3"),
        (RawCell("><v>-0.0</v>"), "0"),
        (RawCell("><v>0.10000000000000001</v>"), "0.1"),
        (1e-7, "0.0000001"),
        (2**63 + 1, "9223372036854775809"),
        (RawCell("><f>1+1</f><v>2</v>"), "2"),
        (RawCell('t="str"><f>A1</f><v>007</v>'), "007"),
        (
            RawCell(
                't="inlineStr"><is><r><rPr><b/></rPr><t>a</t></r><r><t>b</t></r><rPh><t>hint</t></rPh></is>'
            ),
            "ab",
        ),
        (RawCell('t="b"><v>1</v>'), "True"),
        (ERROR, ""),
    ],
)
def test_each_cell_type_is_converted_to_csv_text(cell, text):
    assert read_sheet_lines(
        build_workbook(["name"], [[cell]], shared_text=True), header_row=2
    ) == ["name", text]


def test_sheet_is_read_up_to_last_value_or_error_cell():
    rows = [[None] * 27 + ["far"], [], [ERROR], [""], [RawCell('s="0">')]]
    header, *records = read_sheet_lines(build_workbook(["name"], rows), header_row=2)
    assert header.split(",") == [
        "name",
        *(f"column {number}" for number in range(2, 29)),
    ]
    assert records == ["," * 27 + "far", "", ""]


def project_records(files, columns):
    return [
        {name: row.get(name) for name in columns} for row in get_admitted_records(files)
    ]


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_workbooks_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    files = load_uploads_by_dataset(data_dir)["survey"]
    expected_statuses = [
        {name: file[name] for name in ("file_id", "verdict", "missing")}
        | {"records": len(file["rows"]) if file["verdict"] == "ok" else None}
        for file in files
    ]
    assert_same_rows(workbook_admission(spark, data_dir), expected_statuses)
    columns = ("file_id", "record_no", *SURVEY.columns)
    assert_same_rows(workbook_ingest(spark, data_dir), project_records(files, columns))


def test_stored_tables_resolve_columns_by_name(spark, awkward_dir, tmp_path):
    store_datasets(
        parse_csv_uploads(read_table(spark, awkward_dir, "csv_files")), str(tmp_path)
    )
    for name in ("fellows", "alc", "employer"):
        columns = ["file_id", "record_no", *DATASETS[name].columns, "batch.no"]
        expected = project_records(load_uploads_by_dataset(awkward_dir)[name], columns)
        assert_same_rows(pq.read_table(tmp_path / name).select(columns), expected)
    assert {"Notes (2)", "file_id (2)", "unnamed", "a.b`c"} < set(
        pq.read_table(tmp_path / "employer").column_names
    )
    other_files = [
        file
        for file in load_parsed_uploads(awkward_dir)[0]
        if file["dataset"] in ("survey", "Other")
    ]
    stored_fields = (
        pq.read_table(tmp_path / OTHER_DATASETS).column("fields").to_pylist()
    )
    assert_same_rows(
        list(map(dict, stored_fields)),
        [row for file in other_files for row in file["rows"]],
    )


def parse_employer_files(spark, *files):
    uploads = [
        (file_id, "employer", "\n".join(lines)) for file_id, lines in enumerate(files)
    ]
    return parse_csv_uploads(
        create_summary_df(spark, uploads, "file_id int, dataset string, content string")
    )


def test_large_file_is_spread_across_partitions_and_preserves_record_order(
    spark, many_tasks
):
    numbers = range(1, 20 * LINES_PER_CHUNK + 1)
    df = build_dataset_table(
        parse_employer_files(spark, ["alc_code", *map(str, numbers)]), EMPLOYER
    )
    rows = df.selectExpr(
        "row_no.record_no", "int(alc_code)", "spark_partition_id() AS task"
    ).collect()
    assert sorted(row[:2] for row in rows) == list(zip(numbers, numbers))
    assert max(Counter(row.task for row in rows).values()) < len(numbers) / 3


def test_chunked_files_are_counted_once_and_load_without_shuffle(spark):
    numbers = range(1, 3 * LINES_PER_CHUNK + 1)
    large = ["alc_code,big", *map(str, numbers)]
    small = ["x,alc_code", ",1"]
    header_only = ["x,alc_code"]
    invalid = ["y"]
    chunks_df = materialise(
        split_into_chunks(
            parse_employer_files(spark, large, small, header_only, invalid, [])
        ),
        "parts",
    )
    assert chunks_df.selectExpr("max(size(lines))").first()[0] == LINES_PER_CHUNK
    assert sorted(
        file.file_id for file in select_file_metadata(chunks_df).collect()
    ) == [0, 1, 2, 3, 4]
    assert collect_dataset_stats(chunks_df)["employer"] == DatasetStats(
        ["alc_code", "x", "big"], records=len(numbers) + 1, refused=2
    )

    df = build_dataset_table(chunks_df, EMPLOYER).selectExpr(
        "row_no.*", "int(alc_code)"
    )
    assert sorted(map(tuple, df.collect())) == [
        *((0, number, number) for number in numbers),
        (1, 1, 1),
    ]
    assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()


def test_all_header_columns_are_preserved_when_other_files_are_wide(spark):
    wide_header = [*(f"c{number}" for number in range(300)), "alc_code"]
    headers = [wide_header, wide_header, ["alc_code", "stipend"]]
    files = parse_employer_files(spark, *([",".join(names)] * 2 for names in headers))
    rows = (
        build_dataset_table(files, EMPLOYER, collect_header_names(files)["employer"])
        .orderBy("row_no")
        .drop("row_no")
        .collect()
    )
    non_empty_fields = [
        {name: value for name, value in row.asDict().items() if value} for row in rows
    ]
    assert non_empty_fields == [dict(zip(names, names)) for names in headers]
