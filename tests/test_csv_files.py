"""Tests for reading and writing CSV files on disk. The malformed files are synthetic."""

import gzip
import itertools
import random
from datetime import datetime, timezone

import pytest

from tests.support.brute_force import parse_csv_text, read_output_rows
from tests.support.made_up import NOTES
from tidyroll.datasets import ALC, EMPLOYER
from tidyroll.errors import InputError
from tidyroll.session import create_summary_df
from tidyroll.sinks.csv_outputs import count_records, read_csv_output, write_csv
from tidyroll.sources.csv_files import read_csv_dataset
from tidyroll.sources.source_order import with_source_row_no

HEADER = "week_number,alc_code,state\n"


def write_csv_uploads(tmp_path, *contents):
    for index, content in enumerate(contents):
        (tmp_path / f"part {index}.csv").write_bytes(content.encode())
    return str(tmp_path)


def read(spark, path, dataset=ALC):
    df, row_count = read_csv_dataset(spark, path, dataset)
    rows = sorted(map(tuple, df.collect()))
    assert len(rows) == row_count
    return rows


@pytest.mark.parametrize("split_bytes", [700, 128 * 2**20])
def test_row_order_is_independent_of_split_size(spark, settings, tmp_path, split_bytes):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    parts = (range(1, 10), range(0), range(10, 900), range(900, 1_000))
    path = write_csv_uploads(
        tmp_path,
        *(HEADER + "".join(f"{row_no},A,x\n" for row_no in part) for part in parts),
    )
    assert read(spark, path) == [
        (row_no, row_no, "A", "x") for row_no in range(1, 1_000)
    ]


@pytest.mark.parametrize(
    ("line_ends", "split_bytes"),
    [(["\n"], 150), (["\r\n"], 97), (["\r" * 90], 700), (["\n", "\r\n", "\r"], 2**20)],
)
def test_reassembles_multiline_records_across_splits(
    spark, settings, tmp_path, line_ends, split_bytes
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    rng = random.Random(1)
    fields = [
        "a",
        'b"',
        '"\n"',
        '"""\n"""',
        '",\r\n \n,"c"',
        '"1,""A"",x\n2"',
        '"' + "long\n" * 70 + '"',
    ]
    header = 'alc_code,"second\nname"\n'
    contents = [
        header
        + "".join(
            f"{rng.choice(fields)},{rng.choice(fields[:-1])}"
            + rng.choice(line_ends) * 2
            for _ in range(row_count)
        )
        for row_count in (30, 0, 30)
    ]
    records = [
        fields for content in contents for fields in parse_csv_text(content)[0][1:]
    ]
    expected = [(row_no, *fields) for row_no, fields in enumerate(records, start=1)]
    assert read(spark, write_csv_uploads(tmp_path, *contents), EMPLOYER) == expected


def test_reads_multiline_fields_with_cr_line_endings(spark, tmp_path):
    path = write_csv_uploads(tmp_path, 'alc_code,notes\rA,"x\ry"\rB,z\r')
    assert read(spark, path, EMPLOYER) == [(1, "A", "x\ry"), (2, "B", "z")]


@pytest.mark.parametrize("last", ["plain", '"two\nlines"'])
def test_field_parsing_is_independent_of_later_files(spark, tmp_path, last):
    (tmp_path / "part 9.csv.gz").write_bytes(
        gzip.compress(f"alc_code\n{last}".encode())
    )
    path = write_csv_uploads(tmp_path, "\n \n", 'alc_code\n"x,y"z\nA\rB')
    assert read(spark, path, EMPLOYER) == [
        (1, "x,yz"),
        (2, "A"),
        (3, "B"),
        (4, last.strip('"')),
    ]


def test_reads_very_long_header(spark, tmp_path):
    (tmp_path / "only%20one.csv.gz").write_bytes(
        gzip.compress(f'"{"é" * 100_000}",alc_code\nx,A'.encode())
    )
    assert read(spark, str(tmp_path), EMPLOYER) == [(1, "x", "A")]


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
@pytest.mark.parametrize("note", ["one line", "two\nlines", "two\r\n\r\nlines"])
def test_tolerates_recoverable_formatting_issues(spark, tmp_path, line_end, note):
    lines = [
        "\ufeffstate,,week_number,alc_code,State",
        f'"a,""b""",1,3.0," NA ","{note}"',
        "",
        " \t",
        'N/A,c\\,""',
    ]
    df = read_csv_dataset(
        spark, write_csv_uploads(tmp_path, line_end.join(lines)), ALC
    ).rows
    assert df.columns == [
        "row_no",
        "state",
        "unnamed",
        "week_number",
        "alc_code",
        "State (2)",
    ]
    assert sorted(df.collect()) == [
        (1, 'a,"b"', "1", 3, " NA ", note),
        (2, None, "c\\", None, None, None),
    ]


@pytest.mark.parametrize(
    ("contents", "cause"),
    [
        ([""], "is empty"),
        (["alc_code\nA"], "lacks required columns: state, week_number"),
        ([HEADER + "1,A,x\n2,A,x,\n"], "record 2 has more fields"),
        ([HEADER + '1,A,"x\ny"\n2,A,x,y\n'], "record 2 has more fields"),
        ([HEADER + '1,A,"x\n2,A,x\n', HEADER + '3,A,"x"\n'], "a quote is never closed"),
        (['week_number,alc_code,state,"notes\n1,A,x,y\n'], "a quote is never closed"),
        (
            [HEADER + "1,A,x\n" + HEADER],
            "record 2 has a week_number that is not a whole number",
        ),
        (
            [HEADER + "1.5,A,x\n"],
            "record 1 has a week_number that is not a whole number",
        ),
        (
            [HEADER + "1,A,x\n", "state,alc_code,week_number\nx,A,1\n"],
            "do not share one header",
        ),
    ],
)
def test_invalid_input_error_reports_cause(spark, tmp_path, contents, cause):
    with pytest.raises(InputError, match=cause):
        read(spark, write_csv_uploads(tmp_path, *contents))


def test_reads_full_int64_range(spark, tmp_path):
    bounds = (-(2**63), 2**63 - 1)
    path = write_csv_uploads(tmp_path, HEADER + "\n".join(map(str, bounds)))
    assert tuple(row[1] for row in read(spark, path)) == bounds


def test_missing_path_error_includes_path(spark, tmp_path):
    with pytest.raises(InputError, match="does not exist: .*nowhere"):
        read(spark, f"{tmp_path}/nowhere")


def test_edge_case_text_round_trips_through_standard_csv_reader(
    spark, many_tasks, tmp_path
):
    df = create_summary_df(
        spark,
        [(row_no, note, note) for row_no, note in enumerate(NOTES)],
        "row_no int, a string, b string",
    )
    write_csv(df.repartition(3), str(tmp_path), ordered=True)
    assert read_output_rows(tmp_path) == [
        {"a": note or "", "b": note or ""} for note in NOTES
    ]
    assert len(list(tmp_path.glob("*.csv"))) > 1


@pytest.mark.parametrize(
    "alphabet", ['a,"\\ #\0\ufeff', 'a,"\\ \r\n\0'], ids=["one line", "line breaks"]
)
def test_all_short_strings_round_trip(spark, tmp_path, alphabet):
    texts = [
        "".join(chars)
        for length in range(1, 5)
        for chars in itertools.product(alphabet, repeat=length)
    ]
    rows = [(row_no, text, text) for row_no, text in enumerate(texts, start=1)]
    write_csv(
        create_summary_df(spark, rows, "row_no int, alc_code string, notes string"),
        str(tmp_path),
        ordered=True,
    )
    assert read(spark, str(tmp_path), EMPLOYER) == rows
    assert (
        sorted(
            with_source_row_no(
                read_csv_output(spark, str(tmp_path), ["alc_code", "notes"])
            ).collect()
        )
        == rows
    )
    assert count_records(spark, str(tmp_path)).head().records == len(rows)


def test_single_column_output_preserves_blank_rows(spark, tmp_path):
    df = create_summary_df(
        spark, list(enumerate([None, "", " ", "A"])), "row_no int, alc_code string"
    )
    write_csv(df, str(tmp_path), ordered=True)
    assert count_records(spark, str(tmp_path)).head().records == 4
    assert read(spark, str(tmp_path), EMPLOYER) == [
        (1, None),
        (2, None),
        (3, " "),
        (4, "A"),
    ]


def test_writes_timestamps_in_utc_and_dates_without_time(spark, tmp_path):
    timestamp = datetime(2025, 1, 6, 2, 3, 4, 500_000, tzinfo=timezone.utc)
    write_csv(
        create_summary_df(
            spark,
            [(timestamp, datetime(2025, 1, 6))],
            "at timestamp, day timestamp_ntz",
        ),
        str(tmp_path),
    )
    assert read_output_rows(tmp_path) == [
        {"at": "2025-01-06 02:03:04.5", "day": "2025-01-06"}
    ]
