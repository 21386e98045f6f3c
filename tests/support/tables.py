"""Helpers for writing input tables and comparing results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tidyroll.datasets import SURVEY
from tidyroll.plain_sql import build_statement

_INTEGER_COLUMNS = "row_no cohort_number week_number attendance week rating openings file_id delivery_id review_id"
_COLUMN_TYPES = {
    **dict.fromkeys(_INTEGER_COLUMNS.split(), pa.int64()),
    **dict.fromkeys(
        ["logged_at", "submitted_at", "received_at", "reviewed_at"],
        pa.timestamp("us", "UTC"),
    ),
    "same_person": pa.bool_(),
}


def _schema(column_names, **type_overrides):
    return pa.schema(
        {
            name: (_COLUMN_TYPES | type_overrides).get(name, pa.string())
            for name in column_names.split()
        }
    )


SCHEMAS = {
    "fellows": _schema(
        "row_no fellow_id state alc_code cohort_number track enrollment_date completion_status"
        " certification_status full_name birth_date town"
    ),
    "alc": _schema(
        "row_no week_number alc_code state cohort_number logged_at attendance notes"
    ),
    "survey": _schema(
        "row_no fellow_id week phone_number email submitted_at rating reflection"
    ),
    "employer": _schema(
        "row_no alc_code employer_name sector engagement_type engagement_date openings notes"
    ),
    "csv_files": _schema("file_id delivery_id dataset file_name received_at content"),
    "workbook_files": _schema(
        "file_id delivery_id file_name received_at content", content=pa.binary()
    ),
    "pair_reviews": _schema(
        "review_id left_fellow_id right_fellow_id reviewed_at same_person"
    ),
}


def write_tables(data_dir, **rows):
    """Write every table as Parquet from lists of dicts. Omitted tables are empty and omitted values are null."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table_name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows.get(table_name, []), schema),
            f"{data_dir}/{table_name}.parquet",
        )
    return str(data_dir)


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def add_row_numbers(rows):
    """Return the rows with a sequential `row_no` starting at 1."""
    return [{**row, "row_no": row_no} for row_no, row in enumerate(rows, start=1)]


def select_contact_columns(responses):
    """Select the columns used by identity resolution; the others differ in type between workbooks and tables."""
    return [
        {column: row[column] for column in ("row_no", *SURVEY.required)}
        for row in responses
    ]


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for table_name in {
            *SCHEMAS,
            *(path.stem for path in Path(data_dir).glob("*.parquet")),
        }:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir, query_name):
    """Run the named reference SQL query against the tables in `data_dir`."""
    return run_sql(data_dir, build_statement(query_name))


def collect_rows(result):
    """Collect a DataFrame or Arrow table as a list of dicts. Using Arrow avoids local time zone conversion."""
    return _to_arrow(result).to_pylist()


def assert_same_rows(actual, expected):
    """Compare DataFrames, Arrow tables or lists of dicts as multisets, checking column order if both have schemas."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names, (
            actual.column_names,
            expected.column_names,
        )
    actual_rows = _to_multiset(actual)
    expected_rows = _to_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}\nmissing: {list(expected_rows - actual_rows)[:3]}"


def _to_arrow(result):
    return result.toArrow() if isinstance(result, DataFrame) else result


def _to_multiset(result):
    rows = result.to_pylist() if isinstance(result, pa.Table) else result
    return Counter(
        tuple(
            (column, round(value, 9) if isinstance(value, float) else value)
            for column, value in sorted(row.items())
        )
        for row in rows
    )
