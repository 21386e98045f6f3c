"""Single-machine reference implementations of the file readers and graph algorithms, favouring clarity over speed."""

import csv
import html
import io
import re
import zipfile
from datetime import datetime, timedelta, timezone
from functools import cache
from pathlib import Path

from tests.support.tables import read_table_rows
from tidyroll.datasets import DATASETS
from tidyroll.functions.cells import NULL_TOKENS


def parse_csv_text(content):
    """Parse CSV text character by character, returning the records and whether a quote is left unclosed."""
    records = []
    fields = [""]
    line = ""
    state = "start"
    for char in content.removeprefix("\ufeff"):
        if state == "quoted":
            state, fields[-1] = (
                ("quote", fields[-1]) if char == '"' else (state, fields[-1] + char)
            )
        elif char == '"' and state != "plain":
            state, fields[-1] = "quoted", fields[-1] + '"' * (state == "quote")
        elif char == ",":
            state, fields = "start", [*fields, ""]
        elif char in "\r\n":
            records += [fields] * bool(line.strip(" \t"))
            state, fields, line, char = "start", [""], "", ""
        else:
            state, fields[-1] = "plain", fields[-1] + char
        line += char
    return records + [fields] * bool(line.strip(" \t")), state == "quoted"


def parse_csv_upload(upload):
    """Parse and validate a CSV upload, returning it with its `verdict`, `missing` columns and typed `rows`."""
    records, has_unclosed_quote = parse_csv_text(upload["content"] or "")
    malformed = has_unclosed_quote or any(
        len(fields) > len(records[0]) for fields in records
    )
    dataset = DATASETS.get(upload["dataset"]) if upload["dataset"] != "survey" else None
    return _validate_upload(upload, dataset, malformed, records)


def parse_workbook_upload(upload):
    """Parse and validate a survey workbook, returning the same structure as `parse_csv_upload`."""
    try:
        records, malformed = _read_first_sheet(upload["content"] or b""), False
    except zipfile.BadZipFile:
        records, malformed = [], True
    return _validate_upload(
        {**upload, "dataset": "survey"}, DATASETS["survey"], malformed, records
    )


@cache
def load_parsed_uploads(folder):
    """Return a folder's parsed CSV uploads and parsed workbooks, each sorted by file ID."""
    return tuple(
        [
            parser(row)
            for row in sorted(
                read_table_rows(folder, table), key=lambda row: row["file_id"]
            )
        ]
        for parser, table in (
            (parse_csv_upload, "csv_files"),
            (parse_workbook_upload, "workbook_files"),
        )
    )


def load_uploads_by_dataset(folder):
    """Return a folder's parsed uploads, grouped by dataset."""
    csv_uploads, workbooks = load_parsed_uploads(folder)
    return {
        name: [upload for upload in csv_uploads if upload["dataset"] == name]
        for name in DATASETS
    } | {"survey": workbooks}


def get_admitted_records(uploads):
    """Return the rows of uploads that passed validation, with `file_id` and `record_no` added."""
    return [
        {**row, "file_id": upload["file_id"], "record_no": record_no}
        for upload in uploads
        for record_no, row in enumerate(upload["rows"], start=1)
    ]


def read_output_rows(folder):
    """Read the records of a CSV output folder in path order, using the standard library's CSV reader."""
    rows = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as stream:
            rows += csv.DictReader(stream, strict=True)
    return rows


def edit_distance(source, target):
    previous_row = range(len(target) + 1)
    for i, source_char in enumerate(source, start=1):
        row = [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (source_char != target_char),
                )
            )
        previous_row = row
    return previous_row[-1]


def connected_components(edges):
    """Return the graph's connected components as sets of nodes."""
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, frozenset([src])) | component_by_node.get(
            dst, {dst}
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def _validate_upload(upload, dataset, malformed, records):
    header = records[0] if records else []
    required, reserved, integer_column = (
        (dataset.required, dataset.reserved, dataset.whole_number)
        if dataset
        else ((), (), 0)
    )
    rows = []
    for fields in records[1:]:
        values = {
            i: value for i, value in enumerate(fields) if value not in NULL_TOKENS
        }
        rows.append({name: values.get(header.index(name)) for name in header})
    missing = sorted(set(required) - set(header))
    errors = {
        "missing_file": upload["content"] is None,
        "malformed": malformed,
        "empty": not header,
        "missing_columns": missing,
        "reserved_column": set(reserved) & set(header),
        "bad_number": any(
            not re.fullmatch(r"-?[0-9]{1,18}(\.0)?", row.get(integer_column) or "0")
            for row in rows
        ),
    }
    verdict = next((error for error, applies in errors.items() if applies), "ok")
    rows = rows if verdict == "ok" else []
    for row in rows:
        if row.get(integer_column):
            row[integer_column] = int(row[integer_column].removesuffix(".0"))
    missing_names = ",".join(missing) if verdict == "missing_columns" else None
    return {**upload, "verdict": verdict, "missing": missing_names, "rows": rows}


def _read_first_sheet(content):
    """Return the first sheet's header and records. Supports only the simple workbooks in the tests and sample tables."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    relationship_id = re.search(r'r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet = re.search(
        rf'Id="{relationship_id}"[^>]*(sheet\d+\.xml)',
        parts["xl/_rels/workbook.xml.rels"],
    )[1]
    shared_strings = [
        _extract_xml_text(item)
        for item in re.findall(
            r"(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
        )
    ]

    cells = {}
    cell_pattern = r'(?s)<c r="(\D+)(\d+)"([^>/]*)>(.*?)</c>'
    for column, row, attributes, body in re.findall(
        cell_pattern, parts[f"xl/worksheets/{sheet}"]
    ):
        text = (
            shared_strings[int(_extract_xml_text(body))]
            if 't="s"' in attributes
            else _extract_xml_text(body)
        )
        if text:
            cells[int(row), column] = (
                None
                if 't="e"' in attributes
                else text if "t=" in attributes else float(text)
            )
    header = {column: value for (row, column), value in cells.items() if row == 2}
    last_row = max((row for row, _ in cells), default=0)
    records = [
        [
            _convert_cell(name, cells.get((row, column_ref)))
            for column_ref, name in header.items()
        ]
        for row in range(3, last_row + 1)
    ]
    return [list(header.values()), *records]


def _extract_xml_text(xml):
    return html.unescape("".join(re.findall(r"(?s)<[tv](?: [^>]*)?>(.*?)</[tv]>", xml)))


def _convert_cell(column_name, value):
    if not isinstance(value, float):
        return None if column_name == "submitted_at" else value
    if column_name == "submitted_at":
        return datetime(1899, 12, 30, tzinfo=timezone.utc) + timedelta(
            seconds=round(value * 86_400)
        )
    return str(int(value) if value.is_integer() else value)
