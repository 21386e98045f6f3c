"""Parse workbooks on the executors, since Spark has no XLSX data source.

A compressed sheet is not splittable, but the format limits it to about a million rows. This module
only converts it to lines of text; validation, column mapping and casting are left to Spark.
"""

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Collection, Iterator
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle

# Prefix for a date cell's serial number. XML forbids this character, so no cell text can start with it.
DATE_MARKER = "\uffff"

# IDs of the built-in date and time formats, and a pattern matching the literal parts of a custom format.
_DATE_FORMAT_IDS = frozenset(
    map(str, [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)])
)
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_SHEET_ROWS, _SHEET_COLUMNS = 1_048_576, 16_384
_LINES_PER_BATCH = 20_000
_NEEDS_QUOTES = re.compile('[,"\r\n]')

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def unpack_workbooks(
    batches: Iterator[pa.RecordBatch], **options
) -> Iterator[pa.RecordBatch]:
    """Replace each row's `content` with `lines` from `read_sheet_lines`, buffering only a few files at a time."""
    for batch in batches:
        sheets, num_buffered_lines = [], 0
        for end, content in enumerate(batch.column("content"), start=1):
            sheets.append(read_sheet_lines(content.as_py() or b"", **options))
            num_buffered_lines += len(sheets[-1] or ())
            if num_buffered_lines >= _LINES_PER_BATCH or end == batch.num_rows:
                files = batch.drop_columns("content").slice(
                    end - len(sheets), len(sheets)
                )
                yield files.append_column(
                    "lines", pa.array(sheets, pa.list_(pa.string()))
                )
                sheets, num_buffered_lines = [], 0


def read_sheet_lines(
    content: bytes,
    header_row: int,
    numeric: Collection[str] = (),
    undated: Collection[str] | None = None,
) -> list[str] | None:
    """Read the first sheet as CSV lines. Return an empty list if it has no header, or `None` if it is unreadable.

    Reads from the header to the last row containing a value or an error. Error cells are left empty,
    as are non-numeric cells in the `numeric` columns. If `undated` is given, date-formatted numbers
    in columns not listed in it are prefixed with `DATE_MARKER`.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return _rows_to_csv_lines(
                _iter_first_sheet_rows(archive, undated is not None),
                header_row,
                numeric,
                undated or (),
            )
    except MemoryError:
        raise
    except Exception:
        # Corrupt archives raise many kinds of exception, and none should block the other files.
        return None


def _rows_to_csv_lines(
    rows: Iterator[tuple[int, dict]],
    header_row: int,
    numeric: Collection[str],
    undated: Collection[str],
) -> list[str]:
    header_names, lines, num_columns = {}, {}, 0
    for row_number, cells in rows:
        if row_number < header_row:
            continue
        if row_number == header_row:
            header_names = {
                col_index: text for col_index, (text, *_) in cells.items() if text
            }
        fields = {
            col_index: (
                DATE_MARKER + text
                if is_date and header_names.get(col_index) not in undated
                else text
            )
            for col_index, (text, is_number, is_date) in cells.items()
            if is_number or header_names.get(col_index) not in numeric
        }
        lines[row_number] = _format_csv_line(
            fields.get(col_index) or "" for col_index in range(max(cells) + 1)
        )
        num_columns = max(num_columns, max(cells) + 1)
    if not header_names:
        return []
    lines[header_row] = _format_csv_line(
        header_names.get(col_index, f"column {col_index + 1}")
        for col_index in range(num_columns)
    )
    return [
        lines.get(row_number, "") for row_number in range(header_row, max(lines) + 1)
    ]


def _format_csv_line(fields: Iterator[str]) -> str:
    return ",".join(
        '"' + text.replace('"', '""') + '"' if _NEEDS_QUOTES.search(text) else text
        for text in fields
    )


def _iter_first_sheet_rows(
    archive: zipfile.ZipFile, detect_dates: bool
) -> Iterator[tuple[int, dict]]:
    """Yield each non-empty row's number and its `(text, is_number, is_date)` cells, keyed by column index."""
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    part_paths = _read_relationships(archive, workbook_path)
    sheet = ElementTree.fromstring(archive.read(workbook_path)).find(
        "{*}sheets/{*}sheet"
    )
    sheet_id = {_local_name(key): value for key, value in sheet.items()}["id"]
    shared_strings = []
    if (
        "sharedStrings" in part_paths
        and part_paths["sharedStrings"] in archive.namelist()
    ):
        shared_strings = [
            _rich_text(item)
            for item in _iter_elements(archive, part_paths["sharedStrings"], "si")
        ]
    date_styles = set()
    if detect_dates and part_paths.get("styles") in archive.namelist():
        date_styles = _find_date_styles(
            ElementTree.fromstring(archive.read(part_paths["styles"]))
        )

    row_number = 0
    for row in _iter_elements(archive, part_paths[sheet_id], "row"):
        row_number = int(row.get("r", row_number + 1))
        namespace = row.tag.removesuffix("row")
        cells = {}
        col_index = -1
        for cell in row.findall(f"{namespace}c"):
            address = cell.get("r")
            cell_type = cell.get("t", "n")
            col_index = _column_index(address) if address else col_index + 1
            if not (0 < row_number <= _SHEET_ROWS and 0 <= col_index < _SHEET_COLUMNS):
                raise ValueError(
                    f"cell {address} of row {row_number} lies outside the sheet"
                )
            text = _cell_text(cell, cell_type, namespace, shared_strings)
            if text != "":
                cells[col_index] = (
                    text,
                    cell_type == "n",
                    cell_type == "n" and cell.get("s", "0") in date_styles,
                )
        if cells:
            yield row_number, cells


def _find_date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the indices of the cell styles that have a date or time format."""
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_tokens = _FORMAT_LITERALS.sub(
            "", custom_format.get("formatCode", "")
        ).lower()
        is_date_format[custom_format.get("numFmtId")] = any(
            token in format_tokens for token in "ymdhs"
        )
    format_ids = (
        style.get("numFmtId") for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(style_index)
        for style_index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


def _read_relationships(archive: zipfile.ZipFile, part_path: str) -> dict[str, str]:
    """Return a package part's target paths, keyed by both relationship ID and relationship type."""
    folder, name = posixpath.split(part_path)
    paths = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(
            posixpath.join(folder, relationship.get("Target"))
        ).lstrip("/")
        paths[relationship.get("Id")] = paths[
            posixpath.basename(relationship.get("Type", ""))
        ] = path
    return paths


def _iter_elements(
    archive: zipfile.ZipFile, path: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(tag) and _local_name(element.tag) == tag:
                yield element
                element.clear()


def _cell_text(
    cell: ElementTree.Element, cell_type: str, namespace: str, shared_strings: list[str]
) -> str | None:
    """Return a cell's stored value as text: empty for a blank cell, or `None` for an error cell."""
    if cell_type == "inlineStr":
        return "".join(map(_rich_text, cell.findall(f"{namespace}is")))
    value = cell.findtext(f"{namespace}v")
    if not value:
        return ""
    if cell_type == "s":
        return shared_strings[int(value)]
    if cell_type == "n":
        return _format_number(value)
    if cell_type == "b":
        return str(value == "1")
    return None if cell_type == "e" else value


def _rich_text(item: ElementTree.Element) -> str:
    """Concatenate plain text and rich text runs, skipping phonetic hints."""
    fragments = []
    for child in item:
        if _local_name(child.tag) == "t":
            fragments.append(child.text or "")
        elif _local_name(child.tag) == "r":
            fragments.append(_rich_text(child))
    return "".join(fragments)


def _format_number(value: str) -> str:
    """Return the shortest decimal representation, without an exponent or a trailing `.0`."""
    if value.lstrip("-").isdigit():
        return str(int(value))
    return format(Decimal(repr(float(value) + 0.0)).normalize(), "f")


def _column_index(address: str) -> int:
    index = 0
    for letter in address.rstrip("0123456789"):
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]
