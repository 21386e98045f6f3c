"""Helpers for building XLSX test files."""

import io
import zipfile
from xml.sax.saxutils import escape

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_OFFICE_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_STYLES = {"plain": 0, "date": 14, "custom date": 164, "custom number": 165}
_CUSTOM_FORMATS = {164: "[$-409]d mmm yy", 165: "[Red]0 &quot;days&quot;"}


class RawCell(str):
    """Raw cell XML following the cell reference: remaining attributes, `>` and child elements."""


def styled_cell(number, style):
    """Return a numeric cell formatted with one of the `_STYLES`."""
    return RawCell(f's="{list(_STYLES).index(style)}"><v>{number}</v>')


def build_workbook(header, records, shared_text=False, title=("Made-up answers",)):
    """Build an XLSX workbook whose first sheet is stored second, after a dummy sheet. `None` omits a cell."""
    shared_strings = {}

    def build_cell_xml(cell_ref, value):
        if isinstance(value, RawCell):
            body = value
        elif not isinstance(value, str):
            body = f"><v>{value}</v>"
        elif shared_text:
            body = (
                f't="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v>'
            )
        else:
            body = f't="inlineStr"><is>{_text_xml(value)}</is>'
        return f'<c r="{cell_ref}" {body}</c>'

    def build_sheet_xml(rows):
        xml = ""
        for row_no, row in enumerate(rows, start=1):
            cells = "".join(
                build_cell_xml(f"{_column_letters(index)}{row_no}", value)
                for index, value in enumerate(row)
                if value is not None
            )
            xml += f'<row r="{row_no}">{cells}</row>' if cells else ""
        return f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{xml}</sheetData></worksheet>'

    sheets = '<sheet name="New" sheetId="2" r:id="new"/><sheet name="Old" sheetId="1" r:id="old"/>'
    number_formats = "".join(
        f'<numFmt numFmtId="{format_id}" formatCode="{code}"/>'
        for format_id, code in _CUSTOM_FORMATS.items()
    )
    cell_formats = "".join(
        f'<xf numFmtId="{format_id}"/>' for format_id in _STYLES.values()
    )
    styles = f"<numFmts>{number_formats}</numFmts><cellXfs>{cell_formats}</cellXfs>"
    parts = {
        "_rels/.rels": _relationships_xml(book=("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_OFFICE_RELS_NS}"><sheets>{sheets}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            old=("worksheet", "worksheets/sheet1.xml"),
            new=("worksheet", "/xl/worksheets/sheet2.xml"),
            text=("sharedStrings", "sharedStrings.xml"),
            looks=("styles", "styles.xml"),
        ),
        "xl/styles.xml": f'<styleSheet xmlns="{_MAIN_NS}">{styles}</styleSheet>',
        "xl/worksheets/sheet1.xml": build_sheet_xml([["old"], ["rubbish"], [1]]),
        "xl/worksheets/sheet2.xml": build_sheet_xml([title, header, *records]),
    }
    parts["xl/sharedStrings.xml"] = (
        f'<sst xmlns="{_MAIN_NS}">{"".join(f"<si>{_text_xml(t)}</si>" for t in shared_strings)}</sst>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, xml in parts.items():
            archive.writestr(path, xml)
    return buffer.getvalue()


def _text_xml(value):
    escaped = escape(value, {"\r": "&#13;"})
    return f'<t xml:space="preserve">{escaped}</t>'


def _relationships_xml(**targets):
    elements = (
        f'<Relationship Id="{rel_id}" Type="{_OFFICE_RELS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in targets.items()
    )
    return (
        f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(elements)}</Relationships>'
    )


def _column_letters(index):
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )
