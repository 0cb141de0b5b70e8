"""Write the CSV files and workbooks that tests upload."""

import csv
import io
import zipfile
from collections.abc import Sequence
from xml.sax.saxutils import escape, quoteattr

from tests.tables import parse_utc_timestamp

PLAN_FILE = "投放计划与目标.xlsx"

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)


class RawCell(str):
    """Raw cell XML that follows the cell reference, such as ` t="e"><v>#N/A</v>`."""


def make_upload(
    file_name: str, content: bytes | None, account_id: int = 1, hour: int = 9
) -> dict:
    modified_at = parse_utc_timestamp(f"2024-03-22 {hour:02}:00")
    return {
        "account_id": account_id,
        "file_name": file_name,
        "modified_at": modified_at,
        "content": content,
    }


def csv_file(rows: Sequence[Sequence]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue().encode()


def make_workbook(
    sheets: dict[str, Sequence[Sequence]], inline_text: bool = False
) -> bytes:
    """Build an XLSX workbook whose sheet files are numbered in reverse tab order."""
    shared_strings = []

    def render_cell(value) -> str:
        if isinstance(value, RawCell):
            return value
        if not isinstance(value, str):
            return f"><v>{value}</v>"
        escaped = escape(value).replace("_x", "_x005F_x").replace("\r", "_x000D_")
        shared_strings.append(f'<t xml:space="preserve">{escaped}</t>')
        return (
            f' t="inlineStr"><is>{shared_strings[-1]}</is>'
            if inline_text
            else f' t="s"><v>{len(shared_strings) - 1}</v>'
        )

    def render_row(row_number: int, values: Sequence) -> str:
        cells = [
            f'<c r="{_column_name(column_index)}{row_number}"{render_cell(value)}</c>'
            for column_index, value in enumerate(values)
            if value is not None
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    parts, sheets_xml = {}, ""
    rels_xml = f'<Relationship Id="texts" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    for tab_index, (name, rows) in enumerate(sheets.items()):
        target = f"worksheets/sheet{len(sheets) - tab_index}.xml"
        body = "".join(
            render_row(row_number, values)
            for row_number, values in enumerate(rows, start=1)
        )
        parts[f"xl/{target}"] = (
            f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{body}</sheetData></worksheet>'
        )
        sheets_xml += f'<sheet name={quoteattr(name)} sheetId="{tab_index + 1}" r:id="tab{tab_index}"/>'
        rels_xml += f'<Relationship Id="tab{tab_index}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{target}"/>'
    namespaces = f'xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"'
    parts["xl/workbook.xml"] = (
        f"<workbook {namespaces}><sheets>{sheets_xml}</sheets></workbook>"
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f'<Relationships xmlns="{_PACKAGE_RELATIONSHIPS_NS}">{rels_xml}</Relationships>'
    )
    strings_xml = "".join(f"<si>{text}</si>" for text in shared_strings)
    parts["xl/sharedStrings.xml"] = f'<sst xmlns="{_MAIN_NS}">{strings_xml}</sst>'

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def _column_name(column_index: int) -> str:
    quotient, remainder = divmod(column_index, 26)
    return (_column_name(quotient - 1) if quotient else "") + chr(ord("A") + remainder)
