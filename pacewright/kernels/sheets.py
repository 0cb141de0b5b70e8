"""Read cell values from an xlsx workbook as strings. Type casting is left to Spark.

Rows are numbered from 0, the header row. Sheets are streamed rather than loaded into memory.
"""

import io
import posixpath
import re
import zipfile
from collections.abc import Collection, Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# (row number, cells) pairs. A cell without a value is an empty string.
Rows = Iterator[tuple[int, list[str]]]

_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


class TextCell(str):
    """A cell stored as text. It is never treated as a number, even if it looks numeric."""


class ErrorCell(str):
    """A formula error, such as #DIV/0!. It is invalid for every column type."""


def read_workbook_sheets(
    content: bytes, sheet_names: Collection[str] | None
) -> Iterator[tuple[str, Rows]]:
    """Yield the name and rows of each requested sheet, or of the first tab if `sheet_names` is None."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        part_paths, shared_strings = {}, []
        for rel in _iter_elements(
            archive, "xl/_rels/workbook.xml.rels", "Relationship"
        ):
            part_path = posixpath.normpath(
                posixpath.join("/xl", rel.get("Target"))
            ).lstrip("/")
            part_paths[rel.get("Id")] = part_path
            if rel.get("Type").endswith("/sharedStrings"):
                shared_strings = [
                    _extract_text(item)
                    for item in _iter_elements(archive, part_path, "si")
                ]

        sheet_paths = {
            sheet.get("name"): part_paths[rel_id]
            for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        }
        if not sheet_paths:
            raise ValueError("the workbook has no sheets")
        for name in (
            list(sheet_paths)[:1]
            if sheet_names is None
            else [s for s in sheet_paths if s in sheet_names]
        ):
            yield name, _read_sheet_rows(archive, sheet_paths[name], shared_strings)


def _read_sheet_rows(
    archive: zipfile.ZipFile, part_path: str, shared_strings: list[TextCell]
) -> Rows:
    row_number = 0
    for row in _iter_elements(archive, part_path, "row"):
        # A row or cell without an explicit reference follows the previous one.
        row_number = int(row.get("r", row_number + 1))
        namespace = row.tag.removesuffix("row")
        cells = []
        for cell in row.findall(namespace + "c"):
            cells += [""] * (_column_number(cell.get("r", "")) - 1 - len(cells))
            cells.append(_parse_cell_value(cell, namespace, shared_strings))
        if any(cells):
            yield row_number - 1, cells


def _parse_cell_value(
    cell: Element, namespace: str, shared_strings: list[TextCell]
) -> str:
    """Return the cell value as a string, using the cached result for formulas."""
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return next(map(_extract_text, cell.findall(namespace + "is")), "")
    raw_value = cell.findtext(namespace + "v")
    if not raw_value:
        return ""
    if cell_type == "e":
        return ErrorCell(raw_value)
    if cell_type == "n":
        # The shortest representation of a double recovers the entered value: 2.675 for 2.6749999999999998.
        return (
            raw_value
            if raw_value.isdigit()
            else repr(float(raw_value)).removesuffix(".0")
        )
    return shared_strings[int(raw_value)] if cell_type == "s" else TextCell(raw_value)


def _extract_text(item: Element) -> TextCell:
    """Return the plain text or concatenated rich text runs, excluding phonetic guides."""
    text_elements = item.findall("{*}t") + item.findall("{*}r/{*}t")
    text = "".join(element.text or "" for element in text_elements)
    return TextCell(_ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text))


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref[:3].rstrip("0123456789"):
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[Element]:
    """Yield elements named `tag` in any namespace, clearing each after use to free memory."""
    suffix = "}" + tag
    with archive.open(part_path) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.endswith(suffix):
                yield element
                element.clear()
