"""Validate files and split them into CSV chunks for Spark to distribute and parse.

Each file is fully read before its first chunk is emitted, so a corrupt file yields no rows. Until
then only the chunk offsets (CSV files) or the compressed chunks (workbooks) are buffered.
"""

import codecs
import csv
import io
import re
import zlib
from collections import Counter
from collections.abc import Collection, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pacewright.kernels import sheets

# Matches a CSV field as spreadsheets parse it, in regex syntax valid in both Python and Java. A quote is
# only special at the start of a field, and inside a quoted field it is escaped by doubling.
QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
FIELD = rf'(?:"{QUOTED_TEXT}"|(?!"))[^,\r\n]*+'

# `header` lists all columns, and `untitled` those with a blank header. `refused` cells are blank in `records`.
CHUNK_SCHEMA = pa.schema(
    {
        "problem": pa.string(),
        "sheet_name": pa.string(),
        "header": pa.list_(pa.string()),
        "untitled": pa.list_(pa.string()),
        "row_numbers": pa.list_(pa.int64()),
        "records": pa.string(),
        "refused": pa.list_(
            pa.struct(
                {"row_no": pa.int64(), "header": pa.string(), "text": pa.string()}
            )
        ),
    }
)
RECORDS_PER_CHUNK = 5_000

_RECORD_END = r"(?:[\r\n]++|\Z)"


def cut_files(
    batches: Iterator[pa.RecordBatch], workbooks: bool
) -> Iterator[pa.RecordBatch]:
    """Split workbooks into chunks, or CSV files if `workbooks` is false. Other rows pass through.

    Each file ends with a trailer row that has no records and reports any error in `problem`.
    """
    for batch in batches:
        is_selected = pc.equal(batch["is_workbook"], workbooks)
        yield batch.filter(pc.invert(is_selected))
        for index in pc.indices_nonzero(is_selected).to_pylist():
            (file,) = batch.slice(index, 1).to_pylist()
            content, error_message = file.pop("content"), None
            try:
                if not content:
                    raise ValueError("the file has no content")
                if workbooks:
                    numeric_columns = {
                        name
                        for name, data_type in file["types"]
                        if data_type != "string"
                    }
                    chunks = workbook_pieces(
                        content, file["sheet_names"], numeric_columns
                    )
                else:
                    chunks = csv_pieces(content)
            except MemoryError:
                raise
            except Exception as error:
                # Catch broadly: corrupt input can raise zip, XML, decoding or lookup errors.
                error_message, chunks = f"{type(error).__name__}: {error}", []
            for chunk in chain(chunks, [{"problem": error_message}]):
                yield pa.RecordBatch.from_pylist([file | chunk], batch.schema)


def column_names(raw_names: list[str]) -> dict[str, list[str]]:
    """Build a chunk's `header` and `untitled` fields. Generated names never collide with the file's own."""
    names = []
    reserved = set(raw_names)
    unassigned = set(raw_names) - {""}
    suffix_counts = Counter()
    for index, raw_name in enumerate(raw_names):
        name = base_name = raw_name or f"Unnamed: {index}"
        while raw_name not in unassigned and name in reserved:
            suffix_counts[base_name] += 1
            name = f"{base_name}.{suffix_counts[base_name]}"
        unassigned.discard(raw_name)
        reserved.add(name)
        names.append(name)
    return {
        "header": names,
        "untitled": [name for name, raw_name in zip(names, raw_names) if not raw_name],
    }


def csv_pieces(content: bytes) -> Iterator[dict]:
    """Split a UTF-8 CSV file into chunks at record boundaries. Empty lines do not count as records."""
    any_record_re = re.compile(
        rf"[\r\n]*+({FIELD}(?:,{FIELD})*+){_RECORD_END}".encode()
    )
    header_match = any_record_re.match(
        content, len(codecs.BOM_UTF8) * content.startswith(codecs.BOM_UTF8)
    )
    if not header_match:
        raise ValueError("the header has an unclosed quote")
    csv.field_size_limit(2**31 - 1)
    header = next(csv.reader([header_match[1].decode()]))
    record_pattern = (
        rf"(?!\Z){FIELD}(?:,{FIELD}){{0,{max(len(header) - 1, 0)}}}+{_RECORD_END}"
    )
    record_re, chunk_re = (
        re.compile(f"(?:{record_pattern}){{{count}}}+".encode())
        for count in (1, RECORDS_PER_CHUNK)
    )

    offsets = [header_match.end()]
    while chunk_match := chunk_re.match(content, offsets[-1]):
        offsets.append(chunk_match.end())
    n_records = RECORDS_PER_CHUNK * (len(offsets) - 1)
    end = offsets[-1]
    while record_match := record_re.match(content, end):
        n_records, end = n_records + 1, record_match.end()
    if end < len(content):
        reason = (
            "is longer than the header"
            if any_record_re.match(content, end)
            else "has an unclosed quote"
        )
        raise ValueError(f"record {n_records + 1} {reason}")
    byte_ranges = list(zip(offsets, [*offsets[1:], end]))
    for start, stop in byte_ranges:
        content[start:stop].decode()

    row_numbers = range(1, n_records + 1)
    header_fields = column_names(header)
    return (
        {
            **header_fields,
            "row_numbers": list(
                row_numbers[index * RECORDS_PER_CHUNK :][:RECORDS_PER_CHUNK]
            ),
            "records": content[start:stop],
        }
        for index, (start, stop) in enumerate(byte_ranges)
    )


def workbook_pieces(
    content: bytes, sheet_names: list[str] | None, numeric: Collection[str]
) -> Iterator[dict]:
    """Convert sheets to CSV chunks, rejecting error cells and any text cells in `numeric` columns."""
    chunks = []
    for sheet_name, rows in sheets.read_workbook_sheets(content, sheet_names):
        raw_names = []
        while chunk_rows := list(islice(rows, RECORDS_PER_CHUNK)):
            if chunk_rows[0][0] == 0:
                raw_names = [
                    "" if type(cell) is sheets.ErrorCell else cell
                    for cell in chunk_rows.pop(0)[1]
                ]
            chunks.append(
                {
                    "sheet_name": sheet_name,
                    **_build_sheet_chunk(raw_names, chunk_rows, numeric),
                }
            )
    return (chunk | {"records": zlib.decompress(chunk["records"])} for chunk in chunks)


def _build_sheet_chunk(
    raw_names: list[str], rows: list[tuple[int, list[str]]], numeric: Collection[str]
) -> dict:
    """Build a compressed CSV chunk, skipping rows with only error cells. Rows may be wider than the header."""
    width = max((len(cells) for _, cells in rows), default=0)
    names = column_names(raw_names + [""] * (width - len(raw_names)))
    invalid_types = [
        (sheets.ErrorCell, sheets.TextCell) if c in numeric else sheets.ErrorCell
        for c in names["header"]
    ]
    buffer = io.StringIO()
    row_numbers = []
    rejected_cells = []
    writer = csv.writer(buffer)
    for row_number, cells in rows:
        invalid_indices = [
            i
            for i, cell in enumerate(cells)
            if cell and isinstance(cell, invalid_types[i])
        ]
        is_record = not invalid_indices or any(
            cell and type(cell) is not sheets.ErrorCell for cell in cells
        )
        for i in invalid_indices:
            rejected_cells.append((row_number, names["header"][i], cells[i]))
            cells[i] = ""
        if is_record:
            row_numbers.append(row_number)
            writer.writerow(cells)
    records = zlib.compress(buffer.getvalue().encode(), level=1)
    return names | {
        "row_numbers": np.array(row_numbers, np.int64),
        "records": records,
        "refused": rejected_cells,
    }
