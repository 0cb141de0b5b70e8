"""Fingerprint file schemas by reading only Parquet footers or CSV headers."""

import codecs
import hashlib
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem

from pacewright.kernels.unpack import FIELD

_HEADER_PATTERN = re.compile(rf"[\r\n]*+({FIELD}(?:,{FIELD})*+)[\r\n]".encode())
_MAX_HEADER_BYTES = 1 << 16


def layout_keys(paths: pa.Array) -> pa.Array:
    """Return a grouping key per Parquet file. Files with equal keys have the same columns and types."""
    return pa.array(map(_schema_key, paths.to_pylist()), pa.string())


def header_keys(paths: pa.Array) -> pa.Array:
    """Return a grouping key per CSV file. Files with equal keys have the same header."""
    return pa.array(map(_header_key, paths.to_pylist()), pa.string())


def _to_arrow_uri(path: str) -> str:
    """Convert Hadoop `file:` and `s3a://` URIs to the forms Arrow expects."""
    return path.removeprefix("file:").replace("s3a://", "s3://", 1)


def _header_key(path: str) -> str:
    """Hash the CSV header. Fall back to the path if the read fails or does not contain a complete header."""
    try:
        fs, fs_path = FileSystem.from_uri(_to_arrow_uri(path))
        with fs.open_input_stream(fs_path) as stream:
            header_match = _HEADER_PATTERN.match(
                stream.read(_MAX_HEADER_BYTES).removeprefix(codecs.BOM_UTF8)
            )
    except (OSError, pa.ArrowException):
        return path
    return hashlib.sha256(header_match[1]).hexdigest() if header_match else path


def _schema_key(path: str) -> str:
    try:
        schema = pq.read_schema(_to_arrow_uri(path))
    except (OSError, pa.ArrowException):
        # Arrow cannot access every file system. Use the path as a unique key and let Spark read the footer.
        return path
    return hashlib.sha256(
        repr([(field.name, str(field.type)) for field in schema]).encode()
    ).hexdigest()
