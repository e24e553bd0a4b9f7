"""Helpers for running file codecs and reading and writing named files inside Spark tasks."""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldstream.functions.columns import ColumnOrName

MAX_BATCH_ROWS = 10_000
MAX_BATCH_BYTES = 32 << 20
MAX_FILE_NAME_LENGTH = 200

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Non-data files left by writers: success markers, checksums and temporary files.
_INTERNAL_FILE_PATTERN = re.compile(
    r"(?:^|/)(?:_SUCCESS|_temporary|_draft-[0-9a-f]{32}|\.[^/]*\.crc)(?:/|\Z)"
)

_UNSAFE_CHARS = "".join(map(chr, range(32))) + '/\\:%*?"<>|{}[]'
_UNSAFE_LEADING_CHARS = "._"
# Neither marker can occur in an escaped name, where every percent sign is followed by two hex digits.
_CONTINUED, _EMPTY_NAME = "%+/+", "%-"


def map_records(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `transform` to each partition's rows as tuples, emitting Arrow batches bounded by row count and bytes."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for record in zip(*(array.to_pylist() for array in batch.columns))
        )
        return to_record_batches(transform(records), arrow_schema)

    return df.mapInArrow(transform_batches, spark_schema)


def decode_files(
    df: DataFrame,
    content_col: str,
    decode: Callable[[bytes], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Replace `content_col` with the columns in `schema`, emitting one row per tuple returned by `decode`."""
    passthrough_schema = df.drop(content_col).schema
    decoded_schema = StructType.fromDDL(schema)
    output_names = passthrough_schema.names + decoded_schema.names
    indexed_schema = to_arrow_schema(decoded_schema).insert(
        0, pa.field("row", pa.int32())
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *passthrough_arrays, files = batch.columns
            records = (
                (row_index, *record)
                for row_index, file in enumerate(files)
                for record in decode(file.as_py())
            )
            for decoded_batch in to_record_batches(records, indexed_schema):
                row_indices, *decoded_arrays = decoded_batch.columns
                yield pa.record_batch(
                    [array.take(row_indices) for array in passthrough_arrays]
                    + decoded_arrays,
                    names=output_names,
                )

    return df.select(*passthrough_schema.names, content_col).mapInArrow(
        decode_batches, StructType(passthrough_schema.fields + decoded_schema.fields)
    )


def to_record_batches(
    records: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += sum(
            len(value) for value in record if isinstance(value, bytes)
        )
        if len(buffer) >= MAX_BATCH_ROWS or buffered_bytes >= MAX_BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def safe_name(name: str) -> str:
    """Escape an untrusted name as a relative path, preventing path traversal and collisions with other names.

    Unsafe characters are percent-encoded, and names over the length limit are split across subfolders.
    """
    unsafe_pattern = f"^[{_UNSAFE_LEADING_CHARS}]|[{re.escape(_UNSAFE_CHARS)}]"
    remaining = (
        re.sub(unsafe_pattern, lambda match: f"%{ord(match[0]):02X}", name)
        or _EMPTY_NAME
    )
    parts = []
    while remaining:
        parts.append(remaining.encode()[:MAX_FILE_NAME_LENGTH].decode(errors="ignore"))
        remaining = remaining[len(parts[-1]) :]
    return _CONTINUED.join(parts)


def unescape_path(path: ColumnOrName) -> Column:
    """Reverse `safe_name` for each path component. Percent signs outside its escape sequences are preserved."""
    escape_codes = "|".join(
        f"{ord(character):02X}" for character in _UNSAFE_CHARS + _UNSAFE_LEADING_CHARS
    )
    joined = regexp_replace(
        path, f"{re.escape(_CONTINUED)}|(?<![^/]){_EMPTY_NAME}(?![^/])", ""
    )
    return url_decode(
        replace(
            regexp_replace(joined, f"%(?!{escape_codes})", "%25"), lit("+"), lit("%2B")
        )
    )


class TaskFolder:
    """Executor-side file access to a shared folder, identified by its fully qualified URI."""

    def __init__(self, uri: str):
        scheme, location = uri.split(":", 1)
        if scheme == "file":
            self._fs = fs.LocalFileSystem()
            self._root = location
        else:
            self._fs, self._root = fs.FileSystem.from_uri(
                f"{_ARROW_SCHEMES.get(scheme, scheme)}:{location}"
            )

    def _path(self, path_parts: Iterable[str]) -> str:
        return "/".join([self._root, *map(safe_name, path_parts)])

    @contextmanager
    def create(self, *path_parts: str) -> Iterator[BinaryIO]:
        """Write to a temporary file and rename it on success, so failed or retried tasks are safe."""
        parent = posixpath.dirname(self._path(path_parts))
        temp_path = f"{parent}/_draft-{uuid.uuid4().hex}"
        self._fs.create_dir(parent)
        with self._fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as stream:
            yield stream
        self._fs.move(temp_path, self._path(path_parts))

    def open(self, *path_parts: str) -> BinaryIO:
        """Open a file written by `create` for reading."""
        return self._fs.open_input_stream(self._path(path_parts), compression=None)

    def entries(self, subfolder: str = "", recursive: bool = False) -> Iterator[tuple]:
        """Yield (relative path, is directory, size, modification time) for each entry, skipping internal files."""
        root = self._root.rstrip("/") + "/"
        for entry in self._fs.get_file_info(
            fs.FileSelector(root + subfolder, recursive=recursive)
        ):
            if not _INTERNAL_FILE_PATTERN.search(path := entry.path.removeprefix(root)):
                yield path, entry.type == fs.FileType.Directory, entry.size, entry.mtime

    def read(self, path: str, start: int = 0, size: int | None = None) -> bytes:
        """Read a file listed by `entries`, optionally limited to `size` bytes from offset `start`."""
        with self._fs.open_input_file(f"{self._root}/{path}") as file:
            file.seek(start)
            return file.read(size)
