"""Read folders of station reports, either CSV exports or the original workbooks, with all cells as strings.

The first row of a report is its header. Columns may appear in any order and extra columns are ignored. Header
matching is case-insensitive and treats spaces as underscores. Types are not inferred, because a column could be
inferred as integer in one file and decimal in another.

Every file in a folder is read, regardless of its name. A file that is not a valid report produces a single row with
line number 0 and an `error`, which is quarantined on load.
"""

import re
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from fieldstream.functions.numbers import parse_integer
from fieldstream.session import get_shuffle_partition_count
from fieldstream.sources.exports import CSV_OPTIONS
from fieldstream.sources.files import resolve_existing_folder, list_files, read_files
from fieldstream.sources.tasks import TaskFolder, decode_files, map_records
from fieldstream.sources.workbooks import read_first_sheet
from fieldstream.tables import REPORT_ROWS

TEXT_COLUMNS = [name for name in REPORT_ROWS.columns if name not in REPORT_ROWS.key]

_CELLS_SCHEMA = "".join(f"{name} string, " for name in TEXT_COLUMNS) + "error string"
_NULL_CELLS = [None] * len(TEXT_COLUMNS)

# A quoted cell may contain commas and line breaks. A quote that isn't closed at the end of a cell is treated as
# literal text, so that it doesn't consume the following rows.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"(?![^,\r\n])'
_QUOTED_OR_TRUNCATED_PATTERN = r'"(?:[^"]++|"")*+(?:"(?![^,\r\n])|\Z)'
_RECORD, _RECORD_OR_CUT_OFF = (
    re.compile(
        rf'(?!\Z)([^"\r\n]*+|(?:{quoted}|[^,\r\n]*+)(?:,(?:{quoted}|[^,\r\n]*+))*+)(?:\r\n?|\n|\Z)'
    )
    for quoted in (_QUOTED_PATTERN, _QUOTED_OR_TRUNCATED_PATTERN)
)
_CELL_PATTERN = re.compile(rf",(?:({_QUOTED_PATTERN})|([^,]*))")


def read_report_csv(
    spark: SparkSession, folder: str, block_bytes: int = 16 << 20
) -> DataFrame:
    """Read all data rows from the folder's CSV files, adding `file_name` and `line_no` columns.

    Rows are numbered as in a spreadsheet: the header is row 1, and a multiline record counts as one row. If a file
    already has these two columns, such as a corrected quarantine export, their values are preserved.

    Spark's CSV reader can't number rows, apply per-file headers or split multiline files. Large files are therefore
    first scanned for record boundaries, then parsed in parallel in blocks of about `block_bytes`.
    """
    uri = resolve_existing_folder(spark, folder)

    def split_files(files: Iterator[tuple]) -> Iterator[tuple]:
        source = TaskFolder(uri)
        return (
            (name, *block)
            for name, size in files
            for block in _split_into_blocks(source, name, size, block_bytes)
        )

    def parse_blocks(blocks: Iterator[tuple]) -> Iterator[tuple]:
        source = TaskFolder(uri)
        for name, header_size, start, size, first_line_no in blocks:
            content = source.read(name, 0, header_size) + source.read(name, start, size)
            header, *records = _RECORD.findall(
                content.decode("utf-8-sig", "replace")
            ) or [""]
            if column_indices := _find_column_indices(
                enumerate(_parse_cells(header)), REPORT_ROWS.columns
            ):
                for line_no, record in enumerate(records, first_line_no):
                    if record:
                        yield name, line_no, *map(
                            dict(enumerate(_parse_cells(record))).get, column_indices
                        ), None
            elif start == 0:
                yield name, 0, None, None, *_NULL_CELLS, (
                    "not a CSV report" if content else "the file is empty"
                )

    files_df = list_files(spark, folder).select("file_name", "size_bytes")
    blocks_df = map_records(
        files_df,
        split_files,
        "file string, header_size bigint, start bigint, size bigint, line bigint",
    )
    repartitioned_df = blocks_df.repartition(
        get_shuffle_partition_count(spark), "file", "start"
    )
    parsed_df = map_records(
        repartitioned_df,
        parse_blocks,
        f"file string, line bigint, file_name string, line_no string, {_CELLS_SCHEMA}",
    )
    return parsed_df.select(
        coalesce("file_name", "file").alias("file_name"),
        coalesce(parse_integer("line_no"), "line").alias("line_no"),
        *TEXT_COLUMNS,
        "error",
    )


def _split_into_blocks(
    source: TaskFolder, name: str, file_size: int, block_bytes: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield record-aligned blocks as (size of the header to prepend, start offset, size, first data row number)."""
    header_size = 0
    start = 0
    rows_before = 0
    size = block_bytes
    while start + size < file_size:
        text = source.read(name, start, size).decode("latin-1")
        if row_ends := [record.end() for record in _RECORD_OR_CUT_OFF.finditer(text)][
            :-1
        ]:
            yield header_size, start, row_ends[-1], max(rows_before, 1) + 1
            header_size = header_size or row_ends[0]
            start = start + row_ends[-1]
            rows_before = rows_before + len(row_ends)
        size = block_bytes if row_ends else 2 * size
    yield header_size, start, file_size - start, max(rows_before, 1) + 1


def _parse_cells(record: str) -> list[str | None]:
    """Split a CSV record into cells. An empty cell is null if unquoted and an empty string if quoted."""
    if '"' not in record:
        return [cell or None for cell in record.split(",")]
    return [
        quoted[1:-1].replace('""', '"') if quoted else unquoted or None
        for quoted, unquoted in _CELL_PATTERN.findall(f",{record}")
    ]


def _find_column_indices(
    headers: Iterable[tuple[int, str | None]], column_names: list[str]
) -> list[int | None]:
    """Return the index of the first header matching each name (None if absent), or an empty list if none match."""
    reversed_headers = sorted(headers, reverse=True)
    index_by_name = {
        header.strip().lower().replace(" ", "_"): index
        for index, header in reversed_headers
        if header
    }
    return (
        list(map(index_by_name.get, column_names))
        if index_by_name.keys() & column_names
        else []
    )


def write_report_csv(report_df: DataFrame, folder: str) -> None:
    """Export report rows, such as quarantined ones, with their lineage so they can be corrected and reloaded."""
    report_df.select(REPORT_ROWS.columns).write.options(**CSV_OPTIONS).csv(str(folder))


def read_report_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read all non-empty rows from the folder's Excel 97-2003 workbooks, with the same schema as `read_report_csv`."""

    def decode(content: bytes) -> list[tuple]:
        try:
            (_, header), *rows = sorted(read_first_sheet(content).items()) or [(0, {})]
        except ValueError as error:
            return [(0, *_NULL_CELLS, str(error))]
        if column_indices := _find_column_indices(header.items(), TEXT_COLUMNS):
            return [
                (row_index + 1, *map(cells.get, column_indices), None)
                for row_index, cells in rows
            ]
        return [(0, *_NULL_CELLS, "the first sheet is no report")]

    files_df = read_files(spark, folder).select("file_name", "file_bytes")
    return decode_files(
        files_df, "file_bytes", decode, f"line_no bigint, {_CELLS_SCHEMA}"
    )
