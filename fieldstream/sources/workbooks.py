"""Read cell values from the first sheet of an Excel 97-2003 workbook, per Microsoft's [MS-CFB] and [MS-XLS] specs."""

import re
import struct
from collections import defaultdict
from datetime import datetime, timedelta

# BIFF record types.
FORMULA = 0x0006
EOF = 0x000A
DATE_1904 = 0x0022
FILE_PASS = 0x002F
CONTINUE = 0x003C
SHEET = 0x0085
MUL_RK = 0x00BD
XF = 0x00E0
SHARED_STRINGS = 0x00FC
SHARED_LABEL = 0x00FD
NUMBER = 0x0203
LABEL = 0x0204
FORMULA_TEXT = 0x0207
RK = 0x027E
FORMAT = 0x041E
BOF = 0x0809

SIGNATURE = bytes.fromhex("d0cf11e0a1b11ae1")
BUILT_IN_DATE_FORMATS = frozenset([*range(14, 23), 45, 46, 47])


def read_first_sheet(data: bytes) -> dict[int, dict[int, str]]:
    """Return non-empty cells as strings, keyed by zero-based row and column. Raises `ValueError` for unreadable files.

    Date-formatted numbers are rendered as `yyyy-MM-dd HH:mm`, with seconds appended if they are non-zero.
    """
    try:
        return _WorkbookGlobals(_read_workbook_stream(data)).first_sheet()
    except (struct.error, LookupError, OverflowError) as error:
        raise ValueError("the workbook is cut or damaged") from error


def _read_workbook_stream(data: bytes) -> bytes:
    """Extract the Workbook stream from the compound file, which stores it as a sector chain."""
    if not data.startswith(SIGNATURE):
        raise ValueError("not an Excel 97-2003 workbook")
    (
        sector_shift,
        directory_start,
        mini_stream_cutoff,
        mini_fat_start,
        difat_sector,
        num_difat_sectors,
    ) = struct.unpack_from("<H16xi4xIi4xiI", data, 30)
    sector_size = 1 << sector_shift
    sectors = data[sector_size:]

    def unpack_ints(raw: bytes) -> list[int]:
        return list(struct.unpack(f"<{len(raw) // 4}i", raw))

    def read_chain(
        buffer: bytes, block_size: int, allocation_table: list[int], sector_id: int
    ) -> bytes:
        parts = []
        while sector_id >= 0 and len(parts) < len(allocation_table):
            parts.append(buffer[sector_id * block_size : (sector_id + 1) * block_size])
            sector_id = allocation_table[sector_id]
        return b"".join(parts)

    fat_sectors = unpack_ints(data[76:512])
    for _ in range(min(num_difat_sectors, len(sectors) // sector_size)):
        *difat_entries, difat_sector = unpack_ints(
            sectors[difat_sector * sector_size : (difat_sector + 1) * sector_size]
        )
        fat_sectors += difat_entries
    fat = unpack_ints(
        b"".join(
            sectors[i * sector_size : (i + 1) * sector_size]
            for i in fat_sectors
            if i >= 0
        )
    )

    directory = list(
        struct.iter_unpack(
            "<64s52xiI4x", read_chain(sectors, sector_size, fat, directory_start)
        )
    )
    streams = {
        name.decode("utf-16-le", "replace").split("\0")[0].lower(): location
        for name, *location in directory
    }
    start, length = streams["workbook"]
    if length >= mini_stream_cutoff:
        return read_chain(sectors, sector_size, fat, start)[:length]
    mini_fat = unpack_ints(read_chain(sectors, sector_size, fat, mini_fat_start))
    return read_chain(
        read_chain(sectors, sector_size, fat, directory[0][1]), 64, mini_fat, start
    )[:length]


class _RecordReader:
    """Sequential reader for a record's data, which may span multiple CONTINUE records."""

    def __init__(self, parts: list[bytes]):
        self.data = parts[0]
        self._rest = parts[:0:-1]
        self._at = 0

    def _take(self, num_bytes: int) -> bytes:
        result = self.data[self._at : self._at + num_bytes]
        self._at += len(result)
        while len(result) < num_bytes:
            self.data = self._rest.pop()
            self._at = min(num_bytes - len(result), len(self.data))
            result += self.data[: self._at]
        return result

    def unpack(self, fmt: str) -> tuple:
        return struct.unpack(fmt, self._take(struct.calcsize(fmt)))

    def text(self) -> str:
        """Read a string. Each continuation has its own flag specifying one or two bytes per character."""
        length, flags = self.unpack("<HB")
        trailer_size = 4 * self.unpack("<H")[0] if flags & 8 else 0
        trailer_size += self.unpack("<I")[0] if flags & 4 else 0
        utf16_bytes = b""
        while len(utf16_bytes) < 2 * length:
            if self._at == len(self.data):
                [flags] = self.unpack("<B")
            char_size = 2 if flags & 1 else 1
            raw = self._take(
                min(
                    (length - len(utf16_bytes) // 2) * char_size,
                    len(self.data) - self._at,
                )
            )
            utf16_bytes += (
                raw if char_size == 2 else raw.decode("latin-1").encode("utf-16-le")
            )
        self._take(trailer_size)
        return utf16_bytes.decode("utf-16-le", "replace")


def _records(stream: bytes, offset: int) -> list[tuple[int, list[bytes]]]:
    """Return the type and data parts of each record in the substream at `offset`, skipping embedded charts."""
    records, depth = [], 0
    while True:
        record_type, length = struct.unpack_from("<HH", stream, offset)
        offset += 4 + length
        depth += (record_type == BOF) - (record_type == EOF)
        if depth <= 0:
            return records
        if depth == 1 and record_type == CONTINUE:
            records[-1][1].append(stream[offset - length : offset])
        elif depth == 1:
            records.append((record_type, [stream[offset - length : offset]]))


def _decode_rk_number(bits: int) -> float:
    value = (
        bits >> 2
        if bits & 2
        else struct.unpack("<d", struct.pack("<ii", 0, bits & ~3))[0]
    )
    return value / 100 if bits & 1 else float(value)


class _WorkbookGlobals:
    """Data from the globals substream needed to decode cells: shared strings, date styles and the date epoch."""

    def __init__(self, stream: bytes):
        self._stream = stream
        self._strings = []
        self._sheets = []
        self._day_zero = datetime(1899, 12, 30)
        date_formats, style_formats = set(BUILT_IN_DATE_FORMATS), []
        for record_type, parts in _records(stream, 0):
            reader = _RecordReader(parts)
            if record_type == FILE_PASS:
                raise ValueError("the workbook is encrypted")
            if record_type == SHEET and reader.data[5] == 0:
                self._sheets += reader.unpack("<I")
            elif record_type == DATE_1904 and reader.data[0]:
                self._day_zero = datetime(1904, 1, 1)
            elif record_type == XF:
                style_formats += reader.unpack("<2xH")
            elif record_type == FORMAT:
                [format_id], pattern = reader.unpack("<H"), reader.text()
                if re.search(
                    "[dmyh]",
                    re.sub(r'"[^"]*"|\[[^]]*]|\\.', "", pattern),
                    re.IGNORECASE,
                ):
                    date_formats.add(format_id)
            elif record_type == SHARED_STRINGS:
                self._strings = [reader.text() for _ in range(reader.unpack("<4xI")[0])]
        self._date_styles = {
            style
            for style, format_id in enumerate(style_formats)
            if format_id in date_formats
        }

    def _shown(self, value: float, style: int) -> str:
        if style in self._date_styles and 0 <= value < 1e6:
            return str(
                self._day_zero + timedelta(seconds=round(value * 24 * 60 * 60))
            ).removesuffix(":00")
        return repr(value).removesuffix(".0")

    def first_sheet(self) -> dict[int, dict[int, str]]:
        cells, row, column = defaultdict(dict), 0, 0
        for record_type, parts in _records(self._stream, self._sheets[0]):
            data = parts[0]
            if record_type in (NUMBER, FORMULA):
                row, column, style, value = struct.unpack_from("<HHHd", data)
                # 0xFFFF marks a non-numeric formula result. A string result follows in a separate record.
                if data[12:14] != b"\xff\xff":
                    cells[row][column] = self._shown(value, style)
            elif record_type in (RK, MUL_RK):
                row, first_column = struct.unpack_from("<HH", data)
                rk_cells = struct.iter_unpack(
                    "<Hi", data[4:] if record_type == RK else data[4:-2]
                )
                for column, (style, bits) in enumerate(rk_cells, start=first_column):
                    cells[row][column] = self._shown(_decode_rk_number(bits), style)
            elif record_type == SHARED_LABEL:
                row, column, string_index = struct.unpack_from("<HH2xI", data)
                cells[row][column] = self._strings[string_index]
            elif record_type in (LABEL, FORMULA_TEXT):
                reader = _RecordReader(parts)
                if record_type == LABEL:
                    row, column = reader.unpack("<HH2x")
                cells[row][column] = reader.text()
        return dict(cells)
