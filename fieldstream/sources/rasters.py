"""Codecs for vendor rasters: little-endian GeoTIFFs with one uncompressed strip of 8-bit pixels and NoData value 0."""

import math
import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from fieldstream.sources.tasks import decode_files

# TIFF field types, followed by the supported TIFF and GeoTIFF tags.
ASCII, SHORT, LONG, DOUBLE = 2, 3, 4, 12
WIDTH = 256
HEIGHT = 257
BITS_PER_SAMPLE = 258
COMPRESSION = 259
PHOTOMETRIC = 262
STRIP_OFFSETS = 273
SAMPLES_PER_PIXEL = 277
ROWS_PER_STRIP = 278
STRIP_BYTE_COUNTS = 279
PIXEL_SCALE = 33550
TIE_POINT = 33922
GEO_KEYS = 34735
NO_DATA = 42113

_STRUCT_FORMATS = {ASCII: "B", SHORT: "H", LONG: "I", DOUBLE: "d"}
_MAGIC = b"II*\0"
# Geographic coordinate system, PixelIsArea, EPSG:4326.
_WGS84_KEYS = (1, 1, 0, 3, 1024, 0, 1, 2, 1025, 0, 1, 1, 2048, 0, 1, 4326)

GRID_TYPE = "struct<width:int, height:int, west:double, north:double, pixel_width:double, pixel_height:double>"


class Grid(NamedTuple):
    """Raster dimensions and georeferencing, with coordinates in degrees. Rows are ordered north to south."""

    width: int
    height: int
    west: float
    north: float
    pixel_width: float
    pixel_height: float


def decode_rasters(files_df: DataFrame) -> DataFrame:
    """Decode `file_bytes` into `grid` and `pixels` columns, setting `error` instead for unreadable files."""

    def decode(data: bytes) -> list[tuple]:
        try:
            return [(*decode_geotiff(data), None)]
        except ValueError as error:
            return [(None, None, str(error))]

    return decode_files(
        files_df, "file_bytes", decode, f"grid {GRID_TYPE}, pixels binary, error string"
    )


def decode_geotiff(data: bytes) -> tuple[Grid, bytes]:
    """Return the grid and pixels of a GeoTIFF. Raises `ValueError` if the file is invalid or unsupported."""
    if not data.startswith(_MAGIC):
        raise ValueError("not a little-endian TIFF")
    try:
        tags = dict(_read_tags(data))
        [width], [height], [offset] = tags[WIDTH], tags[HEIGHT], tags[STRIP_OFFSETS]
        grid = Grid(
            width,
            height,
            tags[TIE_POINT][3],
            tags[TIE_POINT][4],
            tags[PIXEL_SCALE][0],
            tags[PIXEL_SCALE][1],
        )
        pixels = data[offset : offset + width * height]
    except (struct.error, LookupError, TypeError, ValueError) as error:
        raise ValueError(
            "the header is cut, or is not that of a single-strip GeoTIFF"
        ) from error
    expected_tags = {BITS_PER_SAMPLE: (8,), COMPRESSION: (1,), SAMPLES_PER_PIXEL: (1,)}
    if any(
        tags.get(tag, expected) != expected for tag, expected in expected_tags.items()
    ):
        raise ValueError("not one uncompressed band of 8-bit pixels")
    if (
        not all(map(math.isfinite, grid))
        or min(width, height, grid.pixel_width, grid.pixel_height) <= 0
    ):
        raise ValueError("the raster has no extent")
    if len(pixels) < width * height:
        raise ValueError("the pixels are cut")
    return grid, pixels


def _read_tags(data: bytes) -> Iterator[tuple[int, tuple]]:
    [ifd_offset] = struct.unpack_from("<I", data, 4)
    [num_entries] = struct.unpack_from("<H", data, ifd_offset)
    for entry_offset in range(ifd_offset + 2, ifd_offset + 2 + 12 * num_entries, 12):
        tag, field_type, count, value_offset = struct.unpack_from(
            "<HHII", data, entry_offset
        )
        if field_type in _STRUCT_FORMATS:
            value_struct = struct.Struct(f"<{count}{_STRUCT_FORMATS[field_type]}")
            yield tag, value_struct.unpack_from(
                data, entry_offset + 8 if value_struct.size <= 4 else value_offset
            )


def encode_geotiff(grid: Grid, pixels: bytes) -> bytes:
    """Encode a GeoTIFF in the vendor's format: header, pixels, out-of-line tag values, image file directory (IFD)."""
    header_size = 8
    tags = [
        (WIDTH, LONG, [grid.width]),
        (HEIGHT, LONG, [grid.height]),
        (BITS_PER_SAMPLE, SHORT, [8]),
        (COMPRESSION, SHORT, [1]),
        (PHOTOMETRIC, SHORT, [1]),
        (STRIP_OFFSETS, LONG, [header_size]),
        (SAMPLES_PER_PIXEL, SHORT, [1]),
        (ROWS_PER_STRIP, LONG, [grid.height]),
        (STRIP_BYTE_COUNTS, LONG, [len(pixels)]),
        (PIXEL_SCALE, DOUBLE, [grid.pixel_width, grid.pixel_height, 0]),
        (TIE_POINT, DOUBLE, [0, 0, 0, grid.west, grid.north, 0]),
        (GEO_KEYS, SHORT, _WGS84_KEYS),
        (NO_DATA, ASCII, b"0\0"),
    ]
    body = bytearray(pixels) + bytes(len(pixels) % 2)
    ifd = struct.pack("<H", len(tags))
    for tag, field_type, values in tags:
        packed = struct.pack(f"<{len(values)}{_STRUCT_FORMATS[field_type]}", *values)
        if len(packed) > 4:
            ifd += struct.pack(
                "<HHII", tag, field_type, len(values), header_size + len(body)
            )
            body += packed
        else:
            ifd += struct.pack("<HHI4s", tag, field_type, len(values), packed)
    return _MAGIC + struct.pack("<I", header_size + len(body)) + body + ifd + bytes(4)


def encode_png(grid: Grid, pixels: bytes, palette: bytes) -> bytes:
    """Encode an indexed-colour PNG using the RGB triples in `palette`. NoData pixels are transparent."""
    scanlines = b"".join(
        b"\0" + pixels[start : start + grid.width]
        for start in range(0, len(pixels), grid.width)
    )
    chunks = [
        b"IHDR" + struct.pack(">IIBBBBB", grid.width, grid.height, 8, 3, 0, 0, 0),
        b"PLTE" + palette,
        b"tRNS\0",
        b"IDAT" + zlib.compress(scanlines),
        b"IEND",
    ]
    framed = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed)


def encode_world_file(grid: Grid) -> bytes:
    """Encode the sidecar world file that georeferences a PNG: the pixel size and the top-left pixel's centre."""
    centre = (grid.west + grid.pixel_width / 2, grid.north - grid.pixel_height / 2)
    return "".join(
        f"{value!r}\n"
        for value in (grid.pixel_width, 0.0, 0.0, -grid.pixel_height, *centre)
    ).encode()
