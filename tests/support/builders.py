"""Builders for small test tables and files. Rows are dicts, and omitted columns default to null."""

import io
import struct
import warnings
import zipfile
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fieldstream.sources.warehouse import Warehouse
from fieldstream.tables import INPUT_TABLES, Table

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text + "+00:00")


def create_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    fields = [field.split() for field in table.schema.split(",")]
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in fields]),
    )


def create_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows))


def populate_warehouse(
    warehouse: Warehouse, rows_by_table: Mapping[Table, Iterable[dict]]
) -> None:
    with warehouse.transaction() as transaction:
        for table, rows in rows_by_table.items():
            transaction.replace(table, create_dataframe(warehouse.spark, table, rows))


def write_data_dir(
    data_dir: Path, rows_by_table: Mapping[Table, Iterable[dict]]
) -> str:
    """Write every input table as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(table, rows_by_table.get(table, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def read_table_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps as UTC datetimes regardless of the system time zone."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    rows = [
        tuple(row.values()) for row in collect_dicts(df.select(*columns or df.columns))
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def zip_bytes(*members: tuple[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content)
    return buffer.getvalue()


def build_geotiff(
    pixels: np.ndarray, west: float, north: float, pixel_size: float
) -> bytes:
    """Build a minimal GeoTIFF with the tags first and the pixel data last."""
    height, width = pixels.shape
    values_offset = 8 + 2 + 5 * 12 + 4
    tags = [
        (256, 3, 1, width),
        (257, 4, 1, height),
        (273, 4, 1, values_offset + 72),
        (33550, 12, 3, values_offset),
        (33922, 12, 6, values_offset + 24),
    ]
    header = (
        b"II*\0"
        + struct.pack("<IH", 8, len(tags))
        + b"".join(struct.pack("<HHII", *tag) for tag in tags)
    )
    tag_values = struct.pack("<9d", pixel_size, pixel_size, 0, 0, 0, 0, west, north, 0)
    return header + bytes(4) + tag_values + pixels.astype(np.uint8).tobytes()


def photo(pixels: np.ndarray) -> bytes:
    magic = "P6" if pixels.ndim == 3 else "P5"
    return (
        f"{magic}\n{pixels.shape[1]} {pixels.shape[0]}\n255\n".encode()
        + pixels.astype(np.uint8).tobytes()
    )


def build_polygon_wkt(*vertices: tuple[float, float]) -> str:
    return (
        "POLYGON((" + ", ".join(f"{x} {y}" for x, y in (*vertices, vertices[0])) + "))"
    )
