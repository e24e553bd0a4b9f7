"""Monthly cloud-free composites: each pixel is the median of its cloud-free daily values."""

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    octet_length,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    trunc,
)

from fieldstream.scratch import Stage
from fieldstream.sources.rasters import Grid, encode_geotiff
from fieldstream.sources.tasks import decode_files
from fieldstream.tables import COMPOSITES, OBJECTS

_COMPOSITE_KEY = ["area_name", "product_name", "month", "grid"]


def deduplicate_rasters(rasters: DataFrame, stage: Stage) -> DataFrame:
    """Keep the latest readable raster per object key, breaking ties by tier. Ranking shuffles keys, not pixels."""
    readable = rasters.filter("error IS NULL")
    latest_first = Window.partitionBy("object_key").orderBy(desc("modified_at"), "tier")
    duplicates = readable.select(
        *OBJECTS.key, row_number().over(latest_first).alias("copy")
    ).filter("copy > 1")
    return readable.join(stage(duplicates), list(OBJECTS.key), "left_anti")


def monthly_composites(rasters: DataFrame, band_pixels: int = 1 << 18) -> DataFrame:
    """Build one composite raster per area, product, month and grid, with statistics on its cloud-free coverage.

    Each pixel is the lower median of its non-zero values, or 0 if there are none. Rasters are merged in chunks of
    `band_pixels`, so a task holds at most 31 chunks of one composite and a large raster is spread over many tasks.
    """
    last_chunk_index = floor((octet_length("pixels") - 1) / band_pixels).cast("int")
    chunks = (
        rasters.withColumn("month", trunc("image_date", "month"))
        .withColumn("band", explode(sequence(lit(0), last_chunk_index)))
        .withColumn(
            "pixels", substring("pixels", col("band") * band_pixels + 1, band_pixels)
        )
        .groupBy(*_COMPOSITE_KEY, "band")
        .agg(
            F.min("image_date").alias("first_date"),
            collect_list("pixels").alias("days"),
        )
        .withColumn("images", size("days").cast("bigint"))
    )
    sorted_chunks = sort_array(collect_list(struct("band", "pixels")))["pixels"]
    composites = (
        decode_files(chunks, "days", _median_composite, "pixels binary")
        .groupBy(*_COMPOSITE_KEY, "first_date", "images")
        .agg(struct("grid", sorted_chunks.alias("bands")).alias("raster"))
    )
    schema = (
        "clear_pixels bigint, mean_value double, pixels_md5 string, file_bytes binary"
    )
    encoded = decode_files(composites, "raster", _encode_composite, schema)
    return encoded.select("*", "grid.width", "grid.height").select(COMPOSITES.columns)


def _median_composite(days: list[bytes]) -> Iterator[tuple]:
    values = np.sort(
        np.frombuffer(b"".join(days), np.uint8).reshape(len(days), -1), axis=0
    )
    # Nodata zeros sort first, so index the lower median of the non-zero values from the end.
    median_index = len(days) - 1 - np.count_nonzero(values, axis=0) // 2
    yield (np.take_along_axis(values, median_index[np.newaxis], axis=0).tobytes(),)


def _encode_composite(raster: dict) -> Iterator[tuple]:
    pixels = b"".join(raster["bands"])
    values = np.frombuffer(pixels, np.uint8)
    clear_count = int(np.count_nonzero(values))
    mean = int(values.sum(dtype=np.int64)) / clear_count if clear_count else None
    yield clear_count, mean, hashlib.md5(pixels).hexdigest(), encode_geotiff(
        Grid(**raster["grid"]), pixels
    )
