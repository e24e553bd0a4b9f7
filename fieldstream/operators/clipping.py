"""Clip rasters to parcel boundaries.

Parcel polygons are rasterized into spans (runs of pixels within one row) once per pixel grid, since most of an area's
images share a grid. Spans are then equi-joined to raster rows. This distributes an area with many parcels across all
its rows and avoids duplicating a raster for each parcel.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    when,
    zip_with,
)

from fieldstream.functions.geo import coordinates
from fieldstream.functions.legends import LOW_TO_HIGH, PRODUCT_LEGENDS, Legend
from fieldstream.operators.parcels import get_active_outlines
from fieldstream.scratch import staged
from fieldstream.session import get_shuffle_partition_count
from fieldstream.sources.rasters import (
    GRID_TYPE,
    Grid,
    encode_geotiff,
    encode_png,
    encode_world_file,
)
from fieldstream.sources.tasks import map_records

# Join key between rasters and spans: rasters with the same key share their spans.
GRID_KEY = ["area_name", "grid"]


def parcel_spans(rasters: DataFrame, areas: DataFrame, parcels: DataFrame) -> DataFrame:
    """Return spans (`row`, `first` column, `length`) of pixels whose centres lie strictly inside each active parcel."""
    grids = rasters.filter(col("grid").isNotNull()).select(GRID_KEY).distinct()
    top = floor(_latitude_to_row(col("north")))
    bottom = ceil(_latitude_to_row(col("south"))) - 1
    scanlines = (
        grids.join(_parcel_geometries(areas, parcels), "area_name")
        .filter(
            (top <= bottom)
            & (_longitude_to_column(col("west")) < _longitude_to_column(col("east")))
        )
        .withColumn("row", explode(sequence(top.cast("int"), bottom.cast("int"))))
        .withColumn(
            "y", col("grid.north") - (col("row") + 0.5) * col("grid.pixel_height")
        )
    )
    start = floor(_longitude_to_column(col("start")) + 0.5)
    stop = ceil(_longitude_to_column(col("end")) - 0.5)
    spans = _scanline_intervals(scanlines).select(
        *GRID_KEY,
        "parcel_id",
        "row",
        start.cast("int").alias("first"),
        (stop - start).cast("int").alias("length"),
    )
    return spans.filter("length > 0")


def _parcel_geometries(areas: DataFrame, parcels: DataFrame) -> DataFrame:
    """Return each active parcel's `edges`, bounding box and area name."""
    repartitioned = parcels.repartition(
        get_shuffle_partition_count(parcels.sparkSession), "parcel_id"
    )
    outlines = get_active_outlines(repartitioned).join(areas, "area_id")
    longitudes = coordinates("ring", 0)
    latitudes = coordinates("ring", 1)
    edges = zip_with(
        F.slice("ring", 1, size("ring") - 1),
        F.slice("ring", 2, size("ring") - 1),
        lambda a, b: struct(
            a[0].alias("x1"), a[1].alias("y1"), b[0].alias("x2"), b[1].alias("y2")
        ),
    )
    return outlines.select(
        "area_name",
        "parcel_id",
        edges.alias("edges"),
        array_min(longitudes).alias("west"),
        array_max(longitudes).alias("east"),
        array_min(latitudes).alias("south"),
        array_max(latitudes).alias("north"),
    )


def _scanline_intervals(scanlines: DataFrame) -> DataFrame:
    """Return the longitude intervals (`start`, `end`) at latitude `y` that lie inside the polygon given by `edges`.

    The scanline is split at each intersection with the boundary. By the even-odd rule, an interval is inside if an
    odd number of edges cross the scanline to its west. Intervals that lie along an edge are excluded.
    """
    y = col("y")
    start = col("start")
    end = col("end")

    def covers_interval(edge: Column) -> Column:
        on_scanline = (edge.y1 == y) & (edge.y2 == y)
        return (
            on_scanline
            & (least(edge.x1, edge.x2) <= start)
            & (end <= greatest(edge.x1, edge.x2))
        )

    crossings = transform(
        F.filter("edges", lambda edge: (edge.y1 > y) != (edge.y2 > y)),
        lambda edge: edge.x1
        + (y - edge.y1) * (edge.x2 - edge.x1) / (edge.y2 - edge.y1),
    )
    vertices_on_scanline = transform(
        F.filter("edges", lambda edge: edge.y1 == y), lambda edge: edge.x1
    )
    is_inside = size(F.filter("crossings", lambda x: x <= start)) % 2 == 1
    return (
        scanlines.withColumn("crossings", crossings)
        .withColumn("cuts", sort_array(array_union("crossings", vertices_on_scanline)))
        .select("*", posexplode_outer("cuts").alias("cut", "start"))
        .withColumn("end", get("cuts", col("cut") + 1))
        .filter(end.isNotNull() & is_inside & ~exists("edges", covers_interval))
    )


def _longitude_to_column(longitude: Column) -> Column:
    """Convert a longitude to a fractional pixel offset from the west edge, clamped to the grid."""
    return _clamp(
        (longitude - col("grid.west")) / col("grid.pixel_width"), col("grid.width")
    )


def _latitude_to_row(latitude: Column) -> Column:
    """Convert a latitude to a fractional pixel offset from the north edge, clamped to the grid."""
    return _clamp(
        (col("grid.north") - latitude) / col("grid.pixel_height"), col("grid.height")
    )


def _clamp(value: Column, upper_bound: Column) -> Column:
    return least(greatest(value, lit(0.0)), upper_bound)


def compute_parcel_statistics(rasters: DataFrame, spans: DataFrame) -> DataFrame:
    """Compute zonal statistics per raster and parcel: total and cloud-free pixel counts, cloud-free min, max and mean."""

    def split_into_rows(records: Iterator[tuple]) -> Iterator[tuple]:
        for *keys, grid, pixels in records:
            width = grid["width"]
            for row in range(grid["height"]):
                yield (*keys, grid, row, pixels[row * width : (row + 1) * width])

    raster_rows = map_records(
        rasters.dropna(subset="grid").select("object_key", "tier", *GRID_KEY, "pixels"),
        split_into_rows,
        f"object_key string, tier string, area_name string, grid {GRID_TYPE}, row int, pixels binary",
    )
    span_pixels = substring("pixels", col("first") + 1, "length").alias("span")
    clipped = raster_rows.join(spans, [*GRID_KEY, "row"]).select(
        "object_key", "tier", "parcel_id", "length", span_pixels
    )
    schema = "object_key string, tier string, parcel_id bigint, length int, "
    schema += "clear int, total bigint, lowest int, highest int"
    return (
        clipped.mapInArrow(
            lambda batches: map(_compute_span_statistics, batches), schema
        )
        .groupBy("object_key", "tier", "parcel_id")
        .agg(
            F.sum("length").alias("pixels"),
            F.sum("clear").alias("clear_pixels"),
            F.min("lowest").alias("min_value"),
            F.max("highest").alias("max_value"),
            try_divide(F.sum("total"), F.sum("clear")).alias("mean_value"),
        )
    )


def _compute_span_statistics(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Replace each non-empty `span` with its statistics, vectorized over the batch's contiguous Arrow buffer."""
    spans = batch["span"].cast(pa.large_binary())
    _, offsets, data = spans.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        spans.offset : spans.offset + len(spans) + 1
    ]
    values = np.frombuffer(data, np.uint8)[: bounds[-1]]
    starts = bounds[:-1]
    clear_counts = np.add.reduceat(values != 0, starts, dtype=np.int32)
    # Subtracting one wraps the nodata value (0) around to 255, so it does not affect the minimum.
    min_values = np.minimum.reduceat(values - np.uint8(1), starts).astype(np.int32) + 1
    max_values = np.maximum.reduceat(values, starts).astype(np.int32)
    return (
        batch.drop_columns("span")
        .append_column("clear", pa.array(clear_counts))
        .append_column(
            "total", pa.array(np.add.reduceat(values, starts, dtype=np.int64))
        )
        .append_column("lowest", pa.array(min_values, mask=clear_counts == 0))
        .append_column("highest", pa.array(max_values, mask=clear_counts == 0))
    )


def with_parcel_mask(
    rasters: DataFrame, spans: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return the rasters that overlap any parcel, with a `mask` bitmap marking the pixels to keep.

    One mask is built per grid and combination of `per` column values. Spans are first pre-aggregated across tasks
    into 64-bit words, so the data collected per mask is smaller than one raster, regardless of the number of parcels.
    """
    mask_key = [*per, *GRID_KEY]

    def build_masks(records: Iterator[tuple]) -> Iterator[tuple]:
        for *keys, grid, word_indices, bits in records:
            words = np.zeros(grid["width"] * grid["height"] // 64 + 1, "<i8")
            words[word_indices] = bits
            yield *keys, grid, words.tobytes()

    mask_words = (
        spans.selectExpr(*mask_key, "row * grid.width + first AS start", "length")
        .withColumn(
            "place",
            expr("explode(sequence(start div 64, (start + length - 1) div 64))"),
        )
        .withColumn("before", expr("int(greatest(start - 64 * place, 0))"))
        .withColumn(
            "after", expr("int(greatest(64 * (place + 1) - start - length, 0))")
        )
        .groupBy(*mask_key, "place")
        .agg(
            expr(
                "bit_or(shiftleft(-1L, before) & shiftrightunsigned(-1L, after))"
            ).alias("bits")
        )
        .groupBy(mask_key)
        .agg(collect_list(struct("place", "bits")).alias("words"))
        .select(*mask_key, "words.place", "words.bits")
    )
    schema = f"{spans.select(mask_key).schema.toNullable().toDDL()}, mask binary"
    return rasters.join(staged(map_records(mask_words, build_masks, schema)), mask_key)


def clip(pixels: bytes, mask: bytes) -> bytes:
    unpacked_mask = np.unpackbits(
        np.frombuffer(mask, np.uint8), count=len(pixels), bitorder="little"
    )
    return (np.frombuffer(pixels, np.uint8) * unpacked_mask).tobytes()


def clip_to_geotiffs(masked_rasters: DataFrame) -> DataFrame:
    """Encode each masked raster as a GeoTIFF, with pixels outside the parcels set to nodata."""

    def encode(records: Iterator[tuple]) -> Iterator[tuple]:
        for key, tier, grid, pixels, mask in records:
            yield key, tier, encode_geotiff(Grid(**grid), clip(pixels, mask))

    selected = masked_rasters.select("object_key", "tier", "grid", "pixels", "mask")
    return map_records(
        selected, encode, "object_key string, tier string, file_bytes binary"
    )


def colour_images(
    masked_rasters: DataFrame, legends: Mapping[str, Legend] = PRODUCT_LEGENDS
) -> DataFrame:
    """Render masked rasters with their product's palette, returning files as `member_name` and `file_bytes`.

    Each raster produces a PNG, transparent outside the parcels and under cloud, and a world file that georeferences
    it. Each combination of area, product and tier also gets a `legend.json`.
    """
    legend_key = ["area_name", "product_name", "tier"]
    palettes = {name: _build_palette(legend) for name, legend in legends.items()}
    default_palette = _build_palette(LOW_TO_HIGH)

    def render(records: Iterator[tuple]) -> Iterator[tuple]:
        for area_name, product_name, tier, day, grid, pixels, mask in records:
            png_bytes = encode_png(
                Grid(**grid),
                clip(pixels, mask),
                palettes.get(product_name, default_palette),
            )
            yield area_name, product_name, tier, f"{day}.png", png_bytes
            yield area_name, product_name, tier, f"{day}.pgw", encode_world_file(
                Grid(**grid)
            )

    image_files = map_records(
        masked_rasters.select(*legend_key, "image_date", "grid", "pixels", "mask"),
        render,
        "area_name string, product_name string, tier string, member_name string, file_bytes binary",
    )
    product_legends = [
        when(col("product_name") == name, legend.to_json())
        for name, legend in legends.items()
    ]
    legend_file = coalesce(*product_legends, lit(LOW_TO_HIGH.to_json())).cast("binary")
    return image_files.union(
        masked_rasters.select(legend_key)
        .distinct()
        .select("*", lit("legend.json"), legend_file)
    )


def _build_palette(legend: Legend) -> bytes:
    """Build the RGB palette for all pixel values, mapping 1 to 255 linearly onto the legend's range."""
    if not legend.colours:
        raise ValueError("a legend needs colours to be rendered")
    values = np.linspace(legend.lower_edges[0], legend.edges[-1], 255)
    class_indices = np.searchsorted(legend.lower_edges, values, side="right") - 1
    return bytes(3) + b"".join(
        bytes.fromhex(legend.colours[index].removeprefix("#"))
        for index in class_indices
    )
