"""Render colour images of parcels for user requests, using the users' saved legends."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    array_sort,
    coalesce,
    col,
    explode,
    expr,
    floor,
    forall,
    format_string,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    struct,
    transform,
    when,
)

from fieldstream.functions.legends import Legend
from fieldstream.functions.numbers import finite_or_null, zero_if_null
from fieldstream.operators import clipping
from fieldstream.operators.composites import deduplicate_rasters
from fieldstream.operators.object_store import parse_image_keys
from fieldstream.parsing import spread
from fieldstream.scratch import staged, temporary_stages
from fieldstream.sources.archives import write_archives
from fieldstream.sources.rasters import (
    Grid,
    decode_rasters,
    encode_png,
    encode_world_file,
)
from fieldstream.sources.tasks import map_records
from fieldstream.tables import OBJECTS

_ZIP_MEMBERS_SCHEMA = "zip_name string, member_name string, file_bytes binary"


def render_orders(
    requests: DataFrame,
    legends: DataFrame,
    objects: DataFrame,
    areas: DataFrame,
    parcels: DataFrame,
    folder: str,
) -> DataFrame:
    """Write `<request_id>.zip` for every renderable request, with the legend plus a PNG and world file per date.

    Each image shows the requested parcels that are active and in the request's area, or all of the area's active
    parcels if `parcel_ids` is null. Clouds and values outside the legend's range are transparent. Reversed start and
    end dates are swapped. Returns one row per request, whose `outcome` is `unknown_area`, `bad_period`, `no_legend`,
    `nothing_to_show` or `rendered`.
    """
    orders = staged(_validate_requests(requests, legends, areas))
    valid_orders = orders.filter("fault IS NULL")
    product_key = ["area_name", "product_name"]
    in_period = expr("image_date BETWEEN first_day AND last_day")
    with temporary_stages(requests.sparkSession) as stage:
        images = parse_image_keys(objects)
        requested_keys = stage(
            images.join(valid_orders, product_key)
            .filter(in_period)
            .select(*OBJECTS.key)
            .distinct()
        )
        decoded = stage(
            decode_rasters(
                spread(images, *OBJECTS.key).join(requested_keys, list(OBJECTS.key))
            )
        )
        spans = stage(clipping.parcel_spans(decoded, areas, parcels)).join(
            _select_requested_parcels(valid_orders, parcels), "parcel_id"
        )
        rasters = (
            deduplicate_rasters(decoded, stage)
            .join(valid_orders, product_key)
            .filter(in_period)
        )
        masked = clipping.with_parcel_mask(rasters, spans, per=["request_id"])
        render_inputs = masked.select(
            "zip_name", "image_date", "grid", "pixels", "mask", "legend"
        )
        image_files = stage(
            map_records(render_inputs, _render_rasters, _ZIP_MEMBERS_SCHEMA)
        )
        legend_files = map_records(
            valid_orders.join(image_files, "zip_name", "left_semi").select(
                "zip_name", "legend"
            ),
            _build_legend_files,
            _ZIP_MEMBERS_SCHEMA,
        )
        zips = write_archives(image_files.union(legend_files), folder, ["zip_name"])
    is_rendered = isnotnull("members")
    return orders.join(zips, "zip_name", "left").select(
        "request_id",
        when(is_rendered, "rendered")
        .otherwise(coalesce("fault", lit("nothing_to_show")))
        .alias("outcome"),
        "legend.legend_id",
        zero_if_null(floor(col("members") / 2)).alias("images"),
        when(is_rendered, col("zip_name")).alias("zip_name"),
    )


def _validate_requests(
    requests: DataFrame, legends: DataFrame, areas: DataFrame
) -> DataFrame:
    """Add each request's `fault` (null if valid) and `legend`: the area's latest valid legend, or else the default."""
    edges = col("upper_edges")
    is_valid_legend = (
        (array_size(edges) >= 2)
        & (
            edges
            == array_sort(
                array_distinct(
                    array_compact(transform(edges, lambda edge: finite_or_null(edge)))
                )
            )
        )
        & (array_size("colours") == array_size(edges))
        & forall("colours", lambda colour: colour.rlike(r"^#\p{XDigit}{6}\z"))
    )
    latest_legend = max_by(struct("legend_id", edges, "labels", "colours"), "legend_id")
    legend_lookup = staged(
        legends.filter(is_valid_legend)
        .groupBy("product_name", "area_id")
        .agg(latest_legend.alias("own"))
    )
    default_legends = legend_lookup.filter("area_id IS NULL").selectExpr(
        "product_name", "own AS default"
    )
    rejection_reason = (
        when(isnull("area_name"), "unknown_area")
        .when(isnull("start_date") | isnull("end_date"), "bad_period")
        .when(isnull("own") & isnull("default"), "no_legend")
    )
    return (
        requests.join(areas, "area_id", "left")
        .join(legend_lookup, ["product_name", "area_id"], "left")
        .join(default_legends, "product_name", "left")
        .withColumns(
            {
                "first_day": least("start_date", "end_date"),
                "last_day": greatest("start_date", "end_date"),
                "legend": coalesce("own", "default"),
                "zip_name": format_string("%d.zip", "request_id"),
                "fault": rejection_reason,
            }
        )
        .drop("own", "default")
    )


def _select_requested_parcels(orders: DataFrame, parcels: DataFrame) -> DataFrame:
    area_parcels = parcels.select("area_id", "parcel_id")
    listed_parcels = orders.select(
        "request_id",
        "area_id",
        explode(array_distinct("parcel_ids")).alias("parcel_id"),
    )
    whole_area_parcels = (
        orders.filter("parcel_ids IS NULL")
        .select("request_id", "area_id")
        .join(area_parcels, "area_id")
    )
    return listed_parcels.join(
        area_parcels, area_parcels.columns, "left_semi"
    ).unionByName(whole_area_parcels)


def _build_legend(legend_row: dict) -> Legend:
    edges = legend_row["upper_edges"]
    labels = dict(enumerate(legend_row["labels"] or []))
    return Legend(
        edges,
        [labels.get(index) or "" for index in range(len(edges))],
        legend_row["colours"],
    )


def _render_rasters(rasters: Iterator[tuple]) -> Iterator[tuple]:
    values = np.arange(256)
    for zip_name, day, grid, pixels, mask, legend_row in rasters:
        legend = _build_legend(legend_row)
        class_indices = np.searchsorted(legend.lower_edges, values, side="right") - 1
        lookup_table = (
            np.where((class_indices >= 0) & (values < legend.edges[-1]), values, 0)
            .astype(np.uint8)
            .tobytes()
        )
        palette = bytes.fromhex(
            "".join(legend.colours[index][1:] for index in class_indices)
        )
        yield zip_name, f"{day}.png", encode_png(
            Grid(**grid), clipping.clip(pixels, mask).translate(lookup_table), palette
        )
        yield zip_name, f"{day}.pgw", encode_world_file(Grid(**grid))


def _build_legend_files(orders: Iterator[tuple]) -> Iterator[tuple]:
    return (
        (zip_name, "legend.json", _build_legend(legend_row).to_json().encode())
        for zip_name, legend_row in orders
    )
