"""Jobs that move stored images between tiers, and export, clip and render them."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    floor,
    format_string,
    octet_length,
    regexp_replace,
    split,
    substring_index,
    trunc,
)

from fieldstream.functions.legends import PRODUCT_LEGENDS, Legend
from fieldstream.functions.object_keys import PARTITION_YEAR
from fieldstream.operators import clipping, composites
from fieldstream.operators.object_store import plan_retiering, parse_image_keys
from fieldstream.operators.periods import between, filter_by_values
from fieldstream.parsing import spread
from fieldstream.scratch import Stage, staged, temporary_stages
from fieldstream.sources.archives import write_archives
from fieldstream.sources.files import list_files, write_files
from fieldstream.sources.rasters import decode_rasters
from fieldstream.sources.tasks import unescape_path
from fieldstream.sources.warehouse import Warehouse, get_partition_values
from fieldstream.tables import (
    AREAS,
    CLIPPED_RASTERS,
    COMPOSITES,
    OBJECTS,
    PARCELS,
    UNREADABLE_RASTERS,
)

ZIP_PATH_COLUMNS = ("tier", "area_name", "product_name", "zip_name")


def retier(warehouse: Warehouse, partition_year: int = PARTITION_YEAR) -> DataFrame:
    """Move each image to the tier for its date, keeping only its latest copy. Returns each object's `action`."""
    with warehouse.transaction() as transaction:
        objects = transaction.read(OBJECTS)
        plan = plan_retiering(objects, partition_year)
        # Join only the moves and drops. While they are small enough to broadcast, the image bytes aren't shuffled.
        changes = staged(plan.filter("action IN ('move', 'drop')"))
        retained = objects.join(changes, list(OBJECTS.key), "left").filter(
            "action IS DISTINCT FROM 'drop'"
        )
        retiered = retained.withColumn("tier", coalesce("target_tier", "tier"))
        transaction.replace(OBJECTS, retiered.select(OBJECTS.columns), in_ranges=True)
    return plan


def _zip_name(content_label: str) -> Column:
    return format_string(
        f"%s_%s_{content_label}_%s.zip", "area_name", "product_name", "tier"
    )


def export_archives(
    objects: DataFrame, folder: str, tier: str | None = None, prefix: str | None = None
) -> DataFrame:
    """Write the non-empty images as one zip per tier, area and product, under `<tier>/<area>/<product>/`.

    A zip has one member per date, so its size is bounded by the number of days. Returns one row per zip.
    """
    members = (
        parse_image_keys(objects, tier, prefix)
        .filter(octet_length("file_bytes") > 0)
        .withColumns(
            {
                "zip_name": _zip_name("images"),
                "member_name": substring_index("object_key", "/", -1),
            }
        )
    )
    return write_archives(members, folder, ZIP_PATH_COLUMNS).select(
        "area_name",
        "product_name",
        "tier",
        "zip_name",
        "members",
        "total_bytes",
        substring_index("first_member", ".", 1).cast("date").alias("first_date"),
        substring_index("last_member", ".", 1).cast("date").alias("last_date"),
        "content_md5",
    )


def export_files(
    objects: DataFrame, folder: str, tier: str | None = None, prefix: str | None = None
) -> DataFrame:
    """Write each non-empty image to `<tier>/<area>/<product>/<date>.tif`, for tools that expect a bucket layout.

    Names are escaped as described in `safe_name` and unescaped on import. Returns the objects in the folder after
    the export.
    """
    images = parse_image_keys(objects, tier, prefix).filter(
        octet_length("file_bytes") > 0
    )
    write_files(
        images, folder, concat(array("tier"), split("object_key", "/")), "file_bytes"
    )
    return list_files(objects.sparkSession, folder).select(
        substring_index(unescape_path("file_name"), "/", -3).alias("object_key"),
        regexp_replace(unescape_path("file_name"), r"(/[^/]+){3}\z", "").alias("tier"),
        "size_bytes",
    )


def _stage_rasters_and_spans(
    images: DataFrame,
    areas: DataFrame,
    parcels: DataFrame,
    stage: Stage,
    parcel_ids: Collection[int] | None = None,
) -> tuple[DataFrame, DataFrame]:
    images = spread(images, *OBJECTS.key)
    if parcel_ids is not None:
        parcels = parcels.filter(col("parcel_id").isin(list(parcel_ids)))
        images = images.join(
            areas.join(parcels, "area_id", "left_semi"), "area_name", "left_semi"
        )
    rasters = stage(decode_rasters(images.drop("modified_at")))
    return rasters, stage(clipping.parcel_spans(rasters, areas, parcels))


def clip_to_parcels(warehouse: Warehouse) -> DataFrame:
    """Store every raster clipped to its area's active parcels, and record unreadable rasters in a separate table.

    Returns pixel statistics per parcel and raster.
    """
    with temporary_stages(
        warehouse.spark
    ) as stage, warehouse.transaction() as transaction:
        objects, areas, parcels = map(transaction.read, (OBJECTS, AREAS, PARCELS))
        rasters, spans = _stage_rasters_and_spans(
            parse_image_keys(objects), areas, parcels, stage
        )
        transaction.replace(
            UNREADABLE_RASTERS,
            rasters.filter("error IS NOT NULL").select(UNREADABLE_RASTERS.columns),
        )
        transaction.replace(
            CLIPPED_RASTERS,
            clipping.clip_to_geotiffs(clipping.with_parcel_mask(rasters, spans)),
        )
        return staged(clipping.compute_parcel_statistics(rasters, spans))


def build_composites(warehouse: Warehouse, since: date | None = None) -> DataFrame:
    """Store a cloud-free composite for every month, or only from the month of `since` onwards.

    Unreadable rasters are recorded in a separate table. Returns the metadata of each composite.
    """
    with temporary_stages(
        warehouse.spark
    ) as stage, warehouse.transaction() as transaction:
        images = between(
            parse_image_keys(transaction.read(OBJECTS)),
            "image_date",
            since and since.replace(day=1),
            None,
        )
        images = spread(images, *OBJECTS.key).withColumn(
            "month", trunc("image_date", "month")
        )
        rasters = stage(decode_rasters(images))
        unreadable = rasters.filter("error IS NOT NULL").select(
            UNREADABLE_RASTERS.columns
        )
        transaction.insert_new(UNREADABLE_RASTERS, unreadable)
        merged = composites.monthly_composites(
            composites.deduplicate_rasters(rasters, stage)
        )
        return transaction.replace(
            COMPOSITES, merged, since and get_partition_values(COMPOSITES, rasters)
        ).drop("file_bytes")


def render_colour_images(
    objects: DataFrame,
    areas: DataFrame,
    parcels: DataFrame,
    folder: str,
    area_name: str | None = None,
    product_name: str | None = None,
    start: date | None = None,
    end: date | None = None,
    parcel_ids: Collection[int] | None = None,
    legends: Mapping[str, Legend] = PRODUCT_LEGENDS,
) -> DataFrame:
    """Render rasters with their product's legend and write them as zips.

    Rasters are clipped to the active parcels, limited to `parcel_ids` if given. There is one zip per tier, area and
    product, containing the legend plus a PNG and a world file per date. Returns one row per zip.
    """
    images = between(
        parse_image_keys(objects, prefix=area_name), "image_date", start, end
    )
    images = filter_by_values(images, area_name=area_name, product_name=product_name)
    with temporary_stages(objects.sparkSession) as stage:
        rasters, spans = _stage_rasters_and_spans(
            images, areas, parcels, stage, parcel_ids
        )
        files = clipping.colour_images(
            clipping.with_parcel_mask(rasters, spans), legends
        )
        zips = write_archives(
            files.withColumn("zip_name", _zip_name("colour")), folder, ZIP_PATH_COLUMNS
        )
    return zips.select(
        "area_name",
        "product_name",
        "tier",
        "zip_name",
        floor(col("members") / 2).alias("images"),
        "total_bytes",
        "content_md5",
    )
