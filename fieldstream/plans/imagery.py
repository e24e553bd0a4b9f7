"""Plans for satellite imagery: vendor responses, image loads, the catalogue and the object store."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fieldstream.functions.object_keys import PARTITION_YEAR
from fieldstream.functions.times import TimestampLike
from fieldstream.jobs import (
    areas,
    image_loads,
    image_store,
    render_orders,
    tiered_store,
)
from fieldstream.operators import catalogue, object_store, vendor
from fieldstream.plans.inputs import read_table, read_tables, read_tier
from fieldstream.scratch import new_scratch_path
from fieldstream.sources.payloads import BODY_SCHEMAS, find_unusable_payloads
from fieldstream.sources.warehouse import Warehouse
from fieldstream.tables import (
    AREAS,
    CATALOGUE,
    LEGENDS,
    OBJECTS,
    PARCELS,
    PAYLOADS,
    PRODUCTS,
    RENDER_REQUESTS,
)


def _setup_warehouse_and_payloads(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, DataFrame]:
    return Warehouse.copy_of(spark, data_dir), read_table(spark, data_dir, PAYLOADS)


def _read_keyed_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.with_object_key(
        *read_tables(spark, data_dir, CATALOGUE, AREAS, PRODUCTS)
    )


def imagery_work_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products of the vendor's active areas, which are the items an imagery load requests."""
    return vendor.get_active_area_products(
        read_table(spark, data_dir, PAYLOADS)
    ).dropna(subset="product_id")


def unusable_payload_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw JSON payloads that all jobs skip because the request failed or the body cannot be parsed."""
    unusable_payloads = find_unusable_payloads(
        read_table(spark, data_dir, PAYLOADS), *BODY_SCHEMAS
    )
    return unusable_payloads.select("payload_id", "kind", "reason")


def resolve_download_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and direct download URL of each imagery request."""
    return vendor.resolve_download_links(read_table(spark, data_dir, PAYLOADS))


def archive_member_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of all downloaded archives with their date, size and checksum."""
    downloads = read_table(spark, data_dir, PAYLOADS).filter(
        "kind = 'download' AND zip_bytes IS NOT NULL"
    )
    return vendor.list_archive_members(
        downloads.select("payload_id", "zip_bytes")
    ).select(
        "payload_id",
        "member_pos",
        "member_name",
        "image_date",
        "size_bytes",
        "content_md5",
        "outcome",
    )


def refresh_area_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the vendor's new areas and products and return the full list."""
    return areas.refresh_areas(*_setup_warehouse_and_payloads(spark, data_dir))


def cascade_delete_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the areas deactivated by the vendor, cascading to their products and catalogue rows."""
    return areas.delete_inactive_areas(*_setup_warehouse_and_payloads(spark, data_dir))


def load_images_date_range(
    spark: SparkSession, data_dir: str, start: date, end: date
) -> DataFrame:
    """Store and catalogue the images of all active areas within a date range."""
    return image_loads.load_date_range(
        *_setup_warehouse_and_payloads(spark, data_dir), start, end
    )


def load_images_for_area(
    spark: SparkSession, data_dir: str, area_name: str, start: date, end: date
) -> DataFrame:
    """Store and catalogue the images of one area within a date range."""
    return image_loads.load_area(
        *_setup_warehouse_and_payloads(spark, data_dir), area_name, start, end
    )


def load_images_last_ten_days(
    spark: SparkSession, data_dir: str, run_dates: Collection[date]
) -> DataFrame:
    """Run the scheduled ten-day imagery loads sequentially and count the images catalogued by each run."""
    return image_loads.backfill_runs(
        *_setup_warehouse_and_payloads(spark, data_dir), run_dates
    )


def area_product_documents(
    spark: SparkSession, data_dir: str, area_id: int | None = None
) -> DataFrame:
    """Return one row per area with its products nested."""
    return catalogue.area_documents(
        *read_tables(spark, data_dir, AREAS, PRODUCTS), area_id
    )


def product_listing(
    spark: SparkSession,
    data_dir: str,
    area_id: int | None = None,
    product_id: int | None = None,
) -> DataFrame:
    """List products with their area names."""
    return catalogue.product_listing(
        *read_tables(spark, data_dir, AREAS, PRODUCTS), area_id, product_id
    )


def image_etags_in_range(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike,
    end: TimestampLike,
    area_id: int | None = None,
    product_id: int | None = None,
) -> DataFrame:
    """Return the ETags of each product's images within a time range, newest first."""
    return catalogue.image_etags(
        read_table(spark, data_dir, CATALOGUE), start, end, area_id, product_id
    )


def repeated_image_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate images that the vendor delivered for more than one date."""
    return catalogue.find_duplicate_deliveries(read_table(spark, data_dir, CATALOGUE))


def plan_image_backfill(
    spark: SparkSession, data_dir: str, first_day: date, last_day: date
) -> DataFrame:
    """List the vendor requests needed to backfill gaps in the catalogue."""
    return catalogue.plan_backfill(
        *read_tables(spark, data_dir, PRODUCTS, CATALOGUE), first_day, last_day
    )


def fetch_catalogued_images(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the bytes of the catalogued images to a Parquet table and report which images were found."""
    fetched_images = object_store.fetch_images(
        _read_keyed_catalogue(spark, data_dir), read_table(spark, data_dir, OBJECTS)
    )
    folder = str(folder or new_scratch_path(spark, "fetched-images"))
    fetched_images.write.parquet(folder)
    return spark.read.schema(fetched_images.schema).parquet(folder).drop("file_bytes")


def fetch_one_image(
    spark: SparkSession,
    data_dir: str,
    area_name: str,
    product_name: str,
    days: Collection[date],
    partition_year: int = PARTITION_YEAR,
    folder: str | None = None,
) -> DataFrame:
    """Download a product's image for each date from that date's storage tier and report which were found."""
    folder = folder or new_scratch_path(spark, "downloads")
    tier_reader = partial(read_tier, spark, data_dir)
    return tiered_store.download_images(
        tier_reader, area_name, product_name, days, folder, partition_year
    )


def image_date_inventory(
    spark: SparkSession,
    data_dir: str,
    tier: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """List the image dates available in the object store per tier, area and product."""
    return object_store.list_image_dates(
        read_table(spark, data_dir, OBJECTS), tier, prefix
    )


def reconcile_catalogue_and_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the catalogue with the object store, reporting matches and mismatches."""
    return object_store.reconcile_catalogue(
        _read_keyed_catalogue(spark, data_dir), read_table(spark, data_dir, OBJECTS)
    )


def retier_image_store(
    spark: SparkSession, data_dir: str, partition_year: int = PARTITION_YEAR
) -> DataFrame:
    """Move images dated before `partition_year` to the cold tier and all others to the hot tier."""
    return image_store.retier(Warehouse.copy_of(spark, data_dir), partition_year)


def build_tiered_image_store(
    spark: SparkSession,
    data_dir: str,
    hot: str | None = None,
    cold: str | None = None,
    catalogue_folder: str | None = None,
) -> DataFrame:
    """Write hot images, cold images and the catalogue to separate paths and return statistics per tier and day."""
    output_paths = [
        path or new_scratch_path(spark, "image-store")
        for path in (hot, cold, catalogue_folder)
    ]
    return tiered_store.TieredStore.at(spark, *output_paths).build(
        *read_tables(spark, data_dir, OBJECTS, CATALOGUE)
    )


def export_image_archives(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the images as one zip archive per area, product and tier."""
    folder = folder or new_scratch_path(spark, "image-archives")
    return image_store.export_archives(read_table(spark, data_dir, OBJECTS), folder)


def export_image_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the images as individual files in one folder per tier and list the resulting folder contents."""
    folder = folder or new_scratch_path(spark, "image-files")
    return image_store.export_files(read_table(spark, data_dir, OBJECTS), folder)


def clip_rasters_to_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each raster to the parcels in its area and compute pixel statistics per parcel."""
    return image_store.clip_to_parcels(Warehouse.copy_of(spark, data_dir))


def monthly_clear_composites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly cloud-free raster composites and report any remaining cloud gaps."""
    return image_store.build_composites(Warehouse.copy_of(spark, data_dir))


def render_parcel_colour_images(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    parcel_ids: Collection[int] | None = None,
) -> DataFrame:
    """Render each raster's parcels with the product's colour map and export the images as zip archives."""
    folder = folder or new_scratch_path(spark, "colour-images")
    tables = read_tables(spark, data_dir, OBJECTS, AREAS, PARCELS)
    return image_store.render_colour_images(*tables, folder, parcel_ids=parcel_ids)


def render_requested_images(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Render each request's parcels as colour images in a zip archive and return each request's outcome."""
    tables = read_tables(
        spark, data_dir, RENDER_REQUESTS, LEGENDS, OBJECTS, AREAS, PARCELS
    )
    return render_orders.render_orders(
        *tables, folder or new_scratch_path(spark, "ordered-images")
    )
