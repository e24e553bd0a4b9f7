"""Load downloaded imagery: extract archives into the tiered object store and catalogue each image.

Loads are incremental, so their cost scales with the new downloads rather than the full history. Each archive is
validated once, and its images are recorded with their checksums. Deduplication runs on that metadata, and only the
latest copies that differ from the stored object are extracted. Objects and catalogue rows are committed in one
transaction. Corrupt archives and members with invalid names are quarantined as rejected payload parts and never fail
the load.
"""

import logging
from collections.abc import Iterable
from dataclasses import replace
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    format_string,
    isnull,
    lit,
    struct,
    substring_index,
)

from fieldstream.functions.object_keys import PARTITION_YEAR, object_key, tier_column
from fieldstream.functions.times import as_utc, utc_midnight
from fieldstream.operators import vendor
from fieldstream.operators.catalogue import (
    COPY_ORDER,
    PRODUCT_KEY,
    classify_image_outcomes,
)
from fieldstream.operators.keys import last_per_key
from fieldstream.operators.periods import between
from fieldstream.scratch import Stage, checkpoint_eagerly, temporary_stages
from fieldstream.session import run_concurrently
from fieldstream.sources.archives import extract_members
from fieldstream.sources.payloads import to_rejected_rows
from fieldstream.sources.warehouse import Transaction, Warehouse
from fieldstream.tables import (
    CATALOGUE,
    CHECKED_DOWNLOADS,
    DELIVERED_IMAGES,
    OBJECTS,
    PRODUCTS,
    REJECTED_PAYLOAD_PARTS,
    VALID_AREA_NAMES,
)

log = logging.getLogger(__name__)

# A scheduled run covers its run date and this many preceding days.
LOOK_BACK_DAYS = 10

# Join key between a download and its product.
_PRODUCT_NAME_KEY = ["area_id", "product_name"]
# Loads store each object with its checksum. The checksum is null for objects written by other means.
_OBJECTS_WITH_MD5 = replace(OBJECTS, schema=f"{OBJECTS.schema}, content_md5 string")


def load_date_range(
    warehouse: Warehouse,
    payloads: DataFrame,
    start: date,
    end: date,
    partition_year: int = PARTITION_YEAR,
) -> DataFrame:
    """Load every active area's images from `start` to `end`. Returns each image with its `outcome`."""
    start, end = _validate_date_range(start, end)
    with temporary_stages(warehouse.spark) as stage:
        return _load(
            warehouse,
            payloads,
            stage(vendor.get_active_area_products(payloads)),
            start,
            end,
            partition_year,
        )


def load_area(
    warehouse: Warehouse,
    payloads: DataFrame,
    area_name: str,
    start: date,
    end: date,
    partition_year: int = PARTITION_YEAR,
) -> DataFrame:
    """Load the images of the active area named `area_name`. Returns each image with its `outcome`.

    If the name is unknown or ambiguous, nothing is loaded, an error is logged, and all valid names are stored.
    """
    start, end = _validate_date_range(start, end)
    with temporary_stages(warehouse.spark) as stage:
        active_products = stage(vendor.get_active_area_products(payloads))
        area_products = active_products.filter(col("area_name") == area_name)
        if (match_count := area_products.select("area_id").distinct().count()) != 1:
            _store_valid_names(warehouse, active_products)
            message = "%d active areas are named %r; the valid names are in the table %s of %s"
            log.error(
                message, match_count, area_name, VALID_AREA_NAMES.name, warehouse.root
            )
            area_products = area_products.limit(0)
        return _load(warehouse, payloads, area_products, start, end, partition_year)


def load_last_ten_days(
    warehouse: Warehouse,
    payloads: DataFrame,
    run_date: date,
    partition_year: int = PARTITION_YEAR,
) -> DataFrame:
    """Run the scheduled load for `run_date` and the previous ten days, using downloads landed by the end of that day."""
    return backfill_runs(warehouse, payloads, [run_date], partition_year)


def backfill_runs(
    warehouse: Warehouse,
    payloads: DataFrame,
    run_dates: Iterable[date],
    partition_year: int = PARTITION_YEAR,
) -> DataFrame:
    """Run the scheduled load for each date in order, cataloguing only the images that earlier runs haven't.

    Each run is committed before the next starts. Returns, per run and product, the number of image dates seen and
    how many of them were inserted or ignored.
    """
    run_dates = sorted(set(run_dates))
    if not run_dates:
        raise ValueError("no run date given")
    run_results = []
    with temporary_stages(warehouse.spark) as stage:
        active_products = stage(vendor.get_active_area_products(payloads))
        for run_date in run_dates:
            landed_filter = col("landed_at") < as_utc(run_date + timedelta(days=1))
            start = run_date - timedelta(days=LOOK_BACK_DAYS)
            images = _load(
                warehouse,
                payloads,
                active_products,
                start,
                run_date,
                partition_year,
                landed_filter,
            )
            run_results.append(images.withColumn("run_date", lit(run_date)))
    is_inserted = col("outcome") == "inserted"
    return (
        reduce(DataFrame.union, run_results)
        .groupBy("run_date", *PRODUCT_KEY)
        .agg(
            count("*").alias("image_dates"),
            count_if(is_inserted).alias("inserted"),
            count_if(~is_inserted).alias("ignored"),
        )
    )


def _validate_date_range(start: date, end: date) -> tuple[date, date]:
    """Return the dates in ascending order. Raises `ValueError` if the range exceeds the vendor's request limit."""
    if abs(end - start).days > vendor.MAX_REQUEST_DAYS:
        raise ValueError(
            f"{start} and {end} are more than {vendor.MAX_REQUEST_DAYS} days apart"
        )
    return min(start, end), max(start, end)


def _store_valid_names(warehouse: Warehouse, active_products: DataFrame) -> None:
    id_bounds = [F.min("area_id").alias("area_id"), F.max("area_id").alias("last_id")]
    ids_by_name = (
        active_products.dropna(subset="area_name").groupBy("area_name").agg(*id_bounds)
    )
    with warehouse.transaction() as transaction:
        transaction.replace(
            VALID_AREA_NAMES, ids_by_name.filter("area_id = last_id").drop("last_id")
        )


def _load(
    warehouse: Warehouse,
    payloads: DataFrame,
    products: DataFrame,
    start: date,
    end: date,
    partition_year: int,
    landed_filter: Column | str = "true",
) -> DataFrame:
    """Load the downloads of `products` that match `landed_filter`. Returns each image with its `outcome`."""
    product_lookup = products.select(
        *_PRODUCT_NAME_KEY, "area_name", "product_id"
    ).dropna()
    with temporary_stages(
        warehouse.spark
    ) as stage, warehouse.transaction() as transaction:
        _validate_new_downloads(
            transaction, payloads.filter(landed_filter), product_lookup, stage
        )
        delivered = between(
            transaction.read(DELIVERED_IMAGES).filter(landed_filter),
            "image_date",
            start,
            end,
        )
        copies = delivered.join(product_lookup, _PRODUCT_NAME_KEY).withColumns(
            {
                "object_key": object_key("area_name", "product_name", "image_date"),
                "tier": tier_column("image_date", partition_year),
            }
        )
        days = [
            str(start + timedelta(days=offset))
            for offset in range((end - start).days + 1)
        ]
        images, _ = run_concurrently(
            warehouse.spark,
            lambda: _update_catalogue(transaction, copies, days),
            lambda: _upload_images(transaction, copies, days, payloads, stage),
        )
    return images


def _join_archive_payloads(
    staged_rows: DataFrame, payloads: DataFrame
) -> DataFrame | None:
    """Join the staged rows to their payloads, scanning only their id range. Returns None if there are no rows."""
    min_id, max_id = staged_rows.agg(F.min("payload_id"), F.max("payload_id")).first()
    return (
        None
        if min_id is None
        else between(payloads, "payload_id", min_id, max_id).join(
            staged_rows, "payload_id"
        )
    )


def _validate_new_downloads(
    transaction: Transaction, payloads: DataFrame, products: DataFrame, stage: Stage
) -> None:
    """Validate the unchecked archives of `products`, recording their images and quarantining invalid parts."""
    unchecked = payloads.join(
        transaction.read(CHECKED_DOWNLOADS), "payload_id", "left_anti"
    )
    new_ids = stage(
        vendor.filter_downloads_with_link(
            unchecked.join(products, _PRODUCT_NAME_KEY, "left_semi")
        ).select("payload_id")
    )
    if (downloads := _join_archive_payloads(new_ids, payloads)) is None:
        return
    archives = downloads.select(
        "payload_id", "landed_at", *_PRODUCT_NAME_KEY, "zip_bytes"
    ).dropna(subset="zip_bytes")
    members = stage(vendor.list_archive_members(archives))
    images = members.filter("outcome = 'ok'").select(DELIVERED_IMAGES.columns)
    rejected = to_rejected_rows(
        members.filter("outcome != 'ok'"),
        "download",
        "member_pos",
        "outcome",
        "member_name",
    )
    run_concurrently(
        transaction.spark,
        lambda: transaction.append(CHECKED_DOWNLOADS, new_ids),
        lambda: transaction.append(DELIVERED_IMAGES, images, in_ranges=True),
        lambda: transaction.append(REJECTED_PAYLOAD_PARTS, rejected),
    )


def _upload_images(
    transaction: Transaction,
    copies: DataFrame,
    days: list[str],
    payloads: DataFrame,
    stage: Stage,
) -> None:
    """Write the latest copy per key, unless its checksum matches the stored one. Only overwrites create revisions."""
    key = list(OBJECTS.key)
    latest = last_per_key(
        copies.select(*key, "content_md5", "landed_at", *COPY_ORDER), key, COPY_ORDER
    )
    in_date_range = substring_index("object_key", "/", -1).isin(
        [f"{day}.tif" for day in days]
    )
    objects = transaction.read(_OBJECTS_WITH_MD5).filter(in_date_range)
    stored_checksums = objects.select(*key, struct("content_md5").alias("stored"))
    changed = latest.join(stored_checksums, key, "left").filter(
        "stored.content_md5 IS DISTINCT FROM content_md5"
    )
    modified_at = col("landed_at").alias("modified_at")
    is_new = isnull("stored").alias("is_new")
    member = struct("member_pos", *key, modified_at, "content_md5", is_new)
    members_to_extract = stage(
        changed.groupBy("payload_id").agg(collect_list(member).alias("wanted"))
    )
    if (archives := _join_archive_payloads(members_to_extract, payloads)) is not None:
        uploads = stage(extract_members(archives))
        transaction.append(
            OBJECTS,
            uploads.filter("is_new").select(_OBJECTS_WITH_MD5.columns),
            in_ranges=True,
        )
        transaction.upsert(
            _OBJECTS_WITH_MD5,
            uploads.filter("NOT is_new").select(_OBJECTS_WITH_MD5.columns),
            in_ranges=True,
        )


def _update_catalogue(
    transaction: Transaction, copies: DataFrame, days: list[str]
) -> DataFrame:
    images = checkpoint_eagerly(
        classify_image_outcomes(
            copies, transaction.read(PRODUCTS), transaction.read(CATALOGUE, days)
        )
    )
    new_rows = images.filter("outcome = 'inserted'").select(
        *PRODUCT_KEY,
        utc_midnight("image_date").alias("date_time"),
        format_string('"%s"', "catalogue_etag").alias("image_etag"),
    )
    transaction.append(CATALOGUE, new_rows)
    return images
