"""Queries on areas, products and the image catalogue."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    floor,
    least,
    lit,
    lower,
    min_by,
    replace,
    sequence,
    sort_array,
    struct,
    when,
)

from fieldstream.functions.object_keys import object_key
from fieldstream.functions.times import TimestampLike, utc_day, utc_midnight
from fieldstream.operators.keys import flag_matches
from fieldstream.operators.periods import (
    filter_date_range,
    filter_time_range,
    filter_by_values,
)
from fieldstream.operators.vendor import MAX_REQUEST_DAYS
from fieldstream.tables import CATALOGUE

PRODUCT_KEY = ["area_id", "product_id"]

# Copies of an image are uploaded in delivery order.
COPY_ORDER = ("payload_id", "member_pos")


def unquoted_etag() -> Column:
    """Return the catalogue ETag without the double quotes added by the object store."""
    return replace("image_etag", lit('"'))


def area_documents(
    areas: DataFrame, products: DataFrame, area_id: int | None = None
) -> DataFrame:
    """Return all areas, or just `area_id`, with a `products` array sorted by id (empty if the area has none)."""
    products_by_area = products.groupBy("area_id").agg(
        sort_array(collect_list(struct("product_id", "product_name"))).alias("products")
    )
    documents = filter_by_values(areas, area_id=area_id).join(
        products_by_area, "area_id", "left"
    )
    return documents.withColumn("products", coalesce("products", array()))


def product_listing(
    areas: DataFrame,
    products: DataFrame,
    area_id: int | None = None,
    product_id: int | None = None,
) -> DataFrame:
    """Return products with their area name. Pass both ids to look up a single product."""
    return filter_by_values(products, area_id=area_id, product_id=product_id).join(
        areas, "area_id"
    )


def image_etags(
    catalogue: DataFrame,
    start: TimestampLike,
    end: TimestampLike,
    area_id: int | None = None,
    product_id: int | None = None,
) -> DataFrame:
    """Return each product's image ETags in the time range, as stored and newest first."""
    return (
        filter_time_range(
            filter_by_values(catalogue, area_id=area_id, product_id=product_id),
            start,
            end,
        )
        .groupBy(PRODUCT_KEY)
        .agg(
            count("*").alias("images"),
            sort_array(collect_list(struct("date_time", "image_etag")), asc=False)[
                "image_etag"
            ].alias("etags"),
        )
    )


def find_duplicate_deliveries(catalogue: DataFrame) -> DataFrame:
    """Find ETags that appear on multiple dates for one product, meaning the vendor redelivered the same image."""
    return (
        catalogue.groupBy(*PRODUCT_KEY, lower(unquoted_etag()).alias("etag"))
        .agg(
            count("*").alias("copies"),
            F.min("date_time").alias("first_time"),
            F.max("date_time").alias("last_time"),
        )
        .filter("copies > 1")
    )


def plan_backfill(
    products: DataFrame, catalogue: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Split the date range into the longest windows the vendor accepts, and return those where a product has no image.

    Products are requested by name, so those with a null name are excluded.
    """
    window_days = MAX_REQUEST_DAYS + 1
    covered_windows = filter_date_range(catalogue, first_day, last_day).select(
        *PRODUCT_KEY,
        floor(datediff(utc_day("date_time"), lit(first_day)) / window_days)
        .cast("int")
        .alias("window"),
    )
    window_index = explode(
        sequence(lit(0), lit((last_day - first_day).days // window_days))
    )
    window_start = date_add(lit(first_day), col("window") * window_days)
    return (
        products.dropna(subset="product_name")
        .withColumn("window", window_index)
        .join(covered_windows.distinct(), [*PRODUCT_KEY, "window"], "left_anti")
        .select(
            *PRODUCT_KEY,
            window_start.alias("window_start"),
            least(date_add(window_start, MAX_REQUEST_DAYS), lit(last_day)).alias(
                "window_end"
            ),
            "product_name",
        )
    )


def with_object_key(
    catalogue: DataFrame, areas: DataFrame, products: DataFrame
) -> DataFrame:
    """Add each catalogue row's `object_key`, which is null if the area or product name is unknown."""
    with_names = catalogue.join(product_listing(areas, products), PRODUCT_KEY, "left")
    key = object_key("area_name", "product_name", utc_day("date_time"))
    return with_names.select(*catalogue.columns, key.alias("object_key"))


def classify_image_outcomes(
    copies: DataFrame, products: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return one row per delivered image, with the `outcome` of cataloguing it.

    The outcome is `known` if the image is already catalogued, else `unlisted` if its product is not in `products`,
    else `inserted`. Uploads overwrite objects, but catalogue rows are insert-only. `object_etag` therefore comes from
    the last copy across all products sharing the object key, and `catalogue_etag` from the product's own first copy.
    """
    images = copies.groupBy(*PRODUCT_KEY, "image_date", "object_key", "tier").agg(
        F.max(struct(*COPY_ORDER, "content_md5")).alias("last_copy"),
        min_by("content_md5", struct(*COPY_ORDER)).alias("first_etag"),
    )
    images = images.withColumn(
        "object_etag",
        F.max("last_copy").over(Window.partitionBy("object_key"))["content_md5"],
    )
    is_known = col("image_etag").isNotNull()
    is_listed = col("listed")
    return (
        flag_matches(images, products, PRODUCT_KEY, "listed")
        .withColumn("date_time", utc_midnight("image_date"))
        .join(catalogue, list(CATALOGUE.key), "left")
        .select(
            *PRODUCT_KEY,
            "image_date",
            "object_key",
            "tier",
            "object_etag",
            when(is_known, "known")
            .when(is_listed, "inserted")
            .otherwise("unlisted")
            .alias("outcome"),
            when(is_known, unquoted_etag())
            .when(is_listed, col("first_etag"))
            .alias("catalogue_etag"),
        )
    )
