"""Queries on stored image objects. Binary content is reduced to sizes or checksums before shuffling where possible."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lit,
    lower,
    md5,
    octet_length,
    row_number,
    sort_array,
    when,
)

from fieldstream.functions.object_keys import (
    PARTITION_YEAR,
    parse_object_key,
    object_key,
    tier_column,
    tier_for_date,
)
from fieldstream.functions.times import utc_day
from fieldstream.operators.catalogue import unquoted_etag
from fieldstream.operators.periods import filter_by_values
from fieldstream.scratch import staged
from fieldstream.tables import CATALOGUE, OBJECTS


def parse_image_keys(
    objects: DataFrame, tier: str | None = None, prefix: str | None = None
) -> DataFrame:
    """Parse object keys into `area_name`, `product_name` and `image_date`, dropping objects with malformed keys."""
    if prefix:
        objects = objects.filter(col("object_key").startswith(prefix))
    return (
        filter_by_values(objects, tier=tier)
        .withColumns(parse_object_key("object_key"))
        .filter(col("image_date").isNotNull())
    )


def list_image_dates(
    objects: DataFrame, tier: str | None = None, prefix: str | None = None
) -> DataFrame:
    """List the available image dates per tier, area and product.

    Dates are unique within a group, so the size of each collected array is bounded by the date range.
    """
    return (
        parse_image_keys(objects, tier, prefix)
        .select(
            "tier",
            "area_name",
            "product_name",
            "image_date",
            octet_length("file_bytes").alias("size"),
        )
        .groupBy("tier", "area_name", "product_name")
        .agg(
            count("*").alias("images"),
            F.sum("size").alias("total_bytes"),
            sort_array(collect_list("image_date")).alias("image_dates"),
        )
    )


def find_image(
    objects: DataFrame,
    area_name: str,
    product_name: str,
    image_date: date,
    partition_year: int = PARTITION_YEAR,
) -> DataFrame:
    """Look up an image's object in the storage tier for its date. Return an empty DataFrame if it is not found."""
    key = object_key(lit(area_name), lit(product_name), lit(image_date))
    return objects.filter(
        (col("object_key") == key)
        & (col("tier") == tier_for_date(image_date, partition_year))
    )


def fetch_images(
    keyed_catalogue: DataFrame, objects: DataFrame, partition_year: int = PARTITION_YEAR
) -> DataFrame:
    """Join each catalogue row to its object's bytes, if the object exists in the storage tier for its date.

    The requested keys are staged so that Spark knows their size and can broadcast a small set instead of
    shuffling the object store. Missing objects are identified by an anti join on the keys alone.
    """
    join_keys = list(OBJECTS.key)
    tier = tier_column(utc_day("date_time"), partition_year).alias("tier")
    requested = staged(keyed_catalogue.select(*CATALOGUE.key, "object_key", tier))
    matched = objects.select(*join_keys, "file_bytes").join(requested, join_keys)
    return matched.unionByName(
        requested.join(matched.select(join_keys), join_keys, "left_anti"),
        allowMissingColumns=True,
    ).select(
        *CATALOGUE.key,
        *OBJECTS.key,
        col("file_bytes").isNotNull().alias("found"),
        octet_length("file_bytes").cast("bigint").alias("size_bytes"),
        md5("file_bytes").alias("content_md5"),
        "file_bytes",
    )


def reconcile_catalogue(keyed_catalogue: DataFrame, objects: DataFrame) -> DataFrame:
    """Reconcile the catalogue against objects in all tiers, assigning a `finding` to each matched or unmatched row.

    A match is `unverifiable` if its ETag is not a plain MD5, as is the case for multipart uploads.
    """
    checksums = objects.select(*OBJECTS.key, md5("file_bytes").alias("content_md5"))
    # Keep null keys out of the join: they never match and would skew it by all going to one task.
    has_key = col("object_key").isNotNull()
    joined = keyed_catalogue.filter(has_key).join(checksums, "object_key", "full")
    etag = lower(unquoted_etag())
    finding = (
        when(col("content_md5").isNull(), "missing_object")
        .when(etag.isNull(), "uncatalogued")
        .when(~etag.rlike(r"^[0-9a-f]{32}\z"), "unverifiable")
        .when(etag == col("content_md5"), "ok")
        .otherwise("content_differs")
    )
    combined = joined.unionByName(
        keyed_catalogue.filter(~has_key), allowMissingColumns=True
    )
    return combined.select(*CATALOGUE.key, *OBJECTS.key, finding.alias("finding"))


def plan_retiering(
    objects: DataFrame, partition_year: int = PARTITION_YEAR
) -> DataFrame:
    """Assign each object a `target_tier` and an `action` (keep, move, drop or ignore) without reading its bytes.

    Only the latest copy of an image is retained. Ties prefer the copy already in the target tier, then the first
    tier by name.
    """
    copies = objects.select(
        *OBJECTS.key,
        "modified_at",
        tier_column(parse_object_key("object_key")["image_date"], partition_year).alias(
            "target_tier"
        ),
    )
    is_wrong_tier = col("tier") != col("target_tier")
    # A key has at most one copy per tier, so the window partitions are small.
    dedup_window = Window.partitionBy("object_key").orderBy(
        desc("modified_at"), is_wrong_tier, "tier"
    )
    action = (
        when(col("target_tier").isNull(), "ignore")
        .when(row_number().over(dedup_window) > 1, "drop")
        .when(is_wrong_tier, "move")
        .otherwise("keep")
    )
    return copies.select(*OBJECTS.key, "target_tier", action.alias("action"))
