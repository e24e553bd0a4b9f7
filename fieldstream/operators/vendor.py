"""Parse the imagery vendor's raw API responses into areas, products, download links and delivered images."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    datediff,
    format_string,
    greatest,
    least,
    lit,
    schema_of_variant,
    split,
    substring_index,
    try_element_at,
    when,
)

from fieldstream.functions.numbers import parse_integer
from fieldstream.functions.times import parse_compact_date
from fieldstream.operators.keys import first_per_key, last_per_key
from fieldstream.sources.archives import validate_archives
from fieldstream.sources.payloads import (
    ENTRY_ORDER,
    HTTP_OK,
    documents,
    entries,
    explode_entries,
    parse_entry_lists,
)

# The vendor rejects requests whose start and end dates are more than this many days apart.
MAX_REQUEST_DAYS = 12

DOWNLOAD_URL_TEMPLATE = "https://files.example/uc?id=%s&export=download"


def get_latest_areas(payloads: DataFrame) -> DataFrame:
    """Return the latest vendor record for each area: `area_id`, `area_name`, `area_title` and `active`."""
    areas = entries(payloads, "user").select(
        *ENTRY_ORDER,
        parse_integer("id").alias("area_id"),
        col("nombre").alias("area_name"),
        col("titulo").alias("area_title"),
        when(col("activo").isin("true", "false"), col("activo") == "true").alias(
            "active"
        ),
    )
    return last_per_key(areas.dropna(subset="area_id"), ["area_id"], ENTRY_ORDER).drop(
        *ENTRY_ORDER
    )


def get_latest_products(payloads: DataFrame) -> DataFrame:
    """Return the products in each area's latest response, deduplicated by id, keeping the first entry."""
    latest_responses = last_per_key(
        parse_entry_lists(payloads, "products"), ["area_id"], ["payload_id"]
    )
    products = explode_entries(latest_responses).select(
        "area_id",
        "entry_pos",
        parse_integer("id").alias("product_id"),
        col("nombre").alias("product_name"),
        col("titulo").alias("product_title"),
    )
    key_cols = ["area_id", "product_id"]
    return first_per_key(
        products.dropna(subset=key_cols), key_cols, ["entry_pos"]
    ).drop("entry_pos")


def get_active_area_products(payloads: DataFrame) -> DataFrame:
    """Left join active areas to their products. An area with no products gets one row with a null `product_id`."""
    return (
        get_latest_areas(payloads)
        .filter("active")
        .drop("active")
        .join(get_latest_products(payloads), "area_id", "left")
    )


def _download_link() -> Column:
    link = col("document.download_link")
    return when(schema_of_variant(link) == "STRING", link.try_cast("string"))


def resolve_download_links(
    payloads: DataFrame, url_template: str = DOWNLOAD_URL_TEMPLATE
) -> DataFrame:
    """Return each download request's date window, `outcome` and, if successful, the shared file's direct URL."""
    start = col("start_date")
    end = col("end_date")
    status = col("status")
    has_window = start.isNotNull() & end.isNotNull()
    requests = documents(payloads, "download").select(
        "payload_id",
        when(has_window, least(start, end)).alias("window_start"),
        when(has_window, greatest(start, end)).alias("window_end"),
        status,
        try_element_at(split(_download_link(), "/"), lit(-2)).alias("shared_id"),
    )
    window_days = datediff("window_end", "window_start")
    outcome = (
        when(window_days.isNull() | (window_days > MAX_REQUEST_DAYS), "bad_window")
        .when(status == 400, "no_data")
        .when(~status.eqNullSafe(HTTP_OK), "failed")
        .when(col("shared_id").isNull(), "no_link")
        .otherwise("ok")
    )
    is_ok = col("outcome") == "ok"
    return requests.withColumn("outcome", outcome).select(
        "payload_id",
        "window_start",
        "window_end",
        "outcome",
        when(is_ok, col("shared_id")).alias("file_id"),
        when(is_ok, format_string(url_template, "shared_id")).alias("download_url"),
    )


def filter_downloads_with_link(payloads: DataFrame) -> DataFrame:
    """Return the successful download responses that contain a link."""
    successful_responses = documents(
        payloads.filter(col("status") == HTTP_OK), "download"
    )
    return successful_responses.filter(_download_link().isNotNull()).drop("document")


def list_archive_members(downloads: DataFrame) -> DataFrame:
    """List the members of downloaded archives, with `image_date` parsed from the file name prefix.

    `outcome` is `ok`, `bad_name` if the name has no date, or `bad_archive` for a corrupt archive's single row.
    """
    members = validate_archives(downloads)
    outcome = (
        when(col("member_pos") == 0, "bad_archive")
        .when(col("image_date").isNull(), "bad_name")
        .otherwise("ok")
    )
    members_with_date = members.withColumn(
        "image_date", parse_compact_date(substring_index("member_name", ".", 1))
    )
    return members_with_date.withColumn("outcome", outcome)
