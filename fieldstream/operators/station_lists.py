"""Validation of uploaded station lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, schema_of_variant, when

from fieldstream.functions.geo import is_valid_coordinate, parse_point
from fieldstream.functions.numbers import parse_decimal, parse_integer
from fieldstream.functions.rules import first_violated_rule
from fieldstream.operators.keys import flag_matches, flag_duplicates
from fieldstream.sources.payloads import (
    ENTRY_ORDER,
    documents,
    entries,
    explode_entries,
)
from fieldstream.tables import STATIONS

LIST_ORDER = ("file_order", "entry_pos")


def validate_station_entries(files: DataFrame, stations: DataFrame) -> DataFrame:
    """Parse the entries of all uploaded station lists into typed columns and add the rejection `reason`, if any.

    An id must be a JSON integer that doesn't appear in `stations` or in any earlier entry.
    """
    is_integer = schema_of_variant("station_id") == "BIGINT"
    station_lists = documents(files, "station_list").selectExpr(
        "payload_id", "file_order", "document AS entries"
    )
    parsed = explode_entries(station_lists).select(
        "payload_id",
        *LIST_ORDER,
        when(is_integer, col("station_id").try_cast("bigint")).alias("station_id"),
        col("name").alias("station_name"),
        parse_decimal("latitude").alias("latitude"),
        parse_decimal("longitude").alias("longitude"),
        parse_decimal("altitude").try_cast("int").alias("altitude"),
        "stratum",
    )
    flagged = flag_matches(
        flag_duplicates(parsed, STATIONS.key, LIST_ORDER, "repeated"),
        stations,
        STATIONS.key,
        "stored",
    )
    duplicate_reason = when(col("stored"), "station_id is already stored").when(
        col("repeated"), "station_id is repeated"
    )
    return flagged.select(
        *parsed.columns,
        coalesce(first_violated_rule(STATIONS, parsed.columns), duplicate_reason).alias(
            "reason"
        ),
    )


def stop_at_first_failure(validated: DataFrame) -> DataFrame:
    """Add `outcome`: `loaded` before a file's first invalid entry, `failed` for that entry, and `skipped` after it."""
    first_failures = (
        validated.filter("reason IS NOT NULL")
        .groupBy("payload_id")
        .agg(F.min("entry_pos").alias("failed_at"))
    )
    position = col("entry_pos")
    failed_at = col("failed_at")
    outcome = (
        when(position == failed_at, "failed")
        .when(position > failed_at, "skipped")
        .otherwise("loaded")
    )
    return (
        validated.join(first_failures, "payload_id", "left")
        .withColumn("outcome", outcome)
        .drop("failed_at")
    )


def validate_local_stations(payloads: DataFrame) -> DataFrame:
    """Parse the entries of all local station uploads, including their coordinates, and add the validation `outcome`."""
    longitude, latitude = parse_point("geometry")
    outcome = (
        when(col("longitude").isNull(), "bad_point")
        .when(~is_valid_coordinate("longitude", "latitude"), "out_of_range")
        .when(col("local_id").isNull(), "no_id")
        .otherwise("loaded")
    )
    parsed = entries(payloads, "local_stations").select(
        *ENTRY_ORDER,
        parse_integer("identificador").alias("local_id"),
        col("nombre").alias("station_name"),
        longitude.alias("longitude"),
        latitude.alias("latitude"),
        "geometry",
    )
    return parsed.withColumn("outcome", outcome)
