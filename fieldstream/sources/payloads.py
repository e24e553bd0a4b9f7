"""Parsing of raw payloads: the imagery vendor's API responses and user uploads.

Scalar fields are declared as strings and cast later. This accepts numbers sent as strings, and a malformed
field becomes null instead of making the whole document unparsable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, posexplode, when

from fieldstream.functions.columns import ColumnOrName, to_column
from fieldstream.functions.documents import parse_json_strict
from fieldstream.parsing import with_columns_evaluated_once

HTTP_OK = 200

# Later payloads, and later entries within a payload, supersede earlier ones.
ENTRY_ORDER = ("payload_id", "entry_pos")

_PARCELS_SCHEMA = "array<struct<id:string, unidad_01:string, variedad:string, area:string, geometry:string>>"
BODY_SCHEMAS = {
    "user": "struct<areas:array<struct<id:string, nombre:string, titulo:string, activo:string>>>",
    "products": "array<struct<id:string, nombre:string, titulo:string>>",
    "download": "struct<download_link:variant>",
    "dates": "array<struct<fecha:string, porcentajes:array<string>, rangos:array<string>, nubes:string>>",
    "station_list": (
        "array<struct<station_id:variant, name:string, latitude:string, longitude:string, altitude:string, "
        "stratum:string>>"
    ),
    "local_stations": "array<struct<identificador:string, nombre:string, geometry:string>>",
    "parcel_set": _PARCELS_SCHEMA,
    "parcel_batch": _PARCELS_SCHEMA,
    "parcel_edits": "array<struct<unidad_01:string, variedad:string, fs:string>>",
    "record_updates": "array<struct<id:string, cantidad:string>>",
    "record_deletes": "array<struct<id:string>>",
}

# Payload kinds that are vendor API responses and therefore have an HTTP status.
VENDOR_KINDS = ("user", "products", "download", "dates", "values")


def documents(payloads_df: DataFrame, kind: str) -> DataFrame:
    """Return all payloads of the given kind with the body parsed into `document`, which is null if parsing fails."""
    return with_columns_evaluated_once(
        payloads_df.filter(col("kind") == kind), {"document": _parse_body(kind)}
    )


def _parse_body(kind: str) -> Column:
    """Parse the JSON body. For `user` responses, return only the `areas` array."""
    parsed_body = parse_json_strict("body", BODY_SCHEMAS[kind])
    return parsed_body["areas"] if kind == "user" else parsed_body


def parse_entry_lists(payloads_df: DataFrame, kind: str) -> DataFrame:
    """Return the successful, parsable payloads of the given kind, each with its `entries` array."""
    if kind in VENDOR_KINDS:
        payloads_df = payloads_df.filter(col("status") == HTTP_OK)
    entry_lists_df = documents(payloads_df, kind).selectExpr(
        "payload_id", "area_id", "product_name", "document AS entries"
    )
    return entry_lists_df.filter(col("entries").isNotNull())


def explode_entries(entry_lists_df: DataFrame) -> DataFrame:
    """Explode `entries` into rows containing the other columns, a 1-based `entry_pos` and the entry's fields."""
    other_cols = [name for name in entry_lists_df.columns if name != "entries"]
    exploded_df = entry_lists_df.select(
        *other_cols, posexplode("entries").alias("entry_pos", "entry")
    )
    return exploded_df.select(
        *other_cols, (col("entry_pos") + 1).alias("entry_pos"), "entry.*"
    )


def entries(payloads_df: DataFrame, kind: str) -> DataFrame:
    """Return one row per entry in the successful, parsable payloads of the given kind."""
    return explode_entries(parse_entry_lists(payloads_df, kind))


def to_rejected_rows(
    df: DataFrame,
    kind: str,
    position: ColumnOrName,
    reason: ColumnOrName,
    content: ColumnOrName,
) -> DataFrame:
    """Project rows with a non-null `reason` onto the schema of the rejected payload parts table."""
    return df.select(
        lit(kind).alias("kind"),
        "payload_id",
        to_column(position).alias("position"),
        to_column(reason).alias("reason"),
        to_column(content).alias("content"),
    ).filter(col("reason").isNotNull())


def find_unusable_payloads(payloads_df: DataFrame, *kinds: str) -> DataFrame:
    """Return rejected rows for payloads of the given kinds with a failed request or an unparsable body."""
    request_failed = col("kind").isin(*VENDOR_KINDS) & ~col("status").eqNullSafe(
        HTTP_OK
    )
    reason = when(request_failed, "failed_request")
    for kind in kinds:
        reason = reason.when(
            (col("kind") == kind) & _parse_body(kind).isNull(), "unreadable"
        )
    flagged_df = with_columns_evaluated_once(
        payloads_df.filter(col("kind").isin(*kinds)), {"reason": reason}
    )
    return flagged_df.dropna(subset="reason").selectExpr(
        "kind", "payload_id", "0 AS position", "reason", "body AS content"
    )
