"""List parcels, and compute the changes from uploaded batches, edits and parcel sets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    floor,
    isnan,
    lit,
    max_by,
    struct,
    to_json,
    when,
)

from fieldstream.functions.geo import is_closed_ring, parse_polygon_points
from fieldstream.functions.numbers import finite_or_null, parse_decimal, zero_if_null
from fieldstream.functions.rules import first_violated_rule
from fieldstream.functions.times import parse_iso_date
from fieldstream.operators.keys import (
    first_per_key,
    flag_matches,
    flag_duplicates,
    last_per_key,
)
from fieldstream.operators.numbering import with_row_numbers
from fieldstream.parsing import with_columns_evaluated_once
from fieldstream.scratch import staged
from fieldstream.sources.payloads import (
    ENTRY_ORDER,
    documents,
    entries,
    explode_entries,
    parse_entry_lists,
)
from fieldstream.tables import PARCELS

# Parcel attributes provided by an upload, in addition to the code and outline.
ATTRIBUTE_COLUMNS = ("unit", "variety", "hectares")


def with_ring(parcels: DataFrame) -> DataFrame:
    """Add `ring` with the outline's [longitude, latitude] points, or null if it isn't a closed polygon."""
    parsed = with_columns_evaluated_once(
        parcels, {"ring": parse_polygon_points("outline")}
    )
    return parsed.withColumn("ring", when(is_closed_ring("ring"), col("ring")))


def get_active_outlines(parcels: DataFrame) -> DataFrame:
    """Return the active parcels that have a valid outline, with the parsed `ring` column."""
    return with_ring(parcels.filter("active")).filter(col("ring").isNotNull())


def paginate_parcels(
    parcels: DataFrame,
    page_size: int = 20,
    order_by: str = "hectares",
    descending: bool = True,
    include_inactive: bool = False,
) -> DataFrame:
    """Assign each parcel a 1-based page number and position within its area's listing.

    Nulls and NaNs sort last, and ties are broken by `parcel_id`.
    """
    if page_size < 1:
        raise ValueError("a page must hold at least one parcel")
    sort_value = col(order_by)
    if dict(parcels.dtypes)[order_by] in ("float", "double"):
        sort_value = when(~isnan(sort_value), sort_value)
    selected_parcels = parcels if include_inactive else parcels.filter("active")
    order_cols = [
        (desc_nulls_last if descending else asc_nulls_last)("value"),
        "parcel_id",
    ]
    row_index = col("row_no") - 1
    return with_row_numbers(
        selected_parcels.select("parcel_id", "area_id", sort_value.alias("value")),
        ["area_id"],
        order_cols,
    ).select(
        "parcel_id",
        "area_id",
        (floor(row_index / page_size) + 1).alias("page_no"),
        (row_index % page_size + 1).cast("int").alias("page_pos"),
        ceil(col("group_size") / page_size).alias("page_count"),
    )


def to_geojson_features(parcels: DataFrame) -> DataFrame:
    """Serialize each active parcel as a GeoJSON `feature`, with its position and its area's `feature_count`."""
    geometry = when(
        col("ring").isNotNull(),
        expr("struct('Polygon' AS type, array(ring) AS coordinates)"),
    )
    feature = struct(
        lit("Feature").alias("type"),
        col("parcel_id").alias("id"),
        geometry.alias("geometry"),
        struct(
            "code", "unit", "variety", finite_or_null("hectares").alias("hectares")
        ).alias("properties"),
    )
    return with_ring(
        with_row_numbers(parcels.filter("active"), ["area_id"], ["parcel_id"])
    ).select(
        "parcel_id",
        "area_id",
        col("row_no").alias("feature_pos"),
        col("group_size").alias("feature_count"),
        "ring",
        to_json(feature, {"ignoreNullFields": "false"}).alias("feature"),
    )


def _to_parcel_schema(raw_entries: DataFrame) -> DataFrame:
    return raw_entries.select(
        *ENTRY_ORDER,
        "area_id",
        col("id").alias("code"),
        col("unidad_01").alias("unit"),
        col("variedad").alias("variety"),
        parse_decimal("area").alias("hectares"),
        col("geometry").alias("outline"),
    )


def validate_batch_entries(payloads: DataFrame, parcels: DataFrame) -> DataFrame:
    """Validate the parcels in all uploaded batches, setting a rejection `reason` on invalid entries.

    Within an area, a code must not duplicate that of an active parcel or of any earlier batch entry.
    """
    key_cols = ["area_id", "code"]
    uploaded = _to_parcel_schema(entries(payloads, "parcel_batch"))
    existing_keys = staged(
        parcels.filter("active")
        .select(key_cols)
        .distinct()
        .join(uploaded.select(key_cols).distinct(), key_cols)
    )
    reason = coalesce(
        first_violated_rule(PARCELS, ["code", *ATTRIBUTE_COLUMNS]),
        when(col("code") == "", "code is empty")
        .when(col("in_use"), "code belongs to an active parcel")
        .when(col("repeated"), "code is repeated"),
    )
    flagged = flag_matches(
        flag_duplicates(uploaded, key_cols, ENTRY_ORDER, "repeated"),
        existing_keys,
        key_cols,
        "in_use",
    )
    return flagged.select(*uploaded.columns, reason.alias("reason"))


def validate_batches(
    payloads: DataFrame, validated_entries: DataFrame, areas: DataFrame
) -> DataFrame:
    """Return one row per batch, `accepted` if it parses, references an existing area and has no invalid entries."""
    batches = documents(payloads, "parcel_batch").select(
        "payload_id", "area_id", array_size("document").alias("size")
    )
    error_counts = validated_entries.groupBy("payload_id").agg(
        count("reason").alias("bad_entries")
    )
    entry_count = zero_if_null("size").cast("bigint")
    invalid_count = zero_if_null("bad_entries")
    is_accepted = col("size").isNotNull() & col("known_area") & (invalid_count == 0)
    return (
        flag_matches(batches, areas, ["area_id"], "known_area")
        .join(error_counts, "payload_id", "left")
        .select(
            "payload_id",
            "area_id",
            entry_count.alias("entries"),
            invalid_count.alias("bad_entries"),
            is_accepted.alias("accepted"),
            when(is_accepted, entry_count).otherwise(0).alias("parcels_added"),
        )
    )


def apply_parcel_edits(payloads: DataFrame, parcels: DataFrame) -> DataFrame:
    """Apply the uploaded edits and return all parcels, with the number of `edits` that matched each.

    An edit applies to the active parcels of one unit, and each field takes its latest non-null value. Edits are
    aggregated to one row per unit before the join with parcels.
    """
    edits = entries(payloads, "parcel_edits").select(
        "area_id",
        col("unidad_01").alias("unit"),
        struct(*ENTRY_ORDER).alias("position"),
        col("variedad").alias("variety"),
        parse_iso_date("fs").alias("sown_on"),
    )
    editable_cols = ("variety", "sown_on")
    latest_values = [
        max_by(name, when(col(name).isNotNull(), col("position"))).alias(name)
        for name in editable_cols
    ]
    unit_edits = edits.groupBy("area_id", "unit").agg(
        lit(True).alias("active"),
        struct(*latest_values).alias("edit"),
        count("*").alias("edits"),
    )
    return (
        parcels.join(unit_edits, ["area_id", "unit", "active"], "left")
        .withColumns({name: coalesce(f"edit.{name}", name) for name in editable_cols})
        .select(*parcels.columns, zero_if_null("edits").alias("edits"))
    )


def diff_parcel_sets(payloads: DataFrame, parcels: DataFrame) -> DataFrame:
    """Diff each area's active parcels against its latest uploaded set, assigning an `action` to each row.

    Parcels that match on code and outline get `update`, unmatched parcels get `deactivate`, and unmatched entries
    get `add`. A parcel whose outline changed is therefore deactivated and re-added, which preserves its history.
    """
    latest_sets = last_per_key(
        parse_entry_lists(payloads.filter("area_id IS NOT NULL"), "parcel_set"),
        ["area_id"],
        ["payload_id"],
    )
    uploaded = first_per_key(
        _to_parcel_schema(explode_entries(latest_sets)).dropna(subset="code"),
        ["area_id", "code"],
        ENTRY_ORDER,
    )
    existing = parcels.filter("active").join(latest_sets, "area_id", "left_semi")

    # A struct join key makes the comparison null-safe, so two null outlines match.
    join_key = struct("area_id", "code", "outline").alias("identity")
    new_df = uploaded.select(join_key, struct(*ATTRIBUTE_COLUMNS).alias("new"))
    old_df = existing.select(
        join_key, "parcel_id", struct(*ATTRIBUTE_COLUMNS).alias("old")
    )
    action = (
        when(col("old").isNull(), "add")
        .when(col("new").isNull(), "deactivate")
        .otherwise("update")
    )
    return (
        old_df.join(new_df, "identity", "full")
        .select(
            "identity",
            "parcel_id",
            action.alias("action"),
            coalesce("new", "old").alias("final"),
        )
        .select(
            "identity.area_id",
            "identity.code",
            "parcel_id",
            "action",
            "final.*",
            "identity.outline",
        )
    )
