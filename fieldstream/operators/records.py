"""Farm records: harvests, irrigations, operations and lab results. Rows sharing a record id are exact duplicates."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    max_by,
    nullif,
    struct,
    unix_date,
    when,
)

from fieldstream.functions.numbers import parse_decimal, parse_integer
from fieldstream.operators.keys import flag_matches
from fieldstream.operators.periods import filter_by_values
from fieldstream.scratch import staged
from fieldstream.sources.payloads import ENTRY_ORDER, entries
from fieldstream.tables import FIELD_RECORDS, RECORDS_BY_KIND


def join_parcels(records: DataFrame, parcels: DataFrame) -> DataFrame:
    """Deduplicate records and inner join them to their parcels, taking `area_id` and `unit` from the parcel."""
    return records.drop("area_id", "unit").distinct().join(parcels, "parcel_id")


def filter_records(
    records: DataFrame,
    parcels: DataFrame,
    one_of: Mapping[str, Collection] | None = None,
    between: Mapping[str, tuple] | None = None,
) -> DataFrame:
    """Return the records that match every filter on record or parcel columns.

    `one_of` maps a column to its allowed values; `between` maps it to inclusive lower and upper bounds. Null and NaN
    never match a filter.
    """
    filtered = join_parcels(records, parcels)
    for name, values in (one_of or {}).items():
        filtered = filtered.filter(col(name).isin(list(values)))
    for name, (lower_bound, upper_bound) in (between or {}).items():
        filtered = filtered.filter(col(name).between(lower_bound, upper_bound))
    return filtered


def prepare_records_for_export(
    records: DataFrame,
    parcels: DataFrame,
    area_id: int | None = None,
    parcel_id: int | None = None,
    kind: str | None = None,
) -> DataFrame:
    """Return parcel records with the parcel's code. Empty strings become null, as CSV can't distinguish the two."""
    filtered = filter_by_values(
        join_parcels(records, parcels), area_id=area_id, parcel_id=parcel_id, kind=kind
    )
    return filtered.withColumns(
        {name: nullif(col(name), lit("")) for name in ("code", "kind", "note")}
    ).select(
        "record_id",
        "area_id",
        "parcel_id",
        "code",
        "kind",
        "season",
        "record_date",
        "amount",
        "note",
    )


def fan_out_unit_records(records: DataFrame, parcels: DataFrame) -> DataFrame:
    """Copy each unit-level record to every active parcel of that unit. Amounts are not divided."""
    unit_records = (
        records.filter("parcel_id IS NULL AND unit IS NOT NULL")
        .drop("parcel_id")
        .distinct()
    )
    active_parcels = parcels.filter("active").select("area_id", "unit", "parcel_id")
    return unit_records.join(active_parcels, ["area_id", "unit"]).select(
        FIELD_RECORDS.columns
    )


def _dedup_key() -> Column:
    """Build the deduplication key: parcel, kind, and season (harvests) or date (irrigations). Null otherwise."""
    kind = col("kind")
    period = when(kind == "harvest", col("season")).when(
        kind == "irrigation", unix_date("record_date")
    )
    return when(period.isNotNull(), struct("parcel_id", "kind", period.alias("period")))


def validate_records(records: DataFrame, parcels: DataFrame) -> DataFrame:
    """Deduplicate records and add the rejection `reason`: `no_parcel`, `invalid`, or null for valid records."""
    kind = col("kind")
    has_period = when(kind == "harvest", col("season").isNotNull()).otherwise(
        col("record_date").isNotNull()
    )
    reason = when(~col("has_parcel"), "no_parcel").when(
        ~(kind.isin(*RECORDS_BY_KIND) & has_period), "invalid"
    )
    flagged = flag_matches(records.distinct(), parcels, ["parcel_id"], "has_parcel")
    return flagged.select(*FIELD_RECORDS.columns, reason.alias("reason"))


def with_load_outcome(validated: DataFrame, stored: DataFrame) -> DataFrame:
    """Add the `outcome` of loading validated records into `stored`, and the `kept_record_id`.

    Among records with the same deduplication key, a stored record takes precedence, then the lowest id; the rest
    are marked as duplicates. A record whose id is already stored is also a duplicate.
    """
    incoming = flag_matches(validated, stored, ["record_id"], "is_stored")
    incoming = incoming.withColumn(
        "occasion", when(col("reason").isNull(), _dedup_key())
    )
    candidates = incoming.select("occasion", "record_id", "is_stored").union(
        stored.select(_dedup_key(), "record_id", lit(True))
    )
    min_stored_id = F.min(when(col("is_stored"), col("record_id")))
    canonical_ids = staged(
        candidates.dropna(subset="occasion")
        .groupBy("occasion")
        .agg(
            coalesce(min_stored_id, F.min("record_id")).alias("winner"),
            count("*").alias("contenders"),
        )
        .filter("contenders > 1")
    )
    resolved = incoming.join(canonical_ids, "occasion", "left").withColumn(
        "winner", coalesce("winner", "record_id")
    )
    is_duplicate = col("is_stored") | (col("winner") != col("record_id"))
    return resolved.select(
        *FIELD_RECORDS.columns,
        coalesce("reason", when(is_duplicate, "duplicate").otherwise("inserted")).alias(
            "outcome"
        ),
        when(col("reason").isNull(), col("winner")).alias("kept_record_id"),
    )


def apply_record_edits(payloads: DataFrame, records: DataFrame) -> DataFrame:
    """Apply uploaded updates and deletes, returning each record once with its final `amount` and `outcome`.

    The last update with an amount wins, and a delete overrides all updates. Edits to unknown ids are ignored.
    """
    record_id = parse_integer("id").alias("record_id")
    updates = (
        entries(payloads, "record_updates")
        .select(
            record_id,
            struct(*ENTRY_ORDER).alias("position"),
            parse_decimal("cantidad").alias("new_amount"),
        )
        .dropna()
    )
    deletes = entries(payloads, "record_deletes").select(
        record_id, lit(True).alias("deleted")
    )
    edits = (
        updates.unionByName(deletes, allowMissingColumns=True)
        .groupBy("record_id")
        .agg(
            max_by("new_amount", "position").alias("new_amount"),
            bool_or("deleted").alias("deleted"),
        )
    )
    is_deleted = col("deleted")
    is_updated = col("new_amount").isNotNull()
    return (
        records.distinct()
        .join(edits, "record_id", "left")
        .withColumn(
            "amount", when(is_deleted, None).otherwise(coalesce("new_amount", "amount"))
        )
        .withColumn(
            "outcome",
            when(is_deleted, "deleted")
            .when(is_updated, "updated")
            .otherwise("unchanged"),
        )
        .drop("new_amount", "deleted")
    )
