"""Apply uploads to the parcels table. Parcels are only ever soft-deleted, because records reference them."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fieldstream.operators import index_values
from fieldstream.operators import parcels as operators
from fieldstream.operators.numbering import with_sequential_ids
from fieldstream.operators.parcels import ATTRIBUTE_COLUMNS
from fieldstream.scratch import checkpoint_eagerly, staged
from fieldstream.sources.payloads import (
    ENTRY_ORDER,
    to_rejected_rows,
    find_unusable_payloads,
)
from fieldstream.sources.warehouse import Warehouse
from fieldstream.tables import AREAS, PARCELS, REJECTED_PAYLOAD_PARTS


def _build_new_parcels(
    uploaded: DataFrame, existing: DataFrame, order_by: tuple[str, ...]
) -> DataFrame:
    defaults = {
        "active": lit(True),
        "sown_on": lit(None).cast("date"),
        "station_id": lit(None).cast("bigint"),
    }
    return (
        with_sequential_ids(uploaded, existing, "parcel_id", order_by)
        .withColumns(defaults)
        .select(PARCELS.columns)
    )


def add_parcel_batches(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Insert the uploaded batches of parcels with new ids. A batch is rejected if any of its parcels is invalid.

    Invalid entries are quarantined as rejected payload parts, with their reason. Returns one row per batch.
    """
    kind = "parcel_batch"
    with warehouse.transaction() as transaction:
        existing = transaction.read(PARCELS)
        entries = checkpoint_eagerly(
            operators.validate_batch_entries(payloads, existing)
        )
        batches = checkpoint_eagerly(
            operators.validate_batches(payloads, entries, transaction.read(AREAS))
        )
        accepted = entries.join(batches.filter("accepted"), "payload_id", "left_semi")
        transaction.append(PARCELS, _build_new_parcels(accepted, existing, ENTRY_ORDER))
        rejected = to_rejected_rows(entries, kind, "entry_pos", "reason", "code")
        transaction.insert_new(
            REJECTED_PAYLOAD_PARTS,
            rejected.union(find_unusable_payloads(payloads, kind)),
        )
    return batches


def apply_edits(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Apply the uploaded unit-level edits. Returns every parcel, with the number of `edits` that matched it."""
    with warehouse.transaction() as transaction:
        return transaction.replace(
            PARCELS, operators.apply_parcel_edits(payloads, transaction.read(PARCELS))
        )


def sync_sets(
    warehouse: Warehouse, payloads: DataFrame, compare_only: bool = False
) -> DataFrame:
    """Sync each area's parcels with its latest uploaded set. With `compare_only`, compute the diff without writing.

    Returns one row per parcel to update, deactivate or add.
    """
    if compare_only:
        return operators.diff_parcel_sets(payloads, warehouse.read(PARCELS)).drop(
            "outline"
        )
    with warehouse.transaction() as transaction:
        existing = transaction.read(PARCELS)
        actions = checkpoint_eagerly(operators.diff_parcel_sets(payloads, existing))
        changes = actions.select(
            "parcel_id", *ATTRIBUTE_COLUMNS, (col("action") == "update").alias("active")
        )
        updated = existing.drop(*ATTRIBUTE_COLUMNS, "active").join(changes, "parcel_id")
        added = _build_new_parcels(
            actions.filter("action = 'add'"), existing, ("area_id", "code")
        )
        transaction.upsert(PARCELS, added.unionByName(updated))
    return actions.drop("outline")


def read_index_values(
    warehouse: Warehouse, payloads: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the parcels' latest delivered index values from `start` to `end`. Malformed CSV lines are quarantined."""
    lines = staged(index_values.parse_value_lines(payloads))
    values = index_values.get_latest_values(lines, start, end)
    with warehouse.transaction() as transaction:
        transaction.insert_new(
            REJECTED_PAYLOAD_PARTS,
            to_rejected_rows(lines, "values", "line_no", "reason", "line"),
        )
    return values
