"""Load and edit farm records."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fieldstream.operators import records as operators
from fieldstream.scratch import checkpoint_eagerly, staged
from fieldstream.session import run_concurrently
from fieldstream.sources.warehouse import Warehouse
from fieldstream.tables import (
    FIELD_RECORDS,
    PARCEL_RECORDS,
    PARCELS,
    RECORDS_BY_KIND,
    REJECTED_RECORDS,
)


def load_records(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Insert uploaded records into the table for their kind, skipping duplicates and quarantining invalid records.

    Harvests are unique per parcel and season, and irrigations per parcel and date. Returns every record with its
    `outcome`.
    """
    with warehouse.transaction() as transaction:
        validated = checkpoint_eagerly(
            operators.validate_records(records, transaction.read(PARCELS))
        )
        existing = reduce(
            DataFrame.union, map(transaction.read, RECORDS_BY_KIND.values())
        )
        classified = staged(operators.with_load_outcome(validated, existing))
        new_records = classified.filter("outcome = 'inserted'").select(
            FIELD_RECORDS.columns
        )
        insert_tasks = [
            partial(transaction.append, table, new_records.filter(col("kind") == kind))
            for kind, table in RECORDS_BY_KIND.items()
        ]
        quarantine_task = partial(
            transaction.insert_new,
            REJECTED_RECORDS,
            validated.filter("reason IS NOT NULL"),
        )
        run_concurrently(warehouse.spark, *insert_tasks, quarantine_task)
    return classified.select(
        "record_id", "kind", "parcel_id", "outcome", "kept_record_id"
    )


def fan_out(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Insert a copy of each unit-level record for every active parcel in its unit. Returns the newly inserted rows."""
    with warehouse.transaction() as transaction:
        parcel_records = operators.fan_out_unit_records(
            records, transaction.read(PARCELS)
        )
        return transaction.insert_new(PARCEL_RECORDS, parcel_records)


def apply_edits(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Apply the uploaded updates and deletes to the farm records. Returns each record's `outcome` and amount."""
    with warehouse.transaction() as transaction:
        edited = checkpoint_eagerly(
            operators.apply_record_edits(payloads, transaction.read(FIELD_RECORDS))
        )
        transaction.replace(
            FIELD_RECORDS, edited.filter("outcome != 'deleted'").drop("outcome")
        )
    return edited.select("record_id", "outcome", "amount")
