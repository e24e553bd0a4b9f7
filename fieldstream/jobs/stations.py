"""Load and delete stations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from fieldstream.functions.times import TimestampLike, as_utc
from fieldstream.jobs.maintenance import cascade_delete
from fieldstream.operators import station_lists
from fieldstream.operators.numbering import with_sequential_ids
from fieldstream.operators.weather import build_station_directory
from fieldstream.scratch import checkpoint_eagerly, staged, temporary_stages
from fieldstream.session import run_concurrently
from fieldstream.sources.files import read_uploaded_documents
from fieldstream.sources.payloads import (
    to_rejected_rows,
    documents,
    find_unusable_payloads,
)
from fieldstream.sources.warehouse import Warehouse
from fieldstream.tables import (
    LOCAL_STATIONS,
    READINGS,
    REJECTED_PAYLOAD_PARTS,
    STATIONS,
)


def load_station_lists(warehouse: Warehouse, folder: str) -> DataFrame:
    """Insert the stations from a folder of JSON lists. Each file is loaded up to its first invalid entry.

    Failed entries and the names of unreadable files are quarantined as rejected payload parts. Returns every entry
    with its `outcome`.
    """
    kind = "station_list"
    with temporary_stages(
        warehouse.spark
    ) as stage, warehouse.transaction() as transaction:
        files = stage(read_uploaded_documents(warehouse.spark, folder, kind))
        stations = transaction.read(STATIONS)
        validated = station_lists.validate_station_entries(files, stations)
        entries = checkpoint_eagerly(station_lists.stop_at_first_failure(validated))
        loaded = entries.filter("outcome = 'loaded'").drop("reason", "outcome")
        failed = to_rejected_rows(
            entries.filter("outcome = 'failed'"),
            kind,
            "entry_pos",
            "reason",
            "station_name",
        )
        unreadable = documents(files, kind).filter("document IS NULL")
        rejected = failed.union(
            to_rejected_rows(
                unreadable, kind, lit(0), lit("unreadable"), "file_order.file_name"
            )
        )
        run_concurrently(
            warehouse.spark,
            lambda: transaction.append(
                STATIONS,
                with_sequential_ids(
                    loaded, stations, "entry_no", station_lists.LIST_ORDER
                ),
            ),
            lambda: transaction.insert_new(REJECTED_PAYLOAD_PARTS, rejected),
        )
    return entries.drop("reason", "file_order")


def load_local_stations(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Insert the uploaded local stations that have an id and a valid point geometry, and quarantine the rest.

    Returns every entry with its `outcome`.
    """
    kind = "local_stations"
    is_loaded = col("outcome") == "loaded"
    entries = checkpoint_eagerly(station_lists.validate_local_stations(payloads))
    with warehouse.transaction() as transaction:
        transaction.insert_new(
            LOCAL_STATIONS, entries.filter(is_loaded).select(LOCAL_STATIONS.columns)
        )
        rejected = to_rejected_rows(
            entries.filter(~is_loaded), kind, "entry_pos", "outcome", "geometry"
        )
        transaction.insert_new(
            REJECTED_PAYLOAD_PARTS,
            rejected.union(find_unusable_payloads(payloads, kind)),
        )
    return entries.drop("geometry")


def delete_retired_stations(
    warehouse: Warehouse, inactive_since: TimestampLike
) -> DataFrame:
    """Delete the stations that have no reading at or after `inactive_since`, along with all their readings.

    Returns every station with a `deleted` flag and its reading counts before and after the delete.
    """
    with warehouse.transaction() as transaction:
        is_active = col("last_reading") >= as_utc(inactive_since)
        stations = staged(
            build_station_directory(
                transaction.read(STATIONS), transaction.read(READINGS)
            ).select(
                "station_id",
                (~is_active.eqNullSafe(True)).alias("deleted"),
                col("readings").alias("readings_before"),
            )
        )
        cascade_delete(transaction, STATIONS, stations.filter("deleted"))
    return stations.withColumn(
        "readings_after", when(col("deleted"), 0).otherwise(col("readings_before"))
    )
