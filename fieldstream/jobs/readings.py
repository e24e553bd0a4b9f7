"""Load station reports into the readings table, and measure the table's storage usage."""

from datetime import date

from pyspark.sql import DataFrame

from fieldstream.jobs.daily_summary import refresh_daily_summary
from fieldstream.jobs.maintenance import compact
from fieldstream.operators import growth, reports
from fieldstream.operators.reports import REPORT_TIME_ZONE
from fieldstream.scratch import checkpoint_eagerly, temporary_stages
from fieldstream.session import run_concurrently
from fieldstream.sources.reports import read_report_csv, read_report_workbooks
from fieldstream.sources.warehouse import Warehouse
from fieldstream.tables import READINGS, REJECTED_REPORT_ROWS, STATIONS


def load_report_folder(
    warehouse: Warehouse,
    folder: str,
    time_zone: str = REPORT_TIME_ZONE,
    workbooks: bool = False,
) -> DataFrame:
    """Load a folder of CSV reports, or of the original workbooks, into the readings table."""
    read_reports = read_report_workbooks if workbooks else read_report_csv
    return load_reports(warehouse, read_reports(warehouse.spark, folder), time_zone)


def load_reports(
    warehouse: Warehouse, lines: DataFrame, time_zone: str = REPORT_TIME_ZONE
) -> DataFrame:
    """Insert new readings, and quarantine the lines with an unknown station or an invalid timestamp.

    Lines for the same reading are deduplicated by keeping the first in full, without merging values. Returns the
    inserted readings with their source file and line.
    """
    with temporary_stages(
        warehouse.spark
    ) as stage, warehouse.transaction() as transaction:
        resolved = stage(
            reports.resolve_lines(lines, transaction.read(STATIONS), time_zone)
        )
        inserted, _ = run_concurrently(
            warehouse.spark,
            lambda: transaction.insert_new(
                READINGS, reports.get_first_reported(resolved)
            ),
            lambda: transaction.insert_new(
                REJECTED_REPORT_ROWS, reports.get_rejected_lines(resolved)
            ),
        )
        refresh_daily_summary(transaction, inserted)
    return inserted


def quarantine_reports(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Quarantine the lines that a load would reject, without loading the valid ones. Returns all rejected lines."""
    with warehouse.transaction() as transaction:
        rejected = checkpoint_eagerly(
            reports.get_rejected_lines(
                reports.resolve_lines(lines, transaction.read(STATIONS))
            )
        )
        transaction.insert_new(REJECTED_REPORT_ROWS, rejected)
    return rejected


def merge_corrections(
    warehouse: Warehouse, lines: DataFrame, time_zone: str = REPORT_TIME_ZONE
) -> DataFrame:
    """Upsert re-exported reports, replacing stored values with the numeric values from each reading's last line.

    Only new or changed readings are written. They are returned with the `action` taken. Invalid lines and files
    are quarantined.
    """
    with temporary_stages(
        warehouse.spark
    ) as stage, warehouse.transaction() as transaction:
        resolved = stage(
            reports.resolve_lines(lines, transaction.read(STATIONS), time_zone)
        )
        changed = checkpoint_eagerly(
            reports.compute_corrections(
                reports.get_last_reported(resolved), transaction.read(READINGS)
            )
        )
        transaction.insert_new(
            REJECTED_REPORT_ROWS, reports.get_rejected_lines(resolved)
        )
        transaction.append(READINGS, changed.filter("action = 'inserted'"))
        transaction.upsert(READINGS, changed.filter("action = 'updated'"))
        refresh_daily_summary(transaction, changed)
    return changed


def rebuild_readings(warehouse: Warehouse) -> DataFrame:
    """Rewrite the readings partitioned by day and sorted by station and time. Returns storage statistics per day."""
    return growth.compute_daily_storage_stats(compact(warehouse, READINGS))


def volume_study(
    readings: DataFrame,
    target: Warehouse,
    station_id: int,
    first_day: date,
    sample_days: int = 5,
    repeats: int = 6,
    stations: int = 57,
) -> DataFrame:
    """Estimate storage needs by replaying one station's sample days for a whole network into `target`.

    Each iteration loads one day, which maps to one partition. All iterations can therefore be written in a single
    job, and the table size after each is the running total of the partition sizes.
    """
    with target.transaction() as transaction:
        if transaction.has(READINGS):
            raise ValueError("the study needs a warehouse without readings")
        replayed = growth.replay_sample(
            readings, station_id, first_day, sample_days, repeats, stations
        )
        written = transaction.append(READINGS, replayed, in_ranges=True)
    return growth.fit_volume_trends(
        growth.compute_daily_storage_stats(written), first_day, sample_days * repeats
    )
