"""Validation and loading of station report rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from fieldstream.functions.times import utc_day
from fieldstream.jobs import readings
from fieldstream.jobs.daily_summary import build_daily_summary
from fieldstream.operators import reports
from fieldstream.operators.rollups import with_mean_temperature
from fieldstream.parsing import spread
from fieldstream.plans.inputs import read_table
from fieldstream.scratch import new_scratch_path, staged
from fieldstream.sources.exports import write_csv
from fieldstream.sources.warehouse import Warehouse
from fieldstream.tables import DAILY_SUMMARY, READINGS, REPORT_ROWS, STATIONS


def _read_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, REPORT_ROWS), *REPORT_ROWS.key)


def _read_resolved_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.resolve_lines(
        _read_report_lines(spark, data_dir), read_table(spark, data_dir, STATIONS)
    )


def report_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the report lines with an invalid timestamp or an unknown station."""
    rejected_df = readings.quarantine_reports(
        Warehouse.copy_of(spark, data_dir), _read_report_lines(spark, data_dir)
    )
    return rejected_df.select(
        "file_name", "line_no", "estacion", "fecha", "bad_time", "unknown_station"
    )


def report_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how a load would handle the lines of each report file."""
    return reports.audit_report_files(
        _read_resolved_lines(spark, data_dir), read_table(spark, data_dir, READINGS)
    )


def report_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank, unparsable and numeric values in each numeric report column."""
    return reports.profile_columns(_read_report_lines(spark, data_dir))


def repeated_report_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate reading keys in the reports and count the distinct versions of each."""
    return reports.find_duplicate_keys(_read_resolved_lines(spark, data_dir))


def approx_report_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily and cumulative counts of distinct readings in the reports."""
    return reports.estimate_volume(_read_report_lines(spark, data_dir))


def merge_report_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrections from re-exported reports into the stored readings and return the changes."""
    return readings.merge_corrections(
        Warehouse.copy_of(spark, data_dir), _read_report_lines(spark, data_dir)
    )


def refresh_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary, load the reports and return the station-days refreshed by the load."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    build_daily_summary(warehouse)
    inserted_df = readings.load_reports(warehouse, _read_report_lines(spark, data_dir))
    insert_counts_df = inserted_df.groupBy(
        "station_id", utc_day("date_time").alias("day")
    ).agg(count("*").alias("added"))
    refreshed_df = with_mean_temperature(warehouse.read(DAILY_SUMMARY)).join(
        insert_counts_df, ["station_id", "day"]
    )
    return refreshed_df.select(
        "station_id", "day", "added", "readings", "avg_temp", "total_precip"
    )


def export_daily_climate(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Aggregate the reports into the vendor's daily climate table and export it as CSV partitioned by station."""
    daily_climate_df = staged(
        reports.daily_climate(_read_resolved_lines(spark, data_dir))
    )
    write_csv(
        daily_climate_df,
        folder or new_scratch_path(spark, "daily-climate"),
        split_by=["station_id"],
        order=["local_day"],
    )
    return daily_climate_df
