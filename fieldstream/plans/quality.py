"""Data quality reports for sensors, the station network and table constraints."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fieldstream.operators import baselines, integrity, sensor_quality, station_network
from fieldstream.plans.inputs import read_table, read_tables
from fieldstream.tables import READINGS, STATIONS


def out_of_range_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored measurements that are outside their physically plausible range."""
    return sensor_quality.find_out_of_range_readings(
        read_table(spark, data_dir, READINGS)
    )


def daily_station_completeness(
    spark: SparkSession, data_dir: str, first_day: date, last_day: date
) -> DataFrame:
    """Count the 15-minute intervals that have a reading, per station and day."""
    return sensor_quality.compute_daily_completeness(
        *read_tables(spark, data_dir, STATIONS, READINGS), first_day, last_day
    )


def gap_filled_hourly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly temperatures with gaps of up to six hours filled."""
    return sensor_quality.gap_filled_hourly_temperature(
        read_table(spark, data_dir, READINGS)
    )


def hourly_temperature_anomalies(
    spark: SparkSession, data_dir: str, deviations: float = 2.0
) -> DataFrame:
    """Find hours whose temperature deviates strongly from the station's baseline."""
    return sensor_quality.hourly_temperature_anomalies(
        read_table(spark, data_dir, READINGS), deviations
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of two hours or more in which a temperature sensor reported a constant value."""
    return sensor_quality.stuck_sensor_runs(read_table(spark, data_dir, READINGS))


def clipped_temperature_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's baseline temperature and dispersion, excluding outliers."""
    return baselines.clipped_temperature_baseline(read_table(spark, data_dir, READINGS))


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a station's temperature is an outlier relative to its neighbours."""
    return station_network.find_temperature_outliers(
        *read_tables(spark, data_dir, STATIONS, READINGS)
    )


def station_backup_networks(
    spark: SparkSession, data_dir: str, radius_km: float = 20.0
) -> DataFrame:
    """Find networks of stations that are close enough to serve as backups for each other."""
    return station_network.find_backup_networks(
        read_table(spark, data_dir, STATIONS), radius_km
    )


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each foreign key for orphaned rows."""
    return integrity.audit_foreign_keys(partial(read_table, spark, data_dir))


def table_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each table for duplicate keys, missing required values and strings over the length limit."""
    return integrity.audit_constraints(partial(read_table, spark, data_dir))
