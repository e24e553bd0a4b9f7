"""Maintenance and capacity planning for the station tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fieldstream.functions.times import TimestampLike
from fieldstream.jobs import readings, stations
from fieldstream.operators import growth
from fieldstream.plans.inputs import read_table
from fieldstream.scratch import new_scratch_path
from fieldstream.sources.warehouse import Warehouse
from fieldstream.tables import PAYLOADS, READINGS


def build_register_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the readings by day and return each partition's row, file and byte counts."""
    return readings.rebuild_readings(Warehouse.copy_of(spark, data_dir))


def store_growth_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily growth of the readings table and fit a linear trend."""
    return growth.fit_growth_trend(read_table(spark, data_dir, READINGS))


def volume_growth_study(
    spark: SparkSession, data_dir: str, station_id: int, first_day: date
) -> DataFrame:
    """Simulate a month of 57 stations from five days of one, and fit linear trends to the rows and bytes written."""
    target_warehouse = Warehouse(spark, new_scratch_path(spark, "volume-study"))
    return readings.volume_study(
        read_table(spark, data_dir, READINGS), target_warehouse, station_id, first_day
    )


def cascade_delete_stations(
    spark: SparkSession, data_dir: str, silent_since: TimestampLike
) -> DataFrame:
    """Delete the stations that have stopped reporting, cascading to their readings."""
    return stations.delete_retired_stations(
        Warehouse.copy_of(spark, data_dir), silent_since
    )


def load_local_station_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the local stations uploaded by farms."""
    return stations.load_local_stations(
        Warehouse.copy_of(spark, data_dir), read_table(spark, data_dir, PAYLOADS)
    )
