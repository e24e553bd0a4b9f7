"""Weather reports over the stored readings."""

from pyspark.sql import DataFrame, SparkSession

from fieldstream.functions.times import TimestampLike
from fieldstream.operators import weather
from fieldstream.plans.inputs import read_table, read_tables
from fieldstream.tables import READINGS, STATIONS


def station_registers_in_range(
    spark: SparkSession,
    data_dir: str,
    station_id: int,
    start: TimestampLike,
    end: TimestampLike,
) -> DataFrame:
    """Return one station's readings in a time range, oldest first."""
    return weather.get_station_readings(
        *read_tables(spark, data_dir, READINGS, STATIONS), station_id, start, end
    )


def daily_temperature_and_rain(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike,
    end: TimestampLike,
    station_id: int | None = None,
) -> DataFrame:
    """Compute mean temperature and total rainfall per station and day."""
    return weather.daily_temperature_and_rain(
        read_table(spark, data_dir, READINGS), start, end, station_id
    )


def hourly_temperature_last_day(
    spark: SparkSession, data_dir: str, now: TimestampLike | None = None
) -> DataFrame:
    """Compute mean temperature per station and hour over the 24 hours up to `now`."""
    return weather.hourly_temperature_last_day(
        read_table(spark, data_dir, READINGS), now
    )


def daily_extremes(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike,
    end: TimestampLike,
    station_id: int | None = None,
) -> DataFrame:
    """Compute temperature, wind and radiation extremes per station and day."""
    return weather.daily_extremes(
        read_table(spark, data_dir, READINGS), start, end, station_id
    )


def hourly_station_comparison(
    spark: SparkSession, data_dir: str, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Compare hourly mean temperatures across all stations."""
    return weather.compare_stations_hourly(
        read_table(spark, data_dir, READINGS), start, end
    )


def weekly_precipitation(
    spark: SparkSession, data_dir: str, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Compute total rainfall per station and week."""
    return weather.weekly_precipitation(
        read_table(spark, data_dir, READINGS), start, end
    )


def latest_reading_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each station."""
    return weather.get_latest_readings(read_table(spark, data_dir, READINGS))


def hourly_heat_index(
    spark: SparkSession, data_dir: str, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Compute the mean heat index per station and hour."""
    return weather.hourly_heat_index(read_table(spark, data_dir, READINGS), start, end)


def temperature_humidity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between temperature and humidity for each station."""
    return weather.correlate_temperature_humidity(read_table(spark, data_dir, READINGS))


def station_directory(
    spark: SparkSession, data_dir: str, station_id: int | None = None
) -> DataFrame:
    """List the stations with a summary of each one's reading history."""
    return weather.build_station_directory(
        *read_tables(spark, data_dir, STATIONS, READINGS), station_id
    )


def stratum_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily temperature and rainfall by altitude stratum."""
    return weather.aggregate_daily_weather_by_stratum(
        *read_tables(spark, data_dir, STATIONS, READINGS)
    )


def rolling_rain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling weekly and monthly rainfall totals and dry spell length per station and day."""
    return weather.rolling_rain_totals(read_table(spark, data_dir, READINGS))


def temperature_altitude_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the daily lapse rate (the decrease in temperature with altitude)."""
    return weather.fit_temperature_altitude(
        *read_tables(spark, data_dir, STATIONS, READINGS)
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly percentiles of the main measures for each station."""
    return weather.estimate_monthly_quantiles(read_table(spark, data_dir, READINGS))
