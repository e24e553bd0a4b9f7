"""Weather analytics over station readings.

Time buckets are in UTC and weeks start on Monday. Time ranges are inclusive at both ends. Aggregates ignore null,
NaN and infinite values, and return null if no valid values remain.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    covar_pop,
    datediff,
    desc,
    inline_outer,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    max_by,
    regr_intercept,
    regr_slope,
    signum,
    stddev_pop,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from fieldstream.functions.measures import is_plausible
from fieldstream.functions.numbers import finite_or_null, zero_if_null
from fieldstream.functions.times import (
    TimestampLike,
    as_utc,
    utc_day,
    utc_hour,
    week_start,
)
from fieldstream.operators.periods import filter_time_range, filter_by_values
from fieldstream.tables import MEASURES

QUANTILE_MEASURES = ("temperature", "relative_humidity", "radiation", "wind_speed")
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def _day() -> Column:
    return utc_day("date_time").alias("day")


def compute_hourly_mean(
    readings: DataFrame, measure: str, output_col: str
) -> DataFrame:
    """Compute the mean of `measure` per `station_id` and `hour_start`, as `output_col`."""
    by_hour = readings.groupBy("station_id", utc_hour("date_time").alias("hour_start"))
    return by_hour.agg(avg(finite_or_null(measure)).alias(output_col))


def get_station_readings(
    readings: DataFrame,
    stations: DataFrame,
    station_id: int,
    start: TimestampLike,
    end: TimestampLike,
) -> DataFrame:
    """Return one station's raw readings with the station name, oldest first."""
    # Safe to broadcast: station ids are unique, so this has at most one row.
    name_lookup = broadcast(
        filter_by_values(stations, station_id=station_id).select(
            "station_id", "station_name"
        )
    )
    return (
        filter_time_range(readings.filter(col("station_id") == station_id), start, end)
        .join(name_lookup, "station_id", "left")
        .select("station_id", "date_time", "station_name", *MEASURES)
        .orderBy("date_time")
    )


def daily_temperature_and_rain(
    readings: DataFrame,
    start: TimestampLike,
    end: TimestampLike,
    station_id: int | None = None,
) -> DataFrame:
    """Compute mean temperature and total rainfall per station and day, newest day first."""
    filtered_readings = filter_time_range(
        filter_by_values(readings, station_id=station_id), start, end
    )
    return (
        _aggregate_station_days(filtered_readings)
        .drop("readings")
        .orderBy(desc("day"), "station_id")
    )


def _aggregate_station_days(readings: DataFrame) -> DataFrame:
    return readings.groupBy("station_id", _day()).agg(
        count("*").alias("readings"),
        avg(finite_or_null("temperature")).alias("avg_temp"),
        F.sum(finite_or_null("precipitation")).alias("total_precip"),
    )


def daily_extremes(
    readings: DataFrame,
    start: TimestampLike,
    end: TimestampLike,
    station_id: int | None = None,
) -> DataFrame:
    """Compute max and min temperature, max wind speed and min radiation per station and day, newest day first."""
    return (
        filter_time_range(filter_by_values(readings, station_id=station_id), start, end)
        .groupBy("station_id", _day())
        .agg(
            F.max(finite_or_null("temperature")).alias("max_temp"),
            F.min(finite_or_null("temperature")).alias("min_temp"),
            F.max(finite_or_null("wind_speed")).alias("max_wind_speed"),
            F.min(finite_or_null("radiation")).alias("min_radiation"),
        )
        .orderBy(desc("day"), "station_id")
    )


def hourly_temperature_last_day(
    readings: DataFrame, now: TimestampLike | None = None
) -> DataFrame:
    """Compute mean temperature per station and hour, starting 24 hours before `now`, newest hour first."""
    since = as_utc(now or datetime.now(UTC)) - timedelta(days=1)
    hourly_means = compute_hourly_mean(
        filter_time_range(readings, since, None), "temperature", "avg_temp"
    )
    return hourly_means.withColumnRenamed("hour_start", "bucket").orderBy(
        desc("bucket"), "station_id"
    )


def compare_stations_hourly(
    readings: DataFrame, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Compute mean temperature per hour and station, sorted by hour and then station for comparison."""
    hourly_means = compute_hourly_mean(
        filter_time_range(readings, start, end), "temperature", "avg_temp"
    )
    return hourly_means.select("hour_start", "station_id", "avg_temp").orderBy(
        "hour_start", "station_id"
    )


def hourly_heat_index(
    readings: DataFrame, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Compute the mean heat index per station and hour, oldest hour first."""
    hourly_means = compute_hourly_mean(
        filter_time_range(readings, start, end), "heat_index", "avg_heat_index"
    )
    return hourly_means.orderBy("hour_start", "station_id")


def weekly_rain(readings: DataFrame) -> DataFrame:
    """Compute `total_precip` per `station_id` and `week_start`."""
    by_week = readings.groupBy(
        "station_id", week_start(utc_day("date_time")).alias("week_start")
    )
    return by_week.agg(F.sum(finite_or_null("precipitation")).alias("total_precip"))


def weekly_precipitation(
    readings: DataFrame, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Compute total rainfall within the time range per station and week, newest week first."""
    return weekly_rain(filter_time_range(readings, start, end)).orderBy(
        desc("week_start"), "station_id"
    )


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return each station's latest raw reading. Missing values are not forward-filled from older readings."""
    return readings.groupBy("station_id").agg(
        F.max("date_time").alias("date_time"),
        max_by("temperature", "date_time").alias("last_temp"),
        max_by("wind_speed", "date_time").alias("last_wind_speed"),
        max_by("precipitation", "date_time").alias("last_precip"),
    )


def correlate_temperature_humidity(readings: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of temperature and humidity per station; null if either is constant."""
    is_complete_pair = (
        finite_or_null("temperature").isNotNull()
        & finite_or_null("relative_humidity").isNotNull()
    )
    pairs = readings.select(
        "station_id",
        when(is_complete_pair, col("temperature")).alias("x"),
        when(is_complete_pair, col("relative_humidity")).alias("y"),
    )
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    # Avoid `corr`, which raises a division-by-zero error when a stuck sensor has zero variance.
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    return pairs.groupBy("station_id").agg(
        count("x").alias("pairs"),
        when(both_vary, signum(pearson) * least(F.abs(pearson), lit(1.0))).alias(
            "correlation"
        ),
    )


def build_station_directory(
    stations: DataFrame, readings: DataFrame, station_id: int | None = None
) -> DataFrame:
    """List stations with the count and time span of their readings, optionally filtered by `station_id`."""
    reading_stats = readings.groupBy("station_id").agg(
        count("*").alias("readings"),
        F.min("date_time").alias("first_reading"),
        F.max("date_time").alias("last_reading"),
    )
    filtered_stations = filter_by_values(stations, station_id=station_id).drop(
        "entry_no"
    )
    return filtered_stations.join(reading_stats, "station_id", "left").withColumn(
        "readings", zero_if_null("readings")
    )


def aggregate_daily_weather_by_stratum(
    stations: DataFrame, readings: DataFrame
) -> DataFrame:
    """Aggregate daily temperature and rainfall per altitude stratum.

    Stations are weighted equally, regardless of how often they report.
    """
    station_strata = stations.select(
        "station_id", coalesce("stratum", lit("unknown")).alias("stratum")
    )
    return (
        _aggregate_station_days(readings)
        .join(station_strata, "station_id")
        .groupBy("stratum", "day")
        .agg(
            count("*").alias("station_count"),
            F.sum("readings").alias("readings"),
            avg(finite_or_null("avg_temp")).alias("avg_temp"),
            avg(finite_or_null("total_precip")).alias("avg_precip"),
        )
    )


def rolling_rain_totals(readings: DataFrame) -> DataFrame:
    """Compute rainfall over the last 1, 7 and 30 calendar days, and days since it last rained, per station and day."""
    daily_rain = readings.groupBy("station_id", _day()).agg(
        F.sum(finite_or_null("precipitation")).alias("rain_1d"),
        (F.max(finite_or_null("precipitation")) > 0).alias("rained"),
    )
    # The input is pre-aggregated to one row per day, so high-frequency stations don't skew the window partitions.
    station_window = Window.partitionBy("station_id").orderBy("day_no")
    last_rain_day = F.max(when(col("rained"), col("day"))).over(station_window)
    return daily_rain.withColumn("day_no", unix_date("day")).select(
        "station_id",
        "day",
        "rain_1d",
        F.sum("rain_1d").over(station_window.rangeBetween(-6, 0)).alias("rain_7d"),
        F.sum("rain_1d").over(station_window.rangeBetween(-29, 0)).alias("rain_30d"),
        datediff("day", last_rain_day).alias("days_since_rain"),
    )


def fit_temperature_altitude(stations: DataFrame, readings: DataFrame) -> DataFrame:
    """Estimate the daily lapse rate by least-squares regression of station mean temperature on altitude."""
    daily_means = (
        readings.filter(is_plausible("temperature"))
        .groupBy("station_id", _day())
        .agg(avg("temperature").alias("mean_temp"))
    )
    return (
        daily_means.join(
            stations.select("station_id", (col("altitude") / 1000).alias("km")),
            "station_id",
        )
        .groupBy("day")
        .agg(
            count("*").alias("station_count"),
            when(F.min("km") < F.max("km"), regr_slope("mean_temp", "km")).alias(
                "degrees_per_km"
            ),
            when(F.min("km") < F.max("km"), regr_intercept("mean_temp", "km")).alias(
                "sea_level_temp"
            ),
        )
    )


def estimate_monthly_quantiles(
    readings: DataFrame, sketch_size: int = 1000
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of `QUANTILE_MEASURES` per station and month.

    Each estimate is an observed value taken from a KLL sketch. At the default sketch size, the normalized rank
    error is within 0.3% with high probability, regardless of the number of values in the month.
    """
    month = trunc(utc_day("date_time"), "month").alias("month_start")
    summaries = [
        struct(
            lit(measure).alias("measure"),
            count(finite_or_null(measure)).alias("value_count"),
            kll_sketch_agg_double(finite_or_null(measure), sketch_size).alias("sketch"),
        )
        for measure in QUANTILE_MEASURES
    ]
    estimates = {
        name: kll_sketch_get_quantile_double("sketch", lit(rank))
        for name, rank in QUANTILES.items()
    }
    return (
        readings.groupBy("station_id", month)
        .agg(array(*summaries).alias("summaries"))
        .select("station_id", "month_start", inline_outer("summaries"))
        .filter(col("value_count") > 0)
        .withColumns(estimates)
        .drop("sketch")
    )
