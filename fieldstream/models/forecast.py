"""A day-ahead forecast of each station's hourly temperature."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    when,
)

from fieldstream.functions.measures import is_plausible
from fieldstream.functions.numbers import zero_if_null
from fieldstream.functions.times import HOUR, TimestampLike, as_utc, bucket_number
from fieldstream.operators.periods import filter_time_range
from fieldstream.scratch import checkpoint_eagerly

BASELINE_DAYS = 7
# Shrink each station's deviations from the network cycle by adding this many pseudo-days with zero deviation.
DAMPING_DAYS = 2


def forecast_temperature(
    readings: DataFrame,
    cutoff: TimestampLike,
    history_days: int = 28,
    half_life_hours: float = 48.0,
) -> DataFrame:
    """Forecast the 24 hours from `cutoff` using earlier readings, for stations that reported in the preceding week.

    The additive model has three components: the network-wide daily cycle, the station's mean deviation from that
    cycle at each hour, and the station's exponentially weighted level. Stations with little history shrink toward
    the network cycle. `baseline_temp` is the preceding week's mean, and `actual_temp` is the observed value.
    """
    cutoff = as_utc(cutoff)
    cutoff_hour, remainder = divmod(cutoff.timestamp(), HOUR)
    if remainder:
        raise ValueError("the cutoff must be a whole hour")
    hourly = checkpoint_eagerly(
        filter_time_range(
            readings,
            cutoff - timedelta(days=max(history_days, BASELINE_DAYS)),
            cutoff + timedelta(days=1),
        )
        .filter(is_plausible("temperature"))
        .groupBy(
            "station_id",
            (bucket_number("date_time", HOUR) - int(cutoff_hour)).alias("ahead"),
        )
        .agg(avg("temperature").alias("temperature"), count("*").alias("n"))
        .withColumn("phase", pmod("ahead", 24))
    )
    history = hourly.filter("ahead < 0")
    # Small enough to broadcast: one row per hour of the day.
    cycle = broadcast(checkpoint_eagerly(_daily_cycle(history)))
    forecast = (
        col("level")
        + zero_if_null("cycle")
        + zero_if_null(col("departures")[col("phase")])
    )
    return (
        _station_terms(history.join(cycle, "phase"), half_life_hours)
        .withColumn("phase", explode(sequence(lit(0).cast("bigint"), lit(23))))
        .join(cycle, "phase", "left")
        .join(hourly.filter("ahead BETWEEN 0 AND 23"), ["station_id", "phase"], "left")
        .select(
            "station_id",
            timestamp_seconds((col("phase") + int(cutoff_hour)) * HOUR).alias(
                "hour_start"
            ),
            forecast.alias("forecast_temp"),
            "baseline_temp",
            col("temperature").alias("actual_temp"),
        )
    )


def _daily_cycle(history: DataFrame) -> DataFrame:
    """Return the average deviation from the station mean per `phase` (hour of day relative to the cutoff)."""
    deviation = col("temperature") - avg("temperature").over(
        Window.partitionBy("station_id")
    )
    return (
        history.withColumn("swing", deviation)
        .groupBy("phase")
        .agg(avg("swing").alias("cycle"))
    )


def _station_terms(history: DataFrame, half_life_hours: float) -> DataFrame:
    """Compute `level`, `baseline_temp` and per-phase `departures` for stations that reported in the last week."""
    by_station = Window.partitionBy("station_id")
    hour_offset = col("ahead")
    temperature = col("temperature")
    residual = temperature - col("cycle")
    decay_weight = F.pow(2.0, hour_offset / half_life_hours)
    baseline_weight = when(hour_offset >= -24 * BASELINE_DAYS, col("n"))
    terms = {
        "level": F.sum(decay_weight * residual).over(by_station)
        / F.sum(decay_weight).over(by_station),
        "baseline_temp": F.sum(baseline_weight * temperature).over(by_station)
        / F.sum(baseline_weight).over(by_station),
        "departure": residual - avg(residual).over(by_station),
    }
    return (
        history.withColumns(terms)
        .filter("baseline_temp IS NOT NULL")
        .groupBy("station_id", "level", "baseline_temp", "phase")
        .agg((F.sum("departure") / (count("*") + DAMPING_DAYS)).alias("departure"))
        .groupBy("station_id", "level", "baseline_temp")
        .agg(
            map_from_entries(collect_list(struct("phase", "departure"))).alias(
                "departures"
            )
        )
    )
