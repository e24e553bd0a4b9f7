"""Mergeable aggregates of readings, which can be updated incrementally without rescanning old readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, try_divide

from fieldstream.functions.numbers import finite_or_null
from fieldstream.functions.times import utc_day, week_start


def summarise_days(readings: DataFrame) -> DataFrame:
    """Aggregate readings per station and UTC day. The mean is stored as sum and count; see `with_mean_temperature`."""
    temperature = finite_or_null("temperature")
    return readings.groupBy("station_id", utc_day("date_time").alias("day")).agg(
        count("*").alias("readings"),
        count(temperature).alias("temp_count"),
        F.sum(temperature).alias("temp_sum"),
        F.min(temperature).alias("min_temp"),
        F.max(temperature).alias("max_temp"),
        F.max(finite_or_null("wind_speed")).alias("max_wind_speed"),
        F.sum(finite_or_null("precipitation")).alias("total_precip"),
    )


def merge_days(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries of disjoint sets of readings into one row per station and day."""
    return summaries.groupBy("station_id", "day").agg(
        F.sum("readings").alias("readings"),
        F.sum("temp_count").alias("temp_count"),
        F.sum("temp_sum").alias("temp_sum"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
        F.max("max_wind_speed").alias("max_wind_speed"),
        F.sum("total_precip").alias("total_precip"),
    )


def with_mean_temperature(summaries: DataFrame) -> DataFrame:
    """Add `avg_temp` to daily summaries; null for a day without temperatures."""
    return summaries.withColumn("avg_temp", try_divide("temp_sum", "temp_count"))


def summarise_weeks(readings: DataFrame) -> DataFrame:
    """Compute total precipitation and the number of readings with precipitation, per station and week."""
    precipitation = finite_or_null("precipitation")
    return readings.groupBy(
        "station_id", week_start(utc_day("date_time")).alias("week_start")
    ).agg(
        F.sum(precipitation).alias("total_precip"),
        count_if(precipitation > 0).alias("wet_readings"),
    )


def merge_weekly_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries of disjoint sets of readings into one row per station and week."""
    return summaries.groupBy("station_id", "week_start").agg(
        F.sum("total_precip").alias("total_precip"),
        F.sum("wet_readings").alias("wet_readings"),
    )
