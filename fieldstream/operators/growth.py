"""Growth metrics for the readings table. Windows run on one row per day or iteration, never on raw readings."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    explode,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from fieldstream.functions.numbers import zero_if_null
from fieldstream.functions.times import DAY, utc_day
from fieldstream.operators.periods import filter_date_range
from fieldstream.scratch import checkpoint_eagerly
from fieldstream.session import get_shuffle_partition_count
from fieldstream.tables import MEASURES, READINGS


def _linear_fit(
    y: str, x: str, slope_col: str, intercept_col: str
) -> dict[str, Column]:
    """Return the least-squares slope and intercept of `y` on `x` over all rows, or nulls if `x` is constant."""
    global_window = Window.partitionBy()
    has_variance = F.min(x).over(global_window) < F.max(x).over(global_window)
    return {
        slope_col: when(has_variance, regr_slope(y, x).over(global_window)),
        intercept_col: when(has_variance, regr_intercept(y, x).over(global_window)),
    }


def fit_growth_trend(readings: DataFrame) -> DataFrame:
    """Compute daily and cumulative row counts per UTC day, with a linear fit of the cumulative counts."""
    cumulative_window = Window.orderBy("day")
    return (
        readings.groupBy(utc_day("date_time").alias("day"))
        .agg(count("*").alias("rows_added"))
        .select(
            "day",
            datediff("day", F.min("day").over(cumulative_window)).alias("day_index"),
            "rows_added",
            F.sum("rows_added").over(cumulative_window).alias("total_rows"),
        )
        .withColumns(_linear_fit("total_rows", "day_index", "slope", "intercept"))
    )


def replay_sample(
    readings: DataFrame,
    station_id: int,
    first_day: date,
    sample_days: int,
    num_repeats: int,
    num_stations: int,
) -> DataFrame:
    """Replay one station's sample period `num_repeats` consecutive times for stations 1 to `num_stations`.

    Rows are range-partitioned by time before being exploded per station, so the work is spread across all tasks
    and the output can be written by day without another shuffle.
    """
    period_readings = filter_date_range(
        readings, first_day, first_day + timedelta(days=sample_days - 1)
    )
    sample = checkpoint_eagerly(
        period_readings.filter(col("station_id") == station_id).select(
            "date_time", *MEASURES
        )
    )
    offset_micros = col("repeat").cast("bigint") * (sample_days * DAY * 1_000_000)
    return (
        sample.withColumn("repeat", explode(sequence(lit(0), lit(num_repeats - 1))))
        .withColumn(
            "date_time", timestamp_micros(unix_micros("date_time") + offset_micros)
        )
        .repartitionByRange(
            get_shuffle_partition_count(readings.sparkSession), "date_time"
        )
        .withColumn(
            "station_id", explode(sequence(lit(1).cast("bigint"), lit(num_stations)))
        )
        .select(*READINGS.columns, utc_day("date_time").alias("day"))
    )


def compute_daily_storage_stats(stored_readings: DataFrame) -> DataFrame:
    """Compute row, station and file counts, time range and size in bytes per UTC day.

    `stored_readings` must be read directly from files so that the `_metadata` column is available.
    """
    file_stats = stored_readings.groupBy(
        utc_day("date_time").alias("day"),
        "_metadata.file_path",
        "_metadata.file_size",
        "station_id",
    ).agg(
        count("*").alias("n"),
        F.min("date_time").alias("first_time"),
        F.max("date_time").alias("last_time"),
    )
    daily_stats = file_stats.groupBy("day").agg(
        F.sum("n").alias("row_count"),
        count_distinct("station_id").alias("station_count"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        collect_set(struct("file_path", "file_size")).alias("files"),
    )
    size = aggregate(
        "files.file_size",
        lit(0).cast("bigint"),
        lambda total, file_size: total + file_size,
    )
    return daily_stats.withColumns(
        {"file_count": F.size("files").cast("bigint"), "size_bytes": size}
    ).drop("files")


def fit_volume_trends(
    daily_stats: DataFrame, first_day: date, num_iterations: int
) -> DataFrame:
    """Compute the cumulative row count and size in GB after each daily load, with linear fits.

    The three fits are rows on iteration, size on iteration, and rows on size.
    """
    loads = daily_stats.select(
        datediff("day", lit(first_day)).alias("iteration"), "row_count", "size_bytes"
    )
    iterations = daily_stats.sparkSession.range(num_iterations, numPartitions=1).select(
        col("id").cast("int").alias("iteration")
    )
    cumulative_window = Window.orderBy("iteration")
    totals = iterations.join(loads, "iteration", "left").select(
        "iteration",
        F.sum(zero_if_null("row_count")).over(cumulative_window).alias("row_count"),
        (F.sum(zero_if_null("size_bytes")).over(cumulative_window) * 1e-9).alias(
            "size_gb"
        ),
    )
    return totals.withColumns(
        _linear_fit("row_count", "iteration", "rows_slope", "rows_intercept")
        | _linear_fit("size_gb", "iteration", "size_slope", "size_intercept")
        | _linear_fit("row_count", "size_gb", "rows_per_gb", "rows_at_zero_gb")
    )
