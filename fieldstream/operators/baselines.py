"""Per-station temperature baselines, with outliers removed by sigma clipping."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, min_by, sqrt, when

from fieldstream.functions.numbers import finite_or_null
from fieldstream.scratch import checkpoint_eagerly, staged


def clipped_temperature_baseline(
    readings: DataFrame, num_stddevs: float = 3.0, max_passes: int = 20
) -> DataFrame:
    """Compute the mean and standard deviation per station after sigma clipping.

    Each pass removes values more than `num_stddevs` standard deviations from the mean of the current inliers, until
    no outliers remain or `max_passes` is reached. `rounds` counts the passes that removed at least one value.

    The readings are scanned once and pre-aggregated to a count per distinct value. A station's inliers always form
    an interval, so each pass is one join and one aggregation of those counts, for stations that have not converged.
    """
    value_counts = checkpoint_eagerly(
        readings.filter(finite_or_null("temperature").isNotNull())
        .groupBy("station_id", col("temperature").alias("value"))
        .agg(count("*").alias("n"))
    )
    intervals = staged(
        value_counts.groupBy("station_id").agg(
            F.sum("n").alias("total"),
            min_by("value", F.abs("value")).alias("origin"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )
    results = []
    for iteration in range(max_passes + 1):
        stats = staged(_compute_inlier_stats(value_counts, intervals, num_stddevs))
        is_done = col("settled") | lit(iteration == max_passes)
        results.append(stats.filter(is_done).withColumn("rounds", lit(iteration)))
        intervals = stats.filter(~is_done).select(intervals.columns)
        if intervals.isEmpty():
            break
    return reduce(DataFrame.union, results).select(
        "station_id",
        "rounds",
        "kept",
        (col("total") - col("kept")).alias("removed"),
        "mean_temp",
        "stddev_temp",
    )


def _compute_inlier_stats(
    value_counts: DataFrame, intervals: DataFrame, num_stddevs: float
) -> DataFrame:
    """Compute statistics for the values within each station's interval, and the clipping bounds for the next pass."""
    # Shift by one of the station's own values to avoid catastrophic cancellation on nearly constant series.
    offset = col("value") - col("origin")
    n = col("n")
    inlier_count = F.sum(n)
    mean_offset = F.sum(n * offset) / F.sum(n)
    sum_of_squares = greatest(
        F.sum(n * offset * offset) - inlier_count * mean_offset * mean_offset, lit(0.0)
    )
    varies = F.min("value") < F.max("value")
    stats = (
        value_counts.join(intervals, "station_id")
        .filter(col("value").between(col("lowest"), col("highest")))
        .groupBy("station_id", "total", "origin")
        .agg(
            inlier_count.alias("kept"),
            when(varies, col("origin") + mean_offset)
            .otherwise(F.min("value"))
            .alias("mean_temp"),
            when(varies, sqrt(sum_of_squares / (inlier_count - 1)))
            .when(inlier_count > 1, 0.0)
            .alias("stddev_temp"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )
    margin = num_stddevs * col("stddev_temp")
    lower = greatest("lowest", col("mean_temp") - margin)
    upper = least("highest", col("mean_temp") + margin)
    return stats.withColumns(
        {
            "settled": (lower == col("lowest")) & (upper == col("highest")),
            "lowest": lower,
            "highest": upper,
        }
    )
