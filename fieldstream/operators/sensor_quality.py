"""Data quality checks on stored readings: out-of-range values, gaps, stuck sensors and hourly anomalies.

Windows partitioned by station only process rows that were pre-aggregated by hour or time slice. The time range
bounds the number of those rows, so a station that accounts for much of the table doesn't skew the window.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    col,
    concat,
    count,
    explode,
    inline,
    isnan,
    lag,
    lead,
    length,
    lit,
    lpad,
    pmod,
    sequence,
    split,
    sqrt,
    struct,
    timestamp_seconds,
    try_divide,
    unix_micros,
    var_pop,
    when,
)

from fieldstream.functions.measures import PLAUSIBLE_LIMITS
from fieldstream.functions.numbers import finite_or_null, zero_if_null
from fieldstream.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    bucket_number,
    utc_day,
    utc_hour,
)
from fieldstream.operators.periods import filter_date_range
from fieldstream.operators.weather import compute_hourly_mean

SLOT_SECONDS = 15 * MINUTE
SLOTS_PER_DAY = DAY // SLOT_SECONDS


def find_out_of_range_readings(
    readings: DataFrame, limits: dict[str, tuple[float, float]] = PLAUSIBLE_LIMITS
) -> DataFrame:
    """Return one row per reading and out-of-range measure. Null and NaN count as missing and are not reported."""
    any_out_of_range, checks = lit(False), []
    for measure, (lower_bound, upper_bound) in limits.items():
        value = col(measure)
        too_low = value < lower_bound
        too_high = value > upper_bound
        any_out_of_range |= too_low | too_high
        direction = when(too_low, "low").when(too_high & ~isnan(value), "high")
        checks.append(
            struct(
                lit(measure).alias("measure"),
                value.alias("measured"),
                direction.alias("direction"),
            )
        )
    return (
        readings.filter(any_out_of_range)
        .select("station_id", "date_time", inline(array(*checks)))
        .filter(col("direction").isNotNull())
    )


def compute_daily_completeness(
    stations: DataFrame, readings: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute the filled 15-minute slots and the longest gap per station and day, including days without readings.

    A day's slots are encoded as two 48-bit masks, so the readings are reduced in a single aggregation.
    """
    slots_per_mask = SLOTS_PER_DAY // 2
    slot = pmod(bucket_number("date_time", SLOT_SECONDS), SLOTS_PER_DAY).cast("int")
    slot_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), col("slot") % slots_per_mask
    )
    daily_masks = (
        filter_date_range(readings, first_day, last_day)
        .select("station_id", utc_day("date_time").alias("day"), slot.alias("slot"))
        .groupBy("station_id", "day")
        .agg(
            count("*").alias("readings"),
            bit_or(when(col("slot") < slots_per_mask, slot_bit)).alias("morning"),
            bit_or(when(col("slot") >= slots_per_mask, slot_bit)).alias("afternoon"),
        )
    )
    expected_days = stations.select(
        "station_id", explode(sequence(lit(first_day), lit(last_day))).alias("day")
    )
    afternoon_mask = zero_if_null("afternoon")
    morning_mask = zero_if_null("morning")
    bit_string = concat(
        lpad(F.bin(afternoon_mask), slots_per_mask, "0"),
        lpad(F.bin(morning_mask), slots_per_mask, "0"),
    )
    return expected_days.join(daily_masks, ["station_id", "day"], "left").select(
        "station_id",
        "day",
        zero_if_null("readings").alias("readings"),
        (bit_count(morning_mask) + bit_count(afternoon_mask)).alias("filled_slots"),
        length(array_max(split(bit_string, "1+"))).alias("longest_gap_slots"),
    )


def gap_filled_hourly_temperature(
    readings: DataFrame, max_gap_hours: int = 6
) -> DataFrame:
    """Compute hourly mean temperatures, filling gaps of up to `max_gap_hours` by linear interpolation."""
    observed = compute_hourly_mean(
        readings.filter(finite_or_null("temperature").isNotNull()),
        "temperature",
        "temperature",
    )
    station_window = Window.partitionBy("station_id").orderBy("hour_start")
    hour = bucket_number("hour_start", HOUR)
    deltas = observed.withColumns(
        {
            "hours_to_next": lead(hour).over(station_window) - hour,
            "change": lead("temperature").over(station_window) - col("temperature"),
        }
    )
    missing_hours = col("hours_to_next") - 1
    hours_to_fill = when(missing_hours <= max_gap_hours, missing_hours).otherwise(0)
    step = col("step")
    increment = when(step > 0, col("change") * step / col("hours_to_next")).otherwise(
        0.0
    )
    return deltas.withColumn("step", explode(sequence(lit(0), hours_to_fill))).select(
        "station_id",
        timestamp_seconds((hour + step) * HOUR).alias("hour_start"),
        (col("temperature") + increment).alias("temperature"),
        (step > 0).alias("filled"),
    )


def hourly_temperature_anomalies(
    readings: DataFrame, z_threshold: float = 2.0
) -> DataFrame:
    """Return hours whose mean temperature is more than `z_threshold` standard deviations from the station's mean.

    The station's variance is derived from the hourly counts, means and variances, which avoids a second scan.
    """
    hourly_stats = (
        readings.filter(finite_or_null("temperature").isNotNull())
        .groupBy("station_id", utc_hour("date_time").alias("hour_start"))
        .agg(
            count("*").alias("n"),
            avg("temperature").alias("avg_temp"),
            var_pop("temperature").alias("variance"),
            F.min("temperature").alias("lowest"),
            F.max("temperature").alias("highest"),
        )
    )
    station_window = Window.partitionBy("station_id")
    n = col("n")
    deviation = col("avg_temp") - col("station_mean")
    sum_of_squares = F.sum(n * (col("variance") + deviation * deviation)).over(
        station_window
    )
    return (
        hourly_stats.withColumns(
            {
                "station_n": F.sum(n).over(station_window),
                "station_mean": F.sum(n * col("avg_temp")).over(station_window)
                / F.sum(n).over(station_window),
                "varies": F.min("lowest").over(station_window)
                < F.max("highest").over(station_window),
            }
        )
        .withColumn(
            "station_stddev", sqrt(try_divide(sum_of_squares, col("station_n") - 1))
        )
        .filter(
            col("varies") & (F.abs(deviation) > z_threshold * col("station_stddev"))
        )
        .select(
            "station_id",
            "hour_start",
            "avg_temp",
            "station_mean",
            "station_stddev",
            when(deviation > 0, "high").otherwise("low").alias("direction"),
        )
    )


def stuck_sensor_runs(
    readings: DataFrame,
    min_readings: int = 8,
    min_seconds: int = 2 * HOUR,
    slice_seconds: int = 6 * HOUR,
) -> DataFrame:
    """Find long runs of consecutive readings with an identical temperature. A missing value ends a run.

    Runs are detected within time slices, which spreads a high-volume station over many tasks. Only partial runs that
    touch a slice boundary, or already meet the thresholds, are kept for merging across slices.
    """
    meets_thresholds = (col("readings") >= min_readings) & (
        unix_micros("run_end") - unix_micros("run_start") >= min_seconds * 1_000_000
    )
    sliced_readings = readings.select(
        "station_id",
        bucket_number("date_time", slice_seconds).alias("slice"),
        "date_time",
        finite_or_null("temperature").alias("temperature"),
    )
    partial_runs = _runs_per_slice(sliced_readings).filter(
        col("opens_slice") | col("closes_slice") | meets_thresholds
    )

    station_window = Window.partitionBy("station_id").orderBy("run_start")
    continues_run = col("opens_slice") & (
        lag("temperature").over(station_window) == col("temperature")
    )
    return (
        partial_runs.withColumn("run", _run_number(continues_run, station_window))
        .filter(col("temperature").isNotNull())
        .groupBy("station_id", "run")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("readings").alias("readings"),
            F.min("temperature").alias("temperature"),
        )
        .filter(meets_thresholds)
        .drop("run")
    )


def _runs_per_slice(sliced_readings: DataFrame) -> DataFrame:
    """Find the runs within each slice, dropping single-reading runs that don't touch a slice boundary."""
    slice_window = Window.partitionBy("station_id", "slice").orderBy("date_time")
    flagged = sliced_readings.withColumns(
        {
            "opens_slice": lag("date_time").over(slice_window).isNull(),
            "closes_slice": lead("date_time").over(slice_window).isNull(),
            "repeats": lag("temperature").over(slice_window) == col("temperature"),
            "is_repeated": lead("temperature").over(slice_window) == col("temperature"),
        }
    )
    return (
        flagged.filter("opens_slice OR closes_slice OR repeats OR is_repeated")
        .withColumn("piece", _run_number(col("repeats"), slice_window))
        .groupBy("station_id", "slice", "piece")
        .agg(
            F.min("date_time").alias("run_start"),
            F.max("date_time").alias("run_end"),
            count("*").alias("readings"),
            F.min("temperature").alias("temperature"),
            bool_or("opens_slice").alias("opens_slice"),
            bool_or("closes_slice").alias("closes_slice"),
        )
    )


def _run_number(continues_run: Column, window: WindowSpec) -> Column:
    """Return a gaps-and-islands run id that increments at every row that doesn't continue the previous row's run."""
    return F.sum(when(continues_run, 0).otherwise(1)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
