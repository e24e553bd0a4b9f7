"""Rain event sessionization and outage detection on station readings.

Readings are first aggregated into time buckets the size of the gap threshold. No gap within a bucket can exceed
the threshold, and the size of each window partition is bounded by the time range rather than the reading count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lead, unix_micros

from fieldstream.functions.columns import ColumnOrName
from fieldstream.functions.numbers import finite_or_null
from fieldstream.functions.times import HOUR, bucket_number


def gap_exceeds(start: ColumnOrName, end: ColumnOrName, seconds: int) -> Column:
    """Return whether `end` is more than `seconds` after `start`, with microsecond precision."""
    return unix_micros(end) - unix_micros(start) > seconds * 1_000_000


def rain_events(
    readings: DataFrame,
    existing_events: DataFrame | None = None,
    gap_seconds: int = HOUR,
) -> DataFrame:
    """Sessionize each station's wet readings into rain events, splitting on gaps longer than `gap_seconds`.

    `existing_events` are included in the result and extended where the readings continue them. The `changed`
    column flags events that contain any of the input readings.
    """
    spans = (
        readings.filter(finite_or_null("precipitation") > 0)
        .groupBy("station_id", bucket_number("date_time", gap_seconds).alias("bucket"))
        .agg(
            F.min("date_time").alias("event_start"),
            F.max("date_time").alias("event_end"),
            count("*").alias("wet_readings"),
            F.sum("precipitation").alias("total_precip"),
            F.max("precipitation").alias("peak_precip"),
        )
    )
    if existing_events is not None:
        spans = spans.unionByName(existing_events, allowMissingColumns=True)
    station_window = Window.partitionBy("station_id").orderBy("event_start")
    previous_end = F.max("event_end").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_gap", gap_exceeds(previous_end, "event_start", gap_seconds)
        )
        .withColumn("event", count_if("after_gap").over(station_window))
        .groupBy("station_id", "event")
        .agg(
            F.min("event_start").alias("event_start"),
            F.max("event_end").alias("event_end"),
            F.sum("wet_readings").alias("wet_readings"),
            F.sum("total_precip").alias("total_precip"),
            F.max("peak_precip").alias("peak_precip"),
            (count("bucket") > 0).alias("changed"),
        )
        .drop("event")
    )


def detect_reading_gaps(
    readings: DataFrame, last_seen: DataFrame, gap_seconds: int = HOUR
) -> DataFrame:
    """Return each station's gaps longer than `gap_seconds`, from `silent_since` to `back_at`.

    Every station also gets one row for its latest reading, with a null `back_at`. Readings older than the
    station's `last_seen` timestamp are ignored.
    """
    spans = readings.groupBy(
        "station_id", bucket_number("date_time", gap_seconds).alias("bucket")
    ).agg(F.min("date_time").alias("first"), F.max("date_time").alias("last"))
    last_seen_spans = last_seen.withColumns(
        {"first": col("last_seen"), "last": col("last_seen")}
    )
    station_window = Window.partitionBy("station_id")
    return (
        spans.unionByName(last_seen_spans, allowMissingColumns=True)
        .withColumn("last_seen", F.max("last_seen").over(station_window))
        .filter("last_seen IS NULL OR last >= last_seen")
        .select(
            "station_id",
            col("last").alias("silent_since"),
            lead("first").over(station_window.orderBy("last")).alias("back_at"),
        )
        .filter(
            col("back_at").isNull()
            | gap_exceeds("silent_since", "back_at", gap_seconds)
        )
    )
