"""Enrich parcels and area images with weather station data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    col,
    concat,
    count,
    desc,
    explode,
    lit,
    min_by,
    sequence,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from fieldstream.functions.geo import ring_centroid
from fieldstream.functions.numbers import finite_or_null, zero_if_null
from fieldstream.functions.times import (
    DAY,
    HOUR,
    bucket_number,
    time_bucket,
    utc_day,
    week_start,
)
from fieldstream.operators.parcels import get_active_outlines
from fieldstream.operators.proximity import with_nearest_site, get_station_sites
from fieldstream.operators.weather import weekly_rain
from fieldstream.scratch import checkpoint_eagerly

_TOTAL_COLUMNS = ("readings", "temp_count", "temp_sum", "rain")


def nearest_station_per_parcel(parcels: DataFrame, stations: DataFrame) -> DataFrame:
    """Find the station nearest to each active parcel's centroid, and flag whether it is the assigned station."""
    centroids = get_active_outlines(parcels).select(
        "parcel_id",
        "station_id",
        ring_centroid("ring", 0).alias("longitude"),
        ring_centroid("ring", 1).alias("latitude"),
    )
    return with_nearest_site(
        checkpoint_eagerly(centroids), checkpoint_eagerly(get_station_sites(stations))
    ).select(
        "parcel_id",
        col("site_id").alias("nearest_station_id"),
        "distance_km",
        col("site_id").eqNullSafe(col("station_id")).alias("is_assigned"),
    )


def compute_parcel_weekly_water(
    parcels: DataFrame, records: DataFrame, readings: DataFrame
) -> DataFrame:
    """Sum rainfall at the assigned station and irrigation per active parcel and week.

    Irrigation records are deduplicated per parcel and date, keeping the first. Missing rainfall is not treated as
    zero: it makes the total null.
    """
    active_parcels = parcels.filter("active").select("parcel_id", "station_id")
    rain = active_parcels.join(weekly_rain(readings), "station_id").drop("station_id")
    irrigation = (
        records.filter("kind = 'irrigation' AND record_date IS NOT NULL")
        .groupBy("parcel_id", "record_date")
        .agg(finite_or_null(min_by("amount", "record_id")).alias("irrigated"))
        .join(active_parcels, "parcel_id", "left_semi")
        .select("parcel_id", week_start("record_date").alias("week_start"), "irrigated")
    )
    return (
        rain.unionByName(irrigation, allowMissingColumns=True)
        .groupBy("parcel_id", "week_start")
        .agg(
            F.sum("total_precip").alias("rain_mm"),
            zero_if_null(F.sum("irrigated")).alias("irrigation_mm"),
        )
        .withColumn("water_mm", col("rain_mm") + col("irrigation_mm"))
    )


def weather_before_images(
    catalogue: DataFrame,
    parcels: DataFrame,
    readings: DataFrame,
    lookback_days: int = 7,
) -> DataFrame:
    """Aggregate the weather over the `lookback_days` before each image, weighting the area's stations equally.

    Images are never joined to individual readings. Readings are pre-aggregated per station and day, and each image
    is joined to the full days in its lookback period. Periods not aligned to midnight also use hourly totals for
    the two boundary days, and the two partial hours are summed separately. Readings outside the overall time range
    of the periods are not scanned.
    """
    area_stations = (
        parcels.filter("active AND station_id IS NOT NULL")
        .select("area_id", "station_id")
        .distinct()
    )
    image_stations = (
        catalogue.select("area_id", "date_time")
        .distinct()
        .join(area_stations, "area_id")
    )
    periods = image_stations.select("station_id", "date_time").distinct()

    unaligned_periods = periods.filter(_is_unaligned(DAY))
    boundary_readings = _filter_to_image_span(
        readings, catalogue.filter(_is_unaligned(DAY)), lookback_days
    )
    subtotals = (
        _join_bucket_totals(
            periods,
            _full_day_buckets(lookback_days),
            _filter_to_image_span(readings, catalogue, lookback_days),
            DAY,
        )
        .unionByName(
            _join_bucket_totals(
                unaligned_periods,
                _boundary_hour_buckets(lookback_days),
                boundary_readings,
                HOUR,
            )
        )
        .unionByName(
            _partial_hour_totals(
                unaligned_periods, boundary_readings, lookback_days * DAY
            )
        )
    )
    station_weather = (
        subtotals.filter("readings > 0")
        .groupBy("station_id", "date_time")
        .agg(
            try_divide(F.sum("temp_sum"), F.sum("temp_count")).alias("mean_temp"),
            F.sum("rain").alias("rain"),
        )
    )
    area_weather = (
        image_stations.join(station_weather, ["station_id", "date_time"])
        .groupBy("area_id", "date_time")
        .agg(
            count("*").alias("station_count"),
            avg(finite_or_null("mean_temp")).alias("avg_temp"),
            avg(finite_or_null("rain")).alias("avg_precip"),
        )
    )
    return catalogue.join(area_weather, ["area_id", "date_time"], "left").select(
        "area_id",
        "product_id",
        "date_time",
        zero_if_null("station_count").alias("station_count"),
        "avg_temp",
        "avg_precip",
    )


def _to_bucket_contributions(readings: DataFrame, bucket_seconds: int) -> DataFrame:
    """Map each reading to its time bucket and the values it adds to that bucket's totals."""
    return readings.select(
        "station_id",
        bucket_number("date_time", bucket_seconds).alias("bucket"),
        col("date_time").alias("at"),
        lit(1).alias("readings"),
        finite_or_null("temperature").isNotNull().cast("int").alias("temp_count"),
        finite_or_null("temperature").alias("temp_sum"),
        finite_or_null("precipitation").alias("rain"),
    )


def _is_unaligned(bucket_seconds: int) -> Column:
    return col("date_time") != time_bucket("date_time", bucket_seconds)


def _filter_to_image_span(
    readings: DataFrame, images: DataFrame, lookback_days: int
) -> DataFrame:
    """Filter readings from the first image's lookback start to the last image. Return no rows if `images` is empty."""
    image_micros = unix_micros("date_time")
    bounds = images.agg(
        F.min(image_micros) - lookback_days * DAY * 1_000_000, F.max(image_micros)
    ).first()
    start, end = (timestamp_micros(lit(micros).cast("bigint")) for micros in bounds)
    readings = readings.filter(col("date_time").between(start, end))
    return (
        readings.filter(col("day").between(utc_day(start), utc_day(end)))
        if "day" in readings.columns
        else readings
    )


def _full_day_buckets(lookback_days: int) -> Column:
    """Return the day buckets fully contained in the lookback period ending at `date_time`."""
    end_day = bucket_number("date_time", DAY)
    return array_remove(
        sequence(end_day - lookback_days + _is_unaligned(DAY).cast("int"), end_day),
        end_day,
    )


def _boundary_hour_buckets(lookback_days: int) -> Column:
    """Return the full hour buckets on the partial first and last days of the lookback period."""
    end_day = bucket_number("date_time", DAY)
    end_hour = bucket_number("date_time", HOUR)
    first_midnight = (end_day - lookback_days + 1) * 24
    first_day_hours = sequence(
        end_hour - lookback_days * 24 + _is_unaligned(HOUR).cast("int"), first_midnight
    )
    return concat(
        array_remove(first_day_hours, first_midnight),
        array_remove(sequence(end_day * 24, end_hour), end_hour),
    )


def _join_bucket_totals(
    periods: DataFrame, buckets: Column, readings: DataFrame, bucket_seconds: int
) -> DataFrame:
    """Aggregate readings per station and bucket, and join the totals to each period's `buckets`."""
    bucket_totals = (
        _to_bucket_contributions(readings, bucket_seconds)
        .groupBy("station_id", "bucket")
        .agg(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS))
    )
    period_buckets = periods.withColumn("bucket", explode(buckets))
    return period_buckets.join(bucket_totals, ["station_id", "bucket"]).select(
        "station_id", "date_time", *_TOTAL_COLUMNS
    )


def _partial_hour_totals(
    periods: DataFrame, readings: DataFrame, period_seconds: int
) -> DataFrame:
    """Compute the totals for the partial first and last hours of each period.

    Period boundaries are unioned with the hour's readings and sort before any reading with the same timestamp.
    The totals are the running sums at those boundary rows.
    """
    start = timestamp_micros(unix_micros("date_time") - period_seconds * 1_000_000)
    boundaries = (
        periods.filter(_is_unaligned(HOUR))
        .withColumn("at", explode(array(start, "date_time")))
        .withColumn("bucket", bucket_number("at", HOUR))
    )
    boundary_hour_readings = _to_bucket_contributions(readings, HOUR).join(
        boundaries, ["station_id", "bucket"], "left_semi"
    )
    hour_window = Window.partitionBy("station_id", "bucket").rowsBetween(
        Window.unboundedPreceding, 0
    )
    asc_window = hour_window.orderBy("at", "readings")
    desc_window = hour_window.orderBy(desc("at"), desc("readings"))
    is_period_end = col("at") == col("date_time")
    running_totals = [
        when(is_period_end, F.sum(name).over(asc_window))
        .otherwise(F.sum(name).over(desc_window))
        .alias(name)
        for name in _TOTAL_COLUMNS
    ]
    return (
        boundary_hour_readings.unionByName(boundaries, allowMissingColumns=True)
        .select("station_id", "date_time", *running_totals)
        .filter(col("date_time").isNotNull())
    )
