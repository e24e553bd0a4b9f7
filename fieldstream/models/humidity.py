"""Estimate relative humidity from a reading's other measurements."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    greatest,
    least,
    lit,
    signum,
    sin,
    unix_seconds,
    when,
)

from fieldstream.functions.measures import is_plausible, plausible_or_null
from fieldstream.functions.numbers import zero_if_null
from fieldstream.functions.times import DAY, TimestampLike, as_utc
from fieldstream.models.ridge import fit_ridge
from fieldstream.scratch import staged


def _features() -> list[Column]:
    """Build the feature columns. Heat index is excluded: it is derived from humidity and fails with the same sensor."""
    time_of_day = unix_seconds("date_time") % DAY * (2 * math.pi / DAY)
    features = [
        lit(1.0),
        col("temperature") - col("usual_temperature"),
        sin(time_of_day),
        cos(time_of_day),
    ]
    nullable_features = [
        col("usual_humidity"),
        plausible_or_null("radiation"),
        plausible_or_null("wetness"),
        signum(plausible_or_null("precipitation")),
    ]
    for feature in nullable_features:
        features += [zero_if_null(feature), feature.isNull().cast("double")]
    return features


def estimate_humidity(readings: DataFrame, cutoff: TimestampLike) -> DataFrame:
    """Return the readings from `cutoff` onward with `estimated_humidity`, trained on earlier plausible readings.

    The model is a ridge regression on the deviation from the station's mean temperature, the station's mean
    humidity, solar radiation, leaf wetness, rain and time of day. The estimate is null if the reading has no
    plausible temperature or there is no training data.
    """
    before_cutoff = col("date_time") < as_utc(cutoff)
    is_training_row = (
        before_cutoff & is_plausible("temperature") & is_plausible("relative_humidity")
    )
    station_means = staged(
        readings.groupBy("station_id").agg(
            avg(plausible_or_null("temperature")).alias("usual_temperature"),
            avg(when(is_training_row, col("relative_humidity"))).alias(
                "usual_humidity"
            ),
        )
    )
    enriched = readings.join(station_means, "station_id")
    features = _features()
    weights = fit_ridge(
        enriched.filter(is_training_row), features, col("relative_humidity")
    )
    estimate = lit(None).cast("double")
    if weights is not None:
        raw_estimate = sum(
            feature * weight for feature, weight in zip(features, weights)
        )
        estimate = when(
            is_plausible("temperature"),
            least(greatest(raw_estimate, lit(0.0)), lit(100.0)),
        )
    return enriched.filter(~before_cutoff).select(
        *readings.columns, estimate.alias("estimated_humidity")
    )
