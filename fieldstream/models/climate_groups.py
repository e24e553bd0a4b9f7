"""Cluster stations by their measured climate."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    stddev_pop,
    struct,
)

from fieldstream.functions.measures import plausible_or_null
from fieldstream.operators.numbering import with_row_numbers
from fieldstream.scratch import checkpoint_eagerly

PROFILE_FEATURES = ("temperature", "relative_humidity", "wind_speed")
# Means of a constant value can differ by floating-point error, which standardisation must not amplify.
ROUNDING_TOLERANCE = 1e-9


def climate_groups(
    stations: DataFrame,
    readings: DataFrame,
    num_groups: int = 4,
    max_iterations: int = 100,
) -> DataFrame:
    """Run k-means on the stations' standardised mean temperature, humidity and wind speed.

    Clusters are initialised from equal-count altitude bands (`start_group`), which makes the result deterministic
    and reveals stations whose climate is atypical for their altitude. MLlib's k-means doesn't accept initial
    assignments, so each iteration is implemented as one aggregation; only the centroids are collected to the driver.
    """
    means = (
        readings.groupBy("station_id")
        .agg(*(avg(plausible_or_null(name)).alias(name) for name in PROFILE_FEATURES))
        .dropna()
    )
    with_altitude = means.join(stations.select("station_id", "altitude"), "station_id")
    ranked = with_row_numbers(with_altitude, [], ["altitude", "station_id"])
    start_group = (
        floor(num_groups * (col("row_no") - 1) / col("group_size"))
        .cast("int")
        .alias("start_group")
    )
    profiles = _standardise(
        checkpoint_eagerly(ranked.select("station_id", start_group, *PROFILE_FEATURES))
    )

    previous_group = lit(-1)
    group = col("start_group")
    for iteration in range(max_iterations + 1):
        centroids = (
            profiles.withColumn("group", group)
            .groupBy("group")
            .agg(
                count("*").alias("size"),
                count_if(col("group") != previous_group).alias("arrived"),
                *(avg(name).alias(name) for name in PROFILE_FEATURES),
            )
            .collect()
        )
        if iteration == max_iterations or not any(
            centroid.arrived for centroid in centroids
        ):
            break
        previous_group = group
        group = _nearest_centroid(centroids)

    sizes = {centroid.group: centroid.size for centroid in centroids}
    group_size = lit([sizes.get(group_id, 0) for group_id in range(num_groups)])[
        col("climate_group")
    ].cast("bigint")
    return profiles.select(
        "station_id", "start_group", group.alias("climate_group")
    ).withColumn("group_size", group_size)


def _standardise(profiles: DataFrame) -> DataFrame:
    stats = profiles.agg(
        *(struct(avg(name), stddev_pop(name)) for name in PROFILE_FEATURES)
    ).first()
    for name, (mean, stddev) in zip(PROFILE_FEATURES, stats):
        has_variance = stddev is not None and stddev > ROUNDING_TOLERANCE
        profiles = profiles.withColumn(
            name, (col(name) - mean) / stddev if has_variance else lit(0.0)
        )
    return profiles


def _nearest_centroid(centroids: list[Row]) -> Column:
    """Return the group with the nearest centroid, breaking ties by the lowest group id."""
    candidates = [
        struct(
            sum((col(name) - centroid[name]) ** 2 for name in PROFILE_FEATURES).alias(
                "distance"
            ),
            lit(centroid.group).alias("group"),
        )
        for centroid in centroids
    ]
    return array_min(array(candidates))["group"]
