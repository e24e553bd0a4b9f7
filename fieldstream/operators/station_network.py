"""Spatial analysis of weather stations and their neighbours."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    row_number,
    when,
)

from fieldstream.functions.numbers import finite_or_null
from fieldstream.operators.components import connected_components
from fieldstream.operators.proximity import (
    find_neighbour_groups,
    find_sites_within_radius,
    get_station_sites,
    with_representative_sites,
)
from fieldstream.operators.weather import compute_hourly_mean
from fieldstream.scratch import checkpoint_eagerly, staged

# Standard atmosphere lapse rate, in degrees of cooling per metre of altitude.
LAPSE_RATE = 0.0065


def find_backup_networks(stations: DataFrame, radius_km: float = 20.0) -> DataFrame:
    """Group stations into networks: the connected components formed by linking stations within `radius_km`.

    `network_id` is the lowest station id in the network and `neighbours` is the station's number of direct links.
    A station with no links or no valid coordinates forms a single-station network.
    """
    sites = checkpoint_eagerly(get_station_sites(stations))
    edges = checkpoint_eagerly(
        find_neighbour_groups(sites, radius_km).toDF("node", "other", "other_stations")
    )
    neighbour_counts = edges.groupBy("node").agg(
        (F.sum("other_stations") - 1).alias("neighbours")
    )
    nodes = checkpoint_eagerly(
        connected_components(
            sites.withColumnRenamed("site_id", "node").join(neighbour_counts, "node"),
            edges,
        )
    )
    networks = nodes.groupBy("component").agg(
        F.min("node").alias("network_id"), F.sum("stations").alias("size")
    )
    return stations.join(
        nodes.join(staged(networks), "component"), ["longitude", "latitude"], "left"
    ).select(
        "station_id",
        coalesce("network_id", "station_id").alias("network_id"),
        coalesce("size", lit(1)).alias("network_size"),
        coalesce("neighbours", lit(0)).alias("neighbours"),
    )


def find_temperature_outliers(
    stations: DataFrame,
    readings: DataFrame,
    radius_km: float = 30.0,
    min_neighbours: int = 3,
    tolerance: float = 4.0,
) -> DataFrame:
    """Find hours in which a station deviates from its neighbours' exact median by more than `tolerance` degrees.

    Temperatures are first adjusted to sea level so that stations at different altitudes are comparable. In most
    hours the range of values around a site is within the tolerance, which rules out any outlier. Medians are only
    computed for the remaining hours.
    """
    sites = with_representative_sites(
        checkpoint_eagerly(get_station_sites(stations)), radius_km
    )
    # Each row maps a `source` site to a `site_id` whose neighbourhood includes its measurements.
    site_pairs = staged(
        find_sites_within_radius(sites.filter("site_id = stand_in"), radius_km).toDF(
            "site_id", "source"
        )
    )
    station_sites = stations.join(sites, ["longitude", "latitude"]).selectExpr(
        "station_id", "altitude", "stand_in AS source"
    )
    sea_level_temp = (col("mean_temp") + LAPSE_RATE * col("altitude")).alias(
        "sea_level_temp"
    )
    hourly_temps = checkpoint_eagerly(
        compute_hourly_mean(
            readings.filter(finite_or_null("temperature").isNotNull()),
            "temperature",
            "mean_temp",
        )
        .join(station_sites, "station_id")
        .select("station_id", "source", "hour_start", sea_level_temp)
        # Co-locate each hour's values so that neighbourhoods are partially aggregated before the shuffle.
        .repartition("hour_start")
    )
    candidate_hours = (
        hourly_temps.join(site_pairs, "source")
        .groupBy("site_id", "hour_start")
        .agg(
            (F.max("sea_level_temp") - F.min("sea_level_temp")).alias("spread"),
            count("*").alias("values"),
        )
        .filter((F.round("spread", 6) > tolerance) & (col("values") > min_neighbours))
    )
    is_outlier = (
        F.round(F.abs(col("sea_level_temp") - col("neighbour_median")), 6) > tolerance
    )
    return (
        _with_leave_one_out_median(
            candidate_hours.join(site_pairs, "site_id").join(
                hourly_temps, ["source", "hour_start"]
            )
        )
        .filter((col("source") == col("site_id")) & is_outlier)
        .select(
            "station_id",
            "hour_start",
            "sea_level_temp",
            "neighbours",
            "neighbour_median",
        )
    )


def _with_leave_one_out_median(neighbourhoods: DataFrame) -> DataFrame:
    """Add the count and median temperature of the other rows with the same site and hour.

    `values` must hold the size of each group. Rows are ranked once, and each row takes its median from the middle
    ranks, excluding itself.
    """
    rank_window = Window.partitionBy("site_id", "hour_start").orderBy("sea_level_temp")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank = col("rank")
    neighbours = col("neighbours")

    def nth_value_excluding_self(position: Column) -> Column:
        nth_value, next_value = (
            F.max(when(rank == target_rank, col("sea_level_temp"))).over(
                unbounded_window
            )
            for target_rank in (position, position + 1)
        )
        return when(rank > position, nth_value).otherwise(next_value)

    median = (
        nth_value_excluding_self(ceil(neighbours / 2))
        + nth_value_excluding_self(floor(neighbours / 2) + 1)
    ) / 2
    ranked_df = neighbourhoods.withColumns(
        {"rank": row_number().over(rank_window), "neighbours": col("values") - 1}
    )
    return ranked_df.withColumn("neighbour_median", median)
