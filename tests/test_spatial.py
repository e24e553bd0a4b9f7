"""Compare the grid-based spatial searches with brute-force pairwise results."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from fieldstream.functions.geo import haversine_km
from fieldstream.operators.components import connected_components
from fieldstream.operators.proximity import (
    with_nearest_site,
    find_neighbour_groups,
    get_station_sites,
    with_representative_sites,
)
from fieldstream.operators.station_network import (
    find_backup_networks,
    find_temperature_outliers,
)
from fieldstream.tables import READINGS, STATIONS
from tests.support.builders import at, create_dataframe, collect_sorted_tuples
from tests.support.physical import get_max_operator_output_rows


def generate_coordinates(seed, points_per_box):
    """Generate random (longitude, latitude) points: global, densely clustered, polar, antimeridian and coincident."""
    rng = np.random.default_rng(seed)
    bounding_boxes = [
        (-180, 180, -90, 90),
        (-91, -90.98, 14, 14.02),
        (-91.4, -90.6, 13.6, 14.4),
        (-180, 180, 89.5, 90),
    ]
    bounding_boxes += [(179.7, 180, 0, 1), (-180, -179.7, 0, 1), (5, 5, 5, 5)]
    points = [
        rng.uniform((west, south), (east, north), (points_per_box, 2))
        for west, east, south, north in bounding_boxes
    ]
    return rng.permutation(np.vstack(points))


def create_stations_df(spark, points):
    rows = [
        {"station_id": station_id, "longitude": lon, "latitude": lat}
        for station_id, (lon, lat) in enumerate(points.tolist())
    ]
    return create_dataframe(spark, STATIONS, rows).fillna({"altitude": 0})


def pairwise_distances_km(points, other_points):
    def to_unit_vectors(coordinates):
        lon, lat = np.radians(coordinates).T
        return np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    chord_lengths = np.linalg.norm(
        to_unit_vectors(points)[:, np.newaxis] - to_unit_vectors(other_points), axis=2
    )
    return 2 * 6371 * np.arcsin(chord_lengths / 2)


def test_nearest_site_matches_brute_force_at_any_density(spark):
    points = generate_coordinates(1, 60)
    station_points = generate_coordinates(2, 150)
    nearest_df = with_nearest_site(
        create_stations_df(spark, points),
        get_station_sites(create_stations_df(spark, station_points)),
    )
    _, site_ids, nearest_distances = zip(
        *collect_sorted_tuples(nearest_df, "station_id", "site_id", "distance_km")
    )
    distance_matrix = pairwise_distances_km(points, station_points)
    assert list(site_ids) == distance_matrix.argmin(axis=1).tolist()
    np.testing.assert_allclose(
        nearest_distances, distance_matrix.min(axis=1), atol=1e-7
    )


def test_nearest_site_avoids_row_explosion(spark):
    rng = np.random.default_rng(7)
    points, station_points = (
        rng.uniform((-93, 12), (-91, 14), (count, 2)) for count in (10_000, 200)
    )
    nearest_df = with_nearest_site(
        create_stations_df(spark, points),
        get_station_sites(create_stations_df(spark, station_points)),
    )
    assert len(points) <= get_max_operator_output_rows(nearest_df) < 2 * len(points)
    assert collect_sorted_tuples(nearest_df, "station_id", "site_id") == list(
        enumerate(pairwise_distances_km(points, station_points).argmin(axis=1))
    )


def test_nearest_site_is_exact_with_many_near_ties(spark):
    ring_points = np.column_stack(
        [np.random.default_rng(8).uniform(-180, 180, 3000), np.full(3000, 60.0)]
    )
    sites_df = get_station_sites(create_stations_df(spark, ring_points))
    points_df = create_stations_df(
        spark,
        np.array([(0, 90), (0, -90), *((lon, 89.99) for lon in range(-180, 180, 30))]),
    )
    candidates_df = sites_df.selectExpr(
        "site_id", "longitude AS other_longitude", "latitude AS other_latitude"
    )
    distance = haversine_km(
        "longitude", "latitude", "other_longitude", "other_latitude"
    ).alias("distance_km")
    expected_df = (
        points_df.crossJoin(candidates_df)
        .groupBy("station_id")
        .agg(F.min(struct(distance, "site_id")).alias("best"))
    )
    nearest_df = with_nearest_site(points_df, sites_df).select(
        "station_id", "distance_km", "site_id"
    )
    assert collect_sorted_tuples(nearest_df) == collect_sorted_tuples(
        expected_df.select("station_id", "best.*")
    )


def test_backup_networks_match_brute_force_at_any_density(spark):
    points = generate_coordinates(3, 120)
    adjacency = pairwise_distances_km(points, points) <= 20
    network_ids = np.arange(len(points))
    while not np.array_equal(
        min_neighbour_ids := np.where(adjacency, network_ids, len(points)).min(axis=1),
        network_ids,
    ):
        network_ids = min_neighbour_ids
    expected = zip(
        range(len(points)),
        network_ids,
        np.bincount(network_ids)[network_ids],
        adjacency.sum(axis=1) - 1,
    )
    assert collect_sorted_tuples(
        find_backup_networks(create_stations_df(spark, points))
    ) == list(expected)


def test_temperature_outliers_match_brute_force_in_dense_clusters(spark):
    points = generate_coordinates(4, 80)
    temperatures = np.random.default_rng(5).normal(20, 4, len(points))
    rows = [
        {
            "station_id": station_id,
            "date_time": at("2024-10-01 00:00"),
            "temperature": temperature,
        }
        for station_id, temperature in enumerate(temperatures)
    ]
    adjacency = (pairwise_distances_km(points, points) <= 30) & ~np.eye(
        len(points), dtype=bool
    )
    expected = [
        (station_id, is_neighbour.sum(), np.median(temperatures[is_neighbour]))
        for station_id, is_neighbour in enumerate(adjacency)
        if is_neighbour.sum() >= 3
        and abs(temperatures[station_id] - np.median(temperatures[is_neighbour])) > 4
    ]
    outliers_df = find_temperature_outliers(
        create_stations_df(spark, points), create_dataframe(spark, READINGS, rows)
    )
    np.testing.assert_allclose(
        collect_sorted_tuples(
            outliers_df, "station_id", "neighbours", "neighbour_median"
        ),
        expected,
    )


def test_dense_cluster_is_not_expanded_into_all_pairs(spark):
    dense_points = np.random.default_rng(6).uniform(
        (-91, 14), (-90.95, 14.05), (3000, 2)
    )
    sites_df = get_station_sites(create_stations_df(spark, dense_points))
    assert find_neighbour_groups(sites_df, 20).count() < 2 * len(dense_points)
    assert collect_sorted_tuples(
        with_representative_sites(sites_df, 30).select("stand_in").distinct()
    ) == [(0,)]


@pytest.mark.parametrize(
    ("length", "links_per_chunk"), [(1, 1), (20_000, 1), (20_000, 3000)]
)
def test_long_chain_forms_one_connected_component(spark, length, links_per_chunk):
    nodes_df = spark.range(2 * length).toDF("node")
    edges_df = nodes_df.selectExpr("node", "node + 1 AS other").filter(
        f"other % {length} != 0"
    )
    components_df = connected_components(nodes_df, edges_df, links_per_chunk)
    labels = [
        component
        for _, component in collect_sorted_tuples(components_df, "node", "component")
    ]
    assert labels == [labels[0]] * length + [labels[-1]] * length
    assert labels[0] != labels[-1]
