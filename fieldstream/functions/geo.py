"""Well-known text (WKT) parsing and great-circle distances. Coordinates are in degrees, longitude first."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asin,
    coalesce,
    cos,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    radians,
    regexp_extract,
    sin,
    size,
    split,
    sqrt,
    transform,
    trim,
    try_element_at,
)

from fieldstream.functions.columns import ColumnOrName, to_column
from fieldstream.functions.numbers import DECIMAL_PATTERN, parse_decimal

EARTH_RADIUS_KM = 6371.0


def parse_point(text: ColumnOrName) -> tuple[Column, Column]:
    """Parse `POINT(lon lat)` into longitude and latitude, ignoring case and extra spaces. Both are null if invalid."""
    pattern = rf"^ *(?i:POINT) *\( *({DECIMAL_PATTERN}) +({DECIMAL_PATTERN}) *\) *\z"
    longitude, latitude = (
        regexp_extract(text, pattern, group).try_cast("double") for group in (1, 2)
    )
    return longitude, latitude


def parse_polygon_points(text: ColumnOrName) -> Column:
    """Parse `POLYGON((lon lat, ...))` into an array of coordinate arrays. Validate it with `is_closed_ring`."""
    points = split(
        regexp_extract(text, r"^ *(?i:POLYGON) *\( *\(([^()]*)\) *\) *\z", 1), ","
    )
    return transform(
        points, lambda point: transform(split(trim(point), " +"), parse_decimal)
    )


def is_closed_ring(points: ColumnOrName) -> Column:
    """Check that there are at least four points, each with two non-null coordinates, and the last equals the first."""
    return coalesce(
        (size(points) >= 4)
        & forall(points, lambda point: (size(point) == 2) & forall(point, isnotnull))
        & (get(points, 0) == try_element_at(points, lit(-1))),
        lit(False),
    )


def coordinates(ring: ColumnOrName, axis: int) -> Column:
    """Return a ring's longitudes (axis 0) or latitudes (axis 1)."""
    return transform(ring, lambda point: point[axis])


def ring_centroid(ring: ColumnOrName, axis: int) -> Column:
    """Return the mean longitude (axis 0) or latitude (axis 1) of a ring's vertices, excluding the closing point."""
    n_vertices = size(ring) - 1
    return (
        aggregate(
            F.slice(ring, 1, n_vertices), lit(0.0), lambda acc, point: acc + point[axis]
        )
        / n_vertices
    )


def is_valid_coordinate(longitude: ColumnOrName, latitude: ColumnOrName) -> Column:
    """Check that longitude is within [-180, 180] and latitude is within [-90, 90]."""
    return (F.abs(longitude) <= 180) & (F.abs(latitude) <= 90)


def haversine_km(
    longitude: ColumnOrName,
    latitude: ColumnOrName,
    other_longitude: ColumnOrName,
    other_latitude: ColumnOrName,
) -> Column:
    """Return the haversine distance between two points in kilometres."""
    sin_lat = sin(radians(to_column(other_latitude) - to_column(latitude)) / 2)
    sin_lon = sin(radians(to_column(other_longitude) - to_column(longitude)) / 2)
    haversine = (
        sin_lat * sin_lat
        + cos(radians(latitude)) * cos(radians(other_latitude)) * sin_lon * sin_lon
    )
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(least(greatest(haversine, lit(0.0)), lit(1.0))))
    )


def to_cartesian_km(
    longitude: ColumnOrName, latitude: ColumnOrName
) -> dict[str, Column]:
    """Convert a point to Earth-centred `x`, `y` and `z`. Grids on these avoid pole and antimeridian edge cases."""
    axis_distance = EARTH_RADIUS_KM * cos(radians(latitude))
    return {
        "x": axis_distance * cos(radians(longitude)),
        "y": axis_distance * sin(radians(longitude)),
        "z": EARTH_RADIUS_KM * sin(radians(latitude)),
    }
