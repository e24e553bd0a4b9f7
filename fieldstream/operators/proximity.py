"""Exact radius and nearest-neighbour searches on the sphere, implemented as equi-joins on grid cells.

The searches operate on sites: distinct positions, each shared by one or more stations. In dense areas, cells are
compared with cells and subdivided only as needed, which avoids a cross join of the sites in a cluster.
"""

import math
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from fieldstream.functions.geo import (
    EARTH_RADIUS_KM,
    haversine_km,
    is_valid_coordinate,
    to_cartesian_km,
)
from fieldstream.scratch import checkpoint_eagerly, staged

AXES = ("x", "y", "z")

# A cube with this edge length contains the earth. Each grid level divides the edge by four, down to about a metre.
MAX_CELL_KM = 2.0**14
MIN_CELL_KM = 2.0**-10
# Cells are subdivided until none contains more sites than this.
SITES_PER_CELL = 32
# The nearest-site search starts from the finest grid with at most this many occupied cells.
INITIAL_CELLS = 64
# A cell's nearest-site candidates are split into arrays of at most this size.
SITES_PER_LIST = 1024
# Keeps floating-point error from pruning a site that ties for nearest or lies exactly at the radius.
TOLERANCE_KM = 1e-6


def get_station_sites(stations: DataFrame) -> DataFrame:
    """Return distinct valid positions, with the lowest station id as `site_id` and the station count as `stations`."""
    return (
        stations.filter(is_valid_coordinate("longitude", "latitude"))
        .groupBy("longitude", "latitude")
        .agg(F.min("station_id").alias("site_id"), count("*").alias("stations"))
    )


def _grid_cell(size_km: float | Column) -> Column:
    return struct(
        *(floor((col(axis) + EARTH_RADIUS_KM) / size_km).alias(axis) for axis in AXES)
    )


def _with_cartesian_position(df: DataFrame) -> DataFrame:
    return df.withColumns(to_cartesian_km("longitude", "latitude"))


def _count_cells_by_size(points: DataFrame, max_cell_km: float) -> dict[float, int]:
    """Count occupied cells per cell size, from `max_cell_km` down to the first size that meets `SITES_PER_CELL`."""
    sizes = [
        max_cell_km / 4**level
        for level in range(max(int(math.log(max_cell_km / MIN_CELL_KM, 4)), 0) + 1)
    ]
    # Collects only one row per cell size.
    grid_stats = (
        points.withColumn("size", explode(lit(sizes)))
        .groupBy("size", _grid_cell(col("size")))
        .count()
        .groupBy("size")
        .agg(count("*"), F.max("count"))
        .collect()
    )
    cell_counts = {max_cell_km: 0}
    for size, cell_count, max_sites in sorted(grid_stats, reverse=True):
        cell_counts[size] = cell_count
        if max_sites <= SITES_PER_CELL:
            break
    return cell_counts


def _explode_neighbour_cells(points: DataFrame, cell_km: float) -> DataFrame:
    """Explode each point into one row per `other_cell` within half a cell width of it: two along each axis."""
    for axis in AXES:
        first, last = (
            floor((col(axis) + EARTH_RADIUS_KM) / cell_km + offset)
            for offset in (-0.5, 0.5)
        )
        points = points.withColumn(f"cell_{axis}", explode(sequence(first, last)))
    return points.withColumn(
        "other_cell", struct(*(col(f"cell_{axis}").alias(axis) for axis in AXES))
    )


def _to_other_sites(sites: DataFrame, cell_km: float) -> DataFrame:
    """Add each site's grid cell and prefix every column with `other_`."""
    sites_with_cell = _with_cartesian_position(sites).select(
        _grid_cell(cell_km).alias("cell"), *sites.columns
    )
    return sites_with_cell.toDF(*(f"other_{name}" for name in sites_with_cell.columns))


def _distance_km() -> Column:
    return haversine_km("longitude", "latitude", "other_longitude", "other_latitude")


def _bounding_spheres(points: DataFrame, parent_km: float, cell_km: float) -> DataFrame:
    """Return one row per occupied cell: its `parent`, the `cell`, and the bounding sphere of its points (`ball`)."""
    centre = [((F.min(axis) + F.max(axis)) / 2).alias(axis) for axis in AXES]
    radius = _vector_norm([(F.max(axis) - F.min(axis)) / 2 for axis in AXES]).alias(
        "radius"
    )
    cells = points.groupBy(
        _grid_cell(parent_km).alias("parent"), _grid_cell(cell_km).alias("cell")
    )
    return cells.agg(struct(*centre, radius).alias("ball"))


def _split_cell_pairs(
    pairs: DataFrame,
    points: DataFrame,
    other_points: DataFrame,
    parent_km: float,
    cell_km: float,
) -> DataFrame:
    """Subdivide both cells of each pair and bound the chord distance between their points: `at_least`, `at_most`."""
    centre_distance = _vector_norm(
        [col(f"ball.{axis}") - col(f"other_ball.{axis}") for axis in AXES]
    )
    margin = col("ball.radius") + col("other_ball.radius") + TOLERANCE_KM
    return (
        pairs.selectExpr("cell AS parent", "other_cell AS other_parent")
        .join(
            _bounding_spheres(other_points, parent_km, cell_km).toDF(
                "other_parent", "other_cell", "other_ball"
            ),
            "other_parent",
        )
        .join(_bounding_spheres(points, parent_km, cell_km), "parent")
        .withColumns(
            {"at_least": centre_distance - margin, "at_most": centre_distance + margin}
        )
        .select("cell", "other_cell", "at_least", "at_most")
    )


def _vector_norm(components: list[Column]) -> Column:
    return sqrt(sum(component * component for component in components))


def find_sites_within_radius(sites: DataFrame, radius_km: float) -> DataFrame:
    """Pair each `site_id` with every `other_site_id` within `radius_km`, including itself.

    The result has one row per pair. For counts or connected components, use `find_neighbour_groups` instead.
    """
    cell_km = 2 * (radius_km + TOLERANCE_KM)
    candidates = _explode_neighbour_cells(
        _with_cartesian_position(sites), cell_km
    ).join(_to_other_sites(sites, cell_km), "other_cell")
    return candidates.filter(_distance_km() <= radius_km).select(
        "site_id", "other_site_id"
    )


def find_neighbour_groups(sites: DataFrame, radius_km: float) -> DataFrame:
    """Summarise each site's neighbours within `radius_km` as rows of `site_id`, `other_site_id`, `other_stations`.

    A site's `other_stations` sum to the number of stations within the radius, including its own, and the id pairs
    form the same connected components as the full set of pairs would. Cell pairs entirely within the radius are
    aggregated in bulk. Only pairs that straddle the radius are subdivided, and finally compared site by site.
    """
    chord_km = (
        2 * EARTH_RADIUS_KM * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    )
    points = _with_cartesian_position(sites)
    sizes = list(_count_cells_by_size(points, 2 * (radius_km + TOLERANCE_KM)))
    pairs = (
        _explode_neighbour_cells(points, sizes[0])
        .select(_grid_cell(sizes[0]).alias("cell"), "other_cell")
        .distinct()
    )

    cell_links = []
    maybe_in_radius = col("at_least") <= chord_km
    fully_in_radius = col("at_most") <= chord_km
    for parent_km, cell_km in pairwise(sizes):
        pairs = checkpoint_eagerly(
            _split_cell_pairs(pairs, points, points, parent_km, cell_km).filter(
                maybe_in_radius
            )
        )
        cell_links.append(
            _link_whole_cells(
                pairs.filter(fully_in_radius),
                points.withColumn("cell", _grid_cell(cell_km)),
            )
        )
        pairs = pairs.filter(~fully_in_radius)

    site_links = (
        points.withColumn("cell", _grid_cell(sizes[-1]))
        .join(pairs, "cell")
        .join(_to_other_sites(sites, sizes[-1]), "other_cell")
        .filter(_distance_km() <= radius_km)
        .select("site_id", "other_site_id", "other_stations")
    )
    return reduce(DataFrame.union, cell_links, site_links)


def _link_whole_cells(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """For cell pairs entirely within the radius, link their lowest site ids and emit one count row per member site."""
    cells = members.groupBy("cell").agg(
        F.min("site_id").alias("first"), F.sum("stations").alias("total")
    )
    linked = pairs.join(cells, "cell").join(
        cells.toDF("other_cell", "other_first", "other_total"), "other_cell"
    )
    neighbour_totals = linked.groupBy("cell", "first").agg(
        F.sum("other_total").alias("in_reach")
    )
    counts = members.join(neighbour_totals, "cell").select(
        "site_id", "first", "in_reach"
    )
    return counts.union(linked.select("first", "other_first", lit(0)))


def with_representative_sites(sites: DataFrame, radius_km: float) -> DataFrame:
    """Add `stand_in`: one representative for all sites that have exactly the same neighbours within `radius_km`.

    Neighbourhoods are compared by the sum of their members' 96-bit hashes, which `find_neighbour_groups` computes
    without materialising every pair.
    """
    hashed = sites.withColumn(
        "stations", xxhash64("site_id").cast("decimal(19)") * 2**32 + F.hash("site_id")
    )
    hash_sums = checkpoint_eagerly(
        find_neighbour_groups(hashed, radius_km)
        .groupBy("site_id")
        .agg(F.sum("other_stations").alias("sum"))
    )
    representatives = staged(
        hash_sums.groupBy("sum").agg(F.min("site_id").alias("stand_in"))
    )
    return sites.join(hash_sums.join(representatives, "sum").drop("sum"), "site_id")


def with_nearest_site(locations: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the nearest `site_id` (lowest on ties) and its `distance_km` to distinct locations, with no distance limit.

    Locations and sites are assigned to progressively finer grids. At each level, a location cell keeps only the site
    cells that could still contain the nearest site, so each location is finally compared with a few candidates,
    whether the network is dense, sparse or far away. Candidates are held in an array on the location's row, because
    one row per candidate would have to be sorted in the task that produced it. Both inputs are read several times.
    """
    points = _with_cartesian_position(locations)
    targets = _with_cartesian_position(sites)
    cell_counts = _count_cells_by_size(targets, MAX_CELL_KM)
    initial_km = min(
        size for size, cell_count in cell_counts.items() if cell_count <= INITIAL_CELLS
    )
    sizes = [size for size in cell_counts if size <= initial_km]

    starting_cells = targets.agg(collect_set(_grid_cell(initial_km))).scalar()
    pairs = (
        points.select(_grid_cell(initial_km).alias("cell"))
        .distinct()
        .withColumn("other_cell", explode(starting_cells))
    )
    for parent_km, cell_km in pairwise([initial_km, *sizes]):
        pairs = (
            _split_cell_pairs(pairs, points, targets, parent_km, cell_km)
            .withColumn(
                "sure_within", F.min("at_most").over(Window.partitionBy("cell"))
            )
            .filter("at_least <= sure_within")
        )

    def to_distance_struct(site: Column) -> Column:
        distance = haversine_km(
            "longitude", "latitude", site["longitude"], site["latitude"]
        )
        return struct(distance.alias("distance_km"), site["site_id"].alias("site_id"))

    finest_km = sizes[-1] / 4
    candidates = _prune_candidate_sites(
        _collect_candidate_sites(pairs, targets, sizes[-1]),
        _bounding_spheres(points, sizes[-1], finest_km),
    )
    return (
        points.withColumn("cell", _grid_cell(finest_km))
        .join(candidates, "cell")
        .select(
            *locations.columns,
            array_min(transform("other_sites", to_distance_struct)).alias("nearest"),
        )
        .groupBy(*locations.columns)
        .agg(F.min("nearest").alias("nearest"))
        .select(*locations.columns, "nearest.site_id", "nearest.distance_km")
    )


def _collect_candidate_sites(
    pairs: DataFrame, targets: DataFrame, cell_km: float
) -> DataFrame:
    """For each `cell`, collect the sites of its paired cells into one or more `other_sites` arrays."""
    site = struct("site_id", "longitude", "latitude", *AXES)
    # Avoid a broadcast join so that the window shuffles the joined rows and its tasks are sized by the data they sort.
    members = targets.select(
        _grid_cell(cell_km).alias("other_cell"), site.alias("site")
    ).hint("merge")
    row_number = F.row_number().over(Window.partitionBy("cell").orderBy("site.site_id"))
    return (
        pairs.join(members, "other_cell")
        .withColumn("list", ceil(row_number / SITES_PER_LIST))
        .groupBy("cell", "list")
        .agg(collect_list("site").alias("other_sites"))
        .drop("list")
    )


def _prune_candidate_sites(candidates: DataFrame, spheres: DataFrame) -> DataFrame:
    """Propagate each candidate array to its child cells, keeping the sites that could be nearest to a point there."""

    def distance_to_centre(site: Column) -> Column:
        return _vector_norm([site[axis] - col(f"ball.{axis}") for axis in AXES])

    margin = 2 * col("ball.radius") + TOLERANCE_KM
    remaining_sites = aggregate(
        "other_sites",
        lit(math.inf),
        lambda min_distance, site: least(min_distance, distance_to_centre(site)),
        lambda min_distance: F.filter(
            "other_sites",
            lambda site: distance_to_centre(site) <= min_distance + margin,
        ),
    )
    return (
        candidates.withColumnRenamed("cell", "parent")
        .join(spheres, "parent")
        .select("cell", remaining_sites.alias("other_sites"))
    )
