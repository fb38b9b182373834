"""Exact spatial joins: radius search and k-nearest neighbours.

Both are equi-joins on cells of the grid in `functions.geo`. Inputs need `latitude` and `longitude`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
)

from skyledger.functions import geo
from skyledger.operators.frames import rename_all, repartition_by_keys
from skyledger.operators.joins import lookup_join, sparse_join
from skyledger.operators.ranking import top_per_group
from skyledger.session import task_count
from skyledger.sources.scratch import SLOT_BYTES, Measured, stash, stash_measured

POSITION = ["latitude", "longitude"]
NEAR_COLUMN_FORMAT = "near_{}"

# Well above floating-point error and well below the precision of the coordinates.
DISTANCE_TOLERANCE_KM = 1e-5

# Cell size as a multiple of the radius. A search overlaps 3-4 cells on average and at most 8.
CELL_RADII = 4
MAX_CELLS_PER_POINT = 8


def with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    """Add the Cartesian coordinates `x`, `y` and `z`."""
    return df.withColumns(geo.to_cartesian(*map(col, POSITION)))


def distance_to_near() -> Column:
    """Return the great-circle distance in km from the row's position to its `near_` position."""
    return geo.haversine_km(
        *map(col, [*POSITION, *map(NEAR_COLUMN_FORMAT.format, POSITION)])
    )


def is_within_radius(radius_km: Column) -> Column:
    """Check if the `near_` point is within the radius. Only borderline pairs need haversine."""
    distance = geo.euclidean_distance_km(NEAR_COLUMN_FORMAT)
    max_chord = geo.chord_km(radius_km)
    is_inside = distance <= max_chord - DISTANCE_TOLERANCE_KM
    return (distance <= max_chord + DISTANCE_TOLERANCE_KM) & (
        is_inside | (distance_to_near() <= radius_km)
    )


def explode_to_nearby_cells(
    points: DataFrame, radius_km: Column, cell_size_km: Column
) -> DataFrame:
    """Explode each point into one row per `cell` that its bounding cube overlaps."""
    index_cols = [f"_index_{axis}" for axis in geo.AXES]
    for axis, index_col in zip(geo.AXES, index_cols):
        first, last = (
            floor((col(axis) + offset) / cell_size_km)
            for offset in (-radius_km, radius_km)
        )
        points = points.withColumn(index_col, explode(sequence(first, last)))
    return points.withColumn("cell", geo.cell_id(list(map(col, index_cols)))).drop(
        *index_cols
    )


def _explode_to_nearby_cells_measured(
    points: Measured, radius_km: Column, cell_size_km: Column
) -> Measured:
    """Apply `explode_to_nearby_cells`, bounding the output size to avoid materializing it."""
    bytes_per_copy = (
        points.size_bytes + points.row_count * (len(geo.AXES) + 1) * SLOT_BYTES
    )
    return Measured(
        explode_to_nearby_cells(
            with_cartesian_coordinates(points.table), radius_km, cell_size_km
        ),
        MAX_CELLS_PER_POINT * points.row_count,
        MAX_CELLS_PER_POINT * bytes_per_copy,
    )


def join_nearby(
    points: DataFrame,
    candidates: DataFrame | Measured,
    radius_km: Column | float,
    on: Sequence[str] = (),
    how: str = "inner",
    join: Callable[..., DataFrame] = lookup_join,
) -> DataFrame:
    """Join each point to the candidates that are within the radius and match on the `on` columns.

    An inner join adds the columns of `candidates`, prefixed `near_`, and `distance_km`. Pass the
    smaller side as `candidates`. The radius may be an expression over the `on` columns. If most
    points have no match, pass `sparse_join` as `join`.
    """
    radius = lit(radius_km)
    search_radius = geo.chord_km(radius) + DISTANCE_TOLERANCE_KM
    cell_size = greatest(CELL_RADII * search_radius, lit(geo.FINEST_CELL_KM))
    join_keys = [*on, "cell"]
    temp_cols = ["cell", *geo.AXES]

    materialized = (
        candidates if isinstance(candidates, Measured) else stash_measured(candidates)
    )
    exploded = _explode_to_nearby_cells_measured(materialized, search_radius, cell_size)
    right = exploded.narrowed(
        rename_all(exploded.table, NEAR_COLUMN_FORMAT, keep=join_keys)
    )
    left = with_cartesian_coordinates(points).withColumn(
        "cell", geo.containing_cell_id(cell_size)
    )
    joined = join(left, right, join_keys, how, where=is_within_radius(radius))
    if how == "inner":
        joined = joined.withColumn("distance_km", distance_to_near())
    return joined.drop(*temp_cols, *map(NEAR_COLUMN_FORMAT.format, geo.AXES))


def nearest_sites(sites: DataFrame, k: int, on: Sequence[str] = ()) -> DataFrame:
    """Find the `k` nearest sites to each distinct position in `sites`, including co-located ones.

    Ties in distance, to six decimals, go to the smaller `station_id`. The search radius adapts to
    each position: its neighbours along a Z-order curve give an upper bound on the distance to its
    k-th nearest site, and it searches only the grid level that fits that bound. Cell sizes double
    at each level, from metres to the whole globe, so dense and sparse regions are both handled
    without iteration. Only sites that match on the `on` columns are compared. Each station must
    have a single position, and a position is identified by the smallest `station_id` located there.
    """
    position_keys = [*on, *POSITION]
    query_keys = [*on, "station_id"]
    cell_keys = [*on, "level", "cell"]
    candidates = stash(
        top_per_group(
            sites.select("station_id", *position_keys), position_keys, ["station_id"], k
        )
    )
    search_radius = col("reach")
    cell_size = geo.FINEST_CELL_KM * F.pow(2.0, col("level"))
    required_level = greatest(
        ceil(log2(CELL_RADII * search_radius / geo.FINEST_CELL_KM)), lit(0)
    )
    level = least(required_level, lit(geo.CELL_INDEX_BITS)).cast("int")
    query_points = stash_measured(
        _with_search_radius(candidates, k, on).withColumn("level", level)
    )

    levels = explode(sequence(lit(0), lit(geo.CELL_INDEX_BITS)))
    candidates_by_level = (
        with_cartesian_coordinates(
            repartition_by_keys(candidates.drop("place"), *position_keys)
        )
        .withColumn("level", levels)
        .withColumn("cell", geo.containing_cell_id(cell_size))
    )
    matches = sparse_join(
        rename_all(candidates_by_level, NEAR_COLUMN_FORMAT, keep=cell_keys),
        # Capping the radius is safe: it only affects the world cell, which has no neighbours.
        _explode_to_nearby_cells_measured(
            query_points, least(search_radius, cell_size / 2), cell_size
        ),
        cell_keys,
        where=geo.euclidean_distance_km(NEAR_COLUMN_FORMAT) <= search_radius,
    ).select(*query_keys, "near_station_id", distance_to_near().alias("distance_km"))
    return top_per_group(
        matches, query_keys, [F.round("distance_km", 6), "near_station_id"], k
    )


def _with_search_radius(candidates: DataFrame, k: int, on: Sequence[str]) -> DataFrame:
    """Return each distinct position with a radius, `reach`, covering `k` sites (or all, if fewer).

    Any `k` sites give a valid upper bound, so it doesn't matter how the curve is partitioned.
    """
    curve_partitions = (
        with_cartesian_coordinates(candidates)
        .withColumns({axis: floor(col(axis) / geo.FINEST_CELL_KM) for axis in geo.AXES})
        .withColumn("curve", geo.z_order_index(list(map(col, geo.AXES))))
        .drop(*geo.AXES)
        .repartitionByRange(task_count(candidates.sparkSession), *on, "curve")
        .withColumn("stretch", spark_partition_id())
        .repartition(*on, "stretch")
    )
    neighbour_window = (
        Window.partitionBy(*on, "stretch").orderBy("curve").rowsBetween(1 - k, k - 1)
    )
    squared_distances = transform(
        "around", lambda site: sum((site[axis] - col(axis)) ** 2 for axis in geo.AXES)
    )
    upper_bound = coalesce(
        sqrt(get(sort_array(squared_distances), k - 1)), lit(2 * geo.EARTH_RADIUS_KM)
    )
    return (
        with_cartesian_coordinates(curve_partitions)
        .withColumn("around", collect_list(struct(*geo.AXES)).over(neighbour_window))
        .filter(col("place") == 1)
        .select(
            "station_id",
            *on,
            *POSITION,
            (upper_bound + DISTANCE_TOLERANCE_KM).alias("reach"),
        )
    )
