"""Temperature outlier detection and imputation using same-day readings from nearby sites.

Readings are joined on both date and grid cell, so two sites are only compared on days when both
reported. Co-located sites are pre-aggregated, so they cost no more than a single site.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from skyledger.functions import geo
from skyledger.operators.cliques import merge_dense_positions
from skyledger.operators.frames import rename_all
from skyledger.operators.joins import lookup_join, sparse_join
from skyledger.operators.proximity import (
    NEAR_COLUMN_FORMAT,
    POSITION,
    DISTANCE_TOLERANCE_KM,
    is_within_radius,
    join_nearby,
    explode_to_nearby_cells,
    with_cartesian_coordinates,
)
from skyledger.operators.readings import unpivot_elements, station_days
from skyledger.schemas import OBSERVATION_KEY, TEMPERATURE_ELEMENTS
from skyledger.sources.scratch import keeping_only_its_result, stash

_DAY_KEY = ["obs_date", "element"]
_LOCATION_KEY = [*_DAY_KEY, *POSITION]

# Cell size as a multiple of the radius. At this size, a reading goes to two cells on average.
_CELL_RADII = 8


def _station_days_with_position(daily: DataFrame, sites: DataFrame) -> DataFrame:
    positions = sites.select("station_id", *POSITION)
    return stash(
        station_days(daily, TEMPERATURE_ELEMENTS).join(positions, "station_id")
    )


@keeping_only_its_result
def neighbour_outliers(
    daily: DataFrame,
    sites: DataFrame,
    radius_km: float = 25.0,
    tolerance: float = 100,
    min_neighbours: int = 2,
) -> DataFrame:
    """Return temperature readings more than `tolerance` from the median of other nearby sites.

    Work is done once per position and day, regardless of how many sites share the position. A
    first pass finds the locations that could contain an outlier, and median candidates are
    computed only for those.
    """
    days = _station_days_with_position(daily, merge_dense_positions(sites, radius_km))
    readings = unpivot_elements(
        days, TEMPERATURE_ELEMENTS, ["station_id", "obs_date", *POSITION]
    )
    value_counts = stash(
        readings.groupBy(*_LOCATION_KEY, "value").agg(count("*").alias("sites"))
    )
    suspect_locations = _find_suspect_locations(
        value_counts, radius_km, tolerance
    ).filter(col("neighbour_count") >= min_neighbours)
    value = col("value")

    def exclude_own_reading(median_column: str) -> Column:
        # Removing a reading from a sorted list shifts each later value down by one rank.
        return when(col(median_column) < value, col(median_column)).otherwise(
            col(f"after_{median_column}")
        )

    median = (exclude_own_reading("lower") + exclude_own_reading("upper")) / 2
    return (
        sparse_join(
            readings,
            _median_candidates(value_counts, suspect_locations, radius_km),
            _LOCATION_KEY,
        )
        .select(
            *OBSERVATION_KEY, value, "neighbour_count", median.alias("neighbour_median")
        )
        .filter(F.abs(value - col("neighbour_median")) > tolerance)
    )


def _join_within_radius(
    locations: DataFrame, readings: DataFrame, radius_km: float, on: list[str]
) -> DataFrame:
    """Join each location to the readings within `radius_km`, keeping the location's position."""
    joined = join_nearby(readings, locations, radius_km, on, join=sparse_join).drop(
        *POSITION
    )
    return joined.withColumnsRenamed(
        {NEAR_COLUMN_FORMAT.format(name): name for name in locations.columns}
    )


def _find_suspect_locations(
    value_counts: DataFrame, radius_km: float, tolerance: float
) -> DataFrame:
    """Find locations that could contain an outlier.

    A location qualifies if at least half of its neighbours differ from one of its readings by more
    than `tolerance` in the same direction.

    Locations are partitioned by cell and nearby readings are replicated to those cells, so joined
    pairs are never shuffled. Cartesian coordinates would double the row size, so they are dropped
    before the shuffle and recomputed after it.
    """
    value = col("value")
    site_count = col("sites")
    cell_keys = [*_DAY_KEY, "cell"]
    search_radius = geo.chord_km(lit(radius_km)) + DISTANCE_TOLERANCE_KM
    cell_km = greatest(_CELL_RADII * search_radius, lit(geo.FINEST_CELL_KM))

    def repartition_by_cell(df: DataFrame) -> DataFrame:
        return with_cartesian_coordinates(df.drop(*geo.AXES).repartition(*cell_keys))

    points = with_cartesian_coordinates(value_counts)
    locations = (
        repartition_by_cell(points.withColumn("cell", geo.containing_cell_id(cell_km)))
        .groupBy(*cell_keys, *POSITION, *geo.AXES)
        .agg(F.min(value).alias("least"), F.max(value).alias("most"))
    )
    nearby = repartition_by_cell(
        explode_to_nearby_cells(points, search_radius, cell_km)
    )
    return (
        locations.join(
            rename_all(
                nearby, NEAR_COLUMN_FORMAT, keep=[*cell_keys, "value", "sites"]
            ).hint("merge"),
            cell_keys,
        )
        .filter(is_within_radius(lit(radius_km)))
        .groupBy(*cell_keys, *POSITION)
        .agg(
            (F.sum(site_count) - 1).alias("neighbour_count"),
            F.sum(when(value - col("least") > tolerance, site_count)).alias("warmer"),
            F.sum(when(col("most") - value > tolerance, site_count)).alias("colder"),
        )
        .filter(2 * greatest("warmer", "colder") >= col("neighbour_count"))
        .select(*_LOCATION_KEY, "neighbour_count")
    )


def _median_candidates(
    value_counts: DataFrame, locations: DataFrame, radius_km: float
) -> DataFrame:
    """Return the values at the lower and upper median ranks, and at the rank after each.

    The ranking includes the location's own readings.
    """
    neighbour_count = col("neighbour_count")
    median_ranks = {
        "lower": floor((neighbour_count + 1) / 2),
        "upper": floor(neighbour_count / 2) + 1,
    }
    ranks = median_ranks | {
        f"after_{name}": rank + 1 for name, rank in median_ranks.items()
    }
    return (
        _join_within_radius(locations, value_counts, radius_km, _DAY_KEY)
        .groupBy(*_LOCATION_KEY, neighbour_count, "value")
        .agg(F.sum("sites").alias("sites"))
        .withColumn(
            "last_rank",
            F.sum("sites").over(Window.partitionBy(_LOCATION_KEY).orderBy("value")),
        )
        .groupBy(*_LOCATION_KEY, neighbour_count)
        .agg(
            *[
                F.min(when(col("last_rank") >= rank, col("value"))).alias(name)
                for name, rank in ranks.items()
            ]
        )
    )


@keeping_only_its_result
def neighbour_tmax_fill(
    daily: DataFrame, sites: DataFrame, radius_km: float = 25.0
) -> DataFrame:
    """Impute TMAX on days with only TMIN, weighting nearby donors by inverse squared distance."""
    days = _station_days_with_position(daily, sites)
    location_keys = ["obs_date", *POSITION]
    missing_tmax = days.filter(isnull("tmax"))
    donors = (
        days.filter(isnotnull("tmax"))
        .groupBy(*location_keys)
        .agg(F.sum("tmax").alias("total"), count("*").alias("sites"))
    )
    # Clamp distances to at least 1 km so that a very close donor doesn't dominate the estimate.
    weight = F.pow(greatest("distance_km", lit(1.0)), -2)
    estimates = (
        _join_within_radius(
            missing_tmax.select(location_keys).distinct(),
            donors,
            radius_km,
            ["obs_date"],
        )
        .groupBy(*location_keys)
        .agg(
            F.sum("sites").alias("donors"),
            (F.sum(weight * col("total")) / F.sum(weight * col("sites"))).alias(
                "filled_tmax"
            ),
        )
    )
    return lookup_join(missing_tmax, estimates, location_keys, "left").select(
        "station_id",
        "obs_date",
        "tmin",
        zeroifnull("donors").alias("donor_count"),
        "filled_tmax",
    )
