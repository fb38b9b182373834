"""Great-circle distances between pairs of station records, using unvalidated coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_last

from skyledger.functions import geo
from skyledger.operators.frames import ascending_nulls_last, limit_rows, rename_all
from skyledger.operators.joins import lookup_join, self_cross_join
from skyledger.operators.proximity import POSITION, with_cartesian_coordinates
from skyledger.operators.ranking import top_per_group, top_rows
from skyledger.operators.stations import filter_country
from skyledger.schemas import DEFAULT_COUNTRY, STATION_LAYOUT
from skyledger.sources.fixed_width import layout_columns
from skyledger.sources.scratch import stash, stash_measured

PAIR_LABELS = ["station_id_1", "station_name_1", "station_id_2", "station_name_2"]

_PAIRED_COLUMNS = ["station_id", "station_name", *POSITION]

# Distances are rounded to four decimals for ranking, so a pair shorter by this margin cannot tie.
_RANKING_DECIMALS = 4
_TIE_MARGIN_KM = 1e-3
_ZOOM_FACTOR = 4


def country_station_pairs(
    stations: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Return all ordered pairs of one country's stations, including self-pairs."""
    return self_cross_join(filter_country(stations, country).select(_PAIRED_COLUMNS))


def sample_station_pairs(station_lines: DataFrame, n: int = 5) -> DataFrame:
    """Return all ordered pairs of the first `n` stations by id, for testing a distance metric."""
    stations = station_lines.select("line", *layout_columns(STATION_LAYOUT)).dropna(
        subset="station_id"
    )
    return self_cross_join(
        limit_rows(stations, n, ["station_id", "line"]).select(_PAIRED_COLUMNS)
    )


def pair_distances(
    pairs: DataFrame, radius_km: float = geo.EARTH_RADIUS_KM
) -> DataFrame:
    """Add each pair's `distance_km`, which is null if a coordinate is missing."""
    coordinates = [col(f"{name}_{side}") for side in (1, 2) for name in POSITION]
    return pairs.withColumn("distance_km", geo.haversine_km(*coordinates, radius_km))


def filter_positive_distances(pairs: DataFrame) -> DataFrame:
    """Keep pairs with a positive distance, which excludes self-pairs and co-located stations."""
    return pairs.filter(col("distance_km") > 0)


def sort_by_distance_desc(pairs: DataFrame, k: int | None = None) -> DataFrame:
    """Sort pairs by descending distance. If `k` is set, return the top `k` with a `pair_rank`."""
    tiebreakers = ascending_nulls_last(
        ["station_id_1", "station_id_2", "station_name_1", "station_name_2"]
    )
    if k is None:
        return pairs.orderBy(desc_nulls_last("distance_km"), *tiebreakers)
    distance_desc = F.round("distance_km", _RANKING_DECIMALS).desc()
    return top_rows(pairs, [distance_desc, *tiebreakers], k, "pair_rank")


def farthest_station_pairs(
    stations: DataFrame, k: int = 20, pair_budget: int = 1_000_000
) -> DataFrame:
    """Return the exact top `k` ordered pairs by distance, avoiding a full cross join.

    Runs a branch-and-bound search over a grid, starting with the world cell paired with itself.
    Each iteration refines the grid and prunes cell pairs that cannot contain a top-`k` pair, until
    the remaining station pairs fit within `pair_budget` or the finest resolution is reached.
    """
    located = stations.select(_PAIRED_COLUMNS).dropna(subset=POSITION)
    # Keep the first k records per position: any later record loses the tiebreak to k others.
    candidates = top_per_group(
        located, POSITION, ascending_nulls_last(["station_id", "station_name"]), k
    )
    points, point_count, _ = stash_measured(
        with_cartesian_coordinates(candidates.drop("place"))
    )

    cell_km = geo.WORLD_CELL_KM
    cell_pairs = points.select(
        *[geo.containing_cell_id(cell_km).alias(f"cell_{n}") for n in (1, 2)]
    ).distinct()
    pair_count = point_count**2
    while pair_count > pair_budget and cell_km / _ZOOM_FACTOR >= geo.FINEST_CELL_KM:
        cell_pairs = _prune_cell_pairs(
            _refine_cell_pairs(points, cell_pairs, cell_km), k
        )
        pair_count = cell_pairs.agg(F.sum("station_pairs")).first()[0]
        cell_km /= _ZOOM_FACTOR

    members = points.withColumn("cell", geo.containing_cell_id(cell_km))
    return sort_by_distance_desc(
        pair_distances(_expand_pairs(cell_pairs, members, "cell")), k
    ).select("pair_rank", *PAIR_LABELS, "distance_km")


def _expand_pairs(pairs: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Expand group pairs into member pairs by joining each side to `members` on `key`."""
    for template in ("{}_1", "{}_2"):
        pairs = lookup_join(
            rename_all(members, template), pairs, [template.format(key)]
        )
    return pairs


def _refine_cell_pairs(
    points: DataFrame, cell_pairs: DataFrame, cell_km: float
) -> DataFrame:
    cells = stash(
        points.groupBy(
            geo.containing_cell_id(cell_km).alias("parent"),
            geo.containing_cell_id(cell_km / _ZOOM_FACTOR).alias("cell"),
        ).agg(count("*").cast("double").alias("stations"), *geo.bounding_box())
    )
    parent_pairs = cell_pairs.select(
        *[col(f"cell_{n}").alias(f"parent_{n}") for n in (1, 2)]
    )
    box_1 = geo.Box.of_group("{}_1")
    box_2 = geo.Box.of_group("{}_2")
    return _expand_pairs(parent_pairs, cells, "parent").select(
        "cell_1",
        "cell_2",
        (col("stations_1") * col("stations_2")).alias("station_pairs"),
        box_1.least_distance(box_2).alias("at_least"),
        box_1.greatest_distance(box_2).alias("at_most"),
    )


def _prune_cell_pairs(cell_pairs: DataFrame, k: int) -> DataFrame:
    """Drop cell pairs whose distance upper bound is below the `k`-th largest lower bound."""
    materialized = stash(cell_pairs)
    kth_lower_bound = (
        materialized.orderBy(desc("at_least"))
        .limit(k)
        .agg(F.min("at_least"))
        .first()[0]
    )
    return materialized.filter(col("at_most") >= kth_lower_bound - _TIE_MARGIN_KM)
