"""Spatial queries based on distances between stations."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import distance, network, thinning
from skyledger.operators.stations import filter_country, sites
from skyledger.plans import exports
from skyledger.queries import sql
from skyledger.schemas import DEFAULT_COUNTRY
from skyledger.sources.dataset import Dataset
from skyledger.sources.scratch import scratch_path

_MATRIX = f"""
SELECT a.station_id AS station_id_1, a.station_name AS station_name_1,
       b.station_id AS station_id_2, b.station_name AS station_name_2,
       {sql.distance()} AS distance_km
FROM chosen a, chosen b"""


def _read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return sites(Dataset(spark, data_dir).station_lines())


def country_station_distances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Export pairwise distances between one country's stations (n^2 rows for n stations)."""
    output_path = output_dir or scratch_path(spark)
    return exports.export_station_distances(
        Dataset(spark, data_dir), output_path, country
    )


COUNTRY_STATION_DISTANCES_SQL = f"""
WITH {sql.STATIONS}, chosen AS (SELECT * FROM stations WHERE station_id LIKE 'NZ%') {_MATRIX}
"""


def sample_station_distances(
    spark: SparkSession, data_dir: str, n: int = 5
) -> DataFrame:
    """Return the nonzero pairwise distances between the first `n` stations."""
    pairs = distance.sample_station_pairs(Dataset(spark, data_dir).station_lines(), n)
    nonzero_pairs = distance.filter_positive_distances(distance.pair_distances(pairs))
    return nonzero_pairs.select(*distance.PAIR_LABELS, "distance_km")


SAMPLE_STATION_DISTANCES_SQL = f"""
WITH {sql.STATIONS},
chosen AS (SELECT * FROM listed WHERE station_id IS NOT NULL ORDER BY station_id, line LIMIT 5)
{_MATRIX} WHERE distance_km > 0
"""


def farthest_station_pairs(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY, k: int = 20
) -> DataFrame:
    """Return the `k` most distant station pairs in one country."""
    stations = filter_country(Dataset(spark, data_dir).stations(), country)
    return distance.farthest_station_pairs(stations, k)


FARTHEST_STATION_PAIRS_SQL = f"""
SELECT (row_number() OVER (ORDER BY round(distance_km, 4) DESC, station_id_1, station_id_2,
                                    station_name_1, station_name_2))::INTEGER AS pair_rank, *
FROM ({COUNTRY_STATION_DISTANCES_SQL}) WHERE distance_km IS NOT NULL QUALIFY pair_rank <= 20
"""


def nearest_stations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each station's `k` nearest neighbours across all countries."""
    return network.nearest_stations(_read_sites(spark, data_dir), k)


NEAREST_STATIONS_SQL = f"""
WITH {sql.SITE_PAIRS}
SELECT station_id,
       (row_number() OVER (
           PARTITION BY station_id
           ORDER BY round(distance_km, 6), neighbour_id))::INTEGER AS neighbour_rank,
       neighbour_id, distance_km
FROM site_pairs QUALIFY neighbour_rank <= 5
"""


def close_station_pairs(
    spark: SparkSession, data_dir: str, radius_km: float = 10.0
) -> DataFrame:
    """Find all pairs of stations within `radius_km` of each other."""
    return network.close_station_pairs(_read_sites(spark, data_dir), radius_km)


CLOSE_STATION_PAIRS_SQL = f"""
WITH {sql.SITE_PAIRS}
SELECT station_id AS station_id_1, neighbour_id AS station_id_2, distance_km,
       station_id[1:2] = neighbour_id[1:2] AS same_country
FROM site_pairs WHERE station_id < neighbour_id AND distance_km <= 10
"""


def colocated_station_groups(
    spark: SparkSession, data_dir: str, radius_km: float = 1.0
) -> DataFrame:
    """Group co-located stations into connected components to avoid double-counting locations."""
    return network.colocated_station_groups(_read_sites(spark, data_dir), radius_km)


COLOCATED_STATION_GROUPS_SQL = f"""
WITH RECURSIVE {sql.SITE_PAIRS},
links AS MATERIALIZED (SELECT * FROM site_pairs WHERE distance_km <= 1),
reached(station_id, member) AS (
    SELECT station_id, station_id FROM sites
    UNION
    SELECT r.station_id, l.neighbour_id FROM reached r JOIN links l ON l.station_id = r.member)
SELECT station_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY 1
"""


def station_network_thinning(
    spark: SparkSession, data_dir: str, radius_km: float = 10.0
) -> DataFrame:
    """Select an evenly spaced subset of stations that covers the rest, preferring GSN members."""
    return thinning.thin_network(_read_sites(spark, data_dir), radius_km)
