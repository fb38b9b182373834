"""Compare spatial searches and graph algorithms with brute-force results."""

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from skyledger.operators import distance, network, thinning
from skyledger.operators.cliques import merge_dense_positions
from skyledger.operators.components import connected_components
from skyledger.operators.stations import sites
from skyledger.queries import quality, spatial
from skyledger.sources.dataset import Dataset
from tests.comparison import assert_same_table, collect_sorted_rows, run_sql
from tests.inputs import make_df, make_lines_df, observation, station_line, write_tables


def great_circle_km(site_a, site_b):
    def to_unit_vector(site):
        lat = math.radians(site.latitude)
        lon = math.radians(site.longitude)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6373
        * math.asin(
            min(1, math.dist(to_unit_vector(site_a), to_unit_vector(site_b)) / 2)
        )
    )


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a skewed dataset: a third of the stations colocated, the rest nearby at varying scales."""
    rng = random.Random(3)
    std_devs = [0] * 300 + [0.0003, 0.02, 0.06, 0.3, 2, 20] * 100
    lines = [
        station_line(
            f"NZM{rng.randrange(10**8):08d}",
            max(-90, rng.gauss(-41, std_dev)),
            rng.gauss(0, std_dev) % 360 - 180,
            gsn=rng.choice(["GSN", *[""] * 9]),
        )
        for std_dev in std_devs
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), station_lines=lines)


@pytest.mark.parametrize(
    "name", ["nearest_stations", "close_station_pairs", "colocated_station_groups"]
)
def test_spatial_queries_match_sql_on_dense_stations(spark, crowded_dir, name):
    expected = run_sql(getattr(spatial, f"{name.upper()}_SQL"), crowded_dir)
    assert_same_table(getattr(spatial, name)(spark, crowded_dir), expected)


@pytest.mark.parametrize("radius_km", [3, 25])
def test_merging_dense_positions_preserves_neighbour_pairs(
    spark, crowded_dir, radius_km
):
    def find_neighbour_pairs(site_rows):
        pairs = combinations(sorted(site_rows), 2)
        return {
            (a.station_id, b.station_id)
            for a, b in pairs
            if great_circle_km(a, b) <= radius_km
        }

    sites_df = sites(Dataset(spark, crowded_dir).station_lines())
    before = sites_df.collect()
    after = merge_dense_positions(sites_df, radius_km, crowd=2).collect()
    assert len({site[1:3] for site in after}) < len({site[1:3] for site in before})
    assert find_neighbour_pairs(after) == find_neighbour_pairs(before)


def test_outlier_check_handles_merged_cluster_and_cluster_split_by_neighbour(
    spark, tmp_path
):
    rng = random.Random(1)
    cluster_positions = [
        (rng.gauss(centre_lat, 0.004), rng.gauss(0, 0.004))
        for centre_lat in [10, 20] * 80
    ]
    lines = [
        station_line(str(n), *position)
        for n, position in enumerate([*cluster_positions, (20.225, 0)])
    ]
    daily = [
        observation(str(n), day, "TMAX", rng.randrange(0, 300, 20))
        for n in range(len(lines))
        for day in ("20200101", "20200102")
    ]
    data_dir = write_tables(tmp_path, station_lines=lines, daily=daily)
    expected = run_sql(quality.NEIGHBOUR_OUTLIER_CHECK_SQL, data_dir)
    assert_same_table(quality.neighbour_outlier_check(spark, data_dir), expected)


def test_coarse_to_fine_farthest_pairs_match_full_distance_matrix(spark, crowded_dir):
    pairs_df = distance.farthest_station_pairs(
        Dataset(spark, crowded_dir).stations(), pair_budget=25
    )
    assert_same_table(
        pairs_df, run_sql(spatial.FARTHEST_STATION_PAIRS_SQL, crowded_dir)
    )


def test_farthest_pairs_break_ties_among_many_records_at_two_positions(spark, tmp_path):
    lines = [
        station_line(f"NZM{n % 7:08d}", n % 2, 0, name="BA "[n % 3]) for n in range(70)
    ]
    data_dir = write_tables(tmp_path, station_lines=lines)
    expected = run_sql(spatial.FARTHEST_STATION_PAIRS_SQL, data_dir)
    assert_same_table(spatial.farthest_station_pairs(spark, data_dir), expected)


def test_nearest_stations_with_fewer_sites_than_requested_neighbours(spark):
    lines = [
        station_line("A", 0, 0),
        station_line("B", 0, 180),
        station_line("C", 80, 0),
    ]
    nearest_df = network.nearest_stations(sites(make_lines_df(spark, lines)))
    assert (
        "".join(row[2] for row in collect_sorted_rows(nearest_df)) == "CB" + "CA" + "AB"
    )


def naive_spatial_thinning(site_rows, radius_km):
    retained_sites, rows = [], []
    for site in sorted(
        site_rows, key=lambda site: (site.gsn_flag != "GSN", site.station_id.encode())
    ):
        representative = next(
            (
                other
                for other in retained_sites
                if great_circle_km(site, other) <= radius_km
            ),
            site,
        )
        if representative is site:
            retained_sites.append(site)
        rows.append(
            (site.station_id, representative is site, representative.station_id)
        )
    return sorted(rows)


@pytest.mark.parametrize("data_dir", ["crowded_dir", "awkward_dir", "sample_dir"])
def test_thinning_matches_sequential_greedy_algorithm(request, spark, data_dir):
    sites_df = sites(Dataset(spark, request.getfixturevalue(data_dir)).station_lines())
    assert collect_sorted_rows(
        thinning.thin_network(sites_df)
    ) == naive_spatial_thinning(sites_df.collect(), 10)


@pytest.mark.parametrize("degrees_apart", [0.06, 0.002])
def test_thinning_handles_chain_of_sequentially_dependent_sites(spark, degrees_apart):
    lines = [station_line(f"AAM{n:08d}", 5, n * degrees_apart) for n in range(150)]
    sites_df = sites(make_lines_df(spark, lines))
    assert collect_sorted_rows(
        thinning.thin_network(sites_df)
    ) == naive_spatial_thinning(sites_df.collect(), 10)


@pytest.mark.parametrize("degrees_apart", [0.06, 0.002])
def test_thinning_multi_tile_chain_converges_in_few_iterations(
    spark, monkeypatch, degrees_apart
):
    calls, original_fn = [], thinning._surely_kept
    monkeypatch.setattr(
        thinning, "_surely_kept", lambda tiles: calls.append(1) or original_fn(tiles)
    )
    lines = [station_line(f"AAM{n:08d}", 5, n * degrees_apart) for n in range(600)]
    sites_df = sites(make_lines_df(spark, lines))
    thinned_df = thinning.thin_network(sites_df, tile_sites=500)
    assert collect_sorted_rows(thinned_df) == naive_spatial_thinning(
        sites_df.collect(), 10
    )
    assert len(calls) <= 6


def test_thinning_dense_tiles_matches_sequential_greedy_algorithm(spark, crowded_dir):
    sites_df = sites(Dataset(spark, crowded_dir).station_lines())
    thinned_df = thinning.thin_network(sites_df, tile_sites=100)
    assert collect_sorted_rows(thinned_df) == naive_spatial_thinning(
        sites_df.collect(), 10
    )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain, star = range(1000), range(2000, 2300)
    edges = [
        *zip(chain, chain[1:]),
        *[(leaf, star[0]) for leaf in star],
        (-1, -1),
        (5, 4),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(make_df(spark, edges, "a long, b long"))
    ):
        nodes_by_component[component].append(node)
    assert list(nodes_by_component.values()) == [[-1], list(chain), list(star)]
