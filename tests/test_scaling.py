"""Tests that shuffle volume and task size stay proportional to a job's input."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from skyledger.models import homogenisation, kriging
from skyledger.operators import joins, quality
from skyledger.queries.catalog import catalog
from skyledger.session import TASK_INPUT_SETTING
from skyledger.sources.dataset import Dataset
from tests.comparison import assert_same_table, collect_sorted_rows, run_sql
from tests.inputs import make_df, message, series, station_line, write_tables


@pytest.fixture
def shuffled(monkeypatch) -> list[tuple[int, int]]:
    """Record the fact and lookup row counts of each salted shuffle join."""
    row_counts, original_join = [], joins.salted_join

    def join_spy(facts, lookup, *args):
        row_counts.append((facts.count(), lookup.count()))
        return original_join(facts, lookup, *args)

    monkeypatch.setattr(joins, "salted_join", join_spy)
    return row_counts


def make_random_points_df(spark, num_points):
    rng = random.Random(5)
    rows = [
        (rng.uniform(-90, 90), rng.uniform(-180, 180), rng.random())
        for _ in range(num_points)
    ]
    return make_df(spark, rows, "latitude double, longitude double, value double")


def test_variogram_replicates_each_cell_at_most_eight_times(
    spark, spark_without_broadcasts, shuffled
):
    variogram = kriging.empirical_variogram(
        make_random_points_df(spark_without_broadcasts, 200)
    ).toArrow()
    assert sum(variogram["site_pairs"].to_pylist()) == 200 * 199 / 2
    assert_same_table(
        kriging.empirical_variogram(make_random_points_df(spark, 200)), variogram
    )
    [(replica_count, cell_count)] = shuffled
    assert replica_count <= 8 * cell_count


@pytest.fixture(scope="module")
def tight(spark):
    """Return a session whose broadcast limit fits a small filter but not a 100-row table."""
    session = spark.newSession()
    session.conf.set(joins.BROADCAST_LIMIT_SETTING, "4000")
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_regular_join_and_shuffles_few_fact_rows(
    tight, shuffled, how
):
    facts_df = make_df(
        tight, [(key, 1) for key in [*range(5000), 0, None]], "key long, one int"
    )
    lookup_df = make_df(
        tight, [(key, 2) for key in [*range(0, 6000, 30), 0, None]], "key int, two int"
    )
    expected = collect_sorted_rows(facts_df.join(lookup_df, "key", how))
    assert (
        collect_sorted_rows(joins.sparse_join(facts_df, lookup_df, ["key"], how))
        == expected
    )
    [(shuffled_fact_count, _)] = shuffled
    assert shuffled_fact_count < 250


def test_variogram_does_not_shuffle_replicas_for_empty_tiles(spark, tight, shuffled):
    variogram = kriging.empirical_variogram(make_random_points_df(tight, 100)).toArrow()
    assert sum(variogram["site_pairs"].to_pylist()) == 100 * 99 / 2
    assert_same_table(
        kriging.empirical_variogram(make_random_points_df(spark, 100)), variogram
    )
    [(replica_count, cell_count)] = shuffled
    assert replica_count <= 3 * cell_count


def test_saturated_join_filter_has_no_false_negatives(tight):
    facts_df = tight.range(30_000)
    lookup_df = tight.range(0, 30_000, 3)
    assert joins.sparse_join(facts_df, lookup_df, ["id"], "left_semi").count() == 10_000
    assert joins.sparse_join(facts_df, lookup_df, ["id"], "left_anti").count() == 20_000


def test_homogenisation_does_not_shuffle_monthly_rows_per_grid_or_edge(spark, shuffled):
    session = spark.newSession()
    session.conf.set(joins.BROADCAST_LIMIT_SETTING, "50000")
    site_rows = [(f"S{n:02d}", n % 6 / 10, n // 6 / 10) for n in range(30)]
    sites_df = make_df(
        session, site_rows, "station_id string, latitude double, longitude double"
    )
    monthly_df = make_df(
        session,
        [
            (station_id, "TMAX", n // 12, n % 12 + 1, 1.0)
            for station_id, *_ in site_rows
            for n in range(36)
        ],
        "station_id string, element string, year int, month int, monthly_mean double",
    )
    result_df = homogenisation.homogenise(
        monthly_df.withColumn("anomaly", lit(0.0)), sites_df
    )
    assert collect_sorted_rows(result_df, "status") == [("homogeneous",)] * 30 * 36
    assert max(map(max, shuffled)) < 6 * 30 * 36


def test_kriging_replicates_each_block_at_most_eight_times(
    spark, spark_without_broadcasts, shuffled
):
    def run_kriging(session):
        return kriging.krige(
            make_random_points_df(session, 60),
            make_random_points_df(session, 1).drop("value"),
        )

    assert_same_table(
        run_kriging(spark_without_broadcasts), run_kriging(spark).toArrow()
    )
    (cell_replica_count, cell_count), (grid_count, block_replica_count) = shuffled
    assert (
        cell_replica_count <= 8 * cell_count
        and block_replica_count <= 8 * 60 * grid_count
    )


def assert_matches_sql(session, query_name, data_dir):
    query = catalog()[query_name]
    assert_same_table(query.run(session, data_dir), run_sql(query.sql, data_dir))


def test_outlier_check_rejoins_only_rows_near_outliers(tight, shuffled, tmp_path):
    values = {"A": [400 if n % 20 == 0 else 0 for n in range(2000)]}
    values |= {station_id: [10] * 2000 for station_id in "BCD"}
    daily = [
        row
        for station_id in values
        for row in series(station_id, "TMAX", date(2010, 1, 1), values[station_id])
    ]
    lines = [
        station_line(station_id, n / 50 - 0.03, 0.0)
        for n, station_id in enumerate(values)
    ]
    data_dir = write_tables(tmp_path, daily=daily, station_lines=lines)
    assert_matches_sql(tight, "neighbour_outlier_check", data_dir)
    assert max(map(max, shuffled)) <= len(daily) / 10


def max_task_read_size(session, data_dir) -> int:
    partition_counts_df = (
        Dataset(session, data_dir).daily().groupBy(spark_partition_id()).count()
    )
    return max(row_count for _, row_count in partition_counts_df.collect())


@pytest.mark.parametrize(
    "name",
    [
        "country_extremes",
        "record_breaking_days",
        "sorted_temperature_series",
        "quality_flag_split",
    ],
)
def test_large_archive_is_read_and_shuffled_in_small_partitions(
    small_tasks, divisible_dir, name
):
    assert_matches_sql(small_tasks, name, divisible_dir)
    num_partitions = small_tasks.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    )
    assert int(num_partitions) > 8
    assert max_task_read_size(small_tasks, divisible_dir) <= 600


def test_partition_config_is_unchanged_if_archive_or_partitions_are_small(
    spark, divisible_dir
):
    session = spark.newSession()
    original_conf = session.conf.getAll
    Dataset(session, divisible_dir).daily()
    assert session.conf.getAll == original_conf

    session.conf.set(TASK_INPUT_SETTING, "8000")
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    Dataset(session, divisible_dir).daily()
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "4k"


@pytest.mark.parametrize(
    "name",
    [
        "daily_merge_updates",
        "observation_revision_history",
    ],
)
def test_large_update_feed_does_not_shuffle_unaffected_rows(
    tight, shuffled, tmp_path, name
):
    daily = series("A", "TMAX", date(2005, 1, 1), range(3000))
    updates = [
        message(n, n, *row[:3], -1, delete=n % 5 == 0)
        for n, row in enumerate(daily[::20])
    ]
    assert_matches_sql(
        tight, name, write_tables(tmp_path, daily=daily, daily_updates=updates)
    )
    assert max(map(max, shuffled)) <= len(daily) / 10


def test_daily_rows_are_aggregated_by_month_before_single_shuffle(
    spark, monkeypatch, tmp_path, capsys
):
    original_stash = quality.stash
    monkeypatch.setattr(quality, "stash", lambda df: df.explain() or original_stash(df))
    daily = [
        row
        for station_id in "AAB"
        for row in series(station_id, "TMAX", date(2010, 1, 1), range(62))
    ]
    assert_matches_sql(
        spark, "copied_station_months", write_tables(tmp_path, daily=daily)
    )
    assert capsys.readouterr().out.count("Exchange") == 1
