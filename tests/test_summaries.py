"""Tests that compare samples and approximate aggregates with exact results."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, rand, when

from skyledger.operators.sampling import stratified_sample
from skyledger.operators.sketches import (
    busiest_stations,
    station_estimates,
    station_sketches,
)
from skyledger.queries import sql, summaries
from skyledger.sources.dataset import Dataset
from tests.comparison import collect_sorted_rows, run_sql


def fetch_sql_rows(statement, data_dir):
    return [tuple(row.values()) for row in run_sql(statement, data_dir).to_pylist()]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_yearly_sample_has_exact_size_and_preserves_distribution(spark, data_dir):
    population = fetch_sql_rows(f"SELECT {sql.YEAR} AS year, * FROM daily", data_dir)
    sample = collect_sorted_rows(summaries.stratified_daily_sample(spark, data_dir))
    assert Counter(sample) <= Counter(population)
    population_sizes, sample_sizes = (
        Counter(row[0] for row in rows) for rows in (population, sample)
    )
    assert sample_sizes == {
        year: min(size, 1000) for year, size in population_sizes.items()
    }

    for key_fn in (
        lambda row: row[1],
        lambda row: (row[2] or "")[4:6],
        lambda row: row[3],
    ):
        sample_counts = Counter((row[0], key_fn(row)) for row in sample)
        for (year, key), size in Counter(
            (row[0], key_fn(row)) for row in population
        ).items():
            assert sample_counts[year, key] / sample_sizes[year] == pytest.approx(
                size / population_sizes[year], abs=0.09
            )


def test_sampling_is_unbiased_for_duplicates_and_independent_of_row_order(spark):
    category = col("id") % 3
    value = (
        when(category == 0, -1)
        .when(category == 1, -2 - col("id") % 50)
        .otherwise(col("id"))
    )
    stratum = floor(col("id") / 300)
    df = spark.range(60_000).select(stratum.alias("stratum"), value.alias("v"))

    sample = collect_sorted_rows(stratified_sample(df, "stratum", 30))
    category_counts = Counter(
        "one row" if v == -1 else "twins" if v < 0 else "unique" for _, v in sample
    )
    assert list(category_counts.values()) == pytest.approx([2000] * 3, rel=0.06)
    assert (
        collect_sorted_rows(stratified_sample(df.orderBy(rand(1)), "stratum", 30))
        == sample
    )
    assert collect_sorted_rows(stratified_sample(df, "stratum", 30, seed=1)) != sample


def test_approx_station_counts_are_within_tolerance(spark, data_dir):
    exact = fetch_sql_rows(
        f"""WITH {sql.OBSERVATIONS}
        SELECT element, span, count(DISTINCT station_id)
        FROM observations,
             unnest([printf('%04d', year), if(year BETWEEN 2015 AND 2020, '2015-2020', NULL),
                     'all']) AS spans(span)
        WHERE COLUMNS(['station_id', 'element', 'year', 'span']) IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    estimated = collect_sorted_rows(summaries.approx_station_counts(spark, data_dir))
    expected = pytest.approx({row[:2]: row[2] for row in exact}, rel=0.05, abs=2)
    assert {row[:2]: row[2] for row in estimated} == expected


def test_high_cardinality_sketches_merge_without_double_counting(spark):
    daily_df = spark.range(200_000).selectExpr(
        "string(id % 150000) AS station_id",
        "string(2019 + id div 100000) AS obs_date",
        "'TMAX' AS element",
    )
    estimates_df = station_estimates(station_sketches(daily_df), [(2020, 2021)])
    expected = {"2019": 100_000, "2020": 100_000, "2020-2021": 100_000, "all": 150_000}
    assert dict(collect_sorted_rows(estimates_df.drop("element"))) == pytest.approx(
        expected, rel=0.02
    )


def assert_heavy_hitters_within_bounds(daily_df):
    exact = Counter(daily_df.select("station_id").dropna().toArrow()[0].to_pylist())
    total = exact.total()
    heavy_hitters = collect_sorted_rows(busiest_stations(daily_df))
    assert {row[0] for row in heavy_hitters} >= {
        station_id for station_id in exact if exact[station_id] > total / 1000
    }
    for station_id, estimate, total_rows in heavy_hitters:
        assert (
            total / 2000
            <= exact[station_id]
            <= estimate
            <= exact[station_id] + total / 4000
        )
        assert total_rows == total


def test_busiest_stations_finds_all_heavy_hitters(spark, data_dir):
    assert_heavy_hitters_within_bounds(Dataset(spark, data_dir).daily())


def test_busiest_stations_with_far_more_stations_than_counters(spark):
    station_expr = "if(id % 3 = 0, -floor(sqrt(id * 7919 % 90001)), id)"
    assert_heavy_hitters_within_bounds(
        spark.range(900_000).selectExpr(f"string({station_expr}) station_id")
    )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    groups = fetch_sql_rows(
        f"""WITH {sql.OBSERVATIONS}
        SELECT country_code, element, list(value) FROM observations
        WHERE station_id IS NOT NULL AND value IS NOT NULL AND element IN {sql.CORE_ELEMENTS_SQL} AND NOT flagged
        GROUP BY ALL ORDER BY 1, 2""",
        data_dir,
    )
    estimated = collect_sorted_rows(summaries.approx_value_quantiles(spark, data_dir))
    assert [row[:3] for row in estimated] == [
        (*key, len(values)) for *key, values in groups
    ]
    for row, (*_, values) in zip(estimated, groups):
        values = np.array(values)
        for probability, estimate in zip((0.01, 0.5, 0.99), row[3:]):
            assert estimate in values
            assert (values < estimate).sum() <= (probability + 0.002) * len(values) + 1
            assert (values <= estimate).sum() >= (probability - 0.002) * len(values) - 1
