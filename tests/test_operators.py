"""Tests for error-prone operator edge cases, with hand-computed expected results."""

from datetime import date

import pytest

from skyledger.operators import (
    coverage,
    extremes,
    indices,
    inventory,
    observations,
    quality,
    rainfall,
    stations,
    temperature,
)
from skyledger.operators.readings import readings
from skyledger.schemas import PRECIPITATION_SCHEMA
from tests.comparison import collect_sorted_rows
from tests.inputs import (
    make_daily_df,
    make_df,
    make_lines_df,
    observation,
    series,
    station_line,
)

NEW_YEAR = date(2020, 1, 1)


def test_country_and_station_pattern_filters_select_different_stations(spark):
    station_ids = ["NZM00000001", "NZ000000002", "USNZK000003", "nzm00000004"]
    stations_df = make_df(spark, station_ids, "station_id string")
    assert collect_sorted_rows(stations.filter_country(stations_df, "NZ")) == [
        ("NZ000000002",),
        ("NZM00000001",),
    ]
    assert collect_sorted_rows(observations.filter_station_pattern(stations_df)) == [
        ("NZM00000001",),
        ("USNZK000003",),
    ]


def test_filter_quality_recognises_only_known_flags(spark):
    flags_df = make_df(spark, [("I",), ("Q",), ("i",), (None,)], "quality_flag string")
    assert collect_sorted_rows(observations.filter_quality(flags_df, flagged=True)) == [
        ("I",)
    ]
    assert collect_sorted_rows(
        observations.filter_quality(flags_df, flagged=False)
    ) == [("Q",), ("i",), (None,)]


def test_filter_network_reads_hcn_and_crn_from_shared_column(spark):
    rows = [("a", "GSN", "HCN"), ("b", None, "CRN"), ("c", "HCN", "GSN")]
    stations_df = make_df(
        spark, rows, "station_id string, gsn_flag string, hcn_crn_flag string"
    )
    stations_by_network = {
        network: collect_sorted_rows(
            stations.filter_network(stations_df, network), "station_id"
        )
        for network in ("GSN", "HCN", "CRN")
    }
    assert stations_by_network == {"GSN": [("a",)], "HCN": [("a",)], "CRN": [("b",)]}


def test_sites_deduplicates_to_min_line_with_valid_coordinates(spark):
    lines = [
        station_line("A", "", 1),
        station_line("A", 20, 1),
        station_line("A", 10, 2),
    ]
    sites_df = stations.sites(make_lines_df(spark, [*lines, station_line("B", 91, 0)]))
    assert collect_sorted_rows(sites_df, "station_id", "latitude", "longitude") == [
        ("A", 10.0, 2.0)
    ]


def test_element_counts_include_duplicates_and_omit_zeros(spark):
    rows = [("a", "TMAX"), ("a", "TMAX"), ("a", "PRCP"), ("b", "tmax"), ("c", None)]
    inventory_df = make_df(spark, rows, "station_id string, element string")
    assert collect_sorted_rows(inventory.core_element_counts(inventory_df)) == [
        ("a", 3)
    ]
    assert collect_sorted_rows(inventory.other_element_counts(inventory_df)) == [
        ("b", 1)
    ]
    assert collect_sorted_rows(inventory.temperature_element_counts(inventory_df)) == [
        ("a", 2)
    ]
    combined_counts_df = inventory.station_element_counts(inventory_df)
    assert collect_sorted_rows(combined_counts_df) == [
        ("a", 3, None, 2),
        ("b", None, 1, None),
    ]


def test_tmin_is_unmatched_when_tmin_count_exceeds_tmax_count(spark):
    elements_by_day = {
        "1": ["TMIN"],
        "2": ["TMIN", "TMAX"],
        "3": ["TMIN", "TMIN", "TMAX"],
        "4": ["TMAX"],
    }
    rows = [
        observation("a", day, element, 1)
        for day in elements_by_day
        for element in elements_by_day[day]
    ]
    daily_df = make_daily_df(spark, rows)
    assert collect_sorted_rows(temperature.tmin_without_tmax(daily_df)) == [
        ("a", "1", 0, 1),
        ("a", "3", 1, 2),
    ]
    assert collect_sorted_rows(temperature.tmin_without_tmax_summary(daily_df)) == [
        (2, 1)
    ]


def test_yearly_means_are_observation_weighted_and_trend_requires_both_elements(spark):
    rows = [
        *series("NZM1", "TMAX", NEW_YEAR, [100, 100, 100]),
        observation("NZM2", "20200231", "TMAX", 200),
        observation("NZM2", NEW_YEAR, "TMIN", None),
        observation("NZM2", "20190101", "TMAX", 50),
    ]
    temperatures_df = temperature.temperature_extract(make_daily_df(spark, rows))
    national_means_df = temperature.national_yearly_mean(
        temperatures_df, "TMAX", scale=0.1
    )
    assert collect_sorted_rows(national_means_df, "year", "avg_value") == [
        (2019, 5.0),
        (2020, 12.5),
    ]
    station_means_df = temperature.station_yearly_mean(temperatures_df, "TMIN")
    assert collect_sorted_rows(station_means_df) == [("NZM2", 2020, "TMIN", None)]
    assert collect_sorted_rows(
        temperature.yearly_temperature_trend(temperatures_df)
    ) == [(2020, 125.0, None)]
    assert [
        row.year for row in temperature.distinct_years(temperatures_df).collect()
    ] == [2019, 2020]


def test_average_rainfall_divides_max_running_sum_by_non_null_period_count(spark):
    means = {"a": [10, 20, 30], "b": [10, 20, -15], "c": [10, None, 30], "d": [None, 5]}
    rows = [
        (country, year, mean)
        for country in means
        for year, mean in enumerate(means[country])
    ]
    running_sums_df = rainfall.running_rainfall(
        make_df(spark, rows[::-1], PRECIPITATION_SCHEMA)
    )
    averages_df = rainfall.country_average_rainfall(
        rainfall.country_rainfall_totals(running_sums_df)
    )
    assert collect_sorted_rows(averages_df) == [
        ("a", 60, 3, 20),
        ("b", 30, 3, 10),
        ("c", 10, 1, 10),
        ("d", None, 0, None),
    ]


@pytest.mark.parametrize(
    ("values", "classes"),
    [([0, 1, 1.5, 9, None], [1, 1, 2, 9, None]), ([4, 4], [1, 1])],
)
def test_equal_width_bins_include_upper_bound(spark, values, classes):
    df = make_df(spark, [(value,) for value in values], "amount double")
    binned_df = rainfall.equal_width_classes(df, "amount")
    assert collect_sorted_rows(binned_df, "amount", "class_id") == list(
        zip(values, classes)
    )


def test_readings_keep_max_unflagged_value_per_valid_date(spark):
    rows = [
        *[observation("a", NEW_YEAR, "TMIN", value) for value in (-5, 3, None)],
        observation("a", NEW_YEAR, "TMIN", 99, flag="X"),
        observation("a", "20200230", "TMIN", 1),
        observation(None, NEW_YEAR, "TMIN", 1),
    ]
    cleaned_df = readings(make_daily_df(spark, rows), ["TMAX", "TMIN"])
    assert collect_sorted_rows(cleaned_df) == [("a", NEW_YEAR, "TMIN", 3)]


def test_detects_gaps_of_exactly_min_days_for_any_start_date(spark):
    values = [1, *[None] * 6, 1, *[None] * 7, 1]
    start_days = range(1, 10)
    rows = [
        row
        for day in start_days
        for row in series(str(day), "PRCP", date(2020, 1, day), values)
    ]
    assert collect_sorted_rows(coverage.reporting_gaps(make_daily_df(spark, rows))) == [
        (str(day), date(2020, 1, day + 8), date(2020, 1, day + 14), 7)
        for day in start_days
    ]


def test_missing_day_resets_stuck_run_and_suppresses_spike_check(spark):
    values = [7, 7, 7, 7, None, 7, 7, 7, 7, 7, 157, 7, 300, None, 7]
    daily_df = make_daily_df(spark, series("a", "TMAX", NEW_YEAR, values))
    failed_checks = collect_sorted_rows(
        quality.temperature_consistency_checks(daily_df), "obs_date", "check_name"
    )
    expected_stuck = [(date(2020, 1, day), "stuck") for day in range(6, 11)]
    assert failed_checks == [
        *expected_stuck,
        (date(2020, 1, 11), "spike"),
        (date(2020, 1, 12), "spike"),
    ]


def test_five_day_totals_span_year_boundary_but_dry_spells_reset(spark):
    daily_df = make_daily_df(
        spark, series("a", "PRCP", date(2019, 12, 29), [1, 2, 3, 4, 9, 10])
    )
    assert collect_sorted_rows(indices.station_rainfall_indices(daily_df)) == [
        ("a", 2019, 3, 6, 0, 3, None, 3),
        ("a", 2020, 3, 23, 1, 10, 28, 2),
    ]


def test_heat_wave_spans_year_boundary(spark):
    daily_df = make_daily_df(spark, series("a", "TMAX", date(2019, 12, 4), range(30)))
    heat_waves_df = extremes.heat_waves(daily_df)
    assert collect_sorted_rows(heat_waves_df) == [
        ("a", date(2019, 12, 31), date(2020, 1, 2), 3, 29, 26)
    ]
