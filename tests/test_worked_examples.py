"""Query tests on small inputs with hand-computed expected results."""

import math
from datetime import date

import pytest

from skyledger.queries.catalog import catalog
from tests.comparison import collect_sorted_rows
from tests.inputs import inventory_line, observation, series, station_line, write_tables


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query_name: str, *columns: str, **tables: list) -> list[tuple]:
        return collect_sorted_rows(
            catalog()[query_name].run(spark, write_tables(tmp_path, **tables)), *columns
        )

    return run_query


def approx_rows(*rows: tuple) -> list:
    return [pytest.approx(row, abs=1e-4) for row in rows]


def make_january_observations(
    station_id: str, values: list, element: str = "TMAX"
) -> list[tuple]:
    """Build one January 1 observation per value, in consecutive years starting in 2001."""
    return [
        observation(station_id, date(2001 + n, 1, 1), element, v)
        for n, v in enumerate(values)
    ]


def test_stations_with_country(answer):
    lines = [station_line(station_id, 0, 0) for station_id in ("NZ1", "US1", "XX1", "")]
    countries = ["NZ New Zealand", "US One", "US Two", "QQ Empty", "   Codeless"]
    columns = "station_id", "country_code", "country_name"
    actual = answer(
        "stations_with_country", *columns, station_lines=lines, country_lines=countries
    )
    assert actual == [
        *[("NZ1", "NZ", "New Zealand"), ("US1", "US", "One"), ("US1", "US", "Two")],
        *[("XX1", "XX", None), (None, None, None)],
    ]


def test_stations_with_state(answer):
    states = {"US1": "CO", "US2": "ZZ", "US3": "", "CA1": "CO", "us4": "CO"}
    lines = [
        station_line(station_id, 0, 0, state=state)
        for station_id, state in states.items()
    ]
    tables = {
        "station_lines": lines,
        "state_lines": ["CO COLORADO", "CO COLORADO", "   NOWHERE"],
    }
    actual = answer("stations_with_state", "station_id", "state_name", **tables)
    assert actual == [
        ("US1", "COLORADO"),
        ("US1", "COLORADO"),
        ("US2", None),
        ("US3", None),
    ]


def test_station_census(answer):
    multi_network_line = station_line("A", 0, 0, gsn="GSN", network="HCN", wmo="00001")
    station_days = [
        ("A", "20200101"),
        ("A", "20200102"),
        ("B", "2020"),
        (None, "20209"),
        ("C", "20191231"),
    ]
    assert answer(
        "station_census",
        station_lines=[
            multi_network_line,
            multi_network_line,
            station_line("a", 0, 0, gsn="gsn", network="CRN"),
            "",
            "B",
        ],
        state_lines=["CO X"],
        country_lines=["", ""],
        daily=[
            observation(station_id, day, "TMAX", 1) for station_id, day in station_days
        ],
    ) == [(5, 1, 2, 0, 4, 3, 3, 2, 2, 1)]


def test_station_list_validation(answer):
    lines = [
        station_line("NZ1", 90, 180, state="CO"),
        station_line("XX2", 91, 0, -999.9, "ZZ"),
        "",
    ]
    assert answer(
        "station_list_validation",
        station_lines=[
            *lines,
            station_line("NZ3", 0, 0),
            station_line("NZ3", 0, 0, ""),
        ],
        country_lines=["NZ A", "NZ B"],
        state_lines=["CO X"],
        inventory_lines=[
            inventory_line(station_id, "TMAX", 1, 2)
            for station_id in ("NZ1", "NZ3", "NZ3")
        ],
    ) == [
        *[
            ("NZ3", "no_elevation", 1),
            ("NZ3", "repeated_id", 2),
            ("XX2", "bad_position", 1),
        ],
        *[
            ("XX2", "no_elevation", 1),
            ("XX2", "no_inventory", 1),
            ("XX2", "unknown_country", 1),
        ],
        *[("XX2", "unknown_state", 1), (None, "no_id", 1)],
    ]


def test_active_stations_by_year(answer):
    inventory = [
        ("NZ1", element, 2000, 2001)
        for element in ("PRCP", "SNOW", "SNWD", "TMAX", "TMAX")
    ]
    inventory += [("NZ1", "TMIN", 2001, 2002), ("NZ2", "PRCP", 2002, 2002)]
    inventory += [("US1", "WT01", 2000, 2001), ("US1", "TMAX", 2001, 2000)]
    actual = answer(
        "active_stations_by_year",
        inventory_lines=[inventory_line(*entry) for entry in inventory],
    )
    assert actual == [("NZ", 2000, 1, 0), ("NZ", 2001, 1, 1), ("NZ", 2002, 2, 0)]


def test_inventory_archive_audit(answer):
    inventory = [
        inventory_line("a", "TMAX", *years) for years in [(2001, 2001), (2004, 2009)]
    ]
    rows = (
        make_january_observations("a", [1, 2, None, 4])
        + make_january_observations("a", [1], "PRCP") * 2
    )
    rows.append(observation("a", "20020230", "TMAX", 1))
    actual = answer("inventory_archive_audit", inventory_lines=inventory, daily=rows)
    assert actual == [
        ("a", "PRCP", 2, 2001, 2001, False),
        ("a", "TMAX", 2, 2002, 2003, True),
    ]


def test_coverage_rollup(answer):
    rows = [observation("NZ1", "20200101", "TMAX", 1, flag) for flag in ("I", "i")]
    rows += [observation("NZ2", "2020", None, 1), observation("NZ1", "soon", "TMAX", 1)]
    assert answer("coverage_rollup", daily=rows) == [
        ("all", None, None, None, 4, 1, 2),
        ("country", "NZ", None, None, 4, 1, 2),
        ("element", "NZ", 2020, "TMAX", 2, 1, 1),
        ("element", "NZ", 2020, None, 1, 0, 1),
        ("element", "NZ", None, "TMAX", 1, 0, 1),
        ("year", "NZ", 2020, None, 3, 1, 2),
        ("year", "NZ", None, None, 1, 0, 1),
    ]


def test_station_year_completeness(answer):
    rows = series("a", "PRCP", date(2019, 12, 31), [0] * 60) * 2
    actual = answer("station_year_completeness", daily=rows)
    assert actual == approx_rows(
        ("a", 2019, "PRCP", 1, 1 / 365, 0), ("a", 2020, "PRCP", 59, 59 / 366, 1)
    )


def test_country_temperature_series(answer):
    rows = series(
        "NZ1", "TMAX", date(2001, 1, 1), [100, 100, 100]
    ) + make_january_observations("NZ2", [200])
    rows += [
        *make_january_observations("NZ2", [150]),
        observation("NZ2", "20010102", "TMAX", 900, "X"),
    ]
    actual = answer(
        "country_temperature_series", daily=rows, country_lines=["NZ Zed", "NZ Abe"]
    )
    assert actual == approx_rows(("NZ", 2001, "TMAX", "Abe", 4, 2, 12.5, 15))


def test_monthly_anomalies(answer):
    rows = make_january_observations("a", [0, 20, 60]) + series(
        "a", "TMAX", date(2001, 1, 31), [20, 7]
    )
    columns = "year", "month", "day_count", "monthly_mean", "normal", "anomaly"
    assert answer("monthly_anomalies", *columns, daily=rows) == [
        *[(2001, 1, 2, 10, 30, -20), (2001, 2, 1, 7, None, None)],
        *[(2002, 1, 1, 20, 30, -10), (2003, 1, 1, 60, 30, 30)],
    ]


def test_global_anomaly_series(answer):
    values = {"a": [0, 10, 20], "b": [0, 30, 60], "c": [200, 100, 0]}
    lines = [station_line("a", 1, 1), station_line("b", 4, 4), station_line("c", 90, 0)]
    rows = [
        row
        for station_id in values
        for row in make_january_observations(station_id, values[station_id])
    ]
    tropical_weight = math.cos(math.radians(2.5))
    polar_weight = math.cos(math.radians(87.5))
    anomaly = (2 * tropical_weight - 10 * polar_weight) / (
        tropical_weight + polar_weight
    )
    actual = answer("global_anomaly_series", daily=rows, station_lines=lines)
    assert actual == approx_rows(
        (2001, "TMAX", 2, -anomaly), (2002, "TMAX", 2, 0), (2003, "TMAX", 2, anomaly)
    )


def test_station_warming_trends(answer):
    rows = make_january_observations("a", [0, 1, 2, 3, 54]) + make_january_observations(
        "short", [0, 1, 2, 3]
    )
    assert answer("station_warming_trends", daily=rows) == approx_rows(
        ("a", "TMAX", 5, 11, 1)
    )


def test_station_adjusted_country_series(answer):
    # A warmer station starts reporting in 2002, causing a spurious increase of 50. Each of the nine
    # iterations divides that bias by four, and the three station-month levels always sum to 400.
    rows = make_january_observations("NZ1", [100, 100]) + make_january_observations(
        "NZ2", [None, 200]
    )
    residual_bias = 50 / 4**9
    first_level = (400 - 2 * residual_bias) / 3
    actual = answer("station_adjusted_country_series", daily=rows)
    assert actual == approx_rows(
        ("NZ", 2001, 1, 1, 100, first_level),
        ("NZ", 2002, 1, 2, 150, first_level + residual_bias),
    )


def test_yearly_climate_indices(answer):
    rows = series(
        "a", "TMAX", date(2001, 1, 1), [-10, 250, 300, 260]
    ) + make_january_observations("b", [0])
    rows += series("a", "TMIN", date(2001, 1, 1), [-30, 200, 220])
    actual = answer("yearly_climate_indices", daily=rows)
    assert actual == [
        ("a", 2001, 1, 1, 2, 1, 3, 5, 20, 12.5),
        ("b", 2001, *[0] * 5, *[None] * 3),
    ]


def test_frost_free_seasons(answer):
    rows = series("north", "TMIN", date(2020, 6, 28), [-5, -1, 0, 30, 30, -1, -9])
    rows += series("south", "TMIN", date(2019, 12, 30), [-1, 5, 5, -1])
    rows += series("sparse", "TMIN", date(2020, 6, 29), [-1, 5, None, 5, -1])
    rows += series("mild", "TMIN", date(2020, 6, 29), [-1, 5, 5])
    latitudes = {"north": 0, "south": -1, "sparse": 50, "mild": 50}
    lines = [
        station_line(station_id, latitude, 0)
        for station_id, latitude in latitudes.items()
    ]
    assert answer("frost_free_seasons", daily=rows, station_lines=lines) == [
        ("mild", 2020, date(2020, 6, 29), None, None, None, 3),
        ("north", 2020, date(2020, 6, 29), date(2020, 7, 3), 3, 3, 7),
        ("south", 2020, date(2019, 12, 30), date(2020, 1, 2), 2, 2, 4),
        ("sparse", 2020, date(2020, 6, 29), date(2020, 7, 3), None, 2, 4),
    ]


def test_snow_seasons(answer):
    june_30 = date(2020, 6, 30)
    july_1 = date(2020, 7, 1)
    rows = [
        row
        for station_id in "ns"
        for row in series(station_id, "SNOW", june_30, [5, 7, 0])
    ]
    rows += series("s", "SNWD", june_30, [30, 20, 0])
    lines = [station_line("n", 0, 0), station_line("s", -0.1, 0)]
    assert answer("snow_seasons", daily=rows, station_lines=lines) == [
        ("n", 2019, 5, 0, 0, june_30, june_30),
        ("n", 2020, 7, 0, 0, july_1, july_1),
        ("s", 2020, 12, 30, 2, june_30, july_1),
    ]


def test_record_breaking_days(answer):
    rows = series("a", "TMIN", date(2001, 1, 22), [5] * 9 + [1, -50])
    rows += series("a", "TMIN", date(2002, 1, 1), [1, 0, 90])
    assert answer("record_breaking_days", daily=rows) == [
        ("a", "TMIN", date(2002, 1, 2), 0, 1, 11)
    ]


def test_country_extremes(answer):
    jan_1, jan_2 = date(2001, 1, 1), date(2001, 1, 2)
    rows = series("NZ1", "TMIN", jan_1, [3, 3]) + series("NZ2", "TMIN", jan_1, [3, -8])
    lines = [station_line("NZ1", 0, 0, name=name) for name in ("PEAK", "HILL")]
    columns = "place", "station_id", "station_name", "obs_date"
    actual = answer("country_extremes", *columns, daily=rows, station_lines=lines)
    assert actual == [
        (1, "NZ2", None, jan_2),
        (2, "NZ1", "HILL", jan_1),
        (3, "NZ2", None, jan_1),
    ]


def test_heavy_rain_events(answer):
    lines = [station_line("west", 0.5, -0.5), station_line("east", 1.5, 0.5)]
    rows = series("west", "PRCP", date(2001, 1, 1), [250, 0, 249, 300])
    rows += series("east", "PRCP", date(2001, 1, 2), [400])
    assert answer("heavy_rain_events", daily=rows, station_lines=lines) == [
        (date(2001, 1, 1), 0, 359, date(2001, 1, 2), 2, 400),
        (date(2001, 1, 4), 0, 359, date(2001, 1, 4), 1, 300),
    ]


def test_neighbour_tmax_fill(answer):
    # Inverse-square distance weighting: the donor at half the distance gets four times the weight.
    latitudes = {"gap": 0, "near": 0.1, "further": -0.2, "too far": 0.3}
    rows = series("gap", "TMIN", date(2001, 1, 1), [5, 6]) + make_january_observations(
        "near", [100]
    )
    rows += make_january_observations("further", [200]) + make_january_observations(
        "too far", [900]
    )
    lines = [
        station_line(station_id, latitude, 0)
        for station_id, latitude in latitudes.items()
    ]
    columns = "tmin", "donor_count", "filled_tmax"
    actual = answer("neighbour_tmax_fill", *columns, daily=rows, station_lines=lines)
    assert actual == approx_rows((5, 2, 120), (6, 0, None))


def test_copied_station_months(answer):
    copied_values = [0, 1, 2, 3] * 5
    may = date(1980, 5, 1)
    june = date(2001, 6, 1)
    history = series("b", "PRCP", may, copied_values) + series(
        "a", "PRCP", date(1981, 1, 1), copied_values
    )
    rows = series("a", "PRCP", june, copied_values) + series(
        "other element", "SNOW", june, copied_values
    )
    rows += series("other days", "PRCP", june, [None, *copied_values])
    for station_id, values in {
        "dry": [0] * 30,
        "plain": [0, 1, 2] * 9,
        "short": copied_values[1:],
    }.items():
        rows += series(station_id, "PRCP", may, values) + series(
            station_id, "PRCP", june, values
        )
    assert answer("copied_station_months", daily=rows, daily_history=history) == [
        (station_id, "PRCP", year, month, 20, 3, 2, 1980, 5, "b")
        for station_id, year, month in [("a", 1981, 1), ("a", 2001, 6), ("b", 1980, 5)]
    ]


def test_delivery_reconciliation(answer):
    delivered = [
        ("a", 1),
        ("b", 1),
        ("c", "1.0"),
        ("c", "+1"),
        ("d", 1),
        ("d", 2),
        ("e", "x"),
    ]
    lines = [
        ("2013.csv.gz", f"{station_id},20200101,TMAX,{value},,,,")
        for station_id, value in delivered
    ]
    archived = [("b", None), ("c", 1), ("c", 9), ("c", None), ("d", 2), ("e", 1)]
    rows = [
        observation(station_id, "20200101", "TMAX", value, "X")
        for station_id, value in archived
    ]
    columns = "station_id", "line_count", "delivered_value", "archive_value", "outcome"
    assert answer(
        "delivery_reconciliation", *columns, daily=rows, daily_lines=lines
    ) == [
        *[("a", 1, 1, None, "new"), ("b", 1, 1, None, "filled")],
        *[("c", 2, 1, 9, "confirmed"), ("d", 2, 2, 2, "conflicting")],
    ]


def test_rainfall_return_levels(answer):
    rows = series("young", "PRCP", date(1990, 1, 1), [7] * (365 + 329))
    for year in range(1990, 2000):
        rows += series(
            "old", "PRCP", date(year, 1, 1), [0] * 329 + [100 + 90 * (year % 2)]
        )
    # The annual maxima have a mean of 145, and 25 pairs of them differ by 90.
    scale = 25 * 90 / (10 * 9 * math.log(2))
    return_levels = [
        145 + scale * (variate - 0.5772157) for variate in (2.2503673, 3.9019387)
    ]
    actual = answer("rainfall_return_levels", daily_history=rows)
    assert actual == approx_rows(
        ("old", 10, 190, *return_levels), ("young", 1, 7, None, None)
    )


def test_drought_episodes(answer):
    # The dry December falls in three rolling three-month windows. The first ranks driest of the 12
    # windows ending in the same calendar month, and the next two each rank driest of 11.
    rows = series("a", "PRCP", date(1980, 1, 1), [10] * 4383)
    rows = [
        observation(*row[:3], 0) if row[1].startswith("198512") else row for row in rows
    ]
    (episode,) = answer("drought_episodes", daily_history=rows)
    assert episode[:4] == ("a", date(1985, 12, 1), date(1986, 2, 1), 3)
    assert episode[4:] == pytest.approx((1.4260769 + 2 * 1.3829941, -1.4260769))
