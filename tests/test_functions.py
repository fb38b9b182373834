"""Tests that compare column expressions with plain Python reference results."""

import math
import re
from datetime import date, timedelta
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from skyledger.functions import geo
from skyledger.functions.dates import obs_year, parse_obs_date
from skyledger.functions.parsing import fixed_width_field, parse_typed_value
from tests.awkward import EDGE_CASE_DATES
from tests.inputs import make_df

large_example_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def evaluate_columns(spark, rows, schema, *columns):
    return [
        tuple(row) for row in make_df(spark, rows, schema).select(*columns).collect()
    ]


def date_and_year(text):
    year = int(text[:4]) if re.match("[0-9]{4}", text or "") else None
    if not re.fullmatch("[0-9]{8}", text or ""):
        return None, year
    try:
        return date(year, int(text[4:6]), int(text[6:])), year
    except ValueError:
        return None, year


def assert_dates_parse(spark, texts):
    rows = [(text,) for text in texts]
    parsed = evaluate_columns(
        spark, rows, "obs_date string", parse_obs_date(), obs_year()
    )
    assert parsed == list(map(date_and_year, texts))


def test_date_parsing_for_all_months_and_days_in_leap_and_non_leap_years(spark):
    years = ["0000", "0004", "1900", "2000", "2019", "2020"]
    date_parts = product(years, range(14), range(33))
    texts = [f"{year}{month:02d}{day:02d}" for year, month, day in date_parts]
    assert_dates_parse(spark, texts + EDGE_CASE_DATES)


@large_example_settings
@given(st.lists(st.text("0120 +-.\n", min_size=3, max_size=9), min_size=100))
def test_date_parsing_handles_malformed_strings(spark, texts):
    assert_dates_parse(spark, texts)


def test_parses_date_from_int_and_year_from_date(spark):
    leap_day = date(2020, 2, 29)
    rows = [(20200229, leap_day + timedelta(365))]
    parsed = evaluate_columns(
        spark, rows, "n int, day date", parse_obs_date("n"), obs_year("day")
    )
    assert parsed == [(leap_day, 2021)]


def test_numeric_parsing_accepts_only_plain_decimal_notation(spark):
    expected = {
        "1.5": (1.5, None),
        "+7": (7, 7),
        "-012": (-12, -12),
        "9" * 12: (1e12 - 1, None),
    }
    expected |= dict.fromkeys(
        ["", "1e3", "NaN", " 1", "1\n", ".5", "5.", "1d"], (None, None)
    )
    columns = [parse_typed_value(col("text"), dtype) for dtype in ("double", "int")]
    assert evaluate_columns(spark, list(expected), "text string", *columns) == list(
        expected.values()
    )


def test_fixed_width_field_uses_character_offsets(spark):
    lines = ["é𝒜 ab  cd", "é𝒜      ", "é𝒜", ""]
    field = fixed_width_field(col("line"), 3, 6)
    assert evaluate_columns(spark, lines, "line string", field) == [
        ("ab",),
        (None,),
        (None,),
        (None,),
    ]


def compute_haversine_distances(spark, pairs):
    schema = "a double, b double, c double, d double"
    return [
        km
        for (km,) in evaluate_columns(
            spark, pairs, schema, geo.haversine_km(*map(col, "abcd"))
        )
    ]


def test_haversine_matches_known_distances(spark):
    expected_km = {
        (0, 0, 0, 1): 111.229833,
        (0, 179.5, 0, -179.5): 111.229833,
        (0, 0, 90, 0): 10010.684991,
        (2.5, 0, -2.5, 180): 20021.369981,
        (-41.3, 174.8, -37, 174.8): 478.288283,
        (100, 0, 80, 180): 0,
    }
    assert compute_haversine_distances(spark, list(expected_km)) == pytest.approx(
        list(expected_km.values()), abs=1e-3
    )
    assert compute_haversine_distances(
        spark, [(12.3, 45.6, 12.3, 45.6), (None, 0, 0, 0)]
    ) == [0.0, None]


@large_example_settings
@given(st.lists(st.tuples(*[st.floats(-400, 400)] * 4), min_size=30))
def test_haversine_is_symmetric_and_bounded_by_half_circumference(spark, pairs):
    pairs = pairs + [(lat, lon, -lat, lon + 180) for lat, lon, _, _ in pairs]
    distances = compute_haversine_distances(spark, pairs)
    assert distances == compute_haversine_distances(
        spark, [(lat2, lon2, lat1, lon1) for lat1, lon1, lat2, lon2 in pairs]
    )
    assert all(0 <= km <= math.pi * geo.EARTH_RADIUS_KM for km in distances)
