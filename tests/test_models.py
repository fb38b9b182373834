"""Model tests covering holdout accuracy, recovery of synthetic ground truth and data leakage."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from skyledger.models import geography, kriging, suspicion, weather
from skyledger.models.homogenisation import homogenise
from skyledger.models.outlook import forecast_monthly_means
from skyledger.operators.stations import sites as usable_sites
from skyledger.queries import models, sql
from skyledger.sources.dataset import Dataset
from tests.comparison import assert_same_table, collect_sorted_rows, run_sql
from tests.inputs import (
    make_daily_df,
    make_df,
    observation,
    series,
    station_line,
    write_tables,
)

SITE_SCHEMA = "station_id string, latitude double, longitude double, elevation double"


@pytest.fixture(scope="module")
def daily(spark, sample_dir):
    return Dataset(spark, sample_dir).daily()


def replace_where(df, condition: str, column: str, replacement):
    return df.withColumn(
        column, when(expr(condition), replacement).otherwise(col(column))
    )


def test_tmax_estimates_beat_constant_range_baseline_without_leakage(daily, sample_dir):
    days_cte = f"""WITH {sql.READINGS}, days AS (
        SELECT station_id, obs_date, max(value) FILTER (element = 'TMIN') AS tmin,
               max(value) FILTER (element = 'TMAX') AS tmax
        FROM readings GROUP BY ALL HAVING tmin IS NOT NULL)"""
    estimates_df = weather.estimate_tmax(daily)
    expected = run_sql(f"{days_cte} FROM days WHERE year(obs_date) >= 2019", sample_dir)
    assert_same_table(estimates_df.drop("estimated_tmax"), expected)

    mean_range_sql = (
        f"{days_cte} SELECT avg(tmax - tmin) FROM days WHERE year(obs_date) < 2019"
    )
    mean_range = run_sql(mean_range_sql, sample_dir)
    pdf = estimates_df.toPandas()
    baseline_mae = (pdf.tmin + mean_range[0][0].as_py() - pdf.tmax).abs().mean()
    assert np.isfinite(pdf.estimated_tmax).all()
    assert (pdf.estimated_tmax - pdf.tmax).abs().mean() < 0.8 * baseline_mae

    holdout_tmax_condition = "element = 'TMAX' AND obs_date >= '2019'"
    masked_estimates_df = weather.estimate_tmax(
        replace_where(daily, holdout_tmax_condition, "value", 0)
    )
    assert_same_table(
        masked_estimates_df.drop("tmax"), estimates_df.drop("tmax").toArrow()
    )


def test_rain_forecast_beats_base_rate_without_leakage(daily, sample_dir):
    examples_cte = f"""WITH {sql.READINGS}, examples AS (
        SELECT station_id, a.obs_date, a.value >= 10 AS wet
        FROM readings a JOIN readings b USING (station_id, element)
        WHERE element = 'PRCP' AND b.obs_date = a.obs_date - 1)"""
    forecast_df = weather.forecast_rain(daily)
    expected = run_sql(
        f"{examples_cte} FROM examples WHERE year(obs_date) >= 2019", sample_dir
    )
    assert_same_table(forecast_df.drop("wet_probability"), expected)

    training = run_sql(
        f"{examples_cte} FROM examples WHERE year(obs_date) < 2019", sample_dir
    )
    pdf = forecast_df.toPandas()
    baseline_brier_score = ((training.to_pandas().wet.mean() - pdf.wet) ** 2).mean()
    assert pdf.wet_probability.between(0, 1).all()
    assert ((pdf.wet_probability - pdf.wet) ** 2).mean() < 0.9 * baseline_brier_score

    perturbed_forecast_df = weather.forecast_rain(
        replace_where(daily, "obs_date >= '20200601'", "value", 500)
    )
    up_to_cutoff = [
        df.where("obs_date <= '2020-06-01'").drop("wet")
        for df in (perturbed_forecast_df, forecast_df)
    ]
    assert_same_table(up_to_cutoff[0], up_to_cutoff[1].toArrow())


def test_suspicion_scores_rank_flagged_observations_higher_without_label_leakage(
    daily, sample_dir
):
    scores_df = suspicion.score_temperatures(daily)
    examples_sql = f"""WITH {sql.OBSERVATIONS}
        SELECT station_id, day AS obs_date, element, value, bool_or(flagged) AS flagged
        FROM observations
        WHERE element IN ('TMAX', 'TMIN') AND station_id IS NOT NULL AND value IS NOT NULL
          AND year(day) >= 2019
        GROUP BY ALL"""
    assert_same_table(scores_df.drop("score"), run_sql(examples_sql, sample_dir))

    pdf = scores_df.toPandas()
    flagged_count = pdf.flagged.sum()
    unflagged_count = (~pdf.flagged).sum()
    roc_auc = (
        pdf.score.rank()[pdf.flagged].mean() - (flagged_count + 1) / 2
    ) / unflagged_count
    assert pdf.score.between(0, 1).all()
    assert roc_auc > 0.85

    masked_scores_df = suspicion.score_temperatures(
        replace_where(daily, "obs_date >= '2019'", "quality_flag", "X")
    )
    assert_same_table(
        masked_scores_df.drop("flagged"), scores_df.drop("flagged").toArrow()
    )


def test_climate_zone_clusters_are_compact_and_converged(daily):
    pdf = geography.climate_zones(daily).toPandas()
    features = pdf[["mean_tmax", "mean_tmin", "mean_prcp"]]
    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(pdf.zone).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) + 1 == pdf.zone).mean() >= 0.97
    assert (
        squared_distances[pdf.index, pdf.zone - 1].sum()
        <= 0.35 * (scaled_features.to_numpy() ** 2).sum()
    )


def test_climate_zones_with_fewer_distinct_points_than_clusters(spark):
    elements = ("TMAX", "TMIN", "PRCP")
    rows = [
        observation(station_id, "20200101", element, 5)
        for station_id in "ab"
        for element in elements
    ]
    assert collect_sorted_rows(
        geography.climate_zones(make_daily_df(spark, rows)), "zone"
    ) == [(1,), (1,)]


@pytest.mark.parametrize(
    ("metres", "expected"),
    [(lambda n: n * n * 10, (300, -4, -65)), (lambda n: n * 70 + 3, (None,) * 3)],
    ids=["independent", "collinear"],
)
def test_geography_fit_recovers_coefficients_unless_collinear(spark, metres, expected):
    site_rows = [(str(n), -3.3 * n, 0, metres(n)) for n in range(1, 13)]
    rows = [
        observation(
            station_id, "20200101", "TMAX", 300 + 4 * latitude - 0.065 * elevation
        )
        for station_id, latitude, _, elevation in site_rows
    ]
    sites_df = make_df(spark, site_rows, SITE_SCHEMA)
    fit_df = geography.temperature_geography_fit(make_daily_df(spark, rows), sites_df)
    assert collect_sorted_rows(fit_df) == [pytest.approx((7, 12, *expected))]


def test_homogenise_corrects_step_changes_and_preserves_homogeneous_series(spark):
    rng = np.random.default_rng(5)
    month_index = np.arange(180)
    regional_signal = rng.normal(0, 20, month_index.size) + 0.1 * month_index
    biases = {
        "s0": 25.0 * (month_index >= 60) - 15.0 * (month_index >= 130),
        "s1": -20.0 * (month_index >= 90),
    }
    station_ids = [f"s{n}" for n in range(9)]
    monthly_pdf = pd.concat(
        pd.DataFrame(
            {"year": 2000 + month_index // 12, "month": month_index % 12 + 1}
        ).assign(
            station_id=station_id,
            element="TMAX",
            anomaly=regional_signal
            + rng.normal(0, 3, month_index.size)
            + biases.get(station_id, 0),
            monthly_mean=lambda pdf: pdf.anomaly + 150,
        )
        for station_id in [*station_ids, "remote"]
    )
    site_rows = [
        (station_id, 0.1 * n, 0, 0) for n, station_id in enumerate(station_ids)
    ] + [("remote", 60, 100, 0)]
    result_df = homogenise(
        spark.createDataFrame(monthly_pdf), make_df(spark, site_rows, SITE_SCHEMA)
    )

    changepoints = collect_sorted_rows(
        result_df.where("follows_step"), "station_id", "year", "month"
    )
    assert changepoints == [("s0", 2005, 1), ("s0", 2010, 11), ("s1", 2007, 7)]
    for station_id, station_pdf in (
        result_df.toPandas().sort_values(["year", "month"]).groupby("station_id")
    ):
        bias = biases.get(station_id, 0 * month_index)
        expected_status = (
            "adjusted"
            if station_id in biases
            else "untested" if station_id == "remote" else "homogeneous"
        )
        assert set(station_pdf.status) == {expected_status}
        correction = list(station_pdf.adjusted_mean - station_pdf.monthly_mean)
        assert correction == pytest.approx(bias[-1] - bias, abs=2)


def test_detects_step_change_when_nearest_neighbours_differ_in_element_or_period(
    spark, tmp_path
):
    rng = np.random.default_rng(6)
    months = np.arange(96)
    regional_signal = rng.normal(0, 20, months.size)
    station_specs = [
        ("TMAX", 2001),
        *[("TMIN", 2001)] * 8,
        *[("TMAX", 2010)] * 8,
        *[("TMAX", 2001)] * 6,
    ]
    rows, lines = [], []
    for station_index, (element, start_year) in enumerate(station_specs):
        bias = 50 * (station_index == 0) * (months >= 48)
        values = regional_signal + rng.normal(0, 3, months.size) + bias
        days = [date(start_year + month // 12, month % 12 + 1, 15) for month in months]
        rows += [
            observation(f"S{station_index}", day, element, value)
            for day, value in zip(days, values)
        ]
        lines.append(station_line(f"S{station_index}", 0.01 * station_index, 0))
    data_dir = write_tables(tmp_path, daily=rows, station_lines=lines)
    result_pdf = models.homogenised_station_series(spark, data_dir).toPandas()

    changepoints = result_pdf[result_pdf.follows_step]
    assert changepoints[["station_id", "year", "month"]].values.tolist() == [
        ["S0", 2005, 1]
    ]
    assert result_pdf.adjustment.max() == pytest.approx(50, abs=2)
    assert set(result_pdf.status) == {"adjusted", "homogeneous"}


def test_monthly_forecasts_beat_seasonal_naive_with_calibrated_intervals_and_no_leakage(
    spark, sample_dir
):
    history_df = Dataset(spark, sample_dir).long_record()
    forecasts_df = forecast_monthly_means(history_df, 2019)
    expected = f"""WITH {sql.LONG_READINGS},
        means AS (SELECT station_id, element, year, month, avg(value) AS observed FROM readings
                  WHERE element IN ('TMAX', 'TMIN') GROUP BY ALL HAVING count(*) >= 20),
        known AS (SELECT station_id, element, month, arg_max(observed, year) AS latest FROM means
                  WHERE year < 2019 GROUP BY ALL HAVING count(*) >= 3)
        SELECT station_id, element, year, month, observed, latest
        FROM (SELECT *, unnest([2019, 2020]) AS year FROM known)
        LEFT JOIN means USING (station_id, element, year, month)"""
    expected = run_sql(expected, sample_dir)
    assert_same_table(
        forecasts_df.drop("forecast", "low", "high"), expected.drop_columns("latest")
    )

    join_keys = ["station_id", "element", "year", "month"]
    pdf = (
        forecasts_df.drop("observed")
        .toPandas()
        .merge(expected.to_pandas(), on=join_keys)
    )
    assert pdf.forecast.between(pdf.low, pdf.high).all()
    pdf = pdf.dropna()
    assert 0.6 <= pdf.observed.between(pdf.low, pdf.high).mean() <= 0.95
    mae = pdf[["forecast", "latest"]].sub(pdf.observed, axis=0).abs().mean()
    assert mae.forecast <= 0.95 * mae.latest

    masked_forecasts_df = forecast_monthly_means(
        replace_where(history_df, "obs_date >= '2019'", "value", 0), 2019
    )
    assert_same_table(
        masked_forecasts_df.drop("observed"), forecasts_df.drop("observed").toArrow()
    )


def test_variability_modes_recover_exactly_two_synthetic_patterns(spark, tmp_path):
    anomalies = {"a": [-3, 0, 3], "b": [4, 0, -4], "c": [1, -2, 1]}
    rows = [
        observation(station_id, f"{2001 + year_offset}0101", "TMAX", 100 + anomaly)
        for station_id, station_anomalies in anomalies.items()
        for year_offset, anomaly in enumerate(station_anomalies)
    ]
    lines = [
        station_line("a", 1, -1),
        station_line("b", -1, 180),
        station_line("c", 90, 7),
    ]
    data_dir = write_tables(tmp_path, daily=rows, station_lines=lines)
    variance_1 = 50 * math.cos(math.radians(2.5))
    variance_2 = 6 * math.cos(math.radians(87.5))
    variance_ratios = variance_1 / (variance_1 + variance_2), variance_2 / (
        variance_1 + variance_2
    )
    expected = [
        (mode, *cell, loading, variance_ratio)
        for mode, variance_ratio, loadings in zip(
            (1, 2), variance_ratios, [(0.8, -0.6, 0), (0, 0, 1)]
        )
        for cell, loading in zip([(-1, 36), (0, -1), (17, 1)], loadings)
    ]
    modes = collect_sorted_rows(models.temperature_variability_modes(spark, data_dir))
    np.testing.assert_allclose(modes, expected, atol=1e-9)


@pytest.fixture(scope="module")
def field():
    """Return sites spanning the antimeridian, with values from a known variogram, and their distance matrix."""
    rng = np.random.default_rng(11)
    latitude = rng.uniform(-8, 8, 900)
    longitude = rng.uniform(172, 188, 900)
    lat_rad, lon_rad = np.radians([latitude, longitude])
    unit_vectors = [
        np.cos(lat_rad) * np.cos(lon_rad),
        np.cos(lat_rad) * np.sin(lon_rad),
        np.sin(lat_rad),
    ]
    xyz = 6373 * np.stack(unit_vectors, axis=1)
    distances = np.linalg.norm(xyz[:, None] - xyz, axis=2)
    covariance = 100 * np.exp(-distances / 200) + 10 * np.eye(len(xyz))
    value = 50 + np.linalg.cholesky(covariance) @ rng.normal(size=len(xyz))
    columns = {
        "latitude": latitude,
        "longitude": (longitude + 180) % 360 - 180,
        "value": value,
    }
    return pd.DataFrame(columns), distances


def test_variogram_from_cell_aggregates_matches_brute_force(spark, field):
    sites_pdf, distances = field
    pair_semivariances = np.subtract.outer(*[sites_pdf.value.to_numpy()] * 2) ** 2 / 2
    variogram_df = kriging.empirical_variogram(spark.createDataFrame(sites_pdf))
    assert variogram_df.agg(F.sum("site_pairs")).first()[0] == math.comb(
        len(sites_pdf), 2
    )
    lag_bins = variogram_df.where("lag_km BETWEEN 64 AND 1024").collect()
    assert len(lag_bins) == 5
    for row in lag_bins:
        in_bin = (distances > row.lag_km / 2) & (distances <= row.lag_km)
        assert row.site_pairs == pytest.approx(in_bin.sum() / 2, rel=0.1)
        assert row.semivariance == pytest.approx(
            pair_semivariances[in_bin].mean(), rel=0.05
        )


def test_variogram_fit_preserves_nugget_from_short_lags():
    lag_bins = [
        Row(
            mean_distance_km=3 * 2**n,
            site_pairs=pair_count,
            semivariance=semivariance,
            noise=0,
        )
        for n, (pair_count, semivariance) in enumerate(
            [
                (500, 40),
                (700, 45),
                (800, 50),
                (700, 100),
                (400, 250),
                (500, 370),
                (30_000, 330),
            ]
        )
    ]
    assert 15 < kriging.fit_variogram(lag_bins).nugget < 45
    assert kriging.fit_variogram(lag_bins[:1])[:2] == pytest.approx((40, 0))


def test_kriging_constant_field_has_zero_standard_error(spark, field):
    sites_df = spark.createDataFrame(field[0][:50].assign(value=0.1))
    estimates = collect_sorted_rows(
        kriging.krige(sites_df, sites_df), "estimate", "standard_error"
    )
    assert estimates == [pytest.approx((0.1, 0), abs=1e-6)] * 50


def test_kriging_predicts_holdout_sites_with_calibrated_standard_error(spark, field):
    train_pdf = field[0][:700]
    holdout_pdf = field[0][700:]
    antipode_pdf = pd.DataFrame(
        {"latitude": [0.0], "longitude": [0.0], "value": [math.nan]}
    )
    targets_df = spark.createDataFrame(pd.concat([holdout_pdf, antipode_pdf]))
    pdf = kriging.krige(spark.createDataFrame(train_pdf), targets_df).toPandas()
    near_pdf = pdf[pdf.value.notna()]
    far_row = pdf[pdf.value.isna()].iloc[0]

    residuals = near_pdf.estimate - near_pdf.value
    assert (residuals**2).mean() < 0.45 * (
        (train_pdf.value.mean() - near_pdf.value) ** 2
    ).mean()
    assert (residuals / near_pdf.standard_error).std() == pytest.approx(1, abs=0.2)
    assert (far_row.station_count, far_row.estimate) == (
        0,
        pytest.approx(train_pdf.value.mean(), abs=0.5),
    )
    assert far_row.standard_error > near_pdf.standard_error.max()


def test_kriging_includes_short_series_with_lower_weight(spark, tmp_path):
    lines = [station_line(f"S{n}", 5 + n // 4, 5 + n % 4) for n in range(16)]
    neighbour_rainfall = {f"S{n}": [0, 20 + 6 * n] * 50 for n in range(1, 16)}
    pair_counts, site_estimates = [], []
    for num_days in (0, 2, 200):
        amounts, start_date = {**neighbour_rainfall, "S0": [0] * num_days}, date(
            2020, 1, 1
        )
        rows = [
            row
            for station_id in amounts
            for row in series(station_id, "PRCP", start_date, amounts[station_id])
        ]
        data_dir = write_tables(
            tmp_path / str(num_days), daily=rows, station_lines=lines
        )
        pair_counts += (
            models.rainfall_variogram(spark, data_dir).agg(F.sum("site_pairs")).first()
        )
        surface_df = models.kriged_rainfall_surface(spark, data_dir, degrees=10)
        site_estimates.append(
            surface_df.where("latitude = 5 AND longitude = 5").first().rainfall
        )
    assert pair_counts == [105, 120, 120]
    assert site_estimates[0] > site_estimates[1] > site_estimates[2]


def test_rainfall_standard_error_is_calibrated_on_holdout_sites(
    spark, daily, sample_dir
):
    sites_df = usable_sites(Dataset(spark, sample_dir).station_lines())
    points_df = kriging.mean_site_rainfall(daily, sites_df)
    is_holdout = F.hash("latitude", "longitude") % 3 == 0
    targets_df = points_df.where(is_holdout).select("latitude", "longitude").distinct()
    pdf = (
        kriging.krige(points_df.where(~is_holdout), targets_df)
        .toPandas()
        .merge(points_df.toPandas())
    )
    z_scores = (pdf.estimate - pdf.value) / np.sqrt(pdf.standard_error**2 + pdf.noise)
    assert 0.6 < z_scores.std() < 1.4 and (z_scores.abs() < 2).mean() >= 0.88
