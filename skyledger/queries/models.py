"""Queries that fit a model to the archive and return its predictions or estimates."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import (
    geography,
    homogenisation,
    kriging,
    outlook,
    suspicion,
    variability,
    weather,
)
from skyledger.models.learning import FIRST_SCORED_YEAR
from skyledger.operators.climate import monthly_anomalies
from skyledger.operators.observations import filter_core_elements
from skyledger.operators.stations import sites
from skyledger.queries import sql
from skyledger.sources.dataset import Dataset


def tmax_estimation_model(
    spark: SparkSession, data_dir: str, first_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Estimate daily TMAX from TMIN and other readings, for `first_year` onwards."""
    return weather.estimate_tmax(Dataset(spark, data_dir).daily(), first_year)


def next_day_rain_model(
    spark: SparkSession, data_dir: str, first_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Predict daily rain probability from `first_year` on, using data up to the previous day."""
    return weather.forecast_rain(Dataset(spark, data_dir).daily(), first_year)


def quality_flag_model(
    spark: SparkSession, data_dir: str, first_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Score temperatures from `first_year` on for errors, training on historical quality flags."""
    return suspicion.score_temperatures(Dataset(spark, data_dir).daily(), first_year)


def temperature_geography_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress TMAX on absolute latitude and elevation for each hemisphere-adjusted month."""
    dataset = Dataset(spark, data_dir)
    return geography.temperature_geography_fit(
        dataset.daily(), sites(dataset.station_lines())
    )


TEMPERATURE_GEOGRAPHY_FIT_SQL = f"""
WITH {sql.READINGS}, {sql.SITES},
points AS (
    SELECT station_id, if(latitude < 0, (month + 5) % 12 + 1, month) AS season_month,
           abs(latitude) AS degrees, elevation / 1000 AS km, avg(value) AS tmax
    FROM readings JOIN sites USING (station_id)
    WHERE element = 'TMAX' AND elevation <> -999.9 GROUP BY ALL),
residuals AS (
    SELECT *, km - regr_slope(km, degrees) OVER (PARTITION BY season_month) * degrees AS own_km
    FROM points),
fits AS (
    SELECT season_month, regr_slope(tmax, own_km) AS per_km,
           regr_slope(tmax, degrees) - per_km * regr_slope(km, degrees) AS per_degree,
           avg(tmax) - per_degree * avg(degrees) - per_km * avg(km) AS intercept
    FROM residuals WHERE isfinite(own_km)
    GROUP BY 1 HAVING count(*) >= 10 AND var_pop(own_km) > 1e-12 * var_pop(km))
SELECT season_month, count(*) AS station_count, intercept, per_degree, per_km
FROM points LEFT JOIN fits USING (season_month) GROUP BY ALL
"""


def climate_zone_clusters(
    spark: SparkSession, data_dir: str, zones: int = 6
) -> DataFrame:
    """Cluster stations into climate zones by their mean temperatures and rainfall."""
    return geography.climate_zones(Dataset(spark, data_dir).daily(), zones)


def homogenised_station_series(
    spark: SparkSession, data_dir: str, neighbours: int = 8, radius_km: float = 1000.0
) -> DataFrame:
    """Adjust monthly temperature series for breakpoints from relocations and instrument changes."""
    dataset = Dataset(spark, data_dir)
    anomalies_df = monthly_anomalies(dataset.daily())
    sites_df = sites(dataset.station_lines())
    return homogenisation.homogenise(anomalies_df, sites_df, neighbours, radius_km)


def rainfall_variogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical variogram of mean site rainfall, to show its spatial correlation."""
    dataset = Dataset(spark, data_dir)
    site_means_df = kriging.mean_site_rainfall(
        dataset.daily(), sites(dataset.station_lines())
    )
    return kriging.empirical_variogram(site_means_df)


def kriged_rainfall_surface(
    spark: SparkSession,
    data_dir: str,
    degrees: float = 1.0,
    neighbours: int = 16,
    reach_in_ranges: float = 4.0,
) -> DataFrame:
    """Interpolate rainfall onto a global grid by kriging, with uncertainty estimates."""
    dataset = Dataset(spark, data_dir)
    daily_df = dataset.daily()
    sites_df = sites(dataset.station_lines())
    return kriging.rainfall_surface(
        daily_df,
        sites_df,
        degrees,
        neighbours=neighbours,
        reach_in_ranges=reach_in_ranges,
    )


def monthly_temperature_forecast(
    spark: SparkSession, data_dir: str, first_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Forecast two years of monthly mean temperatures per station with 80% prediction intervals."""
    return outlook.forecast_monthly_means(
        Dataset(spark, data_dir).long_record(), first_year
    )


def temperature_variability_modes(
    spark: SparkSession, data_dir: str, modes: int = 3
) -> DataFrame:
    """Compute the leading global modes of variability in monthly TMAX anomalies."""
    dataset = Dataset(spark, data_dir)
    anomalies_df = monthly_anomalies(filter_core_elements(dataset.daily(), ["TMAX"]))
    return variability.variability_modes(
        anomalies_df, sites(dataset.station_lines()), modes
    )
