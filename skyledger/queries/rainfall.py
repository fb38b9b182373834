"""Rainfall and snowfall queries."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import hydrology, indices, rainfall, storms
from skyledger.operators.stations import sites
from skyledger.plans import exports
from skyledger.queries import sql
from skyledger.sources.dataset import Dataset
from skyledger.sources.scratch import scratch_path


def country_yearly_precipitation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the mean daily precipitation per country and year."""
    output_path = output_dir or scratch_path(spark)
    return exports.export_country_precipitation(Dataset(spark, data_dir), output_path)


COUNTRY_YEARLY_PRECIPITATION_SQL = f"""
WITH {sql.YEARLY_PRECIPITATION} SELECT country_name, year, avg_prec FROM yearly
"""


def running_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of yearly mean precipitation for each country."""
    dataset = Dataset(spark, data_dir)
    yearly = rainfall.country_yearly_precipitation(dataset.daily(), dataset.countries())
    return rainfall.running_rainfall(yearly)


RUNNING_RAINFALL_SQL = f"""
WITH {sql.YEARLY_PRECIPITATION}
SELECT a.country_name, a.year, a.avg_prec,
       CASE WHEN count(*) = count(b.avg_prec) THEN sum(b.avg_prec ORDER BY b.year) END
       AS running_prec
FROM yearly a JOIN yearly b ON a.country_name = b.country_name AND b.year <= a.year GROUP BY ALL
"""


def country_average_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each country's running rainfall into a total, a year count and an average."""
    totals = rainfall.country_rainfall_totals(running_rainfall(spark, data_dir))
    return rainfall.country_average_rainfall(totals)


COUNTRY_AVERAGE_RAINFALL_SQL = f"""
SELECT country_name, max(running_prec) AS cumulative_rainfall, count(running_prec) AS period_count,
       cumulative_rainfall / period_count AS average_rainfall
FROM ({RUNNING_RAINFALL_SQL}) GROUP BY 1
"""


def rainfall_map_classes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export yearly means, then read them back to bin each map region by average rainfall."""
    dataset = Dataset(spark, data_dir)
    output_path = output_dir or scratch_path(spark)
    exports.export_country_precipitation(dataset, output_path)
    return exports.rainfall_map(dataset, output_path)


RAINFALL_MAP_CLASSES_SQL = f"""
WITH matched AS (
    SELECT region_id, region_name, average_rainfall
    FROM map_regions LEFT JOIN ({COUNTRY_AVERAGE_RAINFALL_SQL})
      ON upper(trim(region_name, ' ')) = upper(country_name)
    QUALIFY row_number() OVER (PARTITION BY region_id ORDER BY country_name) = 1),
ranged AS (
    SELECT *, min(average_rainfall) OVER () AS lo, max(average_rainfall) OVER () AS hi FROM matched)
SELECT region_id, region_name, average_rainfall,
       CASE WHEN average_rainfall IS NULL THEN NULL WHEN hi = lo THEN 1
            ELSE least(9, greatest(1, ceil(9 * (average_rainfall - lo) / (hi - lo))))
       END::INTEGER AS class_id,
       lo + (class_id - 1) * (hi - lo) / 9 AS lower_bound,
       lower_bound + (hi - lo) / 9 AS upper_bound
FROM ranged
"""


def rainfall_grid_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average rainfall per one-degree grid cell and bin it into equal-width classes."""
    dataset = Dataset(spark, data_dir)
    cells = rainfall.grid_rainfall(dataset.daily(), sites(dataset.station_lines()))
    binned = rainfall.equal_width_classes(cells, "average_rainfall", decimals=9)
    return binned.select(*cells.columns, "class_id")


RAINFALL_GRID_CLASSES_SQL = f"""
WITH {sql.READINGS}, {sql.SITES},
cells AS (
    SELECT floor(latitude)::INTEGER AS cell_lat, floor(longitude)::INTEGER AS cell_lon,
           count(DISTINCT station_id) AS station_count, avg(value) AS average_rainfall
    FROM readings JOIN sites USING (station_id) WHERE element = 'PRCP' GROUP BY ALL),
ranged AS (
    SELECT *, min(average_rainfall) OVER () AS lo, max(average_rainfall) OVER () AS hi FROM cells)
SELECT * EXCLUDE (lo, hi),
       CASE WHEN hi = lo THEN 1
            ELSE least(9, greatest(1, ceil(round(9 * (average_rainfall - lo) / (hi - lo), 9))))
       END::INTEGER AS class_id
FROM ranged
"""


def station_rainfall_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly flood and drought indices per station."""
    return indices.station_rainfall_indices(Dataset(spark, data_dir).daily())


STATION_RAINFALL_INDICES_SQL = f"""
WITH {sql.READINGS},
days AS (
    SELECT *, CASE WHEN count(*) OVER five = 5 THEN sum(value) OVER five END AS five_days,
           obs_date - (row_number() OVER (
               PARTITION BY station_id, value < 10 ORDER BY obs_date))::INTEGER AS run
    FROM readings WHERE element = 'PRCP'
    WINDOW five AS (PARTITION BY station_id ORDER BY obs_date RANGE INTERVAL 4 DAYS PRECEDING)),
spells AS (
    SELECT *, count(*) FILTER (value < 10) OVER (PARTITION BY station_id, year, run) AS dry_spell
    FROM days)
SELECT station_id, year, count(*) AS day_count, sum(value) AS total_prcp,
       count(*) FILTER (value >= 10) AS wet_days, max(value) AS max_1day,
       max(five_days) AS max_5day, max(dry_spell) AS longest_dry_spell
FROM spells GROUP BY ALL
"""


def snow_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate snow by station and season, defining seasons per hemisphere so no winter splits."""
    dataset = Dataset(spark, data_dir)
    return indices.snow_seasons(dataset.daily(), sites(dataset.station_lines()))


SNOW_SEASONS_SQL = f"""
WITH {sql.READINGS}, {sql.SITES}
SELECT station_id, CASE WHEN latitude >= 0 AND month < 7 THEN year - 1 ELSE year END AS season,
       coalesce(sum(value) FILTER (element = 'SNOW'), 0) AS snowfall,
       coalesce(max(value) FILTER (element = 'SNWD'), 0) AS max_depth,
       count(*) FILTER (element = 'SNWD') AS cover_days,
       min(obs_date) AS first_snow, max(obs_date) AS last_snow
FROM readings JOIN sites USING (station_id)
WHERE element IN ('SNOW', 'SNWD') AND value > 0 GROUP BY 1, 2
"""


def heavy_rain_events(
    spark: SparkSession, data_dir: str, threshold: float = 250
) -> DataFrame:
    """Cluster heavy rainfall in adjacent grid cells and days into storm events."""
    dataset = Dataset(spark, data_dir)
    return storms.heavy_rain_events(
        dataset.daily(), sites(dataset.station_lines()), threshold
    )


HEAVY_RAIN_EVENTS_SQL = f"""
WITH RECURSIVE {sql.READINGS}, {sql.SITES},
cells AS (
    SELECT obs_date, floor(latitude)::INTEGER AS lat,
           (floor(longitude)::INTEGER + 360) % 360 AS lon, max(value) AS peak
    FROM readings JOIN sites USING (station_id)
    WHERE element = 'PRCP' AND value >= 250 GROUP BY ALL),
wet AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY obs_date, lat, lon) AS id FROM cells),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM wet a JOIN wet b ON b.obs_date BETWEEN a.obs_date - 1 AND a.obs_date + 1
    WHERE abs(a.lat - b.lat) <= 1 AND abs(a.lon - b.lon) IN (0, 1, 359)),
reached(id, root) AS (
    SELECT id, id FROM wet
    UNION
    SELECT other, root FROM reached JOIN links USING (id) WHERE root < other),
events AS (
    SELECT root, max(obs_date) AS end_date, count(*) AS cell_days, max(peak) AS peak
    FROM (SELECT id, min(root) AS root FROM reached GROUP BY 1) JOIN wet USING (id) GROUP BY 1)
SELECT obs_date AS start_date, lat AS start_lat, lon AS start_lon, end_date, cell_days, events.peak
FROM events JOIN wet ON root = id
"""


def rainfall_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10-year and 50-year return levels of daily rainfall for each station."""
    return hydrology.return_levels(Dataset(spark, data_dir).long_record())


RAINFALL_RETURN_LEVELS_SQL = f"""
WITH {sql.LONG_READINGS},
maxima AS (
    SELECT station_id, year, max(value) AS top FROM readings WHERE element = 'PRCP'
    GROUP BY ALL HAVING count(*) >= 330),
scales AS (
    SELECT station_id, avg(abs(a.top - b.top)) / 2 / ln(2) AS scale
    FROM maxima a JOIN maxima b USING (station_id) WHERE a.year <> b.year
    GROUP BY 1 HAVING count(DISTINCT a.year) >= 10)
SELECT station_id, count(*) AS year_count, max(top) AS highest_maximum,
       avg(top) - scale * (0.5772156649 + ln(-ln(0.9))) AS level_10,
       avg(top) - scale * (0.5772156649 + ln(-ln(0.98))) AS level_50
FROM maxima LEFT JOIN scales USING (station_id) GROUP BY station_id, scale
"""


def drought_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each station's droughts, with duration and severity, from the 3-month rain index."""
    monthly_index = hydrology.precipitation_index(
        Dataset(spark, data_dir).long_record()
    )
    return hydrology.drought_episodes(monthly_index)
