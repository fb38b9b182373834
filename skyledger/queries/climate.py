"""Temperature climatology and extremes queries, based on quality-checked readings."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import climate, extremes, indices
from skyledger.operators.stations import sites
from skyledger.queries import sql
from skyledger.sources.dataset import Dataset


def country_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly mean temperatures per country, in degrees Celsius."""
    dataset = Dataset(spark, data_dir)
    return climate.country_temperature_series(dataset.daily(), dataset.countries())


COUNTRY_TEMPERATURE_SERIES_SQL = f"""
WITH {sql.READINGS}, {sql.COUNTRIES},
weighted AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY station_id, year, element) AS share
    FROM readings WHERE element IN ('TMAX', 'TMIN'))
SELECT country_code, year, element, country_name, count(*) AS reading_count,
       count(DISTINCT station_id) AS station_count, avg(value) / 10 AS mean_c,
       sum(value * share) / count(DISTINCT station_id) / 10 AS station_mean_c
FROM weighted LEFT JOIN country_names USING (country_code) GROUP BY ALL
"""


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mean temperatures, climate normals and anomalies per station."""
    return climate.monthly_anomalies(Dataset(spark, data_dir).daily())


MONTHLY_ANOMALIES_SQL = f"""
WITH {sql.READINGS},
months AS (
    SELECT station_id, element, year, month, count(*) AS day_count, avg(value) AS monthly_mean
    FROM readings WHERE element IN ('TMAX', 'TMIN') GROUP BY ALL),
normals AS (
    SELECT station_id, element, month, avg(monthly_mean) AS normal
    FROM months GROUP BY ALL HAVING count(*) >= 3)
SELECT *, monthly_mean - normal AS anomaly
FROM months LEFT JOIN normals USING (station_id, element, month)
"""


def global_anomaly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute global anomalies, area-weighted so that dense station networks don't dominate."""
    station_lines = Dataset(spark, data_dir).station_lines()
    return climate.global_anomaly_series(
        monthly_anomalies(spark, data_dir), sites(station_lines)
    )


GLOBAL_ANOMALY_SERIES_SQL = f"""
WITH {sql.SITES},
cells AS (
    SELECT year, element, least(floor(latitude / 5), 17) AS band, floor(longitude / 5) AS sector,
           avg(anomaly) AS anomaly
    FROM ({MONTHLY_ANOMALIES_SQL}) JOIN sites USING (station_id)
    WHERE anomaly IS NOT NULL GROUP BY ALL)
SELECT year, element, count(*) AS cell_count,
       weighted_avg(anomaly, cos(radians(band * 5 + 2.5))) / 10 AS anomaly_c
FROM cells GROUP BY 1, 2
"""


def station_warming_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's temperature trend with least-squares and Theil-Sen slopes."""
    return climate.station_warming_trends(Dataset(spark, data_dir).daily())


STATION_WARMING_TRENDS_SQL = f"""
WITH {sql.READINGS},
departures AS (
    SELECT *, value - avg(value) OVER (PARTITION BY station_id, element, month) AS departure
    FROM readings WHERE element IN ('TMAX', 'TMIN')),
points AS (SELECT station_id, element, year, avg(departure) AS point FROM departures GROUP BY ALL),
least_squares AS (
    SELECT station_id, element, count(*) AS year_count, regr_slope(point, year) AS ols_slope
    FROM points GROUP BY ALL HAVING count(*) >= 5),
robust AS (
    SELECT station_id, element, median((b.point - a.point) / (b.year - a.year)) AS median_slope
    FROM points a JOIN points b USING (station_id, element) WHERE a.year < b.year GROUP BY ALL)
SELECT * FROM least_squares JOIN robust USING (station_id, element)
"""


def station_adjusted_country_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mean TMAX per country, adjusted for changes in which stations report."""
    return climate.station_adjusted_country_series(Dataset(spark, data_dir).daily())


_ITERATION = """,
offsets_{done} AS MATERIALIZED (
    SELECT station_id, avg(m - adjusted_mean) AS shift
    FROM months JOIN levels_{done} USING (country_code, year, month) GROUP BY 1),
levels_{next} AS MATERIALIZED (
    SELECT country_code, year, month, count(*) AS station_count, avg(m) AS raw_mean,
           avg(m - shift) AS adjusted_mean
    FROM months JOIN offsets_{done} USING (station_id) GROUP BY ALL)"""

STATION_ADJUSTED_COUNTRY_SERIES_SQL = f"""
WITH {sql.READINGS},
months AS MATERIALIZED (
    SELECT station_id, country_code, year, month, avg(value) AS m
    FROM readings WHERE element = 'TMAX' GROUP BY ALL),
levels_1 AS (SELECT country_code, year, month, avg(m) AS adjusted_mean FROM months GROUP BY ALL)
{"".join(_ITERATION.format(done=step, next=step + 1) for step in range(1, 10))}
SELECT * FROM levels_10
"""


def yearly_climate_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard yearly temperature indices per station."""
    return indices.yearly_climate_indices(Dataset(spark, data_dir).daily())


YEARLY_CLIMATE_INDICES_SQL = f"""
WITH {sql.READINGS},
days AS (
    SELECT station_id, year, obs_date, max(value) FILTER (element = 'TMAX') AS tmax,
           max(value) FILTER (element = 'TMIN') AS tmin, (tmax + tmin) / 20 AS t
    FROM readings WHERE element IN ('TMAX', 'TMIN') GROUP BY 1, 2, 3)
SELECT station_id, year,
       count(*) FILTER (tmin < 0) AS frost_days, count(*) FILTER (tmax < 0) AS ice_days,
       count(*) FILTER (tmax > 250) AS summer_days, count(*) FILTER (tmin > 200) AS tropical_nights,
       count(t) AS paired_days, avg(tmax - tmin) / 10 AS mean_range_c,
       sum(greatest(0, 18 - t)) FILTER (t IS NOT NULL) AS heating_degree_days,
       sum(greatest(0, t - 18)) FILTER (t IS NOT NULL) AS cooling_degree_days
FROM days GROUP BY ALL
"""


def frost_free_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's growing seasons, from the last spring frost to the first autumn frost."""
    dataset = Dataset(spark, data_dir)
    return indices.frost_free_seasons(dataset.daily(), sites(dataset.station_lines()))


FROST_FREE_SEASONS_SQL = f"""
WITH {sql.READINGS}, {sql.SITES},
days AS (
    SELECT *, if(latitude < 0, obs_date + INTERVAL 6 MONTHS, obs_date) AS as_northern
    FROM readings JOIN sites USING (station_id) WHERE element = 'TMIN'),
framed AS (
    SELECT station_id, obs_date, year(as_northern)::INTEGER AS season,
           max(obs_date) FILTER (value < 0 AND month(as_northern) <= 6) OVER whole AS spring,
           min(obs_date) FILTER (value < 0 AND month(as_northern) > 6) OVER whole AS autumn
    FROM days WINDOW whole AS (PARTITION BY station_id, year(as_northern))),
seasons AS (
    SELECT station_id, season, spring, autumn, count(*) AS day_count,
           (count(*) FILTER (spring < obs_date AND obs_date < autumn))::INTEGER AS seen
    FROM framed GROUP BY ALL)
SELECT station_id, season, spring AS last_spring_frost, autumn AS first_autumn_frost,
       if(seen = autumn - spring - 1, seen, NULL) AS frost_free_days,
       if(spring < autumn, seen, NULL) AS observed_days, day_count
FROM seasons
"""


def record_breaking_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a station broke its calendar-month record for TMAX, TMIN or PRCP."""
    return extremes.record_breaking_days(Dataset(spark, data_dir).daily())


RECORD_BREAKING_DAYS_SQL = f"""
WITH {sql.READINGS}
SELECT station_id, element, obs_date, value,
       if(element = 'TMIN', min(value) OVER history, max(value) OVER history) AS previous_record,
       count(*) OVER history AS history_count
FROM readings WHERE element IN ('TMAX', 'TMIN', 'PRCP')
WINDOW history AS (PARTITION BY station_id, element, month ORDER BY obs_date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY history_count >= 10
    AND if(element = 'TMIN', value < previous_record, value > previous_record)
"""


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive days above the station's 90th percentile of TMAX."""
    return extremes.heat_waves(Dataset(spark, data_dir).daily())


HEAT_WAVES_SQL = f"""
WITH {sql.READINGS},
thresholds AS (
    SELECT station_id, list_sort(list(value))[(9 * count(*) + 9) // 10] AS threshold
    FROM readings WHERE element = 'TMAX' GROUP BY 1),
days AS (
    SELECT *, count(*) FILTER (value > threshold) OVER (PARTITION BY station_id ORDER BY obs_date)
              AS hot_so_far
    FROM readings JOIN thresholds USING (station_id) WHERE element = 'TMAX')
SELECT station_id, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*) AS day_count,
       max(value) AS peak, threshold
FROM days WHERE value > threshold
GROUP BY station_id, threshold, obs_date - hot_so_far::INTEGER HAVING count(*) >= 3
"""


def country_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three hottest, coldest and wettest station-days per country and year."""
    dataset = Dataset(spark, data_dir)
    return extremes.country_extremes(dataset.daily(), dataset.stations())


COUNTRY_EXTREMES_SQL = f"""
WITH {sql.READINGS}, {sql.STATIONS},
names AS (SELECT station_id, min(station_name) AS station_name FROM stations GROUP BY 1)
SELECT country_code, year, element,
       (row_number() OVER (
           PARTITION BY country_code, year, element
           ORDER BY if(element = 'TMIN', value, -value), obs_date, station_id))::INTEGER AS place,
       station_id, station_name, obs_date, value
FROM readings LEFT JOIN names USING (station_id)
WHERE element IN ('TMAX', 'TMIN', 'PRCP') QUALIFY place <= 3
"""
