"""Queries on raw temperature observations."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import temperature as operators
from skyledger.operators.observations import (
    filter_temperature,
    select_measurements,
    with_parsed_date,
)
from skyledger.operators.ranking import with_row_numbers
from skyledger.plans import exports
from skyledger.queries import sql
from skyledger.schemas import DEFAULT_STATION_PATTERN
from skyledger.sources.dataset import Dataset
from skyledger.sources.scratch import scratch_path


def tmin_without_tmax_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station-days with more TMIN than TMAX observations."""
    return operators.tmin_without_tmax(Dataset(spark, data_dir).daily())


TMIN_WITHOUT_TMAX_DAYS_SQL = """
SELECT station_id, obs_date, count(*) FILTER (element = 'TMAX') AS tmax_count,
       count(*) FILTER (element = 'TMIN') AS tmin_count
FROM daily GROUP BY ALL HAVING tmin_count > tmax_count
"""


def tmin_without_tmax_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the station-days and distinct stations with an unmatched TMIN."""
    return operators.tmin_without_tmax_summary(Dataset(spark, data_dir).daily())


TMIN_WITHOUT_TMAX_SUMMARY_SQL = f"""
SELECT count(*) AS station_day_count, count(DISTINCT [station_id]) AS station_count
FROM ({TMIN_WITHOUT_TMAX_DAYS_SQL})
"""


def temperature_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pattern: str = DEFAULT_STATION_PATTERN,
) -> DataFrame:
    """Export temperature observations for stations matching `pattern`, with a year column."""
    output_path = output_dir or scratch_path(spark)
    return exports.export_temperature_extract(
        Dataset(spark, data_dir), output_path, pattern
    )


TEMPERATURE_EXTRACT_SQL = f"WITH {sql.EXTRACT} SELECT * FROM extracted"


def extract_year_coverage(
    spark: SparkSession, data_dir: str, pattern: str = DEFAULT_STATION_PATTERN
) -> DataFrame:
    """Return the temperature extract's observation count and the years it covers."""
    daily = Dataset(spark, data_dir).daily()
    return operators.year_coverage(operators.temperature_extract(daily, pattern))


EXTRACT_YEAR_COVERAGE_SQL = f"""
WITH {sql.EXTRACT}
SELECT count(*) AS observation_count, min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT [year]) AS year_count,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS year_list
FROM (SELECT year, printf('%04d', year) AS label FROM extracted)
"""


def station_temperature_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pattern: str = DEFAULT_STATION_PATTERN,
    scale: float = 1.0,
) -> DataFrame:
    """Export the extract, then read it back to compute yearly mean TMAX and TMIN per station."""
    output_path = output_dir or scratch_path(spark)
    exports.export_temperature_extract(Dataset(spark, data_dir), output_path, pattern)
    extract = exports.read_temperature_extract(spark, output_path)
    return operators.station_yearly_mean(extract, scale=scale)


STATION_TEMPERATURE_SERIES_SQL = f"""
WITH {sql.EXTRACT}
SELECT station_id, year, element, avg(value) AS avg_value FROM extracted GROUP BY ALL
"""


def national_yearly_mean(
    spark: SparkSession,
    data_dir: str,
    pattern: str = DEFAULT_STATION_PATTERN,
    scale: float = 1.0,
) -> DataFrame:
    """Compute the extract's yearly mean per element, including years with only TMAX or TMIN."""
    extract = operators.temperature_extract(Dataset(spark, data_dir).daily(), pattern)
    return operators.national_yearly_mean(extract, scale=scale)


NATIONAL_YEARLY_MEAN_SQL = f"""
WITH {sql.EXTRACT} SELECT year, element, avg(value) AS avg_value FROM extracted GROUP BY ALL
"""


def yearly_temperature_trend(
    spark: SparkSession,
    data_dir: str,
    pattern: str = DEFAULT_STATION_PATTERN,
    scale: float = 1.0,
) -> DataFrame:
    """Compute one country's yearly mean TMAX and TMIN as columns, directly from the archive."""
    extract = operators.temperature_extract(Dataset(spark, data_dir).daily(), pattern)
    return operators.yearly_temperature_trend(extract, scale=scale)


YEARLY_TEMPERATURE_TREND_SQL = f"""
WITH means AS ({NATIONAL_YEARLY_MEAN_SQL})
SELECT a.year, a.avg_value AS avg_tmax, b.avg_value AS avg_tmin
FROM means a JOIN means b ON a.year IS NOT DISTINCT FROM b.year
WHERE a.element = 'TMAX' AND b.element = 'TMIN'
"""


def sorted_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all temperatures, ordered by station, date, element and value."""
    daily = Dataset(spark, data_dir).daily()
    measurements = select_measurements(with_parsed_date(filter_temperature(daily)))
    return with_row_numbers(measurements, measurements.columns)


SORTED_TEMPERATURE_SERIES_SQL = f"""
WITH {sql.OBSERVATIONS}
SELECT row_number() OVER (ORDER BY station_id, day, element, value) AS row_no,
       station_id, day AS obs_date, element, value
FROM observations WHERE element IN ('TMAX', 'TMIN')
"""
