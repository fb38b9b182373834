"""Archive coverage and completeness queries."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import coverage as operators
from skyledger.plans.archive import LoadedYears
from skyledger.queries import sql
from skyledger.sources.dataset import Dataset
from skyledger.sources.scratch import stash


def archive_row_counts(
    spark: SparkSession,
    data_dir: str,
    first: int = 2015,
    last: int = 2020,
    keep_in: LoadedYears | None = None,
) -> DataFrame:
    """Count rows for the years `first` and `last`, their inclusive range and the whole archive.

    If `keep_in` is given, the three selections stay cached in it until the caller releases them.
    """
    with (
        nullcontext(keep_in) if keep_in else LoadedYears(Dataset(spark, data_dir))
    ) as year_cache:
        year_cache.load(f"{first}-{last}", range(first, last + 1))
        year_cache.load(str(first), [first])
        year_cache.load(str(last), [last])
        return stash(year_cache.row_counts())


ARCHIVE_ROW_COUNTS_SQL = f"""
WITH {sql.OBSERVATIONS}
SELECT '2015' AS selection, count(*) AS row_count FROM observations WHERE year = 2015
UNION ALL SELECT '2020', count(*) FROM observations WHERE year = 2020
UNION ALL SELECT '2015-2020', count(*) FROM observations WHERE year BETWEEN 2015 AND 2020
UNION ALL SELECT 'all', count(*) FROM observations
"""


def core_observation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archive observations per core element."""
    return operators.core_observation_counts(Dataset(spark, data_dir).daily())


CORE_OBSERVATION_COUNTS_SQL = f"""
SELECT element, count(*) AS observation_count FROM daily WHERE element IN {sql.CORE_ELEMENTS_SQL} GROUP BY 1
"""


def other_element_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observation count, station count and year range of each non-core element."""
    return operators.other_element_summary(Dataset(spark, data_dir).daily())


OTHER_ELEMENT_SUMMARY_SQL = f"""
WITH {sql.OBSERVATIONS}
SELECT element, count(*) AS observation_count, count(DISTINCT [station_id]) AS station_count,
       min(year) AS first_year, max(year) AS last_year
FROM observations WHERE element NOT IN {sql.CORE_ELEMENTS_SQL} GROUP BY 1
"""


def coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up observation, flagged observation and station counts by country, year and element."""
    return operators.coverage_rollup(Dataset(spark, data_dir).daily())


COVERAGE_ROLLUP_SQL = f"""
WITH {sql.OBSERVATIONS}
SELECT CASE grouping(country_code, year, element)
            WHEN 0 THEN 'element' WHEN 1 THEN 'year' WHEN 3 THEN 'country' ELSE 'all' END AS grain,
       country_code, year, element, count(*) AS row_count,
       count(*) FILTER (flagged) AS flagged_count, count(DISTINCT station_id) AS station_count
FROM observations GROUP BY ROLLUP (country_code, year, element)
"""


def station_year_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness per station, year and element, to assess yearly mean reliability."""
    return operators.station_year_completeness(Dataset(spark, data_dir).daily())


STATION_YEAR_COMPLETENESS_SQL = f"""
WITH {sql.READINGS},
months AS (
    SELECT station_id, year, element, last_day(obs_date) AS month_end, count(*) AS days
    FROM readings WHERE element IN {sql.CORE_ELEMENTS_SQL} GROUP BY ALL)
SELECT station_id, year, element, sum(days)::BIGINT AS day_count,
       day_count / dayofyear(make_date(year, 12, 31)) AS completeness,
       count(*) FILTER (days = day(month_end)) AS full_months
FROM months GROUP BY 1, 2, 3
"""


def reporting_gaps(spark: SparkSession, data_dir: str, min_days: int = 7) -> DataFrame:
    """Find gaps of at least `min_days` days in each station's time series."""
    return operators.reporting_gaps(Dataset(spark, data_dir).daily(), min_days)


REPORTING_GAPS_SQL = f"""
WITH {sql.OBSERVATIONS},
reports AS (
    SELECT station_id, day, lag(day) OVER (PARTITION BY station_id ORDER BY day) AS previous
    FROM observations WHERE station_id IS NOT NULL AND day IS NOT NULL AND value IS NOT NULL)
SELECT station_id, previous + 1 AS gap_start, day - 1 AS gap_end,
       (day - previous - 1)::INTEGER AS missing_days
FROM reports WHERE missing_days >= 7
"""


def unmatched_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations that have observations but no metadata, or metadata but no observations."""
    dataset = Dataset(spark, data_dir)
    return operators.unmatched_stations(dataset.daily(), dataset.stations())


UNMATCHED_STATIONS_SQL = f"""
WITH {sql.OBSERVATIONS}, {sql.STATIONS}
SELECT station_id, 'unlisted' AS status, count(*) AS observation_count, max(day) AS last_date
FROM observations ANTI JOIN stations USING (station_id) WHERE station_id IS NOT NULL GROUP BY 1
UNION ALL
SELECT DISTINCT station_id, 'silent', 0, NULL
FROM stations ANTI JOIN daily USING (station_id) WHERE station_id IS NOT NULL
"""
