"""Queries that load, convert and update the archive."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from skyledger.operators.frames import union_labelled
from skyledger.operators.observations import select_measurements, with_parsed_date
from skyledger.operators.quality import delivery_file_summary
from skyledger.plans.analysis import run_analysis
from skyledger.plans.archive import load_year_table, store_station_days, write_shards
from skyledger.plans.deliveries import DeliveryStore
from skyledger.plans.history import RevisionHistory
from skyledger.plans.maintenance import StoredArchive, refresh_station_year_means
from skyledger.queries import sql
from skyledger.schemas import DEFAULT_COUNTRY, DEFAULT_STATION_PATTERN
from skyledger.sources.dataset import Dataset
from skyledger.sources.delivery import parse_daily_lines
from skyledger.sources.scratch import scratch_path

_MERGED = f"""{sql.LATEST_MESSAGES},
merged AS (
    SELECT *, NULL::BIGINT AS update_id
    FROM daily ANTI JOIN winners USING (station_id, obs_date, element)
    UNION ALL BY NAME
    SELECT * EXCLUDE (sent_at, is_delete) FROM winners WHERE NOT is_delete)"""


def full_analysis_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    country: str = DEFAULT_COUNTRY,
    pattern: str = DEFAULT_STATION_PATTERN,
) -> DataFrame:
    """Run or resume the full analysis pipeline and return row counts for its seven outputs."""
    return run_analysis(
        spark, data_dir, output_dir or scratch_path(spark), country, pattern
    )


FULL_ANALYSIS_RUN_SQL = f"""
WITH {sql.STATIONS}, {sql.EXTRACT}, {sql.YEARLY_PRECIPITATION}
SELECT 'station_profile_build' AS output_name, count(*) AS row_count FROM station_lines
UNION ALL SELECT 'country_station_counts', count(*) FROM country_lines
UNION ALL SELECT 'state_station_counts', count(*) FROM state_lines
UNION ALL SELECT 'country_station_distances', count(*) * count(*) FROM stations
          WHERE station_id LIKE 'NZ%'
UNION ALL SELECT 'temperature_extract', count(*) FROM extracted
UNION ALL SELECT 'country_yearly_precipitation', count(*) FROM yearly
UNION ALL SELECT 'rainfall_map_classes', count(*) FROM map_regions
"""


def read_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivery into typed observations, keeping the valid fields of malformed lines."""
    return parse_daily_lines(Dataset(spark, data_dir).delivery_lines())


READ_DAILY_SQL = f"""
WITH {sql.DELIVERED} SELECT * EXCLUDE (field_count, blank) FROM delivered WHERE NOT blank
"""


def read_daily_years(
    spark: SparkSession, data_dir: str, years: Iterable[int] = range(2015, 2021)
) -> DataFrame:
    """Summarise the delivery file for each of `years`, skipping years with no file."""
    return delivery_file_summary(
        parse_daily_lines(Dataset(spark, data_dir).delivery_lines(years))
    )


READ_DAILY_YEARS_SQL = f"""
WITH {sql.DELIVERED}
SELECT file_name, count(*) AS row_count, count(DISTINCT station_id) AS station_count,
       min(obs_date) AS first_date, max(obs_date) AS last_date,
       count(*) FILTER (year(obs_date) <> file_name[1:4]::INTEGER) AS misfiled_count
FROM delivered WHERE NOT blank AND file_name[1:4] BETWEEN '2015' AND '2020' GROUP BY 1
"""


def daily_load_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery: int | None = None,
) -> DataFrame:
    """Load valid delivery lines, quarantine invalid ones, and count lines by outcome."""
    store = DeliveryStore(spark, output_dir or scratch_path(spark))
    store.load(Dataset(spark, data_dir).delivery_lines(), delivery)
    return store.outcome_counts()


DAILY_LOAD_QUARANTINE_SQL = f"""
WITH {sql.DELIVERED}
SELECT file_name,
       CASE WHEN field_count <> 8 THEN 'field_count'
            WHEN regexp_full_match(station_id, '[A-Z0-9]{{11}}') IS NOT TRUE THEN 'bad_station'
            WHEN obs_date IS NULL THEN 'bad_date'
            WHEN year(obs_date) <> file_name[1:4]::INTEGER THEN 'wrong_year'
            WHEN regexp_full_match(element, '[A-Z0-9]{{4}}') IS NOT TRUE THEN 'bad_element'
            WHEN value IS NULL THEN 'bad_value'
            ELSE 'accepted' END AS outcome,
       count(*) AS line_count
FROM delivered GROUP BY ALL
"""


def union_archive_and_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the archive and delivery measurements, labelling each row with its `origin`."""
    dataset = Dataset(spark, data_dir)
    dfs_by_origin = {
        "archive": select_measurements(with_parsed_date(dataset.daily())),
        "delivery": select_measurements(parse_daily_lines(dataset.delivery_lines())),
    }
    return union_labelled(dfs_by_origin, "origin")


UNION_ARCHIVE_AND_DELIVERY_SQL = f"""
WITH {sql.OBSERVATIONS}, {sql.DELIVERED}
SELECT 'archive' AS origin, station_id, day AS obs_date, element, value FROM observations
UNION ALL
SELECT 'delivery', station_id, obs_date, element, value FROM delivered WHERE NOT blank
"""


def archive_to_year_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reload: Iterable[int] = (),
) -> DataFrame:
    """Convert the archive to a Parquet table partitioned by year and return its control totals."""
    table = load_year_table(
        Dataset(spark, data_dir), output_dir or scratch_path(spark), reload
    )
    return table.groupBy("year", "element").agg(
        count("*").alias("row_count"),
        count("parsed_date").alias("valid_date_count"),
        F.sum("value").alias("value_sum"),
    )


ARCHIVE_TO_YEAR_TABLE_SQL = f"""
WITH {sql.OBSERVATIONS}
SELECT year, element, count(*) AS row_count, count(day) AS valid_date_count, sum(value) AS value_sum
FROM observations GROUP BY ALL
"""


def rebalance_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, cores: int = 32
) -> DataFrame:
    """Rewrite the archive as four evenly sized shards per core and count the rows per shard."""
    daily_df = Dataset(spark, data_dir).daily()
    sharded_df = write_shards(daily_df, output_dir or scratch_path(spark), cores=cores)
    return sharded_df.groupBy("shard").agg(count("*").alias("row_count"))


def station_day_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the readings pivoted to one row per station-day and one column per core element."""
    return store_station_days(
        Dataset(spark, data_dir).daily(), output_dir or scratch_path(spark)
    )


STATION_DAY_TABLE_SQL = f"""
WITH {sql.READINGS}
SELECT station_id, obs_date,
       max(value) FILTER (element = 'PRCP') AS prcp, max(value) FILTER (element = 'SNOW') AS snow,
       max(value) FILTER (element = 'SNWD') AS snwd, max(value) FILTER (element = 'TMAX') AS tmax,
       max(value) FILTER (element = 'TMIN') AS tmin, tmax - tmin AS temperature_range
FROM readings WHERE element IN {sql.CORE_ELEMENTS_SQL} GROUP BY 1, 2
"""


def daily_merge_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the archive and merge in the CDC feed. `update_id` identifies a row's last update."""
    dataset = Dataset(spark, data_dir)
    archive = StoredArchive(spark, output_dir or scratch_path(spark))
    archive.create(dataset.daily())
    archive.merge(dataset.updates())
    return archive.read()


DAILY_MERGE_UPDATES_SQL = f"WITH {_MERGED} SELECT * FROM merged"


def station_year_means_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write yearly station means and incrementally refresh those affected by the CDC feed."""
    dataset = Dataset(spark, data_dir)
    output_path = output_dir or scratch_path(spark)
    return refresh_station_year_means(dataset.daily, dataset.updates(), output_path)


STATION_YEAR_MEANS_REFRESH_SQL = f"""
WITH {_MERGED},
means AS (
    SELECT station_id, {sql.YEAR} AS year, element, count(*) AS row_count, avg(value) AS avg_value
    FROM merged WHERE element IN ('TMAX', 'TMIN', 'PRCP') GROUP BY ALL)
SELECT *, EXISTS (FROM winners w WHERE w.station_id = m.station_id AND w.element = m.element
                                   AND {sql.YEAR} = m.year) AS touched
FROM means m WHERE station_id IS NOT NULL AND year IS NOT NULL
"""


def observation_revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each observation's values and their validity periods."""
    dataset = Dataset(spark, data_dir)
    history = RevisionHistory(spark, output_dir or scratch_path(spark))
    history.create(dataset.daily())
    history.apply(dataset.updates())
    return history.read()


OBSERVATION_REVISION_HISTORY_SQL = """
WITH events AS (
    SELECT station_id, obs_date, element, max(value) AS value, false AS is_delete
    FROM daily GROUP BY 1, 2, 3
    UNION ALL BY NAME
    SELECT * REPLACE (if(is_delete, NULL, value) AS value) FROM daily_updates
    QUALIFY row_number() OVER (
        PARTITION BY station_id, obs_date, element, sent_at ORDER BY update_id DESC) = 1),
changes AS (
    FROM events WHERE station_id IS NOT NULL AND obs_date IS NOT NULL AND element IS NOT NULL
    WINDOW life AS (PARTITION BY station_id, obs_date, element ORDER BY sent_at NULLS FIRST)
    QUALIFY is_delete IS DISTINCT FROM lag(is_delete) OVER life
         OR value IS DISTINCT FROM lag(value) OVER life)
SELECT station_id, obs_date, element,
       (count(*) FILTER (NOT is_delete) OVER life)::INTEGER AS version, value,
       sent_at AS valid_from, lead(sent_at) OVER life AS valid_to, update_id
FROM changes
WINDOW life AS (PARTITION BY station_id, obs_date, element ORDER BY sent_at NULLS FIRST)
QUALIFY NOT is_delete
"""
