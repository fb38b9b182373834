"""Queries that run a streaming job over all available input and return its persisted result.

Rerunning a query with the same `output_dir` processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries import sql
from skyledger.sources.dataset import Dataset
from skyledger.sources.scratch import scratch_path
from skyledger.streaming import archive, observations, traffic

# Cap the micro-batch size so an interruption during a backlog loses at most this much work.
BATCH_LIMIT = {"maxBytesPerTrigger": str(256 * 2**30)}


def _read_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).update_stream(**BATCH_LIMIT)


def stream_archive_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append incoming yearly files to a table and incrementally update core-element counts."""
    job = archive.ArchiveLoad(spark, output_dir or scratch_path(spark))
    return job.catch_up(Dataset(spark, data_dir).delivery_line_stream(**BATCH_LIMIT))


STREAM_ARCHIVE_LOAD_SQL = f"""
WITH {sql.DELIVERED}
SELECT file_name, element, count(*) AS observation_count, count(value) AS value_count
FROM delivered WHERE element IN {sql.CORE_ELEMENTS_SQL} GROUP BY ALL
"""


def stream_country_precipitation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update mean precipitation per country and year, including late data."""
    dataset = Dataset(spark, data_dir)
    output_path = output_dir or scratch_path(spark)
    job = archive.CountryPrecipitation(spark, output_path, dataset.countries())
    return job.catch_up(dataset.daily_stream(**BATCH_LIMIT))


STREAM_COUNTRY_PRECIPITATION_SQL = (
    f"WITH {sql.YEARLY_PRECIPITATION} SELECT * FROM yearly"
)


def stream_update_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply upserts and deletes from the update feed to a table of current observations."""
    job = observations.CurrentObservations(spark, output_dir or scratch_path(spark))
    return job.catch_up(_read_update_stream(spark, data_dir))


STREAM_UPDATE_UPSERT_SQL = f"""
WITH {sql.LATEST_MESSAGES}
SELECT * EXCLUDE (update_id, sent_at, is_delete), update_id, sent_at
FROM winners WHERE NOT is_delete
"""


def stream_tmin_without_tmax(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track station-days in the update feed that have a TMIN but no matching TMAX."""
    job = observations.UnmatchedMinimums(spark, output_dir or scratch_path(spark))
    return job.catch_up(_read_update_stream(spark, data_dir))


STREAM_TMIN_WITHOUT_TMAX_SQL = f"""
WITH {sql.LATEST_MESSAGES}
SELECT a.station_id, a.obs_date, a.value AS tmin, b.update_id IS NOT NULL AS tmax_withdrawn
FROM winners a
LEFT JOIN winners b
  ON a.station_id = b.station_id AND a.obs_date = b.obs_date AND b.element = 'TMAX'
WHERE a.element = 'TMIN' AND NOT a.is_delete AND b.is_delete IS NOT FALSE
"""


def stream_temperature_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join TMAX and TMIN messages, which arrive separately, to compute the daily range."""
    job = observations.TemperaturePairs(spark, output_dir or scratch_path(spark))
    return job.catch_up(_read_update_stream(spark, data_dir))


STREAM_TEMPERATURE_PAIRS_SQL = f"""
WITH {sql.MESSAGES}, settings AS (SELECT * FROM messages WHERE NOT is_delete AND value IS NOT NULL)
SELECT a.update_id AS tmax_update_id, b.update_id AS tmin_update_id, station_id, obs_date,
       a.value - b.value AS temperature_range
FROM settings a JOIN settings b USING (station_id, obs_date)
WHERE a.element = 'TMAX' AND b.element = 'TMIN' AND a.obs_time IS NOT DISTINCT FROM b.obs_time
  AND b.sent_at BETWEEN a.sent_at - INTERVAL 24 HOURS AND a.sent_at + INTERVAL 24 HOURS
"""


def stream_record_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a value breaks its station's archived monthly record high or low."""
    read_daily = Dataset(spark, data_dir).daily
    job = observations.RecordAlerts(
        spark, output_dir or scratch_path(spark), read_daily
    )
    return job.catch_up(_read_update_stream(spark, data_dir))


STREAM_RECORD_ALERTS_SQL = f"""
WITH {sql.READINGS}, {sql.MESSAGES},
records AS (
    SELECT station_id, element, month,
           if(element = 'TMIN', min(value), max(value)) AS archive_record
    FROM readings WHERE element IN ('TMAX', 'TMIN', 'PRCP') GROUP BY 1, 2, 3),
incoming AS (
    SELECT *, {sql.valid_date()} AS day, month(day) AS month
    FROM messages WHERE NOT is_delete AND NOT {sql.IS_FLAGGED})
SELECT update_id, station_id, day AS obs_date, element, value, archive_record
FROM incoming JOIN records USING (station_id, element, month)
WHERE if(element = 'TMIN', value < archive_record, value > archive_record)
"""


def stream_arrival_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor message volume and staleness per country over a 24-hour sliding window."""
    job = traffic.ArrivalWindows(spark, output_dir or scratch_path(spark))
    return job.catch_up(_read_update_stream(spark, data_dir))


STREAM_ARRIVAL_WINDOWS_SQL = f"""
WITH {sql.MESSAGES},
placed AS (
    SELECT *, time_bucket(INTERVAL 6 HOURS, sent_at) - to_hours(unnest([0, 6, 12, 18]))
              AS window_start
    FROM messages)
SELECT window_start, station_id[1:2] AS country_code, count(*) AS message_count,
       count(*) FILTER (is_delete) AS delete_count,
       count(*) FILTER (sent_at::DATE - {sql.valid_date()} > 7) AS stale_count
FROM placed GROUP BY ALL
"""


def stream_upload_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each station's messages to track when it connects and what it uploads."""
    job = traffic.UploadSessions(spark, output_dir or scratch_path(spark))
    return job.catch_up(_read_update_stream(spark, data_dir))


STREAM_UPLOAD_SESSIONS_SQL = f"""
WITH {sql.MESSAGES},
starts AS (
    SELECT station_id, sent_at AS first_sent FROM messages WHERE station_id IS NOT NULL
    QUALIFY (lag(sent_at) OVER (PARTITION BY station_id ORDER BY sent_at)
             >= sent_at - INTERVAL 30 MINUTES) IS NOT TRUE)
SELECT m.station_id, first_sent, max(sent_at) AS last_sent, count(*) AS message_count,
       min({sql.valid_date()}) AS oldest_date
FROM messages m ASOF JOIN starts s ON m.station_id = s.station_id AND sent_at >= first_sent
GROUP BY ALL
"""
