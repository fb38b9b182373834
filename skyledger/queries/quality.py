"""Data quality queries that detect suspect observations and impute missing values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from skyledger.operators import neighbours, quality
from skyledger.operators.observations import with_year, collect_years
from skyledger.operators.stations import sites
from skyledger.plans.archive import split_by_quality
from skyledger.queries import sql
from skyledger.sources.dataset import Dataset
from skyledger.sources.scratch import scratch_path, stash


def quality_flag_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the archive into quarantine and clean tables, and count rows per element and flag."""
    split_df = split_by_quality(
        Dataset(spark, data_dir).daily(), output_dir or scratch_path(spark)
    )
    flagged = (col("output") == "quarantine").alias("flagged")
    return split_df.groupBy("element", "quality_flag", flagged).agg(
        count("*").alias("row_count")
    )


QUALITY_FLAG_SPLIT_SQL = f"""
SELECT element, quality_flag, {sql.IS_FLAGGED} AS flagged, count(*) AS row_count
FROM daily GROUP BY ALL
"""


def repeated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate observations in the archive and report whether their values conflict."""
    return quality.find_duplicate_observations(Dataset(spark, data_dir).daily())


REPEATED_OBSERVATIONS_SQL = """
SELECT station_id, obs_date, element, count(*) AS row_count,
       count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value,
       count(DISTINCT source_flag) AS source_count
FROM daily WHERE station_id IS NOT NULL AND obs_date IS NOT NULL AND element IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""


def temperature_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unflagged temperature errors: TMIN above TMAX, one-day spikes and stuck sensors."""
    return quality.temperature_consistency_checks(Dataset(spark, data_dir).daily())


TEMPERATURE_CONSISTENCY_CHECKS_SQL = f"""
WITH {sql.READINGS},
t AS (
    SELECT *, obs_date - (row_number() OVER (
                  PARTITION BY station_id, element, value ORDER BY obs_date))::INTEGER AS run
    FROM readings WHERE element IN ('TMAX', 'TMIN'))
SELECT station_id, obs_date, a.element, 'inverted' AS check_name, a.value
FROM t a JOIN t b USING (station_id, obs_date)
WHERE a.element = 'TMIN' AND b.element = 'TMAX' AND a.value > b.value
UNION ALL
SELECT station_id, a.obs_date, element, 'spike', a.value
FROM t a JOIN t b USING (station_id, element) JOIN t c USING (station_id, element)
WHERE b.obs_date = a.obs_date - 1 AND c.obs_date = a.obs_date + 1
  AND (a.value - greatest(b.value, c.value) >= 150 OR least(b.value, c.value) - a.value >= 150)
UNION ALL
SELECT station_id, obs_date, element, 'stuck', value
FROM t QUALIFY count(*) OVER (PARTITION BY station_id, element, value, run) >= 5
"""


def neighbour_outlier_check(
    spark: SparkSession, data_dir: str, radius_km: float = 25.0
) -> DataFrame:
    """Find temperatures more than 10 degrees from the same-day median of nearby stations."""
    dataset = Dataset(spark, data_dir)
    return neighbours.neighbour_outliers(
        dataset.daily(), sites(dataset.station_lines()), radius_km
    )


NEIGHBOUR_OUTLIER_CHECK_SQL = f"""
WITH {sql.READINGS}, {sql.SITE_PAIRS},
nearby AS MATERIALIZED (SELECT * FROM site_pairs WHERE distance_km <= 25)
SELECT r.station_id, r.obs_date, r.element, r.value,
       count(*) AS neighbour_count, median(n.value) AS neighbour_median
FROM readings r JOIN nearby USING (station_id)
JOIN readings n ON n.station_id = neighbour_id AND n.obs_date = r.obs_date AND n.element = r.element
WHERE r.element IN ('TMAX', 'TMIN')
GROUP BY ALL HAVING neighbour_count >= 2 AND abs(r.value - neighbour_median) > 100
"""


def neighbour_tmax_fill(
    spark: SparkSession, data_dir: str, radius_km: float = 25.0
) -> DataFrame:
    """Impute TMAX for days with only TMIN, by inverse distance weighting of nearby stations."""
    dataset = Dataset(spark, data_dir)
    sites_df = sites(dataset.station_lines())
    return neighbours.neighbour_tmax_fill(dataset.daily(), sites_df, radius_km)


NEIGHBOUR_TMAX_FILL_SQL = f"""
WITH {sql.READINGS}, {sql.SITE_PAIRS},
nearby AS MATERIALIZED (SELECT * FROM site_pairs WHERE distance_km <= 25),
maxima AS (SELECT station_id, obs_date, value AS tmax FROM readings WHERE element = 'TMAX'),
gaps AS (
    SELECT station_id, obs_date, value AS tmin
    FROM readings SEMI JOIN sites USING (station_id) ANTI JOIN maxima USING (station_id, obs_date)
    WHERE element = 'TMIN'),
donors AS (
    SELECT p.station_id, obs_date, tmax, 1 / greatest(distance_km, 1) ^ 2 AS weight
    FROM nearby p JOIN maxima m ON m.station_id = p.neighbour_id)
SELECT station_id, obs_date, tmin, count(tmax) AS donor_count,
       sum(weight * tmax) / sum(weight) AS filled_tmax
FROM gaps LEFT JOIN donors USING (station_id, obs_date) GROUP BY ALL
"""


def copied_station_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of station-months with identical daily values, a common data entry error."""
    return quality.find_duplicate_months(Dataset(spark, data_dir).long_record())


COPIED_STATION_MONTHS_SQL = f"""
WITH {sql.LONG_READINGS},
sheets AS (
    SELECT station_id, element, year, month, count(*) AS day_count,
           list((day(obs_date), value) ORDER BY obs_date) AS content
    FROM readings WHERE element IS NOT NULL GROUP BY ALL
    HAVING count(*) >= 20 AND count(DISTINCT value) FILTER (value <> 0) >= 3)
SELECT * EXCLUDE (content), count(*) OVER copies AS group_size,
       count(DISTINCT station_id) OVER copies AS station_count,
       first(year) OVER copies AS first_year, first(month) OVER copies AS first_month,
       first(station_id) OVER copies AS first_station_id
FROM sheets
WINDOW copies AS (PARTITION BY element, content ORDER BY year, month, station_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY group_size > 1
"""


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile delivered observations with the archive: new, filled, confirmed or conflicting."""
    dataset = Dataset(spark, data_dir)
    delivered = stash(quality.delivered_values(dataset.delivery_lines()))
    return quality.reconcile_delivery(
        delivered, dataset.daily(collect_years(with_year(delivered)))
    )


DELIVERY_RECONCILIATION_SQL = f"""
WITH {sql.DELIVERED}, {sql.OBSERVATIONS},
sent AS (
    SELECT station_id, obs_date, element, list(value) AS offered FROM delivered
    WHERE field_count = 8 AND station_id IS NOT NULL AND obs_date IS NOT NULL
      AND element IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL),
held AS (
    SELECT station_id, day AS obs_date, element, list(value) AS kept
    FROM observations GROUP BY 1, 2, 3)
SELECT station_id, obs_date, element, len(offered) AS line_count,
       list_max(offered) AS delivered_value, list_max(kept) AS archive_value,
       CASE WHEN kept IS NULL THEN 'new' WHEN archive_value IS NULL THEN 'filled'
            WHEN list_has_all(kept, offered) THEN 'confirmed' ELSE 'conflicting' END AS outcome
FROM sent LEFT JOIN held USING (station_id, obs_date, element)
"""
