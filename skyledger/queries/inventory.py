"""Station inventory queries."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import inventory as operators
from skyledger.plans.maintenance import refresh_inventory
from skyledger.queries import sql
from skyledger.sources.dataset import Dataset
from skyledger.sources.scratch import scratch_path


def read_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fixed-width inventory into typed rows, one per line."""
    return Dataset(spark, data_dir).inventory()


READ_INVENTORY_SQL = f"WITH {sql.INVENTORY} SELECT * FROM inventory"


def station_element_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's inventory rows for core, non-core and temperature elements."""
    return operators.station_element_counts(Dataset(spark, data_dir).inventory())


STATION_ELEMENT_COUNTS_SQL = f"""
WITH {sql.INVENTORY}
SELECT station_id,
       nullif(count(*) FILTER (element IN {sql.CORE_ELEMENTS_SQL}), 0) AS core_elements,
       nullif(count(*) FILTER (element NOT IN {sql.CORE_ELEMENTS_SQL}), 0) AS other_elements,
       nullif(count(*) FILTER (element IN ('TMAX', 'TMIN')), 0) AS temperature_elements
FROM inventory WHERE element IS NOT NULL GROUP BY 1
"""


def stations_with_all_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations with exactly five core-element inventory rows."""
    return operators.stations_with_all_core(Dataset(spark, data_dir).inventory())


STATIONS_WITH_ALL_CORE_SQL = f"""
WITH {sql.INVENTORY}
SELECT station_id, count(*) AS core_elements, count(DISTINCT element) AS distinct_core
FROM inventory WHERE element IN {sql.CORE_ELEMENTS_SQL} GROUP BY 1 HAVING count(*) = 5
"""


def active_stations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active stations per country and year."""
    return operators.active_stations_by_year(Dataset(spark, data_dir).inventory())


ACTIVE_STATIONS_BY_YEAR_SQL = f"""
WITH {sql.INVENTORY},
claims AS (
    SELECT station_id, element, unnest(generate_series(first_year, last_year))::INTEGER AS year
    FROM inventory WHERE station_id IS NOT NULL AND element IN {sql.CORE_ELEMENTS_SQL}),
active AS (SELECT station_id, year, count(DISTINCT element) AS elements FROM claims GROUP BY ALL)
SELECT station_id[1:2] AS country_code, year, count(*) AS station_count,
       count(*) FILTER (elements = 5) AS all_core_count
FROM active GROUP BY ALL
"""


def inventory_archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations not covered by any inventory year range, per station and element."""
    dataset = Dataset(spark, data_dir)
    return operators.uncovered_observations(dataset.daily(), dataset.inventory())


INVENTORY_ARCHIVE_AUDIT_SQL = f"""
WITH {sql.INVENTORY}, {sql.OBSERVATIONS},
uncovered AS (
    SELECT o.station_id, o.element, count(*) AS uncovered_rows,
           min(year) AS first_year, max(year) AS last_year
    FROM observations o
    ANTI JOIN inventory i ON o.station_id = i.station_id AND o.element = i.element
                         AND o.year BETWEEN i.first_year AND i.last_year
    WHERE o.station_id IS NOT NULL AND o.element IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL)
SELECT *, EXISTS (FROM inventory i WHERE i.station_id = u.station_id AND i.element = u.element)
          AS in_inventory
FROM uncovered u
"""


def inventory_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the inventory's year ranges and extend them to cover the observed years."""
    dataset = Dataset(spark, data_dir)
    output_path = output_dir or scratch_path(spark)
    return refresh_inventory(dataset.inventory(), dataset.daily(), output_path)


INVENTORY_REFRESH_SQL = f"""
WITH {sql.INVENTORY}, {sql.OBSERVATIONS},
spans AS (
    SELECT station_id, element, first_year AS a, last_year AS b, true AS claimed FROM inventory
    UNION ALL
    SELECT station_id, element, year, year, false FROM observations
    WHERE day IS NOT NULL AND value IS NOT NULL)
SELECT station_id, element, min(a) AS first_year, max(b) AS last_year,
       CASE WHEN NOT bool_or(claimed) THEN 'added'
            WHEN min(a) IS DISTINCT FROM min(a) FILTER (claimed)
              OR max(b) IS DISTINCT FROM max(b) FILTER (claimed) THEN 'widened'
            ELSE 'kept' END AS outcome
FROM spans WHERE station_id IS NOT NULL AND element IS NOT NULL GROUP BY 1, 2
"""
