"""Station metadata queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from skyledger.operators import stations as operators
from skyledger.plans import exports
from skyledger.queries import sql
from skyledger.sources.dataset import Dataset
from skyledger.sources.scratch import scratch_path

_PROFILES = f"""{sql.STATIONS}, {sql.INVENTORY},
summary AS (
    SELECT station_id, coalesce(string_agg(DISTINCT element, ',' ORDER BY element), '') AS elements,
           min(first_year) AS first_year, max(last_year) AS last_year,
           count(element) AS element_count
    FROM inventory GROUP BY 1),
profiles AS (
    SELECT s.*, s.station_id[1:2] AS country_code, i.* EXCLUDE (station_id)
    FROM stations s LEFT JOIN summary i ON s.station_id = i.station_id)"""


def _with_elements_as_text(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("elements", array_join("elements", ","))


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fixed-width station file into typed rows, one per line."""
    return Dataset(spark, data_dir).stations()


READ_STATIONS_SQL = f"WITH {sql.STATIONS} SELECT * FROM stations"


def station_profile_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write station profiles to `profiles` and the parsed country table to `countries`."""
    dataset = Dataset(spark, data_dir)
    output_path = output_dir or scratch_path(spark)
    profiles = exports.store_station_profiles(dataset, f"{output_path}/profiles")
    exports.export_countries(dataset, f"{output_path}/countries")
    return _with_elements_as_text(profiles)


STATION_PROFILE_BUILD_SQL = f"WITH {_PROFILES} SELECT * FROM profiles"


def daily_enrichment(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Enrich one year's observations with station profiles."""
    dataset = Dataset(spark, data_dir)
    profiles = operators.station_profiles(dataset.stations(), dataset.inventory())
    return operators.enrich_daily(
        dataset.daily([year]), _with_elements_as_text(profiles)
    )


DAILY_ENRICHMENT_SQL = f"""
WITH {_PROFILES}
SELECT * FROM daily LEFT JOIN profiles USING (station_id) WHERE obs_date LIKE '2020%'
"""


def station_census(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Return one row of counts: metadata rows, stations, and stations reporting in `year`."""
    dataset = Dataset(spark, data_dir)
    tables = (
        dataset.stations(),
        dataset.states(),
        dataset.countries(),
        dataset.inventory(),
    )
    return operators.station_census(*tables, {year: dataset.daily([year])})


STATION_CENSUS_SQL = f"""
WITH {sql.STATIONS}
SELECT count(*) AS station_rows,
       (SELECT count(*) FROM state_lines) AS state_rows,
       (SELECT count(*) FROM country_lines) AS country_rows,
       (SELECT count(*) FROM inventory_lines) AS inventory_rows,
       count(DISTINCT [station_id]) AS distinct_stations,
       (SELECT count(DISTINCT [station_id]) FROM daily WHERE obs_date LIKE '2020%')
       AS stations_2020,
       count(*) FILTER (wmo_id IS NULL) AS missing_wmo,
       count(*) FILTER (gsn_flag = 'GSN') AS gsn_count,
       count(*) FILTER (hcn_crn_flag = 'HCN') AS hcn_count,
       count(*) FILTER (hcn_crn_flag = 'CRN') AS crn_count
FROM stations
"""


def country_station_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the country table with a station count per country."""
    output_path = output_dir or scratch_path(spark)
    return exports.export_country_station_counts(Dataset(spark, data_dir), output_path)


COUNTRY_STATION_COUNTS_SQL = f"""
WITH {sql.STATIONS}, {sql.COUNTRIES}
SELECT *, nullif((SELECT count(*) FROM stations WHERE station_id[1:2] = country_code), 0)
          AS station_count
FROM countries
"""


def state_station_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the state table with a station count per state."""
    output_path = output_dir or scratch_path(spark)
    return exports.export_state_station_counts(Dataset(spark, data_dir), output_path)


STATE_STATION_COUNTS_SQL = f"""
WITH {sql.STATIONS}, {sql.STATES}
SELECT *, nullif((SELECT count(*) FROM stations s WHERE s.state_code = t.state_code), 0)
          AS station_count
FROM states t
"""


def stations_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every station with its country code and name."""
    dataset = Dataset(spark, data_dir)
    return operators.stations_with_country(dataset.stations(), dataset.countries())


STATIONS_WITH_COUNTRY_SQL = f"""
WITH {sql.STATIONS}, {sql.COUNTRIES}
SELECT s.*, station_id[1:2] AS country_code, country_name
FROM stations s LEFT JOIN countries c ON station_id[1:2] = c.country_code
"""


def stations_with_state(
    spark: SparkSession, data_dir: str, country: str = "US"
) -> DataFrame:
    """Return one country's stations with their state names."""
    dataset = Dataset(spark, data_dir)
    return operators.stations_with_state(dataset.stations(), dataset.states(), country)


STATIONS_WITH_STATE_SQL = f"""
WITH {sql.STATIONS}, {sql.STATES}
SELECT * FROM stations LEFT JOIN states USING (state_code) WHERE station_id LIKE 'US%'
"""


def network_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations in the GSN, HCN and CRN networks."""
    return operators.network_stations(Dataset(spark, data_dir).stations())


NETWORK_STATIONS_SQL = f"""
WITH {sql.STATIONS},
members AS (
    SELECT gsn_flag AS network, * FROM stations WHERE gsn_flag = 'GSN'
    UNION ALL
    SELECT hcn_crn_flag, * FROM stations WHERE hcn_crn_flag IN ('HCN', 'CRN'))
SELECT network, station_id, station_name, latitude, longitude,
       coalesce(gsn_flag = 'GSN' AND hcn_crn_flag IN ('HCN', 'CRN'), false) AS in_two_networks
FROM members
"""


def station_list_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid or duplicate stations and missing country, state or inventory references."""
    dataset = Dataset(spark, data_dir)
    return operators.station_problems(
        dataset.stations(), dataset.countries(), dataset.states(), dataset.inventory()
    )


STATION_LIST_VALIDATION_SQL = f"""
WITH {sql.STATIONS}, {sql.COUNTRIES}, {sql.STATES}, {sql.INVENTORY},
named AS (SELECT * FROM stations WHERE station_id IS NOT NULL),
faults AS (
    SELECT station_id, 'no_id' AS problem FROM stations WHERE station_id IS NULL
    UNION ALL
    SELECT station_id, 'repeated_id' FROM named QUALIFY count(*) OVER (PARTITION BY station_id) > 1
    UNION ALL
    SELECT station_id, 'bad_position' FROM named
    WHERE latitude IS NULL OR longitude IS NULL OR abs(latitude) > 90 OR abs(longitude) > 180
    UNION ALL
    SELECT station_id, 'no_elevation' FROM named WHERE elevation IS NULL OR elevation = -999.9
    UNION ALL
    SELECT station_id, 'unknown_country' FROM named
    ANTI JOIN countries ON station_id[1:2] = country_code
    UNION ALL
    SELECT station_id, 'unknown_state' FROM named ANTI JOIN states USING (state_code)
    WHERE state_code IS NOT NULL
    UNION ALL
    SELECT station_id, 'no_inventory' FROM named ANTI JOIN inventory USING (station_id))
SELECT station_id, problem, count(*) AS line_count FROM faults GROUP BY ALL
"""
