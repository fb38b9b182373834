"""Station metadata lookups, network filters, counts and data quality checks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from skyledger.functions.codes import country_code, matching_labels
from skyledger.operators.inventory import inventory_summary
from skyledger.operators.joins import lookup_join
from skyledger.schemas import NETWORK_COLUMNS, STATION_LAYOUT, UNKNOWN_ELEVATION
from skyledger.sources.fixed_width import layout_columns


def has_position() -> Column:
    """Return whether `latitude` and `longitude` are both non-null and in range."""
    in_range = (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)
    return coalesce(in_range, lit(False))


def has_elevation() -> Column:
    """Return whether `elevation` is neither null nor the missing-value sentinel."""
    return col("elevation").isNotNull() & (col("elevation") != UNKNOWN_ELEVATION)


def in_network(network: str) -> Column:
    """Return whether a station belongs to `network` ("GSN", "HCN" or "CRN")."""
    return col(NETWORK_COLUMNS[network]).eqNullSafe(network)


def with_country_code(df: DataFrame) -> DataFrame:
    """Add `country_code` to any DataFrame with a `station_id` column."""
    return df.withColumn("country_code", country_code())


def filter_country(df: DataFrame, code: str) -> DataFrame:
    """Filter to one country's stations, using a prefix match that supports predicate pushdown."""
    return df.filter(col("station_id").startswith(code))


def filter_network(stations: DataFrame, network: str) -> DataFrame:
    """Filter to the stations in the given network."""
    return stations.filter(in_network(network))


def sites(station_lines: DataFrame) -> DataFrame:
    """Parse station lines into one row per station with valid coordinates.

    Deduplicates by keeping the smallest valid line, so the result is independent of input order.
    """
    fields = layout_columns(STATION_LAYOUT)
    valid = station_lines.select("line", *fields).filter(
        isnotnull("station_id") & has_position()
    )
    return valid.groupBy("station_id").agg(F.min("line").alias("line")).select(fields)


def country_names(countries: DataFrame) -> DataFrame:
    """Deduplicate countries to the smallest name per code, so that joins never fan out."""
    non_null = countries.dropna(subset=["country_code", "country_name"])
    return non_null.groupBy("country_code").agg(
        F.min("country_name").alias("country_name")
    )


def stations_with_country(stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the country code and name. Unmatched stations are kept with a null country name."""
    joined = with_country_code(stations).join(countries, "country_code", "left")
    return joined.select(*stations.columns, "country_code", "country_name")


def stations_with_state(
    stations: DataFrame, states: DataFrame, country: str = "US"
) -> DataFrame:
    """Return one country's stations with their `state_name`, which is null if unmatched."""
    joined = filter_country(stations, country).join(states, "state_code", "left")
    return joined.select(*stations.columns, "state_name")


def station_profiles(stations: DataFrame, inventory: DataFrame) -> DataFrame:
    """Enrich each station row with its country code, elements and active years."""
    summary = inventory_summary(inventory)
    return lookup_join(with_country_code(stations), summary, ["station_id"], "left")


def enrich_daily(daily: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join observations to their station profiles, keeping unmatched observations."""
    return lookup_join(daily, profiles, ["station_id"], "left")


def country_station_counts(countries: DataFrame, stations: DataFrame) -> DataFrame:
    """Add `station_count` to each country. It is null for countries with no stations."""
    return _with_station_count(countries, with_country_code(stations), "country_code")


def state_station_counts(states: DataFrame, stations: DataFrame) -> DataFrame:
    """Add `station_count` to each state. It is null for states with no stations."""
    return _with_station_count(states, stations, "state_code")


def _with_station_count(
    areas: DataFrame, stations: DataFrame, join_key: str
) -> DataFrame:
    counts = stations.groupBy(join_key).agg(count("*").alias("station_count"))
    return areas.join(counts, join_key, "left")


def distinct_station_count(df: DataFrame) -> DataFrame:
    """Count distinct station ids. Null counts as one distinct value."""
    return df.select("station_id").distinct().agg(count("*").alias("station_count"))


def missing_wmo_count(stations: DataFrame) -> DataFrame:
    """Count stations without a World Meteorological Organization id."""
    return stations.agg(count_if(isnull("wmo_id")).alias("station_count"))


def network_counts(stations: DataFrame) -> DataFrame:
    """Count the stations in each network in a single pass."""
    return stations.agg(
        *[
            count_if(in_network(name)).alias(f"{name.lower()}_count")
            for name in NETWORK_COLUMNS
        ]
    )


def station_census(
    stations: DataFrame,
    states: DataFrame,
    countries: DataFrame,
    inventory: DataFrame,
    daily_by_year: Mapping[int, DataFrame],
) -> DataFrame:
    """Return a single-row summary of the metadata tables.

    Includes each table's row count, distinct stations overall and per given year, stations without
    a WMO id, and stations per network.
    """
    metrics = {
        "station_rows": stations.groupBy().count(),
        "state_rows": states.groupBy().count(),
        "country_rows": countries.groupBy().count(),
        "inventory_rows": inventory.groupBy().count(),
        "distinct_stations": distinct_station_count(stations),
        **{
            f"stations_{year}": distinct_station_count(df)
            for year, df in daily_by_year.items()
        },
        "missing_wmo": missing_wmo_count(stations),
    }
    columns = [metric.scalar().alias(name) for name, metric in metrics.items()]
    return network_counts(stations).select(*columns, "*")


def network_stations(stations: DataFrame) -> DataFrame:
    """Explode each station row into one row per network, flagging multi-network stations."""
    networks = matching_labels({name: in_network(name) for name in NETWORK_COLUMNS})
    return stations.withColumn("networks", networks).select(
        explode("networks").alias("network"),
        "station_id",
        "station_name",
        "latitude",
        "longitude",
        (size("networks") > 1).alias("in_two_networks"),
    )


def station_problems(
    stations: DataFrame, countries: DataFrame, states: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return each station's failed data quality checks, with the number of affected lines."""

    def flag_keys(df: DataFrame, key: str, flag_column: str) -> DataFrame:
        return df.select(key).distinct().withColumn(flag_column, lit(True))

    # Pre-aggregate lines that would fail the same checks, so duplicate ids don't inflate the joins.
    line_counts = stations.groupBy(
        "station_id",
        "state_code",
        has_position().alias("has_position"),
        has_elevation().alias("has_elevation"),
    ).agg(count("*").alias("lines"))
    flagged = (
        with_country_code(line_counts)
        .join(
            flag_keys(countries, "country_code", "listed_country"),
            "country_code",
            "left",
        )
        .join(flag_keys(states, "state_code", "listed_state"), "state_code", "left")
        .join(flag_keys(inventory, "station_id", "in_inventory"), "station_id", "left")
        .withColumn(
            "lines_with_id", F.sum("lines").over(Window.partitionBy("station_id"))
        )
    )
    problems = when(isnull("station_id"), array(lit("no_id"))).otherwise(
        matching_labels(
            {
                "repeated_id": col("lines_with_id") > 1,
                "bad_position": ~col("has_position"),
                "no_elevation": ~col("has_elevation"),
                "unknown_country": isnull("listed_country"),
                "unknown_state": isnotnull("state_code") & isnull("listed_state"),
                "no_inventory": isnull("in_inventory"),
            }
        )
    )
    return (
        flagged.select("station_id", explode(problems).alias("problem"), "lines")
        .groupBy("station_id", "problem")
        .agg(F.sum("lines").alias("line_count"))
    )
