"""Aggregations over raw TMAX and TMIN observations, including flagged and duplicate rows.

Means are in the archive's unit, tenths of a degree; pass `scale=0.1` for degrees Celsius.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    lpad,
    sort_array,
    when,
    zeroifnull,
)

from skyledger.operators.observations import (
    filter_station_pattern,
    filter_temperature,
    with_year,
)
from skyledger.schemas import DEFAULT_STATION_PATTERN


def station_day_temperature_counts(daily: DataFrame) -> DataFrame:
    """Count TMAX and TMIN observations per station-day."""
    return (
        filter_temperature(daily)
        .groupBy("station_id", "obs_date")
        .agg(
            count_if(col("element") == "TMAX").alias("tmax_count"),
            count_if(col("element") == "TMIN").alias("tmin_count"),
        )
    )


def tmin_without_tmax(daily: DataFrame) -> DataFrame:
    """Return station-days with more TMIN than TMAX rows, even if they have a TMAX row."""
    return station_day_temperature_counts(daily).filter(
        col("tmin_count") > col("tmax_count")
    )


def tmin_without_tmax_summary(daily: DataFrame) -> DataFrame:
    """Count the station-days and distinct stations returned by `tmin_without_tmax`."""
    per_station = tmin_without_tmax(daily).groupBy("station_id").count()
    return per_station.agg(
        zeroifnull(F.sum("count")).alias("station_day_count"),
        count("*").alias("station_count"),
    )


def temperature_extract(
    daily: DataFrame, pattern: str = DEFAULT_STATION_PATTERN
) -> DataFrame:
    """Return temperature rows for station ids matching `pattern`, with a `year` column added."""
    return with_year(filter_station_pattern(filter_temperature(daily), pattern))


def distinct_years(extract: DataFrame) -> DataFrame:
    """Return an extract's distinct years in ascending order."""
    return extract.select("year").distinct().orderBy(asc_nulls_last("year"))


def year_coverage(extract: DataFrame) -> DataFrame:
    """Summarize an extract's row count and years in one row. A null year counts as one year."""
    padded_year = lpad(col("year").cast("string"), 4, "0")
    return (
        extract.groupBy("year")
        .count()
        .agg(
            zeroifnull(F.sum("count")).alias("observation_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            count("*").alias("year_count"),
            array_join(sort_array(collect_list(padded_year)), ",").alias("year_list"),
        )
    )


def station_yearly_mean(
    extract: DataFrame, element: str | None = None, scale: float = 1.0
) -> DataFrame:
    """Compute `avg_value` per station, year and element, optionally filtered to one element."""
    return _yearly_mean(extract, ["station_id"], element, scale)


def national_yearly_mean(
    extract: DataFrame, element: str | None = None, scale: float = 1.0
) -> DataFrame:
    """Compute `avg_value` per year and element, weighting stations by their observation count."""
    return _yearly_mean(extract, [], element, scale)


def _yearly_mean(
    extract: DataFrame, keys: list[str], element: str | None, scale: float
) -> DataFrame:
    df = extract if element is None else extract.filter(col("element") == element)
    return df.groupBy(*keys, "year", "element").agg(
        (avg("value") * scale).alias("avg_value")
    )


def yearly_temperature_trend(extract: DataFrame, scale: float = 1.0) -> DataFrame:
    """Compute the national mean TMAX and TMIN as separate columns, for years that have both."""
    is_tmax = col("element") == "TMAX"
    is_tmin = col("element") == "TMIN"
    return (
        extract.groupBy("year")
        .agg(
            (avg(when(is_tmax, col("value"))) * scale).alias("avg_tmax"),
            (avg(when(is_tmin, col("value"))) * scale).alias("avg_tmin"),
            (bool_or(is_tmax) & bool_or(is_tmin)).alias("has_both"),
        )
        .filter("has_both")
        .drop("has_both")
    )
