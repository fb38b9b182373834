"""Coverage and completeness metrics for the archive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    floor,
    grouping,
    isnotnull,
    lag,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from skyledger.functions.codes import country_code, is_flagged
from skyledger.functions.dates import (
    days_in_month,
    days_in_year,
    obs_year,
    parse_obs_date,
)
from skyledger.operators.observations import filter_core_elements, filter_other_elements
from skyledger.operators.readings import usable_observations
from skyledger.schemas import CORE_ELEMENTS
from skyledger.sources.scratch import stash


def core_observation_counts(daily: DataFrame) -> DataFrame:
    """Count the observations of each core element."""
    observation_count = count("*").alias("observation_count")
    return filter_core_elements(daily).groupBy("element").agg(observation_count)


def other_element_summary(daily: DataFrame) -> DataFrame:
    """Return the observation count, station count and year range of each non-core element."""
    per_station = (
        filter_other_elements(daily)
        .select("element", "station_id", obs_year().alias("year"))
        .groupBy("element", "station_id")
        .agg(
            count("*").alias("rows"),
            F.min("year").alias("first"),
            F.max("year").alias("last"),
        )
    )
    return per_station.groupBy("element").agg(
        F.sum("rows").alias("observation_count"),
        count("*").alias("station_count"),
        F.min("first").alias("first_year"),
        F.max("last").alias("last_year"),
    )


def coverage_rollup(daily: DataFrame) -> DataFrame:
    """Count rows, flagged rows and stations by country, year and element, with subtotals.

    `grain` is a row's finest grouping level, or "all" for the grand total, and distinguishes
    subtotals from nulls in the data. The archive is pre-aggregated per station, so only that
    summary is expanded for each grouping set.
    """
    country = col("country_code")
    year = col("year")
    element = col("element")
    per_station = daily.groupBy("station_id", obs_year().alias("year"), element).agg(
        count("*").alias("rows"), count_if(is_flagged()).alias("flagged")
    )
    grain = (
        when(grouping(element) == 0, "element")
        .when(grouping(year) == 0, "year")
        .otherwise("country")
    )
    grouping_sets = [[country, year, element], [country, year], [country]]
    subtotals = stash(
        per_station.withColumn("country_code", country_code())
        .groupingSets(grouping_sets, country, year, element)
        .agg(
            grain.alias("grain"),
            F.sum("rows").alias("row_count"),
            F.sum("flagged").alias("flagged_count"),
            count_distinct("station_id").alias("station_count"),
        )
    )
    # Each station belongs to one country, so distinct station counts are additive across countries.
    count_columns = ["row_count", "flagged_count", "station_count"]
    grand_total = subtotals.filter(col("grain") == "country").agg(
        lit("all").alias("grain"),
        *[zeroifnull(F.sum(name)).alias(name) for name in count_columns]
    )
    rollup = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return rollup.select("grain", country, year, element, *count_columns)


def station_year_completeness(daily: DataFrame) -> DataFrame:
    """Compute the share of days reported and the full month count per station, year and core element.

    Each month's days are encoded as a bitmask, which deduplicates them without a shuffle by day.
    """
    day_bit = expr("shiftleft(1L, dayofmonth(obs_date))")
    year = F.year("obs_date").alias("year")
    month = F.month("obs_date").alias("month")
    monthly_counts = (
        usable_observations(daily, CORE_ELEMENTS)
        .groupBy("station_id", year, "element", month)
        .agg(bit_count(bit_or(day_bit)).alias("days"))
        .filter(isnotnull("days"))
    )
    is_full_month = col("days") == days_in_month(col("year"), col("month"))
    return monthly_counts.groupBy("station_id", "year", "element").agg(
        F.sum("days").alias("day_count"),
        (F.sum("days") / days_in_year(col("year"))).alias("completeness"),
        count_if(is_full_month).alias("full_months"),
    )


def reporting_gaps(daily: DataFrame, min_days: int = 7) -> DataFrame:
    """Find gaps of at least `min_days` missing days between a station's consecutive reports.

    Such a gap cannot fit inside a bucket of `min_days + 1` days, so only the first and last report
    date of each bucket are shuffled.
    """
    buckets = (
        daily.filter(isnotnull("station_id") & isnotnull("value"))
        .withColumn("day", parse_obs_date())
        .groupBy("station_id", floor(unix_date("day") / (min_days + 1)))
        .agg(F.min("day").alias("first"), F.max("day").alias("last"))
    )
    previous_date = lag("last").over(Window.partitionBy("station_id").orderBy("first"))
    return buckets.select(
        "station_id",
        date_add(previous_date, 1).alias("gap_start"),
        date_sub("first", 1).alias("gap_end"),
        (datediff("first", previous_date) - 1).alias("missing_days"),
    ).filter(col("missing_days") >= min_days)


def unmatched_stations(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Find stations that appear only in `daily` ("unlisted") or only in `stations` ("silent").

    The inputs are unioned and aggregated once, which avoids a join and lets partial aggregation
    reduce high-volume stations before the shuffle.
    """
    day = parse_obs_date().alias("day")
    is_listed = col("listed")
    reports = daily.select("station_id", day, lit(False).alias("listed"))
    listed_stations = stations.select("station_id", lit(True).alias("listed"))
    status = when(bool_and(is_listed), "silent").when(bool_and(~is_listed), "unlisted")
    return (
        reports.unionByName(listed_stations, allowMissingColumns=True)
        .filter(isnotnull("station_id"))
        .groupBy("station_id")
        .agg(
            status.alias("status"),
            count_if(~is_listed).alias("observation_count"),
            F.max("day").alias("last_date"),
        )
        .filter(isnotnull("status"))
    )
