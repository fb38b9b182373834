"""Aggregate precipitation observations into rainfall map tables. Values are in tenths of mm."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    col,
    count,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    struct,
    trim,
    try_divide,
    upper,
    when,
)

from skyledger.functions.codes import country_code
from skyledger.functions.dates import obs_year
from skyledger.operators.readings import station_days
from skyledger.operators.stations import country_names
from skyledger.sources.scratch import stash

MAP_CLASSES = 9


def precipitation_totals(daily: DataFrame) -> DataFrame:
    """Sum and count precipitation values per country code and year. Supports streaming input."""
    return (
        daily.filter(col("element") == "PRCP")
        .groupBy(country_code().alias("country_code"), obs_year().alias("year"))
        .agg(F.sum("value").alias("total"), count("value").alias("value_count"))
    )


def precipitation_means_by_country_name(
    totals: DataFrame, countries: DataFrame
) -> DataFrame:
    """Average per country name and year, merging same-name codes and dropping unnamed ones."""
    return (
        totals.filter(isnotnull("year"))
        .join(country_names(countries), "country_code")
        .groupBy("country_name", "year")
        .agg(
            F.sum("value_count").alias("value_count"),
            try_divide(F.sum("total"), F.sum("value_count")).alias("avg_prec"),
        )
    )


def country_yearly_precipitation(daily: DataFrame, countries: DataFrame) -> DataFrame:
    """Average daily precipitation per country and year. Names are joined after the aggregation."""
    return precipitation_means_by_country_name(
        precipitation_totals(daily), countries
    ).drop("value_count")


def running_rainfall(precipitation: DataFrame, order_by: str = "year") -> DataFrame:
    """Add `running_prec`, each country's cumulative sum. It is null from the first null mean on."""
    cumulative_window = (
        Window.partitionBy("country_name")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    all_non_null = bool_and(isnotnull("avg_prec")).over(cumulative_window)
    running_sum = when(all_non_null, F.sum("avg_prec").over(cumulative_window))
    return precipitation.withColumn("running_prec", running_sum)


def country_rainfall_totals(running_totals: DataFrame) -> DataFrame:
    """Return each country's maximum running sum and the number of periods with a non-null sum."""
    return running_totals.groupBy("country_name").agg(
        F.max("running_prec").alias("cumulative_rainfall"),
        count("running_prec").alias("period_count"),
    )


def country_average_rainfall(totals: DataFrame) -> DataFrame:
    """Add `average_rainfall`: the mean of the yearly means, provided none is negative."""
    average = try_divide("cumulative_rainfall", "period_count")
    return totals.withColumn("average_rainfall", average)


def join_map_regions(regions: DataFrame, rainfall: DataFrame) -> DataFrame:
    """Left join map regions to country rainfall by name, ignoring case and surrounding spaces.

    If several countries match, the one whose name sorts first is used.
    """

    def normalize_name(column: str) -> Column:
        return upper(trim(column)).alias("name")

    rainfall_by_name = rainfall.groupBy(normalize_name("country_name")).agg(
        min_by("average_rainfall", "country_name").alias("average_rainfall")
    )
    return (
        regions.select("*", normalize_name("region_name"))
        .join(rainfall_by_name, "name", "left")
        .drop("name")
    )


def equal_width_classes(
    df: DataFrame, column: str, n: int = MAP_CLASSES, decimals: int | None = None
) -> DataFrame:
    """Bin a column into `n` equal-width classes over its range, adding `class_id` and its bounds.

    A class includes its upper bound, and the first also includes its lower bound. With `decimals`,
    a value within floating-point error of a bound is treated as equal to it.
    """
    df = stash(df)
    min_max = df.agg(
        struct(F.min(column).alias("low"), F.max(column).alias("high"))
    ).scalar()
    min_value = col("_extremes.low")
    value_range = col("_extremes.high") - min_value
    scaled_value = try_divide(n * (col(column) - min_value), value_range)
    if decimals is not None:
        scaled_value = F.round(scaled_value, decimals)
    class_id = least(greatest(ceil(scaled_value), lit(1)), lit(n)).cast("int")
    lower_bound = min_value + (col("class_id") - 1) * value_range / n
    return (
        df.withColumn("_extremes", min_max)
        .withColumn("class_id", when(isnotnull(column), class_id))
        .withColumns(
            {"lower_bound": lower_bound, "upper_bound": lower_bound + value_range / n}
        )
        .drop("_extremes")
    )


def site_rainfall(daily: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each site's position and the `total` and `day_count` of its precipitation readings."""
    totals = (
        station_days(daily, ["PRCP"])
        .groupBy("station_id")
        .agg(F.sum("prcp").alias("total"), count("*").alias("day_count"))
    )
    return totals.join(
        sites.select("station_id", "latitude", "longitude"), "station_id"
    )


def grid_rainfall(daily: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the mean precipitation reading in each one-degree grid cell."""
    return (
        site_rainfall(daily, sites)
        .groupBy(
            floor("latitude").cast("int").alias("cell_lat"),
            floor("longitude").cast("int").alias("cell_lon"),
        )
        .agg(
            count("*").alias("station_count"),
            (F.sum("total") / F.sum("day_count")).alias("average_rainfall"),
        )
    )
