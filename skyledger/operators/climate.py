"""Temperature series, anomalies and trends, from quality-checked readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    cos,
    count,
    flatten,
    floor,
    get,
    isnotnull,
    least,
    lit,
    radians,
    regr_slope,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    year,
)

from skyledger.operators.joins import fits_broadcast
from skyledger.operators.readings import monthly_means, readings
from skyledger.operators.stations import country_names, with_country_code
from skyledger.schemas import TEMPERATURE_ELEMENTS
from skyledger.sources.scratch import stash, stash_measured


def country_temperature_series(daily: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute each country's yearly means in °C, over all readings and with equal station weights."""
    per_station = (
        readings(daily, TEMPERATURE_ELEMENTS)
        .groupBy("station_id", year("obs_date").alias("year"), "element")
        .agg(F.sum("value").alias("total"), count("*").alias("days"))
    )
    keys = ["country_code", "year", "element"]
    metrics = {
        "reading_count": F.sum("days"),
        "station_count": count("*"),
        "mean_c": F.sum("total") / F.sum("days") / 10,
        "station_mean_c": avg(col("total") / col("days")) / 10,
    }
    return (
        with_country_code(per_station)
        .groupBy(*keys)
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .join(country_names(countries), "country_code", "left")
        .select(*keys, "country_name", *metrics)
    )


def monthly_anomalies(daily: DataFrame, min_years: int = 3) -> DataFrame:
    """Return monthly mean temperatures with the calendar month's `normal` and the `anomaly` from it.

    Both are null if fewer than `min_years` years have data for that month.
    """
    month_window = Window.partitionBy("station_id", "element", "month")
    has_enough_years = count("*").over(month_window) >= min_years
    return (
        monthly_means(daily, TEMPERATURE_ELEMENTS)
        .withColumn(
            "normal", when(has_enough_years, avg("monthly_mean").over(month_window))
        )
        .withColumn("anomaly", col("monthly_mean") - col("normal"))
    )


def global_anomaly_series(
    anomalies: DataFrame, sites: DataFrame, degrees: int = 5
) -> DataFrame:
    """Compute the global yearly anomaly in °C as the area-weighted mean of grid cell averages."""
    cells = sites.select(
        "station_id",
        least(floor(col("latitude") / degrees), lit(89 // degrees)).alias("band"),
        floor(col("longitude") / degrees).alias("sector"),
    )
    area = cos(radians((col("band") + 0.5) * degrees))
    return (
        anomalies.filter(isnotnull("anomaly"))
        .join(cells, "station_id")
        .groupBy("year", "element", "band", "sector")
        .agg(avg("anomaly").alias("anomaly"))
        .groupBy("year", "element")
        .agg(
            count("*").alias("cell_count"),
            (F.sum(area * col("anomaly")) / F.sum(area) / 10).alias("anomaly_c"),
        )
    )


def station_warming_trends(daily: DataFrame, min_years: int = 5) -> DataFrame:
    """Compute least-squares and Theil-Sen slopes of each temperature series, in °C per decade.

    Readings are deseasonalised by subtracting their calendar month's mean, so a year with missing
    winter data isn't biased warm.
    """
    days = col("day_count")
    mean = col("monthly_mean")
    month_window = Window.partitionBy("station_id", "element", "month")
    baseline = F.sum(days * mean).over(month_window) / F.sum(days).over(month_window)
    return (
        monthly_means(daily, TEMPERATURE_ELEMENTS)
        .withColumn("departure", mean - baseline)
        .groupBy("station_id", "element", "year")
        .agg((F.sum(days * col("departure")) / F.sum(days)).alias("departure"))
        .groupBy("station_id", "element")
        .agg(
            count("*").alias("year_count"),
            regr_slope("departure", "year").alias("ols_slope"),
            sort_array(collect_list(struct("year", "departure"))).alias("points"),
        )
        .filter(col("year_count") >= min_years)
        .withColumn("slopes", _sorted_slopes(col("points")))
        .withColumn("median_slope", _median_of_sorted(col("slopes")))
        .drop("points", "slopes")
    )


def _sorted_slopes(points: Column) -> Column:
    """Return a series' sorted pairwise slopes. With one point per year, they fit in a single row."""

    def compute_slopes_to(point: Column, index: Column) -> Column:
        return transform(
            F.slice(points, 1, index),
            lambda earlier: (point.departure - earlier.departure)
            / (point.year - earlier.year),
        )

    return sort_array(flatten(transform(points, compute_slopes_to)))


def _median_of_sorted(sorted_values: Column) -> Column:
    lower = shiftright(size(sorted_values) - 1, 1)
    upper = shiftright(size(sorted_values), 1)
    return (get(sorted_values, lower) + get(sorted_values, upper)) / 2


def station_adjusted_country_series(
    daily: DataFrame, iterations: int = 10
) -> DataFrame:
    """Compute each country's monthly mean TMAX, adjusted for changes in the reporting stations.

    A station's monthly mean is modelled as a country-month level plus a per-station offset, fitted
    by alternating least squares. If the levels are small enough to broadcast, the station-months
    are shuffled once and every iteration reuses that partitioning.
    """
    keys = ["country_code", "year", "month"]
    means = with_country_code(monthly_means(daily, ["TMAX"]))
    station_months = stash(means.select("station_id", *keys, "monthly_mean"))
    mean = col("monthly_mean")
    level = col("adjusted_mean")

    def fit_levels(df: DataFrame, offset: Column) -> DataFrame:
        return (
            df.withColumn("offset", offset)
            .groupBy(*keys)
            .agg(
                count("*").alias("station_count"),
                avg(mean).alias("raw_mean"),
                avg(mean - col("offset")).alias("adjusted_mean"),
            )
        )

    # Every iteration produces the same country-months, so the size only needs measuring once.
    initial_levels = stash_measured(fit_levels(station_months, lit(0.0)))
    levels = initial_levels.table
    for _ in range(iterations - 1):
        previous_levels = levels.select(*keys, level)
        if fits_broadcast(initial_levels):
            joined = station_months.repartition("station_id").join(
                broadcast(previous_levels), keys
            )
        else:
            joined = station_months.join(stash(previous_levels), keys)
        levels = fit_levels(
            joined, avg(mean - level).over(Window.partitionBy("station_id"))
        )
    return levels
