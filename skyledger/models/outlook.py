"""Multi-year forecasts of monthly mean temperature.

Weather is unpredictable at this horizon, so the forecast is the station's current climate: the
calendar month's normal plus a level, the series' recent mean anomaly. The level captures both
warming and the latest step change from a station relocation. The prediction interval is derived
from the historical errors of the same estimator.
"""

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    first,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from skyledger.operators.readings import monthly_means
from skyledger.schemas import TEMPERATURE_ELEMENTS

LEVEL_YEARS = 8
# Shrinkage prior: a level estimated from this many months is shrunk halfway to zero.
_LEVEL_PRIOR_MONTHS = 24
# Ratio of standard deviation to mean absolute error for normally distributed errors.
_MAE_TO_STDDEV = math.sqrt(math.pi / 2)


def forecast_monthly_means(
    daily: DataFrame,
    first_year: int,
    years: int = 2,
    coverage: float = 0.8,
    min_days: int = 20,
    min_years: int = 3,
) -> DataFrame:
    """Return the monthly `forecast`, `low`, `high` and `observed` mean from `first_year` onwards.

    Only earlier readings are used for training. A monthly mean requires `min_days` readings, and a
    calendar month is forecast only if it has `min_years` such means. `min_years` must be at least 2.
    """
    series_window = Window.partitionBy("station_id", "element")
    month_window = Window.partitionBy("station_id", "element", "month")
    year = col("year")
    mean = col("monthly_mean")
    anomaly = col("anomaly")
    training_mean = when(year < first_year, mean)
    year_count = col("years")

    def estimate_level(total: Column, month_count: Column) -> Column:
        return zeroifnull(total) / (month_count + _LEVEL_PRIOR_MONTHS)

    lookback = series_window.orderBy("year").rangeBetween(-LEVEL_YEARS, -1)
    recent_anomaly = when(year > col("last_year") - LEVEL_YEARS, anomaly)
    # Errors against the normal are smaller in sample and larger out of sample; both are corrected below.
    abs_error = F.abs(
        anomaly
        - estimate_level(F.sum(anomaly).over(lookback), count(anomaly).over(lookback))
    )
    margin_factor = NormalDist().inv_cdf((1 + coverage) / 2) * _MAE_TO_STDDEV
    models = (
        monthly_means(daily, TEMPERATURE_ELEMENTS)
        .filter(col("day_count") >= min_days)
        .withColumn("years", count(training_mean).over(month_window))
        .withColumn("normal", avg(training_mean).over(month_window))
        .filter(year_count >= min_years)
        .withColumn("anomaly", training_mean - col("normal"))
        .withColumn("miss", abs_error * sqrt(year_count / (year_count - 1)))
        .withColumn(
            "last_year", F.max(when(year < first_year, year)).over(series_window)
        )
        .withColumn(
            "level",
            estimate_level(
                F.sum(recent_anomaly).over(series_window),
                count(recent_anomaly).over(series_window),
            ),
        )
        .withColumn(
            "margin",
            margin_factor * avg("miss").over(series_window) * sqrt(1 + 1 / year_count),
        )
        .groupBy("station_id", "element", "month")
        .agg(
            first(col("normal") + col("level")).alias("forecast"),
            first("margin").alias("margin"),
            map_from_entries(collect_list(struct(year, mean))).alias("means"),
        )
    )
    forecast = col("forecast")
    margin = col("margin")
    forecast_years = sequence(lit(first_year), lit(first_year + years - 1))
    return models.withColumn("year", explode(forecast_years)).select(
        "station_id",
        "element",
        year,
        "month",
        col("means")[year].alias("observed"),
        forecast,
        (forecast - margin).alias("low"),
        (forecast + margin).alias("high"),
    )
