"""Extreme rainfall and drought statistics from long-term precipitation series."""

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    month,
    pandas_udf,
    rank,
    trunc,
    when,
    year,
)

from skyledger.operators.readings import readings_by_station, station_days


def return_levels(
    daily: DataFrame,
    return_periods: Sequence[int] = (10, 50),
    min_days: int = 330,
    min_years: int = 10,
) -> DataFrame:
    """Estimate each station's daily rainfall return level for each return period, in years.

    A Gumbel distribution is fitted by L-moments (Hosking, 1990) to the annual maxima of years with
    at least `min_days` readings. With fewer than `min_years` such years the levels are null.
    """
    annual_max = col("maximum")
    year_count = count("*")
    # In ascending order, a value is the larger one in rank - 1 pairs and the smaller in the rest.
    pairwise_diff_sum = F.sum(2 * col("rank") * annual_max) - (year_count + 1) * F.sum(
        annual_max
    )
    scale = when(
        year_count >= min_years,
        pairwise_diff_sum / (year_count * (year_count - 1) * math.log(2)),
    )

    def estimate_level(period: int) -> Column:
        return avg(annual_max) - scale * (
            np.euler_gamma + math.log(-math.log(1 - 1 / period))
        )

    return (
        station_days(daily, ["PRCP"])
        .groupBy("station_id", year("obs_date"))
        .agg(count("*").alias("days"), F.max("prcp").alias("maximum"))
        .where(col("days") >= min_days)
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("station_id").orderBy(annual_max)),
        )
        .groupBy("station_id")
        .agg(
            year_count.alias("year_count"),
            F.max(annual_max).alias("highest_maximum"),
            *[
                estimate_level(period).alias(f"level_{period}")
                for period in return_periods
            ],
        )
    )


def precipitation_index(
    daily: DataFrame, window_months: int = 3, min_days: int = 25, min_years: int = 10
) -> DataFrame:
    """Compute the standardised precipitation `index` (SPI) per station and `month`.

    Mean rainfall over the trailing `window_months` months, each with at least `min_days` readings,
    is ranked within the same season across at least `min_years` years, and the rank is converted
    to a normal score. `month` holds the first day of the month.
    """
    month_index = 12 * year("month") + month("month")
    trailing_window = (
        Window.partitionBy("station_id")
        .orderBy(month_index)
        .rangeBetween(1 - window_months, 0)
    )
    mean_rainfall = F.round(
        F.sum("total").over(trailing_window) / F.sum("days").over(trailing_window), 6
    )
    season_window = Window.partitionBy("station_id", month("month"))
    rank_window = season_window.orderBy("rainfall")
    year_count = count("*").over(season_window)
    mean_rank = (rank().over(rank_window) + count("*").over(rank_window)) / 2

    @pandas_udf("double")
    def normal_quantile(probabilities: pd.Series) -> pd.Series:
        return probabilities.map(
            {p: NormalDist().inv_cdf(p) for p in probabilities.unique()}
        )

    return (
        readings_by_station(daily, ["PRCP"])
        .groupBy("station_id", trunc("obs_date", "month").alias("month"))
        .agg(F.sum("value").alias("total"), count("*").alias("days"))
        .where(col("days") >= min_days)
        .withColumns(
            {"rainfall": mean_rainfall, "months": count("*").over(trailing_window)}
        )
        .where(col("months") == window_months)
        .withColumns({"share": mean_rank / (year_count + 1), "years": year_count})
        .where(col("years") >= min_years)
        .select("station_id", "month", normal_quantile("share").alias("index"))
    )


def drought_episodes(indices: DataFrame, onset_threshold: float = -1.0) -> DataFrame:
    """Find runs of consecutive negative `precipitation_index` months reaching `onset_threshold`."""
    row_number = F.row_number().over(Window.partitionBy("station_id").orderBy("month"))
    return (
        indices.where(col("index") < 0)
        .withColumn("run", add_months("month", -row_number))
        .groupBy("station_id", "run")
        .agg(
            F.min("month").alias("start_month"),
            F.max("month").alias("end_month"),
            count("*").alias("month_count"),
            (-F.sum("index")).alias("severity"),
            F.min("index").alias("lowest_index"),
        )
        .where(col("lowest_index") <= onset_threshold)
        .drop("run")
    )
