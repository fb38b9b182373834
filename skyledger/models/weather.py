"""Models that estimate a station's weather from its other readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    log1p,
    unix_date,
    when,
)

from skyledger.functions.series import daily_window, lag_days
from skyledger.models.learning import (
    FIRST_SCORED_YEAR,
    clip,
    predict_probability,
    predict_value,
)
from skyledger.operators.indices import WET_DAY_PRCP
from skyledger.operators.readings import station_days

# Largest plausible and typical diurnal range (TMAX - TMIN), in tenths of a degree.
MAX_DIURNAL_RANGE = 400.0
DEFAULT_DIURNAL_RANGE = 100.0

# Smoothing prior for a station's share of wet days: a pseudo-count of days and their wet share.
PRIOR_DAYS = 20
PRIOR_WET_SHARE = 0.3


def estimate_tmax(daily: DataFrame, first_year: int = FIRST_SCORED_YEAR) -> DataFrame:
    """Estimate TMAX for each day from `first_year` onwards that has a TMIN reading.

    The model predicts the diurnal range, which TAVG almost fully determines. Without TAVG, it falls
    back on the temperature at observation time, rain, TMIN relative to its centred 7-day mean, and
    the station's mean range in earlier years. TMAX from `first_year` onwards is never a model input.
    """
    tmin, year = col("tmin"), F.year("obs_date")
    diurnal_range = clip(col("tmax") - tmin, 0, MAX_DIURNAL_RANGE)
    station_window = Window.partitionBy("station_id")
    earlier_years = station_window.orderBy(year).rangeBetween(
        Window.unboundedPreceding, -1
    )
    week_window = station_window.orderBy(unix_date("obs_date")).rangeBetween(-3, 3)
    fallback_features = [
        clip(col("tobs") - tmin, 0, MAX_DIURNAL_RANGE),
        col("prcp") > 0,
        clip(
            tmin - avg(tmin).over(week_window),
            -DEFAULT_DIURNAL_RANGE,
            DEFAULT_DIURNAL_RANGE,
        ),
        avg(when(year < first_year, diurnal_range)).over(earlier_years),
    ]
    features = [
        clip(col("tavg") - tmin, 0, MAX_DIURNAL_RANGE / 2),
        *[when(isnull("tavg"), feature) for feature in fallback_features],
    ]
    examples = station_days(daily, ["TMAX", "TMIN", "TAVG", "TOBS", "PRCP"]).filter(
        tmin.isNotNull()
    )
    estimate = tmin + clip(col("prediction"), 0, MAX_DIURNAL_RANGE)
    return predict_value(
        examples, features, diurnal_range, first_year, DEFAULT_DIURNAL_RANGE
    ).select("station_id", "obs_date", "tmin", "tmax", estimate.alias("estimated_tmax"))


def forecast_rain(daily: DataFrame, first_year: int = FIRST_SCORED_YEAR) -> DataFrame:
    """Predict the probability of a wet day from the station's precipitation on earlier days."""
    prcp = col("prcp")
    window = daily_window("station_id")
    is_wet = prcp >= WET_DAY_PRCP
    log_prcp = log1p(clip(prcp, 0, 1000))
    earlier_days = window.rowsBetween(Window.unboundedPreceding, -1)
    wet_share = (count_if(is_wet).over(earlier_days) + PRIOR_DAYS * PRIOR_WET_SHARE) / (
        count("*").over(earlier_days) + PRIOR_DAYS
    )
    examples = (
        station_days(daily, ["PRCP"])
        .select(
            "station_id",
            "obs_date",
            is_wet.alias("wet"),
            lag_days(log_prcp, 1, window).alias("yesterday"),
            lag_days(log_prcp, 2, window).alias("two_days_ago"),
            wet_share.alias("wet_share"),
        )
        .filter(isnotnull("yesterday"))
    )
    features = [
        *map(col, ["yesterday", "two_days_ago", "wet_share"]),
        col("yesterday") > 0,
    ]
    return predict_probability(examples, features, col("wet"), first_year).select(
        "station_id", "obs_date", "wet", col("prediction").alias("wet_probability")
    )
