"""Yearly and seasonal climate indices per station. Missing days are never imputed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    dayofyear,
    least,
    month,
    size,
    when,
    year,
    zeroifnull,
)

from skyledger.functions.series import daily_window, lag_days, streak_length
from skyledger.operators.readings import station_days
from skyledger.schemas import TEMPERATURE_ELEMENTS

# Standard thresholds, in the archive's units: tenths of a degree and tenths of a millimetre.
SUMMER_DAY_TMAX = 250
TROPICAL_NIGHT_TMIN = 200
WET_DAY_PRCP = 10
DEGREE_DAY_BASE_C = 18


def yearly_climate_indices(daily: DataFrame) -> DataFrame:
    """Compute frost, ice and summer days, tropical nights, mean diurnal range and degree days."""
    tmax, tmin = col("tmax"), col("tmin")
    degrees_above_base = (tmax + tmin) / 20 - DEGREE_DAY_BASE_C

    def clamp_to_zero(value: Column) -> Column:
        return when(value <= 0, 0.0).otherwise(value)

    return (
        station_days(daily, TEMPERATURE_ELEMENTS)
        .groupBy("station_id", year("obs_date").alias("year"))
        .agg(
            count_if(tmin < 0).alias("frost_days"),
            count_if(tmax < 0).alias("ice_days"),
            count_if(tmax > SUMMER_DAY_TMAX).alias("summer_days"),
            count_if(tmin > TROPICAL_NIGHT_TMIN).alias("tropical_nights"),
            count(tmax - tmin).alias("paired_days"),
            avg((tmax - tmin) / 10).alias("mean_range_c"),
            F.sum(clamp_to_zero(-degrees_above_base)).alias("heating_degree_days"),
            F.sum(clamp_to_zero(degrees_above_base)).alias("cooling_degree_days"),
        )
    )


def station_rainfall_indices(daily: DataFrame) -> DataFrame:
    """Compute yearly total rainfall, wet days, 1-day and 5-day maxima and the longest dry spell.

    A 5-day window is assigned to the year it ends in, while dry spells reset on 1 January.
    """
    prcp = col("prcp")
    station_window = daily_window("station_id")
    is_dry = prcp < WET_DAY_PRCP
    five_day_total = when(
        lag_days(prcp, 4, station_window).isNotNull(),
        F.sum(prcp).over(station_window.rowsBetween(-4, Window.currentRow)),
    )
    spell_length = least(streak_length(is_dry, station_window), dayofyear("obs_date"))
    return (
        station_days(daily, ["PRCP"])
        .withColumns(
            {
                "five_days": five_day_total,
                "dry_spell": when(is_dry, spell_length).otherwise(0),
            }
        )
        .groupBy("station_id", year("obs_date").alias("year"))
        .agg(
            count("*").alias("day_count"),
            F.sum(prcp).alias("total_prcp"),
            count_if(~is_dry).alias("wet_days"),
            F.max(prcp).alias("max_1day"),
            F.max("five_days").alias("max_5day"),
            F.max("dry_spell").cast("long").alias("longest_dry_spell"),
        )
    )


def frost_free_seasons(daily: DataFrame, sites: DataFrame) -> DataFrame:
    """Find each season's last spring frost, first autumn frost and frost-free period.

    Spring and autumn are split at midsummer: 1 July in the northern hemisphere and 1 January in
    the southern. The season is labelled with the year of its midsummer. A frost date is null if no
    frost was recorded in that half of the season.

    `observed_days` counts the days between the two frosts that have a TMIN reading. A frost could
    have occurred on any missing day, so `frost_free_days` is null unless all of them have one.
    `day_count` counts the days with a TMIN reading in the whole season.
    """
    is_southern = col("latitude") < 0
    in_spring = (month("obs_date") > 6) == is_southern
    season = year("obs_date") + (is_southern & in_spring).cast("int")
    frost_date = when(col("tmin") < 0, col("obs_date"))
    last_frost = F.max(when(in_spring, frost_date))
    first_frost = F.min(when(~in_spring, frost_date))
    dates_between = F.filter(
        collect_list("obs_date"), lambda day: (last_frost < day) & (day < first_frost)
    )
    period_days = datediff(first_frost, last_frost) - 1
    observed_days = when(period_days.isNotNull(), size(dates_between))
    return (
        station_days(daily, ["TMIN"])
        .join(sites.select("station_id", "latitude"), "station_id")
        .groupBy("station_id", season.alias("season"))
        .agg(
            last_frost.alias("last_spring_frost"),
            first_frost.alias("first_autumn_frost"),
            when(observed_days == period_days, period_days).alias("frost_free_days"),
            observed_days.alias("observed_days"),
            count("*").alias("day_count"),
        )
    )


def snow_seasons(daily: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute snowfall, maximum depth and duration for each season with snow.

    A northern hemisphere season runs from July to June and is labelled with its starting year; a
    southern hemisphere season is the calendar year.
    """
    snowy_days = station_days(daily.filter(col("value") > 0), ["SNOW", "SNWD"])
    began_last_year = (col("latitude") >= 0) & (month("obs_date") <= 6)
    return (
        snowy_days.join(sites.select("station_id", "latitude"), "station_id")
        .groupBy(
            "station_id",
            (year("obs_date") - began_last_year.cast("int")).alias("season"),
        )
        .agg(
            zeroifnull(F.sum("snow")).alias("snowfall"),
            zeroifnull(F.max("snwd")).alias("max_depth"),
            count("snwd").alias("cover_days"),
            F.min("obs_date").alias("first_snow"),
            F.max("obs_date").alias("last_snow"),
        )
    )
