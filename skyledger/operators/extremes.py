"""Weather records, heat waves and the most extreme days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    date_sub,
    desc,
    month,
    row_number,
    when,
    year,
)

from skyledger.functions.codes import severity
from skyledger.functions.series import daily_window
from skyledger.operators.ranking import top_per_group
from skyledger.operators.readings import readings, readings_by_station, station_days
from skyledger.operators.stations import with_country_code

# Records are tracked for maximum temperature, minimum temperature and precipitation.
RECORD_ELEMENTS = ("TMAX", "TMIN", "PRCP")


def monthly_records(daily: DataFrame) -> DataFrame:
    """Return the most extreme reading (`archive_record`) by station, element and calendar month."""
    return (
        readings(daily, RECORD_ELEMENTS)
        .groupBy("station_id", "element", month("obs_date").alias("month"))
        .agg(severity(F.max(severity(col("value")))).alias("archive_record"))
    )


def record_breaking_days(daily: DataFrame, min_history: int = 10) -> DataFrame:
    """Return readings that break a calendar-month record, given `min_history` prior readings."""
    history_window = daily_window(
        "station_id", "element", month("obs_date")
    ).rowsBetween(Window.unboundedPreceding, -1)
    value = col("value")
    previous_record = col("previous_record")
    return (
        readings_by_station(daily, RECORD_ELEMENTS)
        .select(
            "station_id",
            "element",
            "obs_date",
            value,
            severity(F.max(severity(value)).over(history_window)).alias(
                "previous_record"
            ),
            count("*").over(history_window).alias("history_count"),
        )
        .filter(
            (col("history_count") >= min_history)
            & (severity(value) > severity(previous_record))
        )
    )


def heat_waves(daily: DataFrame, percentile: int = 90, min_days: int = 3) -> DataFrame:
    """Find runs of at least `min_days` consecutive days above the station's TMAX `percentile`."""
    station_window = Window.partitionBy("station_id")
    tmax_rank = row_number().over(station_window.orderBy("tmax"))
    at_percentile = tmax_rank == ceil(
        count("*").over(station_window) * percentile / 100
    )
    threshold = F.max(when(at_percentile, col("tmax"))).over(station_window)
    # Gaps and islands: date minus row number is constant within a run of consecutive hot days.
    run_key = date_sub("obs_date", row_number().over(daily_window("station_id")))
    return (
        station_days(daily, ["TMAX"])
        .withColumn("threshold", threshold)
        .filter(col("tmax") > col("threshold"))
        .withColumn("run", run_key)
        .groupBy("station_id", "run")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            count("*").alias("day_count"),
            F.max("tmax").alias("peak"),
            F.max("threshold").alias("threshold"),
        )
        .filter(col("day_count") >= min_days)
        .drop("run")
    )


def country_extremes(
    daily: DataFrame, stations: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` hottest, coldest and wettest station-days per country and year.

    Ties are broken by earliest date, then by station id.
    """
    group_keys = ["country_code", "year", "element"]
    candidates = with_country_code(readings(daily, RECORD_ELEMENTS)).withColumns(
        {"year": year("obs_date"), "severity": severity(col("value"))}
    )
    station_names = stations.groupBy("station_id").agg(
        F.min("station_name").alias("station_name")
    )
    return (
        top_per_group(
            candidates, group_keys, [desc("severity"), "obs_date", "station_id"], top_n
        )
        .join(station_names, "station_id", "left")
        .select(*group_keys, "place", "station_id", "station_name", "obs_date", "value")
    )
