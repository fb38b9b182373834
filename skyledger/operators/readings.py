"""Readings: the cleaned observations used as input to climate statistics.

A reading has a station, a valid date and a value, and has passed the quality checks. Duplicates for
a station, date and element are resolved by taking the maximum value, with partial aggregation
before the first shuffle. Each station then has at most one row per day, so grouping, joining or
windowing by station is safe from skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit, stack, when

from skyledger.operators.observations import (
    filter_core_elements,
    filter_quality,
    with_parsed_date,
)
from skyledger.schemas import CORE_ELEMENTS


def usable_observations(daily: DataFrame, elements: Sequence[str] | None) -> DataFrame:
    """Keep unflagged observations of `elements` (all if None) that have a station and a value.

    Dates are parsed, and rows whose date parses to null are kept. Callers drop them after
    aggregating, because filtering here would parse every date twice.
    """
    selected = daily if elements is None else filter_core_elements(daily, elements)
    unflagged = filter_quality(selected, flagged=False)
    return with_parsed_date(
        unflagged.filter(isnotnull("station_id") & isnotnull("value"))
    )


def station_days(
    daily: DataFrame, elements: Sequence[str] = CORE_ELEMENTS
) -> DataFrame:
    """Pivot readings to one row per station and date, with a lower-case column per element."""
    dated_value = when(isnotnull("obs_date"), col("value"))
    max_by_element = {
        element.lower(): F.max(when(col("element") == element, dated_value))
        for element in elements
    }
    return (
        usable_observations(daily, elements)
        .groupBy("station_id", "obs_date")
        .agg(*[reading.alias(name) for name, reading in max_by_element.items()])
        .dropna(how="all", subset=list(max_by_element))
    )


def unpivot_elements(
    days: DataFrame,
    elements: Sequence[str],
    keep: Sequence[str] = ("station_id", "obs_date"),
) -> DataFrame:
    """Unpivot the element columns of `station_days` into `element` and `value` rows."""
    # Spark preserves output partitioning across `stack`, but not across `unpivot`.
    stack_args = [
        arg for element in elements for arg in (lit(element), col(element.lower()))
    ]
    stacked = stack(lit(len(elements)), *stack_args).alias("element", "value")
    return days.select(*keep, stacked).filter(isnotnull("value"))


def readings(daily: DataFrame, elements: Sequence[str]) -> DataFrame:
    """Return one row per station, date and element. A day's elements are shuffled as one row."""
    return unpivot_elements(station_days(daily, elements), elements)


def readings_by_station(daily: DataFrame, elements: Sequence[str]) -> DataFrame:
    """Return `readings` partitioned by station, so per-station steps need no further shuffle."""
    return unpivot_elements(
        station_days(daily, elements).repartition("station_id"), elements
    )


def monthly_means(daily: DataFrame, elements: Sequence[str]) -> DataFrame:
    """Aggregate readings to `day_count` and `monthly_mean` per station, element, year and month."""
    year = F.year("obs_date").alias("year")
    month = F.month("obs_date").alias("month")
    return (
        readings_by_station(daily, elements)
        .groupBy("station_id", "element", year, month)
        .agg(count("*").alias("day_count"), avg("value").alias("monthly_mean"))
    )
