"""Selecting and labelling observations. The element filters also apply to the inventory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.functions.codes import is_flagged
from skyledger.functions.dates import obs_year, parse_obs_date
from skyledger.schemas import (
    CORE_ELEMENTS,
    DEFAULT_STATION_PATTERN,
    OBSERVATION_KEY,
    QUALITY_FLAGS,
    TEMPERATURE_ELEMENTS,
)


def select_measurements(daily: DataFrame) -> DataFrame:
    """Select station, date, element and value, dropping the flag columns."""
    return daily.select(*OBSERVATION_KEY, "value")


def with_year(daily: DataFrame) -> DataFrame:
    """Add `year`, taken from the first four digits of `obs_date`."""
    return daily.withColumn("year", obs_year())


def collect_years(df: DataFrame) -> list[int | None]:
    """Collect the distinct `year` values. Years have four digits, so the result is bounded."""
    return [year for (year,) in df.select("year").distinct().collect()]


def with_parsed_date(daily: DataFrame) -> DataFrame:
    """Parse `obs_date` from a string to a date. Invalid dates become null."""
    return daily.withColumn("obs_date", parse_obs_date())


def filter_core_elements(
    df: DataFrame, elements: Sequence[str] = CORE_ELEMENTS
) -> DataFrame:
    """Keep rows whose element is in `elements`, which defaults to the core elements."""
    return df.filter(col("element").isin(*elements))


def filter_other_elements(
    df: DataFrame, elements: Sequence[str] = CORE_ELEMENTS
) -> DataFrame:
    """Rows of any other element. A row without an element is neither core nor other."""
    return df.filter(~col("element").isin(*elements))


def filter_temperature(df: DataFrame) -> DataFrame:
    """Keep maximum and minimum temperature rows."""
    return filter_core_elements(df, TEMPERATURE_ELEMENTS)


def filter_station_pattern(
    df: DataFrame, pattern: str = DEFAULT_STATION_PATTERN
) -> DataFrame:
    """Keep rows whose station id contains a match for the regular expression (unanchored)."""
    return df.filter(col("station_id").rlike(pattern))


def filter_quality(
    daily: DataFrame, flagged: bool, flags: Sequence[str] = QUALITY_FLAGS
) -> DataFrame:
    """Keep observations that failed a quality check, or all the others if `flagged=False`."""
    if flagged:
        return daily.filter(is_flagged(flags))
    return daily.filter(~is_flagged(flags))
