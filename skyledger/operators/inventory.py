"""Summaries of the elements listed in the inventory, and reconciliation against the archive.

Counts are of inventory rows, not distinct elements, unless the name says otherwise.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    stack,
    struct,
    when,
)

from skyledger.functions.codes import country_code
from skyledger.functions.dates import parse_obs_date
from skyledger.operators.observations import (
    filter_core_elements,
    filter_other_elements,
    filter_temperature,
)
from skyledger.schemas import CORE_ELEMENTS, TEMPERATURE_ELEMENTS

SERIES_KEY = ["station_id", "element"]


def _year_span_aggregates(
    start_column: str = "first_year", end_column: str = "last_year"
) -> list[Column]:
    return [
        F.min(start_column).alias("first_year"),
        F.max(end_column).alias("last_year"),
    ]


def _count_lines_per_station(inventory: DataFrame, count_column: str) -> DataFrame:
    return inventory.groupBy("station_id").agg(count("*").alias(count_column))


def inventory_summary(inventory: DataFrame) -> DataFrame:
    """Return each station's sorted distinct elements, first and last year, and row count."""
    return inventory.groupBy("station_id").agg(
        sort_array(collect_set("element")).alias("elements"),
        *_year_span_aggregates(),
        count("element").alias("element_count"),
    )


def core_element_counts(inventory: DataFrame) -> DataFrame:
    """Count `core_elements` per station, omitting stations with none."""
    return _count_lines_per_station(filter_core_elements(inventory), "core_elements")


def other_element_counts(inventory: DataFrame) -> DataFrame:
    """Count `other_elements` per station, omitting stations with none."""
    return _count_lines_per_station(filter_other_elements(inventory), "other_elements")


def temperature_element_counts(inventory: DataFrame) -> DataFrame:
    """Count `temperature_elements` per station, omitting stations with none."""
    return _count_lines_per_station(
        filter_temperature(inventory), "temperature_elements"
    )


def station_element_counts(inventory: DataFrame) -> DataFrame:
    """Count core, other and temperature elements per station in one pass, with null for none."""
    element = col("element")
    conditions = {
        "core_elements": element.isin(*CORE_ELEMENTS),
        "other_elements": ~element.isin(*CORE_ELEMENTS),
        "temperature_elements": element.isin(*TEMPERATURE_ELEMENTS),
    }
    counts = [
        F.sum(when(condition, 1)).alias(name) for name, condition in conditions.items()
    ]
    return inventory.filter(element.isNotNull()).groupBy("station_id").agg(*counts)


def stations_with_all_core(inventory: DataFrame) -> DataFrame:
    """Return stations with exactly five core rows. A lower `distinct_core` indicates duplicates."""
    element_bit = coalesce(
        *[
            when(col("element") == name, 1 << bit)
            for bit, name in enumerate(CORE_ELEMENTS)
        ]
    )
    return (
        filter_core_elements(inventory)
        .groupBy("station_id")
        .agg(
            count("*").alias("core_elements"),
            bit_count(bit_or(element_bit)).cast("long").alias("distinct_core"),
        )
        .filter(col("core_elements") == len(CORE_ELEMENTS))
    )


def active_stations_by_year(inventory: DataFrame) -> DataFrame:
    """Count the stations listing any core element, and those listing all, per country and year.

    Uses a sweep line to avoid exploding each range into years. Each range emits a +1 start event
    and a -1 end event. A running sum per station finds the years in which it becomes active or
    inactive, and a running sum per country accumulates those changes.
    """
    first_year = col("first_year")
    last_year = col("last_year")
    ranges = filter_core_elements(inventory).filter(
        isnotnull("station_id") & (first_year <= last_year)
    )
    events = ranges.select(
        "station_id",
        "element",
        stack(lit(2), first_year, lit(1), last_year + 1, lit(-1)).alias("year", "step"),
    )
    station_deltas = events.groupBy("station_id", "year").agg(
        *[
            F.sum(when(col("element") == name, col("step")).otherwise(0)).alias(name)
            for name in CORE_ELEMENTS
        ]
    )

    station_window = Window.partitionBy("station_id").orderBy("year")
    open_range_counts = [F.sum(name).over(station_window) for name in CORE_ELEMENTS]
    active_flags = {
        "station_count": (greatest(*open_range_counts) > 0).cast("int"),
        "all_core_count": (least(*open_range_counts) > 0).cast("int"),
    }
    country_deltas = (
        station_deltas.withColumns(active_flags)
        .withColumns(
            {
                name: col(name) - lag(name, 1, 0).over(station_window)
                for name in active_flags
            }
        )
        .groupBy(country_code().alias("country_code"), "year")
        .agg(*[F.sum(name).alias(name) for name in active_flags])
    )

    country_window = Window.partitionBy("country_code").orderBy("year")
    return (
        country_deltas.withColumns(
            {name: F.sum(name).over(country_window) for name in active_flags}
        )
        .withColumn("until", lead("year").over(country_window) - 1)
        .filter(col("station_count") > 0)
        .select(
            "country_code",
            explode(sequence("year", "until")).alias("year"),
            *active_flags,
        )
    )


def _select_observation_years(daily: DataFrame) -> DataFrame:
    """Select each observation's station, element and year. The year is null for invalid dates."""
    year = F.year(parse_obs_date()).alias("year")
    return daily.dropna(subset=SERIES_KEY).select(*SERIES_KEY, year)


def uncovered_observations(daily: DataFrame, inventory: DataFrame) -> DataFrame:
    """Count observations in years not covered by any inventory row, per station and element."""
    yearly_counts = (
        _select_observation_years(daily)
        .groupBy(*SERIES_KEY, "year")
        .agg(count("year").alias("rows"))
    )
    inventory_ranges = inventory.select(
        *SERIES_KEY, "first_year", "last_year", lit(True).alias("listed")
    )
    is_covered = col("year").between(col("first_year"), col("last_year"))
    return (
        yearly_counts.filter(col("rows") > 0)
        .join(inventory_ranges.distinct(), SERIES_KEY, "left")
        .groupBy(*SERIES_KEY, "year", "rows")
        .agg(count_if(is_covered).alias("covering"), count("listed").alias("claims"))
        .filter(col("covering") == 0)
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("rows").alias("uncovered_rows"),
            *_year_span_aggregates("year", "year"),
            (F.max("claims") > 0).alias("in_inventory"),
        )
    )


def claimed_spans(inventory: DataFrame) -> DataFrame:
    """Return the first and last year listed in the inventory per station and element."""
    return (
        inventory.dropna(subset=SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(*_year_span_aggregates())
    )


def observed_spans(daily: DataFrame) -> DataFrame:
    """Return the first and last year with a valid date and a value, per station and element."""
    observation_years = _select_observation_years(daily.filter(isnotnull("value")))
    return (
        observation_years.groupBy(*SERIES_KEY)
        .agg(*_year_span_aggregates("year", "year"))
        .dropna(subset="first_year")
    )


def merge_year_spans(claimed: DataFrame, observed: DataFrame) -> DataFrame:
    """Extend inventory spans to cover observed ones. `outcome` is "added", "widened" or "kept"."""
    existing = claimed.select(
        *SERIES_KEY, struct("first_year", "last_year").alias("old")
    )
    first_year = least("old.first_year", "first_year")
    last_year = greatest("old.last_year", "last_year")
    is_unchanged = first_year.eqNullSafe(col("old.first_year")) & last_year.eqNullSafe(
        col("old.last_year")
    )
    outcome = (
        when(isnull("old"), "added").when(is_unchanged, "kept").otherwise("widened")
    )
    return existing.join(observed, SERIES_KEY, "full").select(
        *SERIES_KEY,
        first_year.alias("first_year"),
        last_year.alias("last_year"),
        outcome.alias("outcome"),
    )
