"""Data quality checks for delivered lines and observations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    month,
    replace,
    size,
    struct,
    substring,
    when,
    xxhash64,
    year,
)

from skyledger.functions.codes import matching_labels
from skyledger.functions.series import daily_window, lag_days, streak_length
from skyledger.operators.joins import lookup_join
from skyledger.operators.observations import with_parsed_date
from skyledger.operators.readings import (
    unpivot_elements,
    station_days,
    usable_observations,
)
from skyledger.schemas import OBSERVATION_KEY, TEMPERATURE_ELEMENTS
from skyledger.sources.delivery import with_daily_fields
from skyledger.sources.scratch import stash

ACCEPTED = "accepted"


def _is_misfiled() -> Column:
    return year("obs_date") != substring("file_name", 1, 4).try_cast("int")


def _is_valid_code(column: str, length: int) -> Column:
    return isnotnull(column) & col(column).rlike(rf"^[A-Z0-9]{{{length}}}\z")


def validate_delivery(lines: DataFrame) -> DataFrame:
    """Parse each line into typed fields and add `outcome`: the first failed rule, or "accepted"."""
    outcome = (
        when(~col("well_formed"), "field_count")
        .when(~_is_valid_code("station_id", 11), "bad_station")
        .when(isnull("obs_date"), "bad_date")
        .when(_is_misfiled(), "wrong_year")
        .when(~_is_valid_code("element", 4), "bad_element")
        .when(isnull("value"), "bad_value")
        .otherwise(ACCEPTED)
    )
    return with_daily_fields(lines).withColumn("outcome", outcome).drop("well_formed")


def delivery_file_summary(observations: DataFrame) -> DataFrame:
    """Return the row count, station count, date range and wrong-year count per delivered file."""
    return observations.groupBy("file_name").agg(
        count("*").alias("row_count"),
        count_distinct("station_id").alias("station_count"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        count_if(_is_misfiled()).alias("misfiled_count"),
    )


def find_duplicate_observations(daily: DataFrame) -> DataFrame:
    """Find duplicate observation keys, with their distinct value and source counts.

    Distinct aggregates expand their input, so a first pass counts only 8-byte hashes of the keys,
    and only rows with a duplicate hash go through the full aggregation.
    """
    hashed = (
        daily.select(*OBSERVATION_KEY, "value", "source_flag")
        .dropna(subset=OBSERVATION_KEY)
        .withColumn("key_hash", xxhash64(*OBSERVATION_KEY))
    )
    duplicate_hashes = (
        hashed.groupBy("key_hash").count().filter(col("count") > 1).drop("count")
    )
    return (
        lookup_join(hashed, duplicate_hashes, ["key_hash"], "left_semi")
        .groupBy(*OBSERVATION_KEY)
        .agg(
            count("*").alias("row_count"),
            count_distinct("value").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            count_distinct("source_flag").alias("source_count"),
        )
        .filter(col("row_count") > 1)
    )


def temperature_consistency_checks(
    daily: DataFrame, spike: float = 150, stuck_days: int = 5
) -> DataFrame:
    """Return one row per temperature reading and failed check.

    "inverted" is a minimum above that day's maximum, "spike" is a value at least `spike` above or
    below both the previous and the next day, and "stuck" is any day in a run of `stuck_days` or
    more equal values.
    """
    days = station_days(daily, TEMPERATURE_ELEMENTS).repartition("station_id")
    temperatures = unpivot_elements(
        days.withColumn("is_inverted", col("tmin") > col("tmax")),
        TEMPERATURE_ELEMENTS,
        keep=["station_id", "obs_date", "is_inverted"],
    )
    window = daily_window("station_id", "element")
    value = col("value")
    diff_prev = value - lag_days(value, 1, window)
    diff_next = value - lag_days(value, -1, window)
    # Any run that reaches `stuck_days` within this frame must include the current row.
    lookahead_window = window.rowsBetween(Window.currentRow, stuck_days - 1)
    checks = {
        "inverted": col("is_inverted") & (col("element") == "TMIN"),
        "spike": (diff_prev >= spike) & (diff_next >= spike)
        | (diff_prev <= -spike) & (diff_next <= -spike),
        "stuck": F.max(streak_length(value, window)).over(lookahead_window)
        >= stuck_days,
    }
    failed_checks = matching_labels({name: col(name) for name in checks})
    return (
        temperatures.withColumns(checks)
        .filter(greatest(*checks))
        .select(*OBSERVATION_KEY, explode(failed_checks).alias("check_name"), "value")
    )


def find_duplicate_months(
    daily: DataFrame, min_days: int = 20, min_values: int = 3
) -> DataFrame:
    """Find months whose daily readings are identical to those of another month at any station.

    A month needs at least `min_days` readings and `min_values` distinct non-zero values, since dry
    and constant months match trivially. Each duplicate group is identified by its earliest month,
    so the output has one row per duplicate rather than one per pair.
    """
    # Pivot the days into an array so that each month is shuffled as one row. Adding zero
    # normalizes -0.0 to 0.0 before the cast to string.
    day_values = [
        F.max(when(col("day") == day, col("value"))) + 0.0 for day in range(1, 32)
    ]
    values = array_compact("readings")
    distinct_nonzero_count = size(array_remove(array_distinct(values), 0.0))
    date_parts = {"year": year, "month": month, "day": dayofmonth}
    station_months = stash(
        usable_observations(daily.filter(isnotnull("element")), None)
        .withColumns(
            {name: extract("obs_date") for name, extract in date_parts.items()}
        )
        .groupBy("station_id", "element", "year", "month")
        .agg(array(*day_values).alias("readings"))
        .withColumn("day_count", size(values).cast("long"))
        .filter((col("day_count") >= min_days) & (distinct_nonzero_count >= min_values))
        .withColumn("readings", col("readings").cast("string"))
    )
    earliest = F.min(struct("year", "month", "station_id"))
    groups = station_months.groupBy("element", "readings").agg(
        count("*").alias("group_size"),
        count_distinct("station_id").alias("station_count"),
        *[
            earliest[name].alias(f"first_{name}")
            for name in ("year", "month", "station_id")
        ],
    )
    duplicate_groups = groups.filter(col("group_size") > 1)
    return lookup_join(station_months, duplicate_groups, ["element", "readings"]).drop(
        "readings"
    )


def delivered_values(lines: DataFrame) -> DataFrame:
    """Return each distinct key and value in a delivery's parseable lines, with its `line_count`."""
    return (
        with_daily_fields(lines)
        .filter("well_formed")
        .groupBy(*OBSERVATION_KEY, "value")
        .agg(count("*").alias("line_count"))
        .dropna()
        .withColumn("obs_date", replace(col("obs_date").cast("string"), lit("-")))
    )


def reconcile_delivery(delivered: DataFrame, daily: DataFrame) -> DataFrame:
    """Classify each key from `delivered_values` by how loading it would affect the archive.

    The `outcome` is "new" if the archive lacks the key, "filled" if it has only null values for it,
    "confirmed" if it has every delivered value, and otherwise "conflicting".
    """
    keys = list(OBSERVATION_KEY)
    value = col("value")
    existing = lookup_join(
        daily.select(*keys, value), delivered.select(keys), keys, "left_semi"
    )
    outcome = (
        when(~bool_or("stored"), "new")
        .when(count(when(col("stored"), value)) == 0, "filled")
        .when(bool_and("stored"), "confirmed")
        .otherwise("conflicting")
    )
    return with_parsed_date(
        delivered.unionByName(existing, allowMissingColumns=True)
        .groupBy(*keys, value)
        .agg(
            F.sum("line_count").alias("lines"),
            bool_or(isnull("line_count")).alias("stored"),
        )
        .groupBy(keys)
        .agg(
            F.sum("lines").alias("line_count"),
            F.max(when(isnotnull("lines"), value)).alias("delivered_value"),
            F.max(when(col("stored"), value)).alias("archive_value"),
            outcome.alias("outcome"),
        )
    )
