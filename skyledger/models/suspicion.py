"""A classifier that predicts which temperature observations the quality checks would flag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, bool_or, col, greatest, least, when

from skyledger.functions.codes import is_flagged
from skyledger.functions.series import daily_window, lag_days
from skyledger.models.learning import FIRST_SCORED_YEAR, clip, predict_probability
from skyledger.operators.joins import lookup_join
from skyledger.operators.observations import filter_temperature, with_parsed_date
from skyledger.schemas import OBSERVATION_KEY, TEMPERATURE_ELEMENTS
from skyledger.sources.scratch import stash

_EXAMPLE_KEY = [*OBSERVATION_KEY, "value"]
_NEARBY_DAY_OFFSETS = (-2, -1, 1, 2)

# In tenths of a degree. Differences at or above this limit are treated as equally suspect.
_CLIP_LIMIT = 300


def score_temperatures(
    daily: DataFrame, first_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Score each distinct temperature observation from `first_year` on, from 0 (valid) to 1 (suspect).

    Features compare an observation with the station's values on nearby days and with the same day's
    opposite extreme. They use values only; quality flags are the training labels before `first_year`.
    """
    examples = stash(
        with_parsed_date(filter_temperature(daily))
        .dropna(subset=_EXAMPLE_KEY)
        .groupBy(*_EXAMPLE_KEY)
        .agg(bool_or(is_flagged()).alias("flagged"))
    )
    value = col("value")
    is_tmax = col("element") == "TMAX"
    diurnal_range = when(is_tmax, value - col("tmin")).otherwise(col("tmax") - value)
    nearby_values = when(is_tmax, col("nearby_tmax")).otherwise(col("nearby_tmin"))
    abs_diffs = [
        F.abs(value - nearby_values[i]) for i in range(len(_NEARBY_DAY_OFFSETS))
    ]
    enriched = lookup_join(
        examples, _day_context(examples), ["station_id", "obs_date"]
    ).select(
        *_EXAMPLE_KEY,
        "flagged",
        diurnal_range.alias("day_range"),
        least(*abs_diffs).alias("least_gap"),
        greatest(*abs_diffs).alias("greatest_gap"),
    )
    features = [
        clip(col("least_gap"), 0, _CLIP_LIMIT),
        clip(col("greatest_gap"), 0, _CLIP_LIMIT),
        col("greatest_gap") == 0,
        clip(col("day_range"), -_CLIP_LIMIT, 0),
        clip(col("day_range"), _CLIP_LIMIT / 2, 2 * _CLIP_LIMIT),
        clip(F.abs(value), _CLIP_LIMIT, 3 * _CLIP_LIMIT),
    ]
    return predict_probability(enriched, features, col("flagged"), first_year).select(
        *_EXAMPLE_KEY, "flagged", col("prediction").alias("score")
    )


def _day_context(examples: DataFrame) -> DataFrame:
    """Return the mean TMAX and TMIN for each station-day and its surrounding days."""
    window = daily_window("station_id")

    def average_element(element: str) -> Column:
        return avg(when(col("element") == element, col("value"))).alias(element.lower())

    def get_nearby_values(name: str) -> Column:
        return array(
            *[lag_days(col(name), offset, window) for offset in _NEARBY_DAY_OFFSETS]
        )

    return (
        examples.groupBy("station_id", "obs_date")
        .agg(*map(average_element, TEMPERATURE_ELEMENTS))
        .withColumns(
            {f"nearby_{name}": get_nearby_values(name) for name in ("tmax", "tmin")}
        )
    )
