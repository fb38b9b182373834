"""Column expressions for decoding the archive's identifiers and flags."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, substring, when

from skyledger.schemas import QUALITY_FLAGS


def country_code() -> Column:
    """Extract the country code from the first two characters of `station_id`."""
    return substring("station_id", 1, 2)


def is_flagged(flags: Sequence[str] = QUALITY_FLAGS) -> Column:
    """Return whether `quality_flag` marks a failed check. False for null or unknown flags."""
    return col("quality_flag").isNotNull() & col("quality_flag").isin(*flags)


def severity(value: Column) -> Column:
    """Negate `value` for TMIN so that larger means more extreme for every element.

    Applying this twice returns the original value.
    """
    return when(col("element") == "TMIN", -value).otherwise(value)


def matching_labels(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true."""
    return array_compact(
        array(*[when(cond, label) for label, cond in conditions.items()])
    )
