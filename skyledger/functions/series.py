"""Window expressions for daily time series with gaps.

Each expects a window ordered by `obs_date` with at most one row per day in each partition, so
partition size is bounded by the number of days in the date range.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lag, when


def daily_window(*keys: Column | str) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by `obs_date` ascending."""
    return Window.partitionBy(*keys).orderBy("obs_date")


def lag_days(value: Column, days: int, window: WindowSpec) -> Column:
    """Lag `value` by `days` days (lead if negative); null if any day in between is missing."""
    is_contiguous = datediff("obs_date", lag("obs_date", days).over(window)) == days
    return when(is_contiguous, lag(value, days).over(window))


def streak_start(value: Column, window: WindowSpec) -> Column:
    """Return the start date of the current streak of consecutive days with the same `value`."""
    continues_streak = lag_days(value, 1, window).eqNullSafe(value)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.max(when(~continues_streak, col("obs_date"))).over(running_window)


def streak_length(value: Column, window: WindowSpec) -> Column:
    """Count consecutive days with the same `value`, up to and including the current row."""
    return datediff("obs_date", streak_start(value, window)) + 1
