"""Correct monthly temperature series for breakpoints caused by relocations and instrument changes.

Neighbouring stations share a station's weather but not its history, so a breakpoint shows up in the
difference between its anomalies and the neighbour median. The standard normal homogeneity test
(Alexandersson, Journal of Climatology 6, 1986) finds the most likely breakpoint in each difference
series. Earlier months are adjusted to match later ones, and detection repeats until none remain.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    arrays_zip,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    median,
    struct,
    transform,
    var_samp,
    when,
    zeroifnull,
)

from skyledger.operators.joins import lookup_join, sparse_join
from skyledger.operators.network import nearest_stations
from skyledger.sources.scratch import (
    Measured,
    keeping_only_its_result,
    stash,
    stash_measured,
)

_SERIES_KEY = ["station_id", "element"]

# With fewer neighbours, the median is not robust to a breakpoint in one of them.
MIN_NEIGHBOURS = 3
MIN_SEGMENT_MONTHS = 12
# At this threshold, the false positive rate on pure noise is well under 1% of series.
CRITICAL_VALUE = 16.0


@keeping_only_its_result
def homogenise(
    anomalies: DataFrame,
    sites: DataFrame,
    neighbours: int = 8,
    radius_km: float = 1000.0,
) -> DataFrame:
    """Return every month of `climate.monthly_anomalies` with its `adjustment` and `adjusted_mean`.

    Each month is compared with the nearest `neighbours` stations that report the same element in
    that month. Stations beyond `radius_km` are assumed to be uncorrelated. `follows_step` flags the
    first month after a breakpoint. A series' `status` is "homogeneous", "adjusted", or "untested"
    if too few of its months have neighbours. Raises `RuntimeError` if the iteration stalls.
    """
    time = (col("year") * 12 + col("month")).alias("time")
    monthly = stash(
        anomalies.select(*_SERIES_KEY, "year", "month", time, "monthly_mean", "anomaly")
    )
    valid_anomalies = monthly.filter(isnotnull("anomaly")).select(
        *_SERIES_KEY, "time", "anomaly"
    )
    links = stash(_neighbour_links(valid_anomalies, sites, neighbours, radius_km))
    neighbour_pairs = links.drop("times")
    is_significant = col("statistic") > CRITICAL_VALUE

    candidates = stash_measured(_detect_breakpoints(valid_anomalies, links))
    tested = candidates.table
    breakpoints = candidates.table.limit(0)
    convergence = _ConvergenceTracker()
    while True:
        significant = candidates.narrowed(candidates.table.filter(is_significant))
        accepted = stash_measured(_suppress_non_maxima(significant, neighbour_pairs))
        if not accepted.row_count:
            break
        breakpoints = stash(breakpoints.unionByName(accepted.table))
        convergence.require(breakpoints, significant.table)
        # Only series with a significant breakpoint or a newly adjusted neighbour need retesting.
        retest_keys = significant.table.select(_SERIES_KEY).union(
            _join_neighbour_series(neighbour_pairs, accepted).select(_SERIES_KEY)
        )
        retest_links = stash(
            sparse_join(links, retest_keys.distinct(), _SERIES_KEY, "left_semi")
        )
        endpoint_id = explode(array("station_id", "neighbour_id")).alias("station_id")
        required_keys = retest_links.select(endpoint_id, "element").distinct()
        required_anomalies = sparse_join(
            valid_anomalies, required_keys, _SERIES_KEY, "left_semi"
        )
        adjusted = _with_adjustment(required_anomalies, breakpoints).select(
            *_SERIES_KEY, "time", (col("anomaly") + col("adjustment")).alias("anomaly")
        )
        candidates = stash_measured(_detect_breakpoints(adjusted, retest_links))

    status = (
        when(isnotnull("steps"), "adjusted")
        .when(col("tested"), "homogeneous")
        .otherwise("untested")
    )
    return (
        _with_adjustment(monthly, breakpoints)
        .join(
            tested.select(*_SERIES_KEY, lit(True).alias("tested")), _SERIES_KEY, "left"
        )
        .select(
            *_SERIES_KEY,
            "year",
            "month",
            "monthly_mean",
            "adjustment",
            (col("monthly_mean") + col("adjustment")).alias("adjusted_mean"),
            array_contains("steps.time", col("time"))
            .eqNullSafe(True)
            .alias("follows_step"),
            status.alias("status"),
        )
    )


class _ConvergenceTracker:
    """Checks that each iteration finds a new breakpoint month or reduces the total test statistic."""

    def __init__(self):
        self._months, self._evidence = 0, math.inf

    def require(self, breakpoints: DataFrame, significant: DataFrame) -> None:
        n_months = breakpoints.select(*_SERIES_KEY, "time").distinct().count()
        total_statistic = significant.agg(F.sum("statistic")).first()[0]
        if n_months == self._months and total_statistic > 0.999 * self._evidence:
            raise RuntimeError("the adjustments go round in a circle")
        # New breakpoints make the totals incomparable between iterations, so reset the baseline.
        self._months, self._evidence = n_months, (
            total_statistic if n_months == self._months else math.inf
        )


def _neighbour_links(
    valid_anomalies: DataFrame, sites: DataFrame, neighbours: int, radius_km: float
) -> DataFrame:
    """Return series-neighbour pairs with the `times` the neighbour is among the nearest reporting."""
    with_coordinates = valid_anomalies.join(
        sites.select("station_id", "latitude", "longitude"), "station_id"
    )
    return (
        nearest_stations(with_coordinates, neighbours, on=["element", "time"])
        .filter(col("distance_km") <= radius_km)
        .repartition(*_SERIES_KEY)
        .groupBy(*_SERIES_KEY, "neighbour_id")
        .agg(collect_list("time").alias("times"))
    )


def _join_neighbour_series(links: DataFrame, series: Measured) -> DataFrame:
    """Join each link to its neighbour's rows. Shared neighbours can heavily skew the join key."""
    neighbour_series = series.narrowed(
        series.table.withColumnRenamed("station_id", "neighbour_id")
    )
    return lookup_join(links, neighbour_series, ["neighbour_id", "element"])


def _detect_breakpoints(valid_anomalies: DataFrame, links: DataFrame) -> DataFrame:
    """Return the `time`, `size` and `statistic` of each linked series' most likely breakpoint."""
    # Pack months into arrays so that the shuffles move one row per series or link.
    anomaly_map = map_from_entries(collect_list(struct("time", "anomaly"))).alias(
        "record"
    )
    series = stash_measured(valid_anomalies.groupBy(_SERIES_KEY).agg(anomaly_map))
    neighbour_rows = _join_neighbour_series(links, series).select(
        *_SERIES_KEY,
        lit(False).alias("own"),
        "times",
        transform("times", lambda time: col("record")[time]).alias("anomalies"),
    )
    target_rows = series.table.select(
        *_SERIES_KEY, lit(True), map_keys("record"), map_values("record")
    )
    is_target = col("own")
    anomaly = col("anomaly")
    difference = F.max(when(is_target, anomaly)) - median(when(~is_target, anomaly))
    differences = (
        neighbour_rows.union(target_rows)
        .repartition(*_SERIES_KEY)
        .withColumn("linked", bool_or(~is_target).over(Window.partitionBy(_SERIES_KEY)))
        .filter("linked")
        .select(*_SERIES_KEY, is_target, inline(arrays_zip("times", "anomalies")))
        .toDF(*_SERIES_KEY, "own", "time", "anomaly")
        .groupBy(*_SERIES_KEY, "time")
        .agg(difference.alias("difference"), count_if(~is_target).alias("neighbours"))
        .filter(col("neighbours") >= MIN_NEIGHBOURS)
    )

    series_window = Window.partitionBy(_SERIES_KEY)
    preceding_window = series_window.orderBy("time").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = differences.select(
        *_SERIES_KEY,
        "time",
        count("*").over(preceding_window).alias("before"),
        (count("*").over(series_window) - count("*").over(preceding_window)).alias(
            "after"
        ),
        F.sum("difference").over(preceding_window).alias("sum_before"),
        F.sum("difference").over(series_window).alias("sum"),
        var_samp("difference").over(series_window).alias("variance"),
    )
    n_before = col("before")
    n_after = col("after")
    sum_before = col("sum_before")
    mean_shift = (col("sum") - sum_before) / n_after - sum_before / n_before
    # Readings are integer tenths of a degree, so a variance below 1 is only numerical noise.
    variance = greatest("variance", lit(1.0))
    statistic = (
        mean_shift * mean_shift * n_before * n_after / (n_before + n_after) / variance
    )
    candidate = struct(statistic.alias("statistic"), "time", mean_shift.alias("size"))
    return (
        splits.filter(least(n_before, n_after) >= MIN_SEGMENT_MONTHS)
        .groupBy(_SERIES_KEY)
        .agg(F.max(candidate).alias("best"))
        .select(*_SERIES_KEY, "best.*")
    )


def _suppress_non_maxima(significant: Measured, links: DataFrame) -> DataFrame:
    """Keep only the locally strongest breakpoints, since each also biases its neighbours' tests."""
    neighbour_max = (
        _join_neighbour_series(links, significant)
        .groupBy(_SERIES_KEY)
        .agg(F.max("statistic").alias("rival"))
    )
    return (
        significant.table.join(neighbour_max, _SERIES_KEY, "left")
        .filter(col("statistic") >= zeroifnull("rival"))
        .drop("rival")
    )


def _with_adjustment(monthly: DataFrame, breakpoints: DataFrame) -> DataFrame:
    """Add an `adjustment` column with the summed sizes of all later breakpoints in the series."""
    per_series = breakpoints.groupBy(_SERIES_KEY).agg(
        collect_list(struct("time", "size")).alias("steps")
    )
    later_steps = F.filter("steps", lambda step: step.time > col("time"))
    total_shift = aggregate(later_steps, lit(0.0), lambda acc, step: acc + step.size)
    return monthly.join(per_series, _SERIES_KEY, "left").withColumn(
        "adjustment", zeroifnull(total_shift)
    )
