"""Single-pass, low-memory approximate aggregations over the whole archive."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    explode,
    expr,
    format_string,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
)

from skyledger.functions.codes import country_code, matching_labels
from skyledger.operators.observations import (
    filter_core_elements,
    filter_quality,
    with_year,
)

# 2^15 registers: at most 32 KB per sketch, with a standard error of about 0.6%.
STATION_SKETCH_BITS = 15
# A KLL sketch of this size has a rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4096
PLAUSIBILITY_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
# Partial sketches are first merged in this many groups, so that no single task receives them all.
MERGE_GROUPS = 512


def _merge_group() -> Column:
    return spark_partition_id() % MERGE_GROUPS


def station_sketches(daily: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the reporting stations for each element and year."""
    reporting_stations = (
        with_year(daily).select("element", "year", "station_id").dropna()
    )
    sketch = hll_sketch_agg("station_id", STATION_SKETCH_BITS)
    return (
        reporting_stations.withColumn("merge_group", _merge_group())
        .groupBy("element", "year", "merge_group")
        .agg(sketch.alias("sketch"))
        .groupBy("element", "year")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def station_estimates(
    sketches: DataFrame, year_ranges: Sequence[tuple[int, int]]
) -> DataFrame:
    """Estimate distinct stations per element from sketches, by year, inclusive range and "all"."""
    year = col("year")
    range_conditions = {
        f"{first}-{last}": year.between(first, last) for first, last in year_ranges
    }
    span_labels = array_append(
        matching_labels({**range_conditions, "all": lit(True)}),
        format_string("%04d", year),
    )
    return (
        sketches.withColumn("year_span", explode(span_labels))
        .groupBy("element", "year_span")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("station_estimate"))
    )


def value_quantiles(
    daily: DataFrame, quantiles: Mapping[str, float] = PLAUSIBILITY_QUANTILES
) -> DataFrame:
    """Estimate quantiles of the unflagged values per country and core element."""
    sketch = kll_sketch_agg_double("value", QUANTILE_SKETCH_SIZE).alias("sketch")
    merged_sketch = kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    estimates = kll_sketch_get_quantile_double(
        merged_sketch, lit(list(quantiles.values()))
    )
    return (
        filter_quality(filter_core_elements(daily), flagged=False)
        .filter(isnotnull("station_id") & isnotnull("value"))
        .withColumn("merge_group", _merge_group())
        .groupBy(country_code().alias("country_code"), "element", "merge_group")
        .agg(count("*").alias("values"), sketch)
        .groupBy("country_code", "element")
        .agg(F.sum("values").alias("value_count"), estimates.alias("estimates"))
        .withColumns(
            {name: get("estimates", index) for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )


def busiest_stations(daily: DataFrame, inverse_threshold: int = 1000) -> DataFrame:
    """Find heavy hitters: stations with more than `1 / inverse_threshold` of all rows.

    A frequent-items sketch avoids keeping or shuffling a counter per station. It never
    underestimates and overestimates by at most a quarter of the threshold, so stations just below
    the threshold may also be returned.
    """
    max_items_tracked = 11 * inverse_threshold
    sketch = expr(f"approx_top_k_accumulate(station_id, {max_items_tracked})")
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {2 * inverse_threshold})"
    )
    return (
        daily.filter(isnotnull("station_id"))
        .select("station_id", _merge_group().alias("merge_group"))
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        # Combining zero sketches fails, so group by a constant: empty input then yields no groups.
        .groupBy(lit("archive"))
        .agg(top_k.alias("top"), F.sum("rows").alias("total_rows"))
        .select(inline("top").alias("station_id", "row_estimate"), "total_rows")
        .filter(col("row_estimate") * inverse_threshold > col("total_rows"))
    )
