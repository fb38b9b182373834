"""Sampling and approximate aggregation queries over the archive."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import sketches
from skyledger.operators.frames import ascending_nulls_last
from skyledger.operators.observations import with_year
from skyledger.operators.ranking import top_rows
from skyledger.operators.sampling import stratified_sample
from skyledger.schemas import DAILY_COLUMNS
from skyledger.sources.dataset import Dataset
from skyledger.sources.folders import write_parquet
from skyledger.sources.scratch import scratch_path


def daily_head_sample(
    spark: SparkSession, data_dir: str, year: int = 2020, n: int = 1000
) -> DataFrame:
    """Return a year's first `n` rows by date, then other columns, as a deterministic dev sample."""
    order = ["obs_date", *(name for name in DAILY_COLUMNS if name != "obs_date")]
    return top_rows(
        Dataset(spark, data_dir).daily([year]), ascending_nulls_last(order), n, "row_no"
    )


DAILY_HEAD_SAMPLE_SQL = """
SELECT (row_number() OVER (ORDER BY obs_date, station_id, element, value, measurement_flag,
                                    quality_flag, source_flag, obs_time))::INTEGER AS row_no, *
FROM daily WHERE obs_date LIKE '2020%' QUALIFY row_no <= 1000
"""


def stratified_daily_sample(
    spark: SparkSession, data_dir: str, size: int = 1000, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of `size` observations per year."""
    daily = with_year(Dataset(spark, data_dir).daily())
    return stratified_sample(daily, "year", size, seed).select("year", *DAILY_COLUMNS)


def approx_station_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: int = 2015,
    last: int = 2020,
) -> DataFrame:
    """Write a sketch per element and year, then use them to estimate distinct station counts."""
    yearly_sketches = sketches.station_sketches(Dataset(spark, data_dir).daily())
    stored_sketches = write_parquet(yearly_sketches, output_dir or scratch_path(spark))
    return sketches.station_estimates(stored_sketches, [(first, last)])


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles per core element and country, as a basis for range-check thresholds."""
    return sketches.value_quantiles(Dataset(spark, data_dir).daily())


def approx_busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: stations with enough of the archive's rows to skew its means."""
    return sketches.busiest_stations(Dataset(spark, data_dir).daily())
