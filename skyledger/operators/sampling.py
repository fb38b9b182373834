"""Deterministic sampling that depends on the data and seed, not on partitioning or row order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    pmod,
    xxhash64,
)

from skyledger.operators.joins import lookup_join


def stratified_sample(
    df: DataFrame,
    stratum_col: str,
    sample_size: int,
    seed: int = 0,
    num_buckets: int = 2**16,
) -> DataFrame:
    """Sample exactly `sample_size` rows per stratum (or all, if fewer) with equal probability.

    Uses systematic sampling: rows are logically ordered by content hash and selected at equal
    intervals from a random offset, so duplicate rows are sampled proportionally. To avoid a full
    sort, row counts per hash bucket determine which buckets contain sampled rows, and only those
    buckets are shuffled and sorted.
    """
    row_hash = xxhash64(lit(seed), *df.columns, *map(isnull, df.columns))
    hashed = df.withColumn("_content", row_hash).withColumns(
        {
            # Unlike the stratum column, its hash is never null, so it is safe as a join key.
            "_stratum": xxhash64(lit(seed), stratum_col),
            "_bucket": pmod("_content", lit(num_buckets)),
        }
    )
    bucket_keys = ["_stratum", "_bucket"]
    row_count = col("_rows")
    stratum_size = col("_total")

    def count_samples(offset: Column) -> Column:
        """Count the sampled rows among the `_rows` rows starting at `offset`."""

        def count_samples_up_to(position: Column) -> Column:
            numerator = position * least(stratum_size, lit(sample_size)) + pmod(
                "_stratum", stratum_size
            )
            return call_function("div", numerator, stratum_size)

        return (
            count_samples_up_to(offset + row_count) - count_samples_up_to(offset)
        ).cast("int")

    stratum_window = Window.partitionBy("_stratum")
    sampled_buckets = (
        hashed.groupBy(bucket_keys)
        .agg(count("*").alias("_rows"))
        .withColumn(
            "_start",
            F.sum(row_count).over(stratum_window.orderBy("_bucket")) - row_count,
        )
        .withColumn("_total", F.sum(row_count).over(stratum_window))
        .filter(count_samples(col("_start")) > 0)
        .drop("_rows")
    )
    bucket_window = Window.partitionBy(bucket_keys).orderBy("_content", *df.columns)
    return (
        lookup_join(hashed, sampled_buckets, bucket_keys)
        .groupBy(*hashed.columns, "_start", "_total")
        .agg(count("*").alias("_rows"))
        .withColumn(
            "_start", col("_start") + F.sum(row_count).over(bucket_window) - row_count
        )
        .withColumn(
            "_copy", explode(array_repeat(lit(0), count_samples(col("_start"))))
        )
        .select(df.columns)
    )
