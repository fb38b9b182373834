"""Row numbering and ranking without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    max_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from skyledger.operators.frames import sort_by_keys
from skyledger.sources.scratch import stash

# `monotonically_increasing_id` puts the row index in the low 33 bits and the partition id above.
_ROW_BITS = 33


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], output_col: str = "row_no"
) -> DataFrame:
    """Add a global row number starting at 1, ordered by `keys` with nulls last.

    Each range partition numbers its own rows, offset by the row count of the preceding partitions.
    The sorted data is materialized because recomputing it could change the partition boundaries.
    """
    sorted_df = stash(
        sort_by_keys(df, keys).withColumn("_serial", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_range", shiftright("_serial", _ROW_BITS))
    # One row per sort partition, regardless of data size.
    offsets = (
        sorted_df.groupBy("_range")
        .count()
        .withColumn(
            "_before", F.sum("count").over(Window.orderBy("_range")) - col("count")
        )
        .drop("count")
    )
    row_number = col("_before") + col("_serial") % (1 << _ROW_BITS) + 1
    return sorted_df.join(broadcast(offsets), "_range").select(
        row_number.alias(output_col), *df.columns
    )


def top_rows(
    df: DataFrame, order: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the top `k` rows by `order`, with their rank as the first column."""
    top_k = df.orderBy(*order).limit(k)
    return top_k.select(
        F.row_number().over(Window.orderBy(*order)).alias(rank_col), "*"
    )


def top_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top `k` rows of each group, with their rank.

    Each input partition contributes at most `k` rows per group to the final ranking. Spark's window
    group limit optimization does this for a small `k`; a larger `k` needs an explicit extra pass.
    """

    def keep_top_k(input_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return input_df.withColumn(rank_col, rank).filter(col(rank_col) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("_origin", spark_partition_id())
        df = keep_top_k(with_partition_id, [*group_keys, "_origin"]).drop("_origin")
    return keep_top_k(df, group_keys)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `order` values.

    Uses an aggregate instead of a window so that hot keys are reduced before the shuffle.
    """
    non_key_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*non_key_cols), struct(*order)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(df.columns)
