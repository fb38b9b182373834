"""Generic DataFrame operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    count,
    floor,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
)

from skyledger.session import task_count

_IDS_PER_TASK = 2**33
_RUNS_PER_LENGTH = 128


def normalize_columns(
    df: DataFrame, mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename columns by `mapping`, and replace spaces with underscores in all other names."""
    return df.toDF(
        *[(mapping or {}).get(name, name.replace(" ", "_")) for name in df.columns]
    )


def rename_all(df: DataFrame, template: str, keep: Sequence[str] = ()) -> DataFrame:
    """Rename all columns except those in `keep` using a format template such as "{}_1"."""
    mapping = {name: template.format(name) for name in df.columns if name not in keep}
    return normalize_columns(df, mapping)


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(tables: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames, prepending a column with the name of each row's source table."""
    return union_tables(
        df.select(lit(name).alias(label_column), "*") for name, df in tables.items()
    )


def table_row_counts(
    tables: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Return the name and `row_count` of each table, including empty ones, in a single job."""
    counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_labelled(counts, label_column)


def ascending_nulls_last(keys: Iterable[str]) -> list[Column]:
    """Build sort expressions for the project's standard order: ascending, nulls last."""
    return [asc_nulls_last(key) for key in keys]


def sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by `keys`, nulls last.

    Ties are broken by source partition id, so that range partitioning can split a heavily skewed
    key across tasks.
    """
    with_partition_id = df.withColumn("_origin", spark_partition_id())
    return with_partition_id.orderBy(*ascending_nulls_last(keys), "_origin").drop(
        "_origin"
    )


def limit_rows(
    df: DataFrame, n: int = 1000, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Return the first `n` rows by `order_by`, or `n` arbitrary rows if no order is given."""
    return (df.orderBy(*ascending_nulls_last(order_by)) if order_by else df).limit(n)


def rebalance(
    df: DataFrame,
    partitions_per_core: int = 4,
    cores: int | None = None,
    in_runs: bool = False,
) -> DataFrame:
    """Repartition evenly into `partitions_per_core * cores` partitions.

    `cores` defaults to the cluster's default parallelism.

    With `in_runs`, each task sorts its rows by all columns and distributes runs of adjacent rows
    round-robin, which compresses far better than distributing rows at random. Runs start as single
    rows and double in length as the task progresses, so that each task's output is balanced across
    partitions to within one row or 1%.
    """
    num_partitions = partitions_per_core * (
        cores or df.sparkSession.sparkContext.defaultParallelism
    )
    if not in_runs:
        return df.repartition(num_partitions)
    # Sorting also keeps the partition assignment deterministic when a task is retried.
    row_index = monotonically_increasing_id() % _IDS_PER_TASK
    indexed = df.sortWithinPartitions(*df.columns).withColumn("_place", row_index)
    batch_index = floor(col("_place") / (num_partitions * _RUNS_PER_LENGTH))
    log2_run_length = floor(log2(greatest(batch_index, lit(1)) + 0.5)).cast("int")
    run_id = call_function("shiftright", col("_place"), log2_run_length)
    target_partition = pmod(
        run_id + F.hash(spark_partition_id()), lit(num_partitions)
    ).cast("int")
    return (
        indexed.withColumn("_place", target_partition)
        .repartitionById(num_partitions, "_place")
        .drop("_place")
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by `keys` across all tasks, for use before a step with high row fan-out."""
    return df.repartition(task_count(df.sparkSession), *keys)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly cache `df`. The caller is responsible for calling `unpersist`."""
    # A noop write populates the cache in one stage. A count would need two more.
    df.persist().select(lit(1)).write.format("noop").mode("append").save()
    return df
