"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    create_map,
    least,
    lit,
    pmod,
    xxhash64,
)

from skyledger.operators.joins import lookup_join
from skyledger.session import task_count
from skyledger.sources.scratch import Measured, measure, short_lived_shuffles, stash

NULL_ID_SENTINEL = 2**63 - 1
MAX_CLASSES = 2000
BATCH_BYTES = 2**21

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SAMPLING_BUCKETS = 2**40
_PARTITIONS_PER_NARROW_FILE = 32


def checkpoint(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint directory and clean up its shuffle files."""
    with short_lived_shuffles(df.sparkSession):
        return stash(df)


def checkpoint_wide(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame whose UDFs read large rows, in Arrow batches of about `BATCH_BYTES`.

    Each batch is held off-heap in both the executor and its Python worker, and can't be spilled.
    """
    conf = df.sparkSession.conf
    original_batch_bytes = conf.get(_BATCH_BYTES_CONFIG_KEY)
    conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    try:
        return checkpoint(df)
    finally:
        conf.set(_BATCH_BYTES_CONFIG_KEY, original_batch_bytes)


def checkpoint_narrow(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame much smaller than the corpus, repartitioning to avoid small files."""
    spark = df.sparkSession
    num_files = task_count(spark) // _PARTITIONS_PER_NARROW_FILE
    return checkpoint(
        df.repartition(max(num_files, spark.sparkContext.defaultParallelism))
    )


def checkpoint_lookup(df: DataFrame) -> Measured:
    """Checkpoint and measure a lookup table so joins can broadcast it if small or salt hot keys."""
    return measure(checkpoint_narrow(df))


def private_name(label: str) -> str:
    """Return a unique column name that won't collide with any input column."""
    return f"{label}_{uuid4().hex}"


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, replacing null with an empty value."""
    return coalesce(col("text").cast("binary"), lit(b""))


def doc_id_sort_key() -> Column:
    """Return a non-null sort key for `doc_id` that orders null ids last."""
    return coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))


def document_key() -> dict[str, Column]:
    """Return a composite key that identifies and orders documents despite null or duplicate ids."""
    return {
        "id": doc_id_sort_key(),
        "variant": xxhash64(col("doc_id").isNull(), text_bytes()),
    }


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def join_results(
    df: DataFrame, results: DataFrame | Measured, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left join the non-key columns of checkpointed `results` onto `df`.

    `results` must have at most one row per key. `join_keys` maps each of its key columns to the
    matching expression on `df`. `Measured` results use a broadcast or salted join. Others use a
    plain shuffle join and rely on adaptive query execution to handle skew.
    """
    results_df = results.table if isinstance(results, Measured) else results
    temp_names = {name: private_name(name) for name in results_df.columns}
    keyed_df = df.withColumns(
        {temp_names[name]: expr for name, expr in join_keys.items()}
    )
    results_df, join_cols = results_df.toDF(*temp_names.values()), [
        temp_names[name] for name in join_keys
    ]
    if isinstance(results, Measured):
        joined_df = lookup_join(
            keyed_df, results.narrowed(results_df), join_cols, "left"
        )
    else:
        joined_df = keyed_df.join(results_df, join_cols, "left")
    output_cols = {
        name: col(temp_names[name]) for name in temp_names if name not in join_keys
    }
    return joined_df.withColumns(output_cols).drop(*temp_names.values())


def uniform(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic, uniformly distributed value in [0, 1)."""
    return pmod(xxhash64(*columns), lit(_SAMPLING_BUCKETS)) / _SAMPLING_BUCKETS


def sample_per_class(
    df: DataFrame, label: str, key: str, sample_size: int
) -> DataFrame:
    """Sample about `sample_size` distinct keys per non-null label, or all keys of smaller classes.

    Returns the `label` and `key` columns plus `share`, the sampling fraction of the class. Keys are
    deduplicated so that frequent ones can't dominate the sample.
    """
    labelled_df = df.select(label, key).dropna()
    distinct_count = approx_count_distinct(xxhash64(key))
    fractions_df = labelled_df.groupBy(label).agg(
        least(sample_size / distinct_count, lit(1.0)).alias("share")
    )
    class_rows = fractions_df.take(MAX_CLASSES + 1)
    if len(class_rows) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} values")
    if not class_rows:
        return labelled_df.withColumn("share", lit(1.0))
    fraction = create_map(*[lit(value) for row in class_rows for value in row])[
        col(label)
    ]
    return (
        labelled_df.withColumn("share", fraction)
        .filter(uniform(key) < col("share"))
        .distinct()
    )
