"""Build the value history (SCD Type 2) of each observation from its upsert and delete events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    timestamp_diff,
    when,
    zeroifnull,
)

from skyledger.schemas import OBSERVATION_KEY


def validity_periods(events: DataFrame) -> DataFrame:
    """Return one row per contiguous period in which a key was `present` with the same `value`.

    `events` has at most one row per key and `sent_at`; a null timestamp marks the initial state.
    Events are first ordered within one-minute buckets, and then the bucket summaries are ordered
    within each key. This spreads the events of a hot key across tasks.
    """
    keys = list(OBSERVATION_KEY)
    bucket_keys = [*OBSERVATION_KEY, "minute"]
    minute = timestamp_diff(
        "MINUTE", expr("TIMESTAMP_NTZ '2000-01-01'"), col("sent_at")
    )
    bucket_window = Window.partitionBy(bucket_keys).orderBy("sent_at")
    changes = (
        events.withColumn("minute", coalesce(minute, lit(-(2**62))))
        .withColumn("state", struct("present", when(col("present"), col("value"))))
        .withColumn("previous", lag("state").over(bucket_window))
        .filter(_is_distinct_from("state", col("previous")))
        .withColumn("place", row_number().over(bucket_window))
        .withColumn("next", lead("sent_at").over(bucket_window))
    )

    key_window = Window.partitionBy(keys).orderBy("minute")
    key_window_desc = Window.partitionBy(keys).orderBy(desc("minute"))
    preceding_frame = (Window.unboundedPreceding, -1)
    # A bucket's first event is a no-op if it repeats the final state of the previous bucket.
    is_noop = col("restates")
    noop_upserts = (is_noop & col("first.state.present")).cast("int")
    first_change = when(is_noop, col("first.next")).otherwise(col("first.sent_at"))
    prior_versions = F.sum(col("settings") - noop_upserts).over(
        key_window.rowsBetween(*preceding_frame)
    )
    bucket_summaries = (
        changes.groupBy(bucket_keys)
        .agg(
            min_by(struct("state", "sent_at", "next"), "place").alias("first"),
            max_by("state", "place").alias("last"),
            count_if("present").alias("settings"),
        )
        .withColumn(
            "restates", ~_is_distinct_from("first.state", lag("last").over(key_window))
        )
        .select(
            *bucket_keys,
            is_noop,
            (zeroifnull(prior_versions) - noop_upserts).alias("base"),
            F.min(first_change)
            .over(key_window_desc.rowsBetween(*preceding_frame))
            .alias("later_change"),
        )
    )
    return (
        changes.withColumn("settings", count_if("present").over(bucket_window))
        .join(bucket_summaries, bucket_keys)
        .filter(col("present") & ~(is_noop & (col("place") == 1)))
        .select(
            *keys,
            (col("base") + col("settings")).cast("int").alias("version"),
            "value",
            col("sent_at").alias("valid_from"),
            coalesce("next", "later_change").alias("valid_to"),
            "update_id",
        )
    )


def _is_distinct_from(column: str, other: Column) -> Column:
    return ~col(column).eqNullSafe(other)
