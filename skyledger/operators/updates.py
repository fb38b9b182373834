"""Validate and deduplicate update feed messages, and apply changes to stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, greatest, isnull

from skyledger.operators.joins import lookup_join
from skyledger.operators.observations import filter_core_elements
from skyledger.operators.ranking import latest_per_key
from skyledger.schemas import OBSERVATION_KEY
from skyledger.sources.scratch import release, stash_measured
from skyledger.sources.versioned import VersionedTable

# Ordering columns for last-write-wins deduplication of messages with the same observation key.
MESSAGE_ORDER = ("sent_at", "update_id")

YEAR_MEAN_KEY = ("station_id", "year", "element")
YEAR_MEAN_ELEMENTS = ("TMAX", "TMIN", "PRCP")


def accepted_messages(feed: DataFrame) -> DataFrame:
    """Return messages with no nulls in the observation key."""
    return feed.dropna(subset=OBSERVATION_KEY)


def rejected_messages(feed: DataFrame) -> DataFrame:
    """Return distinct messages with a null in the observation key."""
    return feed.filter(greatest(*map(isnull, OBSERVATION_KEY))).distinct()


def latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest message for each observation, whether it is an upsert or a delete."""
    return latest_per_key(accepted_messages(feed), OBSERVATION_KEY, MESSAGE_ORDER)


def filter_year_mean_inputs(df: DataFrame) -> DataFrame:
    """Filter to observations or messages that affect a yearly station mean. Requires `year`."""
    return filter_core_elements(df, YEAR_MEAN_ELEMENTS).dropna(subset=YEAR_MEAN_KEY)


def station_year_means(observations: DataFrame) -> DataFrame:
    """Compute `row_count` and `avg_value` per station, year and element, without cleaning rows."""
    return (
        filter_year_mean_inputs(observations)
        .groupBy(*YEAR_MEAN_KEY)
        .agg(count("*").alias("row_count"), avg("value").alias("avg_value"))
    )


def replace_keys(
    table: VersionedTable, keys: Sequence[str], changed: DataFrame, new_rows: DataFrame
) -> None:
    """Delete the rows whose keys are in `changed` and insert `new_rows`, in a single commit.

    Only partitions with a changed key are read and rewritten, so `changed` must also include the
    table's partition column.
    """
    partition_col = table.partition_by
    key_columns = [
        name for name in changed.columns if name in keys or name == partition_col
    ]
    stale_keys = stash_measured(changed.select(key_columns))
    if stale_keys.row_count:
        partitions = None
        if partition_col:
            partitions = [
                v
                for (v,) in stale_keys.table.select(partition_col).distinct().collect()
            ]
            new_rows = new_rows.hint("rebalance", partition_col)
        unchanged = lookup_join(table.read(partitions), stale_keys, keys, "left_anti")
        table.replace(unchanged.unionByName(new_rows), partitions)
    release(stale_keys.table)
