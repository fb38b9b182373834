"""Incremental table maintenance jobs. Each is idempotent and safe to rerun if interrupted."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from skyledger.operators import inventory as inventories
from skyledger.operators import updates
from skyledger.operators.joins import fits_broadcast, lookup_join, sparse_join
from skyledger.operators.observations import with_year, collect_years
from skyledger.schemas import DAILY_COLUMNS, OBSERVATION_KEY
from skyledger.sources.scratch import measure, stash, stash_measured
from skyledger.sources.versioned import VersionedTable
from skyledger.streaming.keyed import KeyedTable

# Reads the archive for the given years, or for all years if None, like `Dataset.daily`.
YearReader = Callable[[Iterable[int | None] | None], DataFrame]


class StoredArchive:
    """A merge-on-read archive table, with invalid feed messages stored in `rejected`.

    A feed updates a few rows in nearly every year partition, so `merge` only upserts its latest
    messages into `changes`. `read` applies those to `observations`, and `compact` rewrites the
    partitions on demand. Tombstones and `sent_at` are retained, so feeds may merge in any order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.observations = VersionedTable(spark, f"{path}/observations", "year")
        self.changes = KeyedTable(
            spark, f"{path}/changes", OBSERVATION_KEY, updates.MESSAGE_ORDER
        )
        self.rejected = KeyedTable(spark, f"{path}/rejected", ["update_id"])

    def create(self, daily: DataFrame) -> None:
        """Write the initial archive if the table doesn't exist yet."""
        if not self.observations.exists():
            default_columns = {
                "update_id": lit(None).cast("long"),
                "sent_at": lit(None).cast("timestamp_ntz"),
                "is_delete": lit(False),
            }
            self.observations.replace(with_year(daily.withColumns(default_columns)))

    def merge(self, feed: DataFrame) -> None:
        """Merge a feed. Each observation's latest message replaces or deletes all of its rows."""
        # Rename `is_delete` so the table stores it as data instead of treating it as a tombstone.
        rejected = updates.rejected_messages(feed).withColumnRenamed(
            "is_delete", "withdraws"
        )
        self.rejected.upsert(rejected)
        self.changes.upsert(with_year(updates.latest_messages(feed)))

    def read(self, years: Iterable[int | None] | None = None) -> DataFrame:
        """Return merged rows for `years` (default all), with the `update_id` that wrote each."""
        merged = self._with_changes(None if years is None else list(years))
        return merged.filter(~col("is_delete")).select(*DAILY_COLUMNS, "update_id")

    def compact(self) -> None:
        """Compact changes into their year partitions to speed up reads. Results are unchanged."""
        if self.changes.tiers.partitions():
            changes = self.changes.tiers.read()
            years = collect_years(changes)
            self.observations.replace(self._with_changes(years), years)
            self.changes.tiers.replace(changes.limit(0))

    def _with_changes(self, years: list[int | None] | None) -> DataFrame:
        base = self.observations.read(years)
        if not self.changes.tiers.partitions():
            return base
        changes = self.changes.tiers.read().drop("tier")
        if years is not None:
            matches_null_year = isnull("year") & (None in years)
            changes = changes.filter(col("year").isin(years) | matches_null_year)
        is_original = isnull("update_id")
        changed_keys = measure(changes.select(*OBSERVATION_KEY))
        unchanged = sparse_join(
            base.filter(is_original), changed_keys, OBSERVATION_KEY, "left_anti"
        )
        messages = base.filter(~is_original).unionByName(changes)
        return unchanged.unionByName(updates.latest_messages(messages))


def refresh_station_year_means(
    read_daily: YearReader, feed: DataFrame, path: str
) -> DataFrame:
    """Incrementally refresh the yearly station means at `path` from the archive and `feed`.

    The first run writes the means for the whole archive. After that, only the years affected by the
    feed's latest messages are read, and only the affected groups are recomputed and marked
    `touched`. The rows from `read_daily` may or may not include this feed, but must include all
    earlier ones.
    """
    table = VersionedTable(feed.sparkSession, path, "year")
    if not table.exists():
        means = updates.station_year_means(with_year(read_daily(None)))
        table.replace(means.withColumn("touched", lit(False)).hint("rebalance", "year"))

    columns = [*OBSERVATION_KEY, "year", "value"]
    messages = updates.latest_messages(updates.filter_year_mean_inputs(with_year(feed)))
    changes = stash_measured(messages.select(*columns, "is_delete"))
    groups = stash_measured(changes.table.select(*updates.YEAR_MEAN_KEY).distinct())

    candidates = updates.filter_year_mean_inputs(
        with_year(read_daily(collect_years(groups.table)))
    ).select(columns)
    affected_rows = lookup_join(candidates, groups, updates.YEAR_MEAN_KEY, "left_semi")
    if not fits_broadcast(changes):
        # Materialize first, because a salted join scans its fact table twice.
        affected_rows = stash(affected_rows)
    merged = lookup_join(
        affected_rows, changes, OBSERVATION_KEY, "left_anti"
    ).unionByName(changes.table.filter(~col("is_delete")).select(columns))
    updated_means = updates.station_year_means(merged).withColumn("touched", lit(True))
    updates.replace_keys(table, updates.YEAR_MEAN_KEY, groups.table, updated_means)
    return table.read()


def refresh_inventory(inventory: DataFrame, daily: DataFrame, path: str) -> DataFrame:
    """Extend the inventory year spans at `path` to cover the observations in the archive.

    The first run writes the spans listed in `inventory`. `outcome` records a span's last change.
    """
    table = VersionedTable(daily.sparkSession, path)
    if not table.exists():
        table.replace(
            inventories.claimed_spans(inventory).withColumn("outcome", lit("kept"))
        )
    merged_spans = inventories.merge_year_spans(
        table.read(), inventories.observed_spans(daily)
    )
    changes = stash(merged_spans.filter(col("outcome") != "kept"))
    updates.replace_keys(table, inventories.SERIES_KEY, changes, changes)
    return table.read()
