"""Sink for streams of upserts and deletes."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skyledger.operators.joins import lookup_join
from skyledger.operators.ranking import latest_per_key
from skyledger.sources.scratch import Measured, release, stash
from skyledger.sources.versioned import VersionedTable


class KeyedTable:
    """A merge-on-read table with one current row per key.

    A batch's keys are spread across the table, so copy-on-write would rewrite nearly all of it on
    every batch. Instead, the table uses LSM-style tiered compaction: tier n holds 2^n batches, and
    a row is rewritten only when it is compacted into a higher tier.

    The current row for a key has the highest values in the `order` columns; ties go to the latest
    write. A row with `is_delete` set is a tombstone: it hides its key and is retained so that older
    rows cannot reappear.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
    ):
        self.tiers = VersionedTable(spark, path, "tier")
        self._keys = keys
        self._order = order

    def upsert(self, changes: DataFrame, _batch_id: int | None = None) -> None:
        """Upsert `changes`, which must have unique keys. Usable as a `foreachBatch` callback."""
        occupied_tiers = self.tiers.partitions()
        target_tier = next(tier for tier in count() if tier not in occupied_tiers)
        if target_tier > 0:
            incoming_df = changes.withColumn("tier", lit(-1))
            changes = self._current(
                incoming_df.unionByName(self.tiers.read(range(target_tier)))
            )
        self.tiers.replace(
            changes.withColumn("tier", lit(target_tier)), range(target_tier + 1)
        )

    def replace(self, key_filter: Measured, df: DataFrame) -> None:
        """Replace the rows matching `key_filter` with `df`, writing only upserts and tombstones."""
        incoming_df = stash(df.withColumn("is_delete", lit(False)))
        if not self.tiers.exists():
            self.upsert(incoming_df)
        else:
            existing_df = stash(
                self.read(key_filter).withColumn("is_delete", lit(False))
            )
            deleted_df = existing_df.join(incoming_df, list(self._keys), "left_anti")
            changed_df = incoming_df.subtract(existing_df.select(incoming_df.columns))
            self.upsert(
                changed_df.unionByName(deleted_df.withColumn("is_delete", lit(True)))
            )
            release(existing_df)
        release(incoming_df)

    def read(self, key_filter: Measured | None = None) -> DataFrame:
        """Read the current row for each non-deleted key, optionally semi-joined to `key_filter`."""
        tiers_before = self.tiers.partitions()
        df = self.tiers.read()
        tiers_after = self.tiers.partitions()
        if key_filter is not None:
            df = lookup_join(df, key_filter, key_filter.table.columns, "left_semi")
        # Keys are unique within a tier, so a single tier needs no deduplication. Listing the tiers
        # before and after the read guards against a concurrent commit.
        if len(tiers_before | tiers_after) > 1:
            df = self._current(df)
        if "is_delete" in df.columns:
            df = df.filter(~col("is_delete"))
        return df.drop("tier", "is_delete")

    def _current(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self._keys, [*self._order, -col("tier")])
