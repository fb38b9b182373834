"""Revision history of each observation (SCD Type 2), for reproducible point-in-time queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from skyledger.operators.joins import sparse_join
from skyledger.operators.observations import with_year, collect_years
from skyledger.operators.ranking import latest_per_key
from skyledger.operators.revisions import validity_periods
from skyledger.operators.updates import accepted_messages
from skyledger.schemas import OBSERVATION_KEY
from skyledger.sources.scratch import release, stash, stash_measured
from skyledger.sources.versioned import VersionedTable
from skyledger.streaming.keyed import KeyedTable

_REVISION_KEY = (*OBSERVATION_KEY, "sent_at")


class RevisionHistory:
    """Stores the validity periods of all observations.

    The archive's initial values are written once. Applying a feed upserts its messages and
    recomputes the periods of affected keys from all their messages, so feeds may arrive in any
    order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._starts = VersionedTable(spark, f"{path}/starts", "year")
        self._messages = KeyedTable(
            spark, f"{path}/messages", _REVISION_KEY, ["update_id"]
        )
        self._revised = KeyedTable(
            spark, f"{path}/revised", [*OBSERVATION_KEY, "version"]
        )

    def create(self, daily: DataFrame) -> None:
        """Write each key's maximum archived value as version 1, unless already initialized."""
        if not self._starts.exists():
            null_timestamp = lit(None).cast("timestamp_ntz")
            period_columns = {
                "version": lit(1),
                "value": F.max("value"),
                "valid_from": null_timestamp,
                "valid_to": null_timestamp,
                "update_id": lit(None).cast("long"),
            }
            by_key = daily.dropna(subset=OBSERVATION_KEY).groupBy(*OBSERVATION_KEY)
            initial = by_key.agg(
                *[expr.alias(name) for name, expr in period_columns.items()]
            )
            self._starts.replace(with_year(initial))

    def apply(self, feed: DataFrame) -> None:
        """Update the validity periods from a feed. If interrupted, apply the same feed again."""
        present = (~col("is_delete")).alias("present")
        messages = accepted_messages(feed).select(
            *_REVISION_KEY, "update_id", "value", present
        )
        self._messages.upsert(latest_per_key(messages, _REVISION_KEY, ["update_id"]))

        affected = stash_measured(messages.select(*OBSERVATION_KEY).distinct())
        initial = self._starts.read(collect_years(with_year(affected.table)))
        initial = sparse_join(initial, affected, OBSERVATION_KEY, "left_semi")
        initial = initial.select(*OBSERVATION_KEY, "value", lit(True).alias("present"))
        events = stash(
            self._messages.read(affected).unionByName(initial, allowMissingColumns=True)
        )
        self._revised.replace(affected, validity_periods(events))
        release(affected.table, events)

    def read(self) -> DataFrame:
        """Return all periods. Initial values have null `valid_from`, current ones null `valid_to`."""
        initial = self._starts.read().drop("year")
        if not self._revised.tiers.exists():
            return initial
        revised = self._revised.read()
        superseded = revised.filter(col("version") == 1).select(*OBSERVATION_KEY)
        return sparse_join(
            initial, superseded, OBSERVATION_KEY, "left_anti"
        ).unionByName(revised)

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the periods valid at `timestamp`, a naive datetime in UTC."""
        as_of_ts = lit(timestamp.isoformat()).cast("timestamp_ntz")
        started = isnull("valid_from") | (col("valid_from") <= as_of_ts)
        return self.read().filter(
            started & (isnull("valid_to") | (as_of_ts < col("valid_to")))
        )
