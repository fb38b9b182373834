"""Streaming jobs that monitor update feed traffic. Redelivered messages are deduplicated."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    isnotnull,
    lag,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.codes import country_code
from skyledger.functions.dates import parse_obs_date
from skyledger.sources.scratch import release, stash, stash_measured
from skyledger.streaming.job import StreamJob
from skyledger.streaming.keyed import KeyedTable

STALE_AFTER_DAYS = 7
SESSION_GAP = "30 minutes"


def _distinct_messages(feed: DataFrame) -> DataFrame:
    columns = ["update_id", "sent_at", "is_delete", "station_id"]
    return feed.select(*columns, parse_obs_date().alias("obs_date")).dropDuplicates(
        ["update_id"]
    )


class ArrivalWindows(StreamJob):
    """Count total, delete and stale messages per country in 24-hour windows sliding by 6 hours."""

    RESULT_SCHEMA = """
        window_start timestamp_ntz, country_code string, message_count long, delete_count long,
        stale_count long"""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._windows = KeyedTable(
            spark, f"{path}/windows", ["window_start", "country_code"]
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        age_days = datediff(col("sent_at").cast("date"), "obs_date")
        windows_df = (
            _distinct_messages(stream)
            .withColumn("country_code", country_code())
            .groupBy(window("sent_at", "24 hours", "6 hours"), "country_code")
            .agg(
                count("*").alias("message_count"),
                count_if("is_delete").alias("delete_count"),
                count_if(age_days > STALE_AFTER_DAYS).alias("stale_count"),
            )
            .select(col("window.start").alias("window_start"), "*")
            .drop("window")
        )
        return windows_df.writeStream.outputMode("update").foreachBatch(
            self._windows.upsert
        )

    def _stored_result(self) -> DataFrame:
        return self._windows.read()


class UploadSessions(StreamJob):
    """Sessionize each station's messages, splitting on inactivity longer than `SESSION_GAP`.

    The stream keeps one aggregate per station and slot, a tumbling window of that length. A slot
    cannot contain a session boundary, so sessions can be derived from the slots alone. This spreads
    a busy station's state over many keys, and a late message that merges two sessions updates only
    one slot. Each micro-batch then recomputes the sessions of the affected stations and writes
    those that changed.
    """

    RESULT_SCHEMA = """
        station_id string, first_sent timestamp_ntz, last_sent timestamp_ntz, message_count long,
        oldest_date date"""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._slots = KeyedTable(spark, f"{path}/slots", ["station_id", "slot"])
        self._sessions = KeyedTable(
            spark, f"{path}/sessions", ["station_id", "first_sent"]
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        slots_df = (
            _distinct_messages(stream.filter(isnotnull("station_id")))
            .groupBy("station_id", window("sent_at", SESSION_GAP).alias("slot"))
            .agg(
                F.min("sent_at").alias("first_sent"),
                F.max("sent_at").alias("last_sent"),
                count("*").alias("message_count"),
                F.min("obs_date").alias("oldest_date"),
            )
            .withColumn("slot", col("slot.start"))
        )
        return slots_df.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, slots_df: DataFrame, _batch_id: int) -> None:
        slots_df = stash(slots_df)
        affected_stations = stash_measured(slots_df.select("station_id").distinct())
        self._slots.upsert(slots_df)
        self._sessions.replace(
            affected_stations, _sessions(self._slots.read(affected_stations))
        )
        release(slots_df, affected_stations.table)

    def _stored_result(self) -> DataFrame:
        return self._sessions.read()


def _sessions(slots_df: DataFrame) -> DataFrame:
    station_window = Window.partitionBy("station_id").orderBy("slot")
    gap = col("first_sent") - lag("last_sent").over(station_window)
    return (
        slots_df.withColumn("after_break", gap > expr(f"INTERVAL {SESSION_GAP}"))
        .withColumn("session", count_if("after_break").over(station_window))
        .groupBy("station_id", "session")
        .agg(
            F.min("first_sent").alias("first_sent"),
            F.max("last_sent").alias("last_sent"),
            F.sum("message_count").alias("message_count"),
            F.min("oldest_date").alias("oldest_date"),
        )
        .drop("session")
    )
