"""Streaming jobs that process the weather observations in the update feed."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    expr,
    isnotnull,
    lit,
    month,
    sequence,
    struct,
    unix_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.codes import severity
from skyledger.operators.extremes import RECORD_ELEMENTS, monthly_records
from skyledger.operators.frames import rename_all, repartition_by_keys
from skyledger.operators.joins import lookup_join
from skyledger.operators.observations import filter_temperature
from skyledger.operators.readings import usable_observations
from skyledger.operators.updates import (
    MESSAGE_ORDER,
    accepted_messages,
    latest_messages,
)
from skyledger.schemas import DAILY_COLUMNS, OBSERVATION_KEY
from skyledger.sources.filesystem import Location
from skyledger.sources.scratch import measure, release, stash, stash_measured
from skyledger.sources.versioned import VersionedTable
from skyledger.streaming.appended import AppendedTable
from skyledger.streaming.job import StreamJob
from skyledger.streaming.keyed import KeyedTable


class CurrentObservations(StreamJob):
    """Upsert the feed into a table of current observations, handling out-of-order messages."""

    RESULT_SCHEMA = """
        station_id string, obs_date string, element string, value double, measurement_flag string,
        quality_flag string, source_flag string, obs_time string, update_id long,
        sent_at timestamp_ntz"""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._table = KeyedTable(
            spark, f"{path}/observations", OBSERVATION_KEY, MESSAGE_ORDER
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(
            lambda batch_df, _batch_id: self._table.upsert(latest_messages(batch_df))
        )

    def _stored_result(self) -> DataFrame:
        return self._table.read().select(*DAILY_COLUMNS, "update_id", "sent_at")


class UnmatchedMinimums(StreamJob):
    """Track station-days that have a minimum temperature but a missing or deleted maximum."""

    RESULT_SCHEMA = (
        "station_id string, obs_date string, tmin double, tmax_withdrawn boolean"
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._open_days = KeyedTable(
            spark, f"{path}/open_days", ["station_id", "obs_date"]
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        def latest_message(element: str) -> Column:
            message = struct(*MESSAGE_ORDER, "is_delete", "value")
            return F.max(when(col("element") == element, message))

        def is_active(message_col: str) -> Column:
            return col(f"{message_col}.is_delete").eqNullSafe(False)

        days_df = (
            filter_temperature(accepted_messages(stream))
            .groupBy("station_id", "obs_date")
            .agg(
                latest_message("TMIN").alias("minimum"),
                latest_message("TMAX").alias("maximum"),
            )
            .select(
                "station_id",
                "obs_date",
                col("minimum.value").alias("tmin"),
                isnotnull("maximum").alias("tmax_withdrawn"),
                (~is_active("minimum") | is_active("maximum")).alias("is_delete"),
            )
        )
        return days_df.writeStream.outputMode("update").foreachBatch(
            self._open_days.upsert
        )

    def _stored_result(self) -> DataFrame:
        return self._open_days.read()


class TemperaturePairs(StreamJob):
    """Join the TMAX and TMIN messages of a report that were sent within 24 hours of each other.

    Stored messages are partitioned by send date, and each micro-batch is joined only with the
    partitions for its own and adjacent dates. A batch join can distribute a heavily skewed report
    across all tasks, whereas a stream-stream join would keep its messages under one state key.
    """

    RESULT_SCHEMA = """
        tmax_update_id long, tmin_update_id long, station_id string, obs_date string,
        temperature_range double"""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._messages = Location(spark, self.path) / "messages"
        self._pairs = KeyedTable(
            spark, f"{path}/pairs", ["tmax_update_id", "tmin_update_id"]
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        upserts_df = stream.filter(~col("is_delete")).dropna(
            subset=[*OBSERVATION_KEY, "value"]
        )
        derived_columns = {
            # Never null, so that two missing observation times match as join keys.
            "time": concat_ws(":", lit("at"), "obs_time"),
            "is_tmax": col("element") == "TMAX",
            "day": unix_date(col("sent_at").cast("date")),
        }
        return (
            filter_temperature(upserts_df)
            .withColumns(derived_columns)
            .select("station_id", "obs_date", *MESSAGE_ORDER, "value", *derived_columns)
            .dropDuplicates(["update_id"])
            .writeStream.foreachBatch(self._pair)
        )

    def _pair(self, batch_df: DataFrame, batch_id: int) -> None:
        join_keys = ["station_id", "obs_date", "time", "is_tmax", "day"]
        new_df = stash(
            batch_df.withColumn("batch", lit(batch_id)).hint("rebalance", "day")
        )
        new_df.write.parquet(self._messages.path, mode="append", partitionBy="day")
        candidate_day = explode(sequence(col("day") - 1, col("day") + 1))
        lookup = new_df.withColumn("day", candidate_day).withColumn(
            "is_tmax", ~col("is_tmax")
        )
        lookup = stash_measured(rename_all(lookup, "new_{}", keep=join_keys))

        days = lookup.table.select("day").distinct().collect()
        partition_dirs = filter(
            Location.exists, (self._messages / f"day={day}" for (day,) in days)
        )
        reader = self.spark.read.schema(new_df.schema).option(
            "basePath", self._messages.path
        )
        # Deduplicate, because a replayed micro-batch appends its messages again.
        stored_df = repartition_by_keys(
            reader.parquet(*(folder.path for folder in partition_dirs)), "update_id"
        ).distinct()

        def element_col(element: str, name: str) -> Column:
            is_stored_side = col("is_tmax") == (element == "TMAX")
            return when(is_stored_side, col(name)).otherwise(col(f"new_{name}"))

        in_window = F.abs(col("sent_at") - col("new_sent_at")) <= expr(
            "INTERVAL 24 HOURS"
        )
        is_unique_pair = col("is_tmax") | (col("batch") < batch_id)
        self._pairs.upsert(
            lookup_join(
                stored_df, lookup, join_keys, where=in_window & is_unique_pair
            ).select(
                element_col("TMAX", "update_id").alias("tmax_update_id"),
                element_col("TMIN", "update_id").alias("tmin_update_id"),
                "station_id",
                "obs_date",
                (element_col("TMAX", "value") - element_col("TMIN", "value")).alias(
                    "temperature_range"
                ),
            )
        )
        release(new_df, lookup.table)

    def _stored_result(self) -> DataFrame:
        return self._pairs.read()


class RecordAlerts(StreamJob):
    """Store an alert for each message that breaks its station's monthly record in the archive.

    The records are persisted on the first run, the only time `daily` is called to read the archive.
    """

    RESULT_SCHEMA = """
        update_id long, station_id string, obs_date date, element string, value double,
        archive_record double"""

    def __init__(self, spark: SparkSession, path: str, daily: Callable[[], DataFrame]):
        super().__init__(spark, path)
        self._daily = daily
        self._records = VersionedTable(spark, f"{path}/records")
        self._alerts = AppendedTable(spark, f"{path}/alerts")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        if not self._records.exists():
            self._records.replace(monthly_records(self._daily()))
        records = measure(self._records.read())
        breaks_record = severity(col("value")) > severity(col("archive_record"))

        def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
            # Cache the micro-batch, because a salted join reads it twice.
            batch_df.persist()
            try:
                alerts_df = (
                    lookup_join(batch_df, records, ["station_id", "element", "month"])
                    .filter(breaks_record)
                    .select("update_id", *OBSERVATION_KEY, "value", "archive_record")
                )
                self._alerts.append(alerts_df, batch_id)
            finally:
                batch_df.unpersist()

        return (
            usable_observations(stream.filter(~col("is_delete")), RECORD_ELEMENTS)
            .select(
                "update_id", *OBSERVATION_KEY, "value", month("obs_date").alias("month")
            )
            .dropDuplicates(["update_id"])
            .writeStream.foreachBatch(write_alerts)
        )

    def _stored_result(self) -> DataFrame:
        return self._alerts.read().drop("batch")
