"""Base class and state store configuration for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.session import task_count
from skyledger.sources.versioned import NoTableError

# Corrections can arrive years late and must not be dropped, so no job sets a watermark and state is
# unbounded. RocksDB keeps it on disk instead of the heap, and only the changelog is checkpointed.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_START_LOCK = Lock()


class StreamJob(ABC):
    """A resumable streaming job that stores its checkpoint and tables in one directory.

    Spark replays an incomplete micro-batch on restart, so batch writes must be idempotent.
    """

    RESULT_SCHEMA: str

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. "5 minutes"), else `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        with _state_defaults(self.spark):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return `result`."""
        self.start(stream).awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        """Return the result as of the last committed batch. Safe to call while the job runs."""
        try:
            return self._stored_result()
        except NoTableError:
            return self.spark.createDataFrame([], self.RESULT_SCHEMA)

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def _stored_result(self) -> DataFrame:
        """Read the result from the job's tables."""


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so a starting query can copy them."""
    with _START_LOCK:
        defaults = STATE_SETTINGS | {
            "spark.sql.shuffle.partitions": str(task_count(spark))
        }
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
