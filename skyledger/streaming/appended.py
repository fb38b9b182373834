"""Idempotent sink for append-only streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skyledger.operators.frames import union_tables
from skyledger.sources.filesystem import Location
from skyledger.sources.versioned import NoTableError, VersionedTable

BATCHES_PER_VOLUME = 500


class AppendedTable:
    """An append-only table that stores each micro-batch exactly once, keyed by batch ID.

    The table is sharded into volumes of `BATCHES_PER_VOLUME` batches, so commit files stay bounded
    in size no matter how long the stream runs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._root = Location(spark, str(path))

    def append(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Commit a micro-batch, overwriting any earlier attempt, and return the written rows."""
        volume = self._volume(str(batch_id // BATCHES_PER_VOLUME))
        volume.replace(batch_df.withColumn("batch", lit(batch_id)), [batch_id])
        return volume.read([batch_id])

    def read(self) -> DataFrame:
        """Read all rows, with their batch ID in the `batch` column."""
        volumes = map(self._volume, self._root.names() if self._root.exists() else [])
        if not (volume_dfs := [volume.read() for volume in volumes if volume.exists()]):
            raise NoTableError(self._root.path)
        return union_tables(volume_dfs)

    def _volume(self, name: str) -> VersionedTable:
        return VersionedTable(self._root.spark, (self._root / name).path, "batch")
