"""Versioned Parquet tables with atomic partition overwrites.

Overwriting a partition in place deletes the old rows before the new ones are committed, and a merge
can't overwrite its own input. Instead, Spark writes new partitions alongside the old ones, and a
small commit file, written last, lists the directories that make up the new table version:

    data/write=<id>/<column>=<value>/part-*.parquet
    commits/<number>.json

A job that stops before writing the commit file leaves the table unchanged.
"""

from collections.abc import Iterable
from threading import RLock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.sources.filesystem import Location

Partition = int | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class NoTableError(FileNotFoundError):
    """Raised when no commit exists at a table's path."""


class VersionedTable:
    """A table partitioned by one integer column, or unpartitioned if `partition_by` is None.

    `then_by` adds a subpartition column that readers can prune on. Only one instance may write to a
    table at a time, but that instance is thread-safe. Concurrent readers are supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        then_by: str | None = None,
    ):
        self.spark = spark
        self.partition_by = partition_by
        self._folder_columns = [name for name in (partition_by, then_by) if name]
        self._root = Location(spark, str(path))
        self._data = self._root / "data"
        self._version = 0
        self._lock = RLock()

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._commit_file(1).exists()

    def partitions(self) -> set[Partition]:
        """Return the partition column values of all non-empty partitions."""
        values = (
            name.partition("=")[2] for name in self._latest_commit()["folders"] if name
        )
        return {None if value == _NULL_PARTITION else int(value) for value in values}

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read a snapshot of all or selected partitions. Later commits don't affect the result."""
        if not self.exists():
            raise NoTableError(self._root.path)
        commit = self._latest_commit()
        folders = commit["folders"]
        schema = StructType.fromJson(commit["schema"])
        names = (
            folders.keys()
            if partitions is None
            else folders.keys() & self._names(partitions)
        )
        reader = self.spark.read.schema(schema).option("basePath", self._data.path)
        paths = [(self._data / folders[name] / name).path for name in sorted(names)]
        return reader.parquet(*paths).select(schema.names)

    def replace(
        self, df: DataFrame, partitions: Iterable[Partition] | None = None
    ) -> None:
        """Atomically overwrite `partitions` with `df`, or the whole table if it is None."""
        write_dir = f"write=w{uuid4().hex}"
        df.write.parquet(
            (self._data / write_dir).path, partitionBy=self._folder_columns
        )
        folders = dict.fromkeys(self._names_in(write_dir), write_dir)
        with self._lock:
            current = self._latest_commit()["folders"]
            if partitions is not None:
                replaced = self._names(partitions)
                if unexpected := sorted(folders.keys() - replaced):
                    raise ValueError(
                        f"rows lie outside the partitions being replaced: {unexpected}"
                    )
                folders |= {name: current[name] for name in current.keys() - replaced}
            commit = {"schema": df.schema.jsonValue(), "folders": folders}
            self._commit_file(self._version + 1).create_json(commit)

    def superseded_folders(self) -> list[str]:
        """List data directories not in the latest commit. Delete them only while no job runs."""
        current = self._latest_commit()["folders"]
        return [
            (self._data / write_dir / name).path
            for write_dir in self._data.names()
            for name in sorted(self._names_in(write_dir))
            if current.get(name) != write_dir
        ]

    def _commit_file(self, version: int) -> Location:
        return self._root / "commits" / f"{version:010d}.json"

    def _latest_commit(self) -> dict:
        with self._lock:
            # Exponential search finds the latest version in a long commit log with few lookups.
            step = 1
            while step:
                if self._commit_file(self._version + step).exists():
                    self._version, step = self._version + step, 2 * step
                else:
                    step //= 2
        return (
            self._commit_file(self._version).read_json()
            if self._version
            else {"folders": {}}
        )

    def _names(self, partitions: Iterable[Partition]) -> set[str]:
        values = (_NULL_PARTITION if value is None else value for value in partitions)
        return {f"{self.partition_by}={value}" for value in values}

    def _names_in(self, write_dir: str) -> set[str]:
        if self.partition_by is None:
            return {""}
        names = (self._data / write_dir).names()
        return {name for name in names if name.startswith(f"{self.partition_by}=")}
