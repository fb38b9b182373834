"""Directory listing and small-file I/O on any Hadoop file system: HDFS, object store or local."""

import json
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path resolved using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries unaware of the default file system."""
        return (
            self._file_system()
            .makeQualified(self._hadoop_path())
            .toUri()
            .toASCIIString()
        )

    def exists(self) -> bool:
        return self._file_system().exists(self._hadoop_path())

    def is_folder(self) -> bool:
        return self._file_system().isDirectory(self._hadoop_path())

    def names(self) -> list[str]:
        """Return the sorted names of the entries in this directory."""
        if not self.exists():
            raise FileNotFoundError(self.path)
        entries = self._file_system().listStatus(self._hadoop_path())
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self) -> None:
        self._file_system().mkdirs(self._hadoop_path())

    def make_temporary_folder(self, prefix: str) -> "Location":
        """Create a uniquely named subdirectory that is deleted when Spark exits."""
        temp_dir = self / f"{prefix}-{uuid4().hex}"
        temp_dir.make_folder()
        self._file_system().deleteOnExit(temp_dir._hadoop_path())
        return temp_dir

    def remove(self) -> None:
        """Delete this directory recursively. Use only on paths inside a temporary directory."""
        self._file_system().delete(self._hadoop_path(), True)

    def rename(self, target: "Location") -> None:
        """Rename this file or directory to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system().rename(self._hadoop_path(), target._hadoop_path()):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read_json(self) -> dict:
        stream = self._file_system().open(self._hadoop_path())
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: dict) -> None:
        """Atomically create a small JSON file, so readers never see a partial write."""
        temp_file = Location(self.spark, f"{self.path}.{uuid4().hex}.draft")
        stream = self._file_system().create(temp_file._hadoop_path(), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        temp_file.rename(self)

    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    def _file_system(self):
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())
