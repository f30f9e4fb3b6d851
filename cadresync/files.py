"""Lightweight metadata operations on any file system that Spark is configured for."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder path, resolved using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = path
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def qualified(self) -> str:
        """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
        return self._system.makeQualified(self._handle).toString()

    def children(self) -> list[str]:
        """Return the sorted names in this folder, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._handle)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        self._system.mkdirs(self._handle)

    def read_text(self) -> str:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create this file atomically by renaming a temporary file. It must not already exist."""
        folder = self.path.rpartition("/")[0]
        temp_file = Location(self._spark, f"{folder}/_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_file._handle, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self.path)

    def move_to(self, path: str) -> None:
        """Rename this file or folder, without overwriting an existing destination."""
        destination = Location(self._spark, path)
        if destination.exists() or not self._system.rename(
            self._handle, destination._handle
        ):
            raise FileExistsError(path)


class TemporaryFolder(Location):
    """A randomly named temporary folder. This is the only type of location that can be deleted."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._system.delete(self._handle, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._handle)
