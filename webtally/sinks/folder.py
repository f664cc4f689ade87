"""Read and write small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self._new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._new_path(uri).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.uri = self._fs.makeQualified(self._new_path(uri)).toString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._path(pattern)) or []
        ]

    def read(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: str | bytes) -> None:
        """Create a file atomically. Raise FileExistsError if it already exists."""
        temp_path = self._path(f"drafts/{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        target_path = self._path(name)
        self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.uri}/{name}")

    def _path(self, name: str):
        return self._new_path(f"{self.uri}/{name}")
