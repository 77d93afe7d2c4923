"""Utilities for any file system that Spark can access: local, HDFS or an object store."""

import re
from collections.abc import Callable
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def get_task_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a percent-encoded URI to a file system and path, for tasks without JVM access."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


class Location:
    """A path on the Hadoop file system selected by its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.hadoop_path = self._new_path(path)
        self._fs = self.hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self.hadoop_path).toString()

    def encoded_uri(self) -> str:
        """Return the percent-encoded URI that non-Hadoop libraries expect."""
        return self._fs.makeQualified(self.hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self.hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self.hadoop_path).getLength()

    def count_matches(self) -> int:
        """Count the files and directories that match this path as a glob."""
        return len(self._fs.globStatus(self.hadoop_path) or ())

    def make_folder(self) -> None:
        self._fs.mkdirs(self.hadoop_path)

    def make_scratch_folder(self) -> Callable[[], None]:
        """Create a temporary directory that is deleted on application exit. It must not exist yet.

        Returns a cleanup function that deletes it earlier.
        """
        if self.exists():
            raise FileExistsError(self.hadoop_path.toString())
        self.make_folder()
        self._fs.deleteOnExit(self.hadoop_path)

        def cleanup() -> None:
            self._fs.delete(self.hadoop_path, True)
            self._fs.cancelDeleteOnExit(self.hadoop_path)

        return cleanup

    def names(self) -> list[str]:
        """Return the sorted non-hidden names in this directory; empty if it does not exist."""
        entries = self._fs.listStatus(self.hadoop_path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith("."))

    def move_to(self, path: str) -> None:
        if not self._fs.rename(self.hadoop_path, self._new_path(path)):
            raise OSError(f"cannot move {self.hadoop_path.toString()} to {path}")

    def read_text(self) -> str:
        stream = self._fs.open(self.hadoop_path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically, so readers never see a partial write."""
        temp_path = self._new_path(
            self.hadoop_path.getParent(), f".draft-{uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self.hadoop_path):
            raise FileExistsError(self.hadoop_path.toString())
