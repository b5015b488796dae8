"""File operations on any Hadoop-compatible file system (local, HDFS, S3, ...)."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        return self._system.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified `path`, so that every process resolves it the same way."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted names directly inside `folder`, or an empty list if it is missing."""
        if not self.exists(folder):
            return []
        statuses = self._system.listStatus(self._path(folder))
        return sorted(status.getPath().getName() for status in statuses)

    def make_folder(self, folder: str) -> None:
        """Create `folder` and its parents if they do not exist."""
        self._system.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically write `text` to a new UTF-8 file."""
        self.publish_bytes(path, text.encode())

    def publish_bytes(self, path: str, content: bytes) -> None:
        """Atomically write `content` to a new file."""
        folder, _, name = path.rpartition("/")
        temp_path = f"{folder}/.{name}.{uuid4().hex}"
        with closing(self._system.create(self._path(temp_path), False)) as stream:
            stream.write(content)
        self.publish(temp_path, path)

    def publish(self, temp_path: str, path: str) -> None:
        """Rename a fully written file or folder to `path`, failing if `path` already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        if not self._system.rename(self._path(temp_path), self._path(path)):
            raise OSError(f"could not rename {temp_path} to {path}")


class ManagedFolder(HadoopFileSystem):
    """A new, uniquely named folder in `parent`. This library only ever deletes these folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, parent)
        self.location = f"{parent}/{prefix}-{uuid4().hex}"

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._path(self.location), True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion on application exit."""
        self.make_folder(self.location)
        self._system.deleteOnExit(self._path(self.location))
