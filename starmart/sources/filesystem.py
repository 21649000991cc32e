"""Small-file operations through the Hadoop file system that Spark uses for a path."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def resolved(self, folder: str) -> str:
        """Resolve an existing folder through any mount table, for readers outside Spark."""
        return self._fs.resolvePath(self._path(folder)).toString()

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def size(self, path: str) -> int:
        return self._fs.getContentSummary(self._path(path)).getLength()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """List the entry names in a folder, or return an empty list if it doesn't exist."""
        entries = self._fs.listStatus(self._path(folder)) if self.exists(folder) else ()
        return [entry.getPath().getName() for entry in entries]

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a text file. Raises `FileExistsError` if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(path)

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)

    def remove_if_empty(self, folder: str) -> None:
        if not self.names_in(folder):
            self._fs.delete(self._path(folder), False)

    def remove_at_exit(self, path: str) -> None:
        self._fs.deleteOnExit(self._path(path))
