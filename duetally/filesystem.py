"""File operations for publishing outputs on any file system Spark is configured to use."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Hadoop FileSystem wrapper for listings and small text files on HDFS or object stores."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the absolute path with its scheme, so it resolves the same way for any reader."""
        return self._files.makeQualified(self._path(path)).toString()

    def names_in(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._files.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, directory: str, name: str, text: str) -> None:
        """Create a small text file atomically, without overwriting an existing file."""
        temp_path = self._path(f"{directory}/_{uuid.uuid4().hex}")
        target_path = self._path(f"{directory}/{name}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{directory}/{name} was written by another run")
