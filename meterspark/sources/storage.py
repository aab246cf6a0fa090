"""Manage small control files on any file system that Spark is configured for."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path(location)
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(root)
        self.location: str = self._root.toString()

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with the given name."""
        return self._files.exists(self._path(self._root, name))

    def is_file(self) -> bool:
        """Return whether the location is a single file rather than a folder."""
        return self._files.getFileStatus(self._root).isFile()

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder."""
        return self._files.getContentSummary(self._root).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically; raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(self._root, f".pending-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._path(self._root, name)
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.location}/{name}")

    def move_in(self, source: str, name: str) -> None:
        """Move a file on the same file system to a relative path in the folder."""
        destination = self._path(self._root, name)
        if not (
            self._files.mkdirs(destination.getParent())
            and self._files.rename(self._path(source), destination)
        ):
            raise OSError(f"Could not move {source} to {self.location}/{name}")

    def remove(self) -> None:
        """Delete the folder recursively. Use only for scratch folders created by the current run."""
        self._files.delete(self._root, True)
