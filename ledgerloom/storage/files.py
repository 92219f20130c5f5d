"""File utilities for any Hadoop-compatible file system (local, HDFS, object stores)."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._here = self._path_class(path)
        self._files = self._here.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified_path(self) -> str:
        """Return the absolute path, including the file system scheme."""
        return self._files.makeQualified(self._here).toString()

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self._files.exists(self._here):
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._here)
        ]

    def has_folder(self, name: str) -> bool:
        """Return whether a subdirectory with this name exists."""
        return self._files.isDirectory(self._child(name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` rather than overwriting."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def _child(self, name: str):
        return self._path_class(self._here, name)


class TemporaryFolder(Folder):
    """A randomly named temporary subdirectory. No other kind of directory is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = f"ledgerloom-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._here, True)

    def remove_on_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self._files.mkdirs(self._here)
        self._files.deleteOnExit(self._here)
