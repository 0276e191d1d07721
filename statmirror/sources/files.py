"""Basic file operations for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrameWriter, SparkSession

# Folders named and written by this process. No other path is ever deleted.
_managed_folders: set[str] = set()


class Files:
    """Wrapper around the Hadoop FileSystem that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        return self._system.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified path of an existing file or folder."""
        return self._system.getFileStatus(self._path(path)).getPath().toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names(self, folder: str) -> list[str]:
        """List the entry names in a folder, or return an empty list if it does not exist.

        The names are transferred from the JVM in a single Py4J call.
        """
        if not self.exists(folder):
            return []
        statuses = self._system.listStatus(self._path(folder))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return (
            f",{joined_paths[1:-1]}".split(f",{paths[0].getParent()}/")[1:]
            if paths
            else []
        )

    def read(self, path: str) -> str:
        """Read a small file as text."""
        with closing(self._system.open(self._path(path))) as file:
            return file.readAllBytes().decode()

    def create(self, path: str, text: str = "") -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._system.create(self._path(path), False)) as file:
            file.write(text.encode())

    def remove_if_own(self, folder: str) -> bool:
        """Delete a folder if `save_new` wrote it in this process; return whether it was deleted."""
        if folder not in _managed_folders:
            return False
        _managed_folders.discard(folder)
        return self._system.delete(self._path(folder), True)


def save_new(writer: DataFrameWriter, folder: str) -> None:
    """Write to a library-generated path and register it as managed; fail if it already exists."""
    writer.mode("errorifexists").save(folder)
    _managed_folders.add(folder)
