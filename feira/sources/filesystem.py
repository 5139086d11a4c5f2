"""File operations missing from the DataFrame API, for any file system Spark can write to."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified ``path``, which resolves to the same location in every session."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._files.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._path(folder))
        )

    def files(self, path: str) -> list[tuple[str, int, int]]:
        """List (path, size in bytes, modification time in ms) for the file at ``path`` or each file in that folder."""
        statuses = (
            status
            for status in self._files.listStatus(self._path(path))
            if status.isFile()
        )
        return [
            (status.getPath().toString(), status.getLen(), status.getModificationTime())
            for status in statuses
        ]

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files at or below ``path``."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def touch(self, path: str) -> None:
        """Create an empty file, failing if it already exists."""
        self.write_text(path, "")

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._files.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def read_text(self, path: str) -> str:
        """Read the contents of a small text file."""
        with closing(self._files.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def remove(self, scratch_folder: str) -> None:
        """Recursively delete a scratch folder created by this run."""
        self._files.delete(self._path(scratch_folder), True)

    def remove_at_exit(self, scratch_folder: str) -> None:
        """Mark a scratch folder created by this run for deletion when the process exits."""
        self._files.deleteOnExit(self._path(scratch_folder))
