"""Atomic, versioned publishing of job output.

A run writes to a new numbered folder and then creates an empty commit marker. Readers see only
committed folders, so an interrupted run has no effect and a successful one replaces the previous output
atomically, even on object stores. Nothing is deleted: ``superseded`` lists the versions retention may drop.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from feira.sources.filesystem import FileSystem


class VersionedFolder:
    """The published versions of one output. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._files = FileSystem(spark, path)
        self._markers = f"{path}/_published"

    def versions(self) -> list[str]:
        """Return the folders of all published versions, oldest first."""
        return [f"{self.path}/{name}" for name in self._files.names(self._markers)]

    def current(self) -> str:
        """Return the folder of the latest published version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been published at {self.path}.")
        return versions[-1]

    def superseded(self) -> list[str]:
        """Return the folders of all published versions older than ``current``."""
        return self.versions()[:-1]

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield a new folder to write to, and publish it if the block exits without an error."""
        marker_names = self._files.names(self._markers)
        next_version = (
            int(marker_names[-1].partition("-")[0]) + 1 if marker_names else 1
        )
        version_name = f"{next_version:010d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.path}/{version_name}"
        self._files.touch(f"{self._markers}/{version_name}")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as the current version of the Parquet table at ``path`` and read it back."""
    spark = df.sparkSession
    with VersionedFolder(spark, path).publish() as folder:
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def read_table(spark: SparkSession, path: str, table_name: str = "") -> DataFrame:
    """Read the latest version at ``path``. ``table_name`` selects one of several tables published together."""
    return spark.read.parquet(f"{VersionedFolder(spark, path).current()}/{table_name}")
