"""A streaming sink that upserts rows into a stored table by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feira.operators.latest import get_latest_per_key
from feira.session import apply_defaults
from feira.sources.versions import VersionedFolder

# RocksDB spills state that exceeds memory to disk, and changelog checkpointing uploads only each batch's changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class UpsertTable:
    """A merge-on-read Parquet table with one current row per key.

    An upsert publishes only the changed rows, and readers select the latest row per key. Every
    ``SNAPSHOT_EVERY``-th version is a full snapshot, so a read never merges more than that many versions.
    Upserts carry final values rather than increments, so replaying a batch after a restart is idempotent.
    """

    SNAPSHOT_EVERY = 32

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._spark = spark
        self._path = path
        self._versions = VersionedFolder(spark, f"{path}/table")
        self._schema = schema
        self._keys = list(keys)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return get_latest_per_key(
            self._recent(self._versions.versions()), self._keys, ["version"]
        ).drop("version")

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert or replace the rows in ``updates_df``, which must have one row per key."""
        versions = self._versions.versions()
        versioned_df = updates_df.withColumn("version", F.lit(len(versions)))
        if versions and len(versions) % self.SNAPSHOT_EVERY == 0:
            versioned_df = get_latest_per_key(
                versioned_df.unionByName(self._recent(versions)),
                self._keys,
                ["version"],
            )
        with self._versions.publish() as folder:
            versioned_df.write.parquet(folder)

    def follow(
        self, aggregated_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start upserting the changed rows of a streaming aggregation, resuming from this table's checkpoint.

        The query stops after processing all available data, unless given a trigger ``interval`` such as '1 minute'.
        """
        apply_defaults(self._spark, _STATE_DEFAULTS)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            aggregated_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self._path}/checkpoint")
            .foreachBatch(lambda batch_df, _: self.upsert(batch_df))
            .trigger(**trigger)
            .start()
        )

    def _recent(self, versions: list[str]) -> DataFrame:
        """Read the latest snapshot and all subsequent upserts."""
        snapshot_index = (
            max(len(versions) - 1, 0) // self.SNAPSHOT_EVERY * self.SNAPSHOT_EVERY
        )
        return self._spark.read.schema(f"{self._schema}, version int").parquet(
            *versions[snapshot_index:]
        )
