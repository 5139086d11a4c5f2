"""Materialize intermediate tables to the cluster's shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from feira.sources.filesystem import FileSystem

# Table folders to delete when the innermost active ``scratch_scope`` exits.
_scope_tables: ContextVar[list[str] | None] = ContextVar("scope_tables", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_folder = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_folder:
        return checkpoint_folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feira-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, target: str | None) -> str:
    """Return ``target`` if given, otherwise a unique output path under the checkpoint folder."""
    return (
        str(target)
        if target
        else f"{get_checkpoint_folder(spark)}/feira-output/{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Compute ``rows`` once and return a scan of the result.

    The table is deleted when the enclosing ``scratch_scope`` exits, or at process exit if there is none.
    Unlike a checkpoint, Parquet supports column pruning and gives the planner accurate size
    statistics, so a join broadcasts the table only when it really is small.
    """
    return _store(rows, _scope_tables.get(), partition_by)


def materialize_bucketed(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize ``rows`` bucketed by ``key`` for shuffle-free grouping and, given equal bucket counts, joins."""
    return _store(
        rows.repartition(num_buckets, key), _scope_tables.get(), (), (num_buckets, key)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized inside the block when it exits, even on error.

    Yields a function that materializes a DataFrame in the parent scope, so that it outlives the block.
    """
    parent_folders = _scope_tables.get()
    scope_folders = []
    token = _scope_tables.set(scope_folders)
    try:
        yield lambda rows: _store(rows, parent_folders)
    finally:
        _scope_tables.reset(token)
        for folder in scope_folders:
            FileSystem(spark, folder).remove(folder)


def _store(
    rows: DataFrame,
    owner: list[str] | None,
    partition_by: tuple[str, ...] = (),
    bucket_by: tuple[int, str] | None = None,
) -> DataFrame:
    spark = rows.sparkSession
    folder = f"{get_checkpoint_folder(spark)}/feira-scratch/{uuid.uuid4().hex}"
    try:
        if bucket_by:
            return _write_buckets(
                rows, FileSystem(spark, folder).absolute(folder), *bucket_by
            )
        rows.write.partitionBy(*partition_by).parquet(folder)
    finally:
        if owner is None:
            FileSystem(spark, folder).remove_at_exit(folder)
        else:
            owner.append(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def _write_buckets(
    rows: DataFrame, folder: str, num_buckets: int, key: str
) -> DataFrame:
    """Write via a temporary external table, as bucketing requires the catalog. Its files and scans survive the drop."""
    spark = rows.sparkSession
    table_name = f"spark_catalog.default.feira_scratch_{uuid.uuid4().hex}"
    try:
        rows.write.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
            table_name, "parquet", path=folder, compression="zstd"
        )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
