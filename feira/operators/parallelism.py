"""Parallelism helpers for compute-heavy stages and independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def get_partition_count(spark: SparkSession) -> int:
    """Return a partition count for compute-heavy shuffles, which adaptive execution would coalesce by size alone."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None) or 0
    return max(int(configured), spark.sparkContext.defaultParallelism)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a batch scan across all cores, shuffling only if it has fewer partitions than cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int | None = None
) -> list[Any]:
    """Run independent Spark actions, ``max_workers`` at a time (default: all), and return results in order."""
    with ThreadPoolExecutor(max_workers=max_workers or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
