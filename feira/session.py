"""SparkSession creation and default configuration for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    # By default, Spark does not split a skewed join partition if that requires an extra shuffle.
    # A single account, seller or product can have a large share of the rows, so the shuffle is worth it.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew detection uses compressed sizes, which underestimate partitions dominated by a single key.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # The JVM does not JIT-compile larger methods, so whole-stage codegen above this limit runs several times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A mart build compiles more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Target compressed input size per shuffle partition. The data grows about 10x after decompression and joins.
_INPUT_BYTES_PER_PARTITION = 64 * 2**20

# Above this limit, tracking and fetching many small shuffle blocks costs more than spilling.
_MAX_SHUFFLE_PARTITIONS = 100_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the job defaults. If ``master`` is omitted, the spark-submit value is used."""
    builder = SparkSession.builder.appName("feira").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    apply_defaults(spark, SQL_DEFAULTS)
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply each setting in ``defaults`` unless it is already set on the session."""
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the input size, unless it is already set on the session.

    Adaptive query execution coalesces small partitions but never splits oversized aggregation partitions.
    """
    num_partitions = min(
        input_bytes // _INPUT_BYTES_PER_PARTITION, _MAX_SHUFFLE_PARTITIONS
    )
    apply_defaults(
        spark,
        {
            "spark.sql.shuffle.partitions": str(
                max(num_partitions, spark.sparkContext.defaultParallelism)
            )
        },
    )
