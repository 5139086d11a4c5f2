"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from feira.functions.formulas import aliased_exprs
from feira.operators.parallelism import get_partition_count
from feira.sources.filesystem import FileSystem

# Tables with more files than this are assumed too large to broadcast, without checking file sizes.
_MAX_FILES_TO_MEASURE = 256


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a summary with one row per key back onto ``rows`` using null-safe equality.

    Adaptive execution splits a skewed key only if both inputs come directly from a shuffle. A regular
    join would reuse the partitioning of the summary's aggregation, preventing that. A null-safe join
    partitions by different expressions, so both sides are shuffled and the skewed key can be split.
    """
    aliases = {key: f"summary_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(summary.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    how: str = "inner",
    slice_rows: int = 64,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``rows`` to distribute them across tasks.

    A key is hot if it would fill over a quarter of an average task, so the broadcast hot key table has at most
    four keys per task. Hot rows are salted by a hash of ``row_id``, and the matching ``lookup`` rows are
    replicated per salt. Hot keys are detected from a one-in-``slice_rows`` sample of ``rows``, or of ``counted``,
    a table with the same keys that is cheaper to read. Sampling affects only partitioning, never the result.
    Salting is skipped if ``lookup`` is small enough for Spark to broadcast.
    """
    if _is_below_broadcast_threshold(lookup):
        return rows.join(lookup, list(keys), how)
    keys = list(keys)
    max_salts = 4 * get_partition_count(rows.sparkSession)
    row_hash = F.xxhash64(*keys, *row_id)
    sample = (rows if counted is None else counted).where(
        F.pmod(row_hash, slice_rows) == 0
    )
    counts = sample.groupBy(*keys).agg(F.count("*").alias("_slices"))
    skew_threshold = F.greatest(
        counts.agg(F.sum("_slices")).scalar() / max_salts, F.lit(1)
    )
    hot_keys = F.broadcast(
        counts.where(F.col("_slices") > skew_threshold).withColumn(
            "_slices", F.least("_slices", F.lit(max_salts))
        )
    )
    num_salts = F.coalesce("_slices", F.lit(1))
    salted = rows.join(hot_keys, keys, "left").withColumn(
        "_slice", F.pmod(F.xxhash64(row_hash), num_salts)
    )
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_slices")
        .join(replicated.drop("_slices"), [*keys, "_slice"], how)
        .drop("_slice")
    )


def salted_cogroup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    slice_rows: int,
    few_keys: bool = False,
) -> PandasCogroupedOps:
    """Cogroup ``rows`` with ``lookup``, limiting each group to roughly ``slice_rows`` rows.

    Keys with more rows are salted by a hash of ``row_id``. The matching ``lookup`` rows are replicated
    per salt, so their number per key must be bounded. ``rows`` is read twice.
    With ``few_keys``, the salt count per key is broadcast, which saves a shuffle of both sides.
    """
    salt_counts = rows.groupBy(*keys).agg(
        *aliased_exprs(slices=f"ceil(count(*) / {slice_rows:d})")
    )
    if few_keys:
        salt_counts = F.broadcast(salt_counts)
    salted = join_summary(rows, salt_counts, keys).select(
        "*", *aliased_exprs(slice=f"pmod(xxhash64({', '.join(row_id)}), slices)")
    )
    replicated = join_summary(lookup, salt_counts, keys, "inner").select(
        "*", *aliased_exprs(slice="explode(sequence(0, slices - 1))")
    )
    # Groups are few and large, so extra partitions reduce the chance of two hashing to the same task.
    num_partitions = max(
        get_partition_count(rows.sparkSession),
        4 * rows.sparkSession.sparkContext.defaultParallelism,
    )
    left, right = (
        side.drop("slices")
        .repartition(num_partitions, *keys, "slice")
        .groupBy(*keys, "slice")
        for side in (salted, replicated)
    )
    return left.cogroup(right)


def _is_below_broadcast_threshold(df: DataFrame) -> bool:
    spark, files = df.sparkSession, df.inputFiles()
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"(-?\d+)([kmgt]?)", setting.lower()).groups()
    threshold = int(number) * 1024 ** " kmgt".index(unit)
    cumulative_sizes = accumulate(
        FileSystem(spark, file).size(unquote(file)) for file in files
    )
    return 0 < len(files) <= _MAX_FILES_TO_MEASURE and all(
        total <= threshold for total in cumulative_sizes
    )
