"""Shared Spark utilities for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.sources.scratch import materialize, scratch_scope

WHITE_SPACE = " \t\n\x0b\x0c\r"

_STEP_SETTINGS = {
    # Limit a multi-step job's disk usage to that of its largest step instead of the sum of all steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: each is copied several times off-heap during transfer to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def select_clean_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string and invalid UTF-8 with U+FFFD."""
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    return documents.select(F.col("doc_id").cast("long"), text.alias("text"))


def exclude_doc_ids(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` whose ``doc_id`` is not in ``rejected``, preserving all columns."""
    rejected_ids = rejected.select(F.col("doc_id").alias("gone_id"))
    return documents.join(
        rejected_ids, documents["doc_id"] == rejected_ids["gone_id"], "left_anti"
    )


def hash_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Materialize the ``max_rows`` rows with the lowest hash of ``keys``.

    A prefilter limits the rows gathered in one task to about twice ``max_rows``.
    """
    hash_fraction = F.shiftrightunsigned(F.xxhash64(*keys), 11) / 2**53
    candidates = df.filter(hash_fraction * df.count() < 2 * max_rows + 100)
    return materialize(candidates.orderBy(hash_fraction, *keys).limit(max_rows))


@contextmanager
def stepwise(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``scratch_scope`` with small Arrow batches and shuffle file cleanup after each materialized step."""
    previous_conf = {name: spark.conf.get(name) for name in _STEP_SETTINGS}
    try:
        for name, value in _STEP_SETTINGS.items():
            spark.conf.set(name, value)
        with scratch_scope(spark) as retain:
            yield retain
    finally:
        for name, value in previous_conf.items():
            spark.conf.set(name, value)
