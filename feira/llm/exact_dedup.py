"""Exact deduplication that avoids skew by keeping the largest duplicate groups out of the shuffle.

Texts are duplicates if they are identical after removing ASCII whitespace, so all blank and null texts are
duplicates. Each group's canonical row is the one with the most code points, with ties broken by the smallest
``doc_id`` (nulls last). A Misra-Gries summary identifies frequent digests. Their canonical rows are computed
exactly and broadcast, so their duplicates are resolved map-side and no large group is shuffled by digest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.llm.corpus import WHITE_SPACE
from feira.operators.parallelism import get_partition_count
from feira.sources.scratch import materialize, scratch_scope


def find_exact_duplicates(
    documents: DataFrame, counters: int | None = None
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the binary SHA-256 ``digest`` for every row.

    Identical rows each count towards ``group_size`` and get the same ``kept`` value. Digests covering more than
    ``1 / counters`` of the rows are not shuffled; the default is four counters per shuffle partition.
    """
    digests = materialize(documents.select("doc_id", *_digest_and_sort_key()))
    frequent_groups = F.broadcast(
        materialize(_aggregate_frequent_duplicates(digests, counters))
    )
    digest_window = Window.partitionBy("digest")
    infrequent_rows = digests.join(frequent_groups, "digest", "left_anti").withColumns(
        {
            "winner": F.min("standing").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    annotated = digests.join(frequent_groups, "digest").unionByName(infrequent_rows)
    return annotated.selectExpr(
        "doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "standing = winner AS kept",
        "digest",
    )


def drop_exact_duplicates(
    documents: DataFrame, counters: int | None = None
) -> DataFrame:
    """Return one row per distinct text, preserving all columns. Fully identical rows are also deduplicated."""
    rows = documents.select(F.struct("*").alias("row"), *_digest_and_sort_key())
    with scratch_scope(documents.sparkSession) as retain:
        frequent_groups = F.broadcast(
            retain(
                _aggregate_frequent_duplicates(materialize(rows.drop("row")), counters)
            )
        )
    candidates = rows.join(frequent_groups, "digest", "left").filter(
        "winner IS NULL OR standing = winner"
    )
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("standing"))
    return (
        candidates.select("row", row_number.alias("place"))
        .filter("place = 1")
        .select("row.*")
    )


def find_frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Return at most ``2 * counters + 1`` digests, including all that cover over ``1 / (counters + 1)`` of the rows.

    ``digests`` should be materialized. Each task builds a Misra-Gries summary of up to ``2 * counters + 1`` entries.
    The merged summaries undercount by at most half the frequency threshold, so frequent digests still exceed half of it.
    """
    capacity = 2 * counters + 1

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = pa.schema({"digest": pa.binary(), "count": pa.int64()}).empty_table()
        for batch in batches:
            batch_counts = pa.table(
                [batch["digest"], np.ones(len(batch), np.int64)], schema=summary.schema
            )
            merged = pa.concat_tables([summary, batch_counts]).group_by(
                "digest", use_threads=False
            )
            merged = merged.aggregate([("count", "sum")])
            counts = merged["count_sum"].to_numpy()
            if len(counts) > capacity:
                counts = counts - np.partition(counts, -capacity - 1)[-capacity - 1]
            summary = pa.table(
                [merged["digest"], counts], schema=summary.schema
            ).filter(counts > 0)
        yield from summary.to_batches()

    summaries = digests.select("digest").mapInArrow(
        summarize_partition, "digest binary, count long"
    )
    merged = summaries.groupBy("digest").agg(F.sum("count").alias("count"))
    return merged.filter(F.col("count") > digests.count() / (capacity + 1)).select(
        "digest"
    )


def _digest_and_sort_key() -> tuple[Column, Column]:
    """Return the text digest and a sort key that orders the canonical row first."""
    text = F.coalesce("text", F.lit(""))
    normalized_text = reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text
    )
    sort_key = F.struct(
        (-F.length(text)).alias("brevity"),
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
    )
    return F.unhex(F.sha2(normalized_text, 256)).alias("digest"), sort_key.alias(
        "standing"
    )


def _aggregate_frequent_duplicates(
    digests: DataFrame, counters: int | None
) -> DataFrame:
    candidates = find_frequent_digests(
        digests, counters or 4 * get_partition_count(digests.sparkSession)
    )
    groups = digests.join(F.broadcast(candidates), "digest").groupBy("digest")
    return groups.agg(
        F.min("standing").alias("winner"), F.count("*").alias("group_size")
    ).filter("group_size > 1")
