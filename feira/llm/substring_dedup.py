"""Substring deduplication: remove passages that already appear in an earlier document.

A window is ``window`` consecutive words of one document. It is *repeated* if the same sequence also occurs in
a document with a smaller ``doc_id``; repeats within one document do not count, and rows with a null id
are never compared. Recompression gives identical windows the same anchor symbol, and a *segment*, a run
of windows sharing an anchor, is shuffled as a single row. Windows are resolved in three stages, each on less data:

1. A segment whose anchor occurs in no other document contains no repeats.
2. A segment that exactly matches a segment of an earlier document is repeated in full.
3. The rest, mostly the boundaries of repeated passages, are compared window by window.

Passages are considered equal when both their 64-bit anchor and their 64-bit content hash match.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.llm.array_sums import Batches
from feira.llm.corpus import stepwise, select_clean_texts
from feira.llm.recompression import compute_window_anchors
from feira.llm.words import hash_spans, split_words, iter_text_chunks
from feira.operators.joins import salted_join
from feira.operators.parallelism import spread
from feira.sources.scratch import materialize

_SEGMENTS_SCHEMA = "doc_id long, start int, windows int, anchor long, content long"
_POSITION_COLUMNS = ["doc_id", "start"]
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
_WORD_AND_WHITESPACE = re.compile(rb"\S+\s*")


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove repeated windows, returning ``doc_id``, the cleaned ``text``, ``n_words`` and ``n_removed`` for every row.

    ``removed`` lists the deleted word index ranges. Each word is removed with its trailing whitespace,
    and all other formatting is preserved. Windows are compared on the original input, before any removal.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    texts = select_clean_texts(documents)
    with stepwise(documents.sparkSession) as persist_result:
        repeated = _find_repeated_segments(texts.filter("doc_id IS NOT NULL"), window)
        word_range = F.struct(
            "start", (F.col("start") + F.col("windows") + (window - 1)).alias("stop")
        )
        cuts = persist_result(
            repeated.groupBy("doc_id").agg(F.collect_list(word_range).alias("cuts"))
        )
    schema = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: int, stop: int>>"
    return texts.join(cuts, "doc_id", "left").mapInArrow(_apply_cuts, schema)


def _find_repeated_segments(texts: DataFrame, window: int) -> DataFrame:
    segments = materialize(
        spread(texts).mapInArrow(
            lambda batches: _extract_segments(batches, window), _SEGMENTS_SCHEMA
        )
    )
    anchors = segments.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
        (F.min("content") < F.max("content")).alias("varied"),
    )
    candidates = materialize(
        salted_join(
            segments,
            materialize(anchors.filter("shared")),
            ["anchor"],
            _POSITION_COLUMNS,
        )
    )
    candidates = materialize(_join_first_doc_id(candidates, "left"))
    # Every window of a fully repeated segment is also in its first occurrence, so only that one needs comparing.
    unresolved = candidates.filter("varied AND doc_id = coalesce(first_id, doc_id)")
    segments_by_doc = unresolved.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "windows", "anchor")).alias("segments")
    )
    unresolved_texts = texts.join(materialize(segments_by_doc), "doc_id")
    windows = materialize(
        unresolved_texts.mapInArrow(
            lambda batches: _split_into_windows(batches, window), _SEGMENTS_SCHEMA
        )
    )
    resolved = candidates.drop("shared", "varied").unionByName(
        _join_first_doc_id(windows, "inner")
    )
    return resolved.filter("doc_id > first_id")


def _join_first_doc_id(segments: DataFrame, how: str) -> DataFrame:
    """Join the earliest ``doc_id``, as ``first_id``, onto segments that occur in multiple documents."""
    id_bounds = F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last")
    doc_id_ranges = segments.groupBy("anchor", "content").agg(*id_bounds)
    shared = materialize(doc_id_ranges.filter("first_id < last").drop("last"))
    return salted_join(segments, shared, ["content", "anchor"], _POSITION_COLUMNS, how)


def _extract_segments(batches: Batches, window: int) -> Batches:
    # Parsing makes many passes over its arrays, so keep chunks small enough to fit in the CPU cache.
    for chunk in iter_text_chunks(batches, 2**19):
        words = split_words(chunk["text"])
        hashes = words.hashes()
        positions = np.flatnonzero(words.remaining() >= window)
        if not len(positions):
            continue
        anchors = compute_window_anchors(hashes, window)[positions]
        doc_idx = words.owners()[positions]
        run_starts = np.flatnonzero(
            np.concatenate(
                [[True], (anchors[1:] != anchors[:-1]) | (doc_idx[1:] != doc_idx[:-1])]
            )
        )
        starts = positions[run_starts]
        window_counts = np.diff(run_starts, append=len(positions))
        columns = {
            "doc_id": chunk["doc_id"].take(doc_idx[run_starts]),
            "start": (starts - words.bounds[doc_idx[run_starts]]).astype(np.int32),
            "windows": window_counts.astype(np.int32),
            "anchor": anchors[run_starts].view(np.int64),
            "content": hash_spans(
                hashes, starts, starts + window_counts + window - 1
            ).view(np.int64),
        }
        yield pa.record_batch(columns)


def _split_into_windows(batches: Batches, window: int) -> Batches:
    """Explode each text's ``segments`` into single-window segments."""
    for chunk in iter_text_chunks(batches):
        words = split_words(chunk["text"])
        starts, window_counts, anchors = (
            column.to_numpy() for column in chunk["segments"].flatten().flatten()
        )
        doc_idx = np.repeat(
            np.repeat(np.arange(len(chunk)), pc.list_value_length(chunk["segments"])),
            window_counts,
        )
        starts = np.repeat(
            starts - (np.cumsum(window_counts) - window_counts), window_counts
        ) + np.arange(len(doc_idx))
        positions = words.bounds[doc_idx] + starts
        columns = {
            "doc_id": chunk["doc_id"].take(doc_idx),
            "start": starts.astype(np.int32),
            "windows": np.ones(len(doc_idx), np.int32),
            "anchor": np.repeat(anchors, window_counts),
            "content": hash_spans(words.hashes(), positions, positions + window).view(
                np.int64
            ),
        }
        yield pa.record_batch(columns)


def _apply_cuts(batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches):
        texts, word_counts, removed = zip(
            *map(
                _remove_word_ranges,
                chunk["text"].cast(pa.binary()).to_pylist(),
                chunk["cuts"],
            )
        )
        columns = {
            "doc_id": chunk["doc_id"],
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "n_words": pa.array(word_counts, pa.int64()),
            "n_removed": [
                sum(stop - start for start, stop in spans) for spans in removed
            ],
            "removed": pa.array(removed, _SPANS_TYPE),
        }
        yield pa.record_batch(columns)


def _remove_word_ranges(
    text: bytes, cuts: pa.ListScalar
) -> tuple[bytes, int, list[tuple[int, int]]]:
    """Return the remaining text, the original word count, and ``cuts`` merged into disjoint ranges."""
    if not cuts.is_valid:
        return text, len(text.split()), []
    words = _WORD_AND_WHITESPACE.findall(text)
    starts, stops = (
        np.sort(np.minimum(column.to_numpy(), len(words)))
        for column in cuts.values.flatten()
    )
    gaps = starts[1:] > stops[:-1]
    starts, stops = (
        starts[np.append(True, gaps)].tolist(),
        stops[np.append(gaps, True)].tolist(),
    )
    retained_parts = (
        b"".join(words[begin:end])
        for begin, end in zip([0, *stops], [*starts, len(words)])
    )
    leading_whitespace = text[: len(text) - len(text.lstrip())]
    return (
        leading_whitespace + b"".join(retained_parts),
        len(words),
        list(zip(starts, stops)),
    )
