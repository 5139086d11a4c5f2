"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

Regex patterns match the standard formats. A character-level BiLSTM-CRF detects what they miss, such as a phone
number without a country code or an email address with the at sign spelled out. It runs on sliding windows with
50% overlap, and overlapping candidate spans are resolved across the whole text.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feira.llm import lstm_crf
from feira.llm.array_sums import Batches
from feira.llm.corpus import hash_sample, stepwise, select_clean_texts
from feira.llm.pii_patterns import (
    CUE_PATTERN,
    PII_KINDS,
    Span,
    is_plausible,
    pattern_spans,
    augment_example,
)
from feira.llm.words import iter_text_chunks
from feira.operators.parallelism import spread
from feira.sources.scratch import materialize

WINDOW_SIZE = 128
_STRIDE = WINDOW_SIZE // 2

# ASCII characters map to themselves, except that all digits map to "0". Non-ASCII characters share one symbol.
_UNKNOWN_SYMBOL = 127
_SYMBOL_LOOKUP = np.array(
    [ord("0") if chr(code).isdigit() else code for code in range(_UNKNOWN_SYMBOL + 1)],
    np.uint8,
)
# BIO tagging: tag 0 is outside any span, followed by a begin tag and an inside tag for each kind.
_NUM_TAGS = 1 + 2 * len(PII_KINDS)

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def generate_weak_labels(documents: DataFrame, num_variants: int = 2) -> DataFrame:
    """Generate training ``text`` and ``spans`` from unlabelled documents by augmenting regex matches.

    Each text matching ``CUE_PATTERN`` produces ``num_variants`` rows.
    """

    def label_partition(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            texts = (
                chunk["text"]
                .filter(pc.match_substring_regex(chunk["text"], CUE_PATTERN))
                .to_pylist()
            )
            rows = [
                augment_example(text, random.Random(f"{n}{text}"))
                for text in texts
                for n in range(num_variants)
            ]
            if rows:
                texts, spans = zip(*rows)
                yield pa.record_batch(
                    {"text": pa.array(texts), "spans": pa.array(spans, _SPANS_TYPE)}
                )

    return (
        select_clean_texts(documents)
        .select("text")
        .mapInArrow(label_partition, f"text string, spans {_SPANS_SCHEMA}")
    )


def fit_tagger(
    train_df: DataFrame,
    max_windows: int = 4096,
    steps: int = 400,
    hidden_size: int = 24,
    seed: int = 1,
) -> lstm_crf.Weights:
    """Train the tagger on a hash sample of at most ``max_windows`` windows matching ``CUE_PATTERN``.

    ``train_df`` must have ``text`` and ``spans`` columns; null ``spans`` are treated as empty.
    With no training data, the tagger learns to predict no spans.
    """

    def extract_windows(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            windows = [
                window
                for row in chunk.to_pylist()
                for window in _iter_tagged_windows(row["text"], row["spans"] or [])
            ]
            yield pa.record_batch({"window": pa.array(windows, pa.binary())})

    windows = (
        train_df.select("text", "spans")
        .filter("text IS NOT NULL")
        .mapInArrow(extract_windows, "window binary")
    )
    with stepwise(train_df.sparkSession):
        sample = sorted(
            hash_sample(
                materialize(windows.distinct()), max_windows, "window"
            ).collect()
        )
    rng = np.random.default_rng(seed)
    negative_example = rng.choice(_SYMBOL_LOOKUP, WINDOW_SIZE).tobytes() + bytes(
        WINDOW_SIZE
    )
    packed_windows = np.frombuffer(
        b"".join([negative_example, *(row.window for row in sample)]), np.uint8
    )
    symbols, tags = packed_windows.reshape(-1, 2, WINDOW_SIZE).transpose(1, 2, 0)
    return lstm_crf.train(
        lstm_crf.initialize_weights(len(_SYMBOL_LOOKUP), _NUM_TAGS, hidden_size, rng),
        symbols,
        tags,
        steps,
        rng,
    )


def find_personal_data(documents: DataFrame, tagger: lstm_crf.Weights) -> DataFrame:
    """Return each row's ``doc_id``, ``pattern_spans``, all ``spans``, and ``text`` with spans masked as ``[KIND]``.

    Spans are sorted by kind, then start offset. Tagger spans never overlap each other or a regex match, and any
    span shorter than half a window fits entirely within one. Empty texts have no spans. No shuffle is required.
    """
    broadcast_tagger = documents.sparkSession.sparkContext.broadcast(tagger)

    def detect_and_mask(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches, 2**23):
            has_cue = pc.match_substring_regex(chunk["text"], CUE_PATTERN)
            texts = chunk["text"].filter(has_cue).to_pylist()
            regex_spans = [pattern_spans(text) for text in texts]
            span_scores = propose_spans(
                tagger, texts, [find_candidate_windows(text) for text in texts]
            )
            spans = [
                resolve_span_overlaps(*sources)
                for sources in zip(regex_spans, span_scores)
            ]
            result_indices = np.where(has_cue, np.cumsum(has_cue), 0)
            columns = {
                "doc_id": chunk["doc_id"],
                "pattern_spans": pa.array([[], *regex_spans], _SPANS_TYPE).take(
                    result_indices
                ),
                "spans": pa.array([[], *spans], _SPANS_TYPE).take(result_indices),
                "text": pc.replace_with_mask(
                    chunk["text"],
                    has_cue,
                    pa.array(map(_mask_spans, texts, spans), pa.string()),
                ),
            }
            yield pa.record_batch(columns)

    schema = f"doc_id long, pattern_spans {_SPANS_SCHEMA}, spans {_SPANS_SCHEMA}, text string"
    return spread(select_clean_texts(documents)).mapInArrow(detect_and_mask, schema)


def find_candidate_windows(text: str) -> list[int]:
    """Return start offsets of windows matching ``CUE_PATTERN``. Others cannot yield a valid span and can be skipped."""
    stride_indices = {
        match.start() // _STRIDE for match in re.finditer(CUE_PATTERN, text)
    }
    return sorted(
        {
            (stride_idx - offset) * _STRIDE
            for stride_idx in stride_indices
            for offset in (0, 1)
        }
    )


def propose_spans(
    tagger: lstm_crf.Weights, texts: list[str], window_starts: list[Iterable[int]]
) -> list[dict[Span, float]]:
    """Return each text's valid candidate spans, with confidence scores summed over characters and windows."""
    span_scores: list[dict[Span, float]] = [{} for _ in texts]
    for batch in batched(
        (
            (text_idx, start)
            for text_idx, starts in enumerate(window_starts)
            for start in starts
        ),
        256,
    ):
        windows = _encode_symbols(
            "".join(
                _get_padded_window(texts[text_idx], start) for text_idx, start in batch
            )
        ).reshape(-1, WINDOW_SIZE)
        tags, confidence = (values.T for values in lstm_crf.decode(tagger, windows.T))
        kinds = (tags + 1) // 2
        is_continuation = (
            (kinds == np.roll(kinds, 1, axis=1))
            & (tags % 2 == 0)
            & (np.arange(WINDOW_SIZE) > 0)
        )
        rows, first_indices = np.nonzero((kinds > 0) & ~is_continuation)
        last_indices = np.nonzero((kinds > 0) & ~np.roll(is_continuation, -1, axis=1))[
            1
        ]
        for row, first, last in zip(
            rows.tolist(), first_indices.tolist(), last_indices.tolist()
        ):
            text_idx, start = batch[row]
            span = Span(
                PII_KINDS[kinds[row, first] - 1], start + first, start + last + 1
            )
            # Skip spans at a window boundary, which may be truncated. They lie mid-window in the adjacent one.
            if (
                0 < first
                and last < WINDOW_SIZE - 1
                and _is_valid_span(texts[text_idx], span)
            ):
                span_scores[text_idx][span] = span_scores[text_idx].get(
                    span, 0
                ) + float(confidence[row, first : last + 1].sum())
    return span_scores


def resolve_span_overlaps(
    fixed_spans: list[Span], span_scores: dict[Span, float]
) -> list[Span]:
    """Return ``fixed_spans`` plus the highest-scoring set of disjoint candidates (weighted interval scheduling)."""
    covered_positions = {
        position for span in fixed_spans for position in range(span.start, span.end)
    }
    candidates = [
        span
        for span in span_scores
        if covered_positions.isdisjoint(range(span.start, span.end))
    ]
    candidates.sort(key=lambda span: (span.end, span))
    predecessors = [
        bisect_right(candidates, span.start, key=lambda other: other.end)
        for span in candidates
    ]
    best_scores = [0.0]
    for span, predecessor in zip(candidates, predecessors):
        best_scores.append(
            max(best_scores[-1], best_scores[predecessor] + span_scores[span])
        )
    selected, num_remaining = [], len(candidates)
    while num_remaining:
        if best_scores[num_remaining] > best_scores[num_remaining - 1]:
            selected.append(candidates[num_remaining - 1])
            num_remaining = predecessors[num_remaining - 1]
        else:
            num_remaining -= 1
    return sorted(
        [*fixed_spans, *selected],
        key=lambda span: (PII_KINDS.index(span.kind), span.start),
    )


def _get_padded_window(text: str, start: int) -> str:
    """Return the window at ``start``, padded with newlines where it extends beyond the text."""
    return ("\n" * -start + text[max(start, 0) : start + WINDOW_SIZE]).ljust(
        WINDOW_SIZE, "\n"
    )


def _encode_symbols(text: str) -> np.ndarray:
    return _SYMBOL_LOOKUP[
        np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), _UNKNOWN_SYMBOL)
    ]


def _iter_tagged_windows(text: str, spans: list[dict]) -> Iterator[bytes]:
    tags = np.zeros(_STRIDE + len(text) + WINDOW_SIZE, np.uint8)
    for span in spans:
        start = _STRIDE + span["start"]
        end = _STRIDE + span["end"]
        begin_tag = 1 + 2 * PII_KINDS.index(span["kind"])
        tags[start:end] = begin_tag + 1
        tags[start : start + 1] = begin_tag
    for start in find_candidate_windows(text):
        yield _encode_symbols(_get_padded_window(text, start)).tobytes() + tags[
            _STRIDE + start :
        ][:WINDOW_SIZE].tobytes()


def _is_valid_span(text: str, span: Span) -> bool:
    """Check that the span is in bounds, is plausible for its kind and is not part of a longer word or number."""
    if span.start < 0 or span.end > len(text):
        return False
    adjacent_chars = (
        text[max(span.start - 1, 0) : span.start] + text[span.end : span.end + 1]
    )
    return not re.search("[A-Za-z0-9]", adjacent_chars) and is_plausible(
        span.kind, text[span.start : span.end]
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
