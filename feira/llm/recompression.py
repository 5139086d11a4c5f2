"""Recompression (Jeż 2015): identical passages parse to identical symbols, except near their boundaries.

Steps alternate between compressing runs of one symbol and compressing pairs of a "left" symbol followed
by a "right" one. Symbol names and sides are content hashes, so all tasks agree on them without a shared
dictionary. Each symbol tracks its context, the span of words read to produce it: wherever that
context recurs, the same symbol is produced at the same offset.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from feira.llm.words import combine_hashes

# A symbol spanning this many words rarely repeats by chance, so longer symbols are no better as anchors.
_MIN_ANCHOR_WORDS = 8
# Each level shortens the sequence by a quarter. After this many, almost every window has a distinctive symbol.
_LEVELS = 8


class _Symbols(NamedTuple):
    """Symbols that represent the words ``start:stop`` and depend on the context ``seen_from:seen_to``.

    All four position arrays are non-decreasing within a text.
    """

    name: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    seen_from: np.ndarray
    seen_to: np.ndarray

    def take(self, indices: np.ndarray) -> _Symbols:
        return _Symbols(*(column[indices] for column in self))


def compute_window_anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return each sliding window's anchor: the hash of the top-ranked symbol whose context fits in that window.

    Identical windows get identical anchors regardless of position. Longer symbols rank first, then those with
    a shorter context, since more neighbouring windows share them.
    """
    n_windows = len(word_hashes) - window + 1
    if n_windows <= 0:
        return word_hashes[:0]
    symbols = _Symbols(*map(np.concatenate, zip(*_parse(word_hashes, window))))
    symbols = symbols.take(
        np.flatnonzero(symbols.seen_to - symbols.seen_from <= window)
    )
    # Windows are indexed by end position. Those containing a symbol's full context form a contiguous range.
    first_window = symbols.seen_to
    window_counts = window + 1 - (symbols.seen_to - symbols.seen_from)
    length = np.minimum(symbols.stop - symbols.start, _MIN_ANCHOR_WORDS).astype(
        np.int64
    )
    tiebreaker = (symbols.name >> np.uint64(48)).astype(np.int64)
    priority = (
        (length << 10 | np.minimum(window_counts, 1023)) << 16 | tiebreaker
    ) << 32 | np.arange(len(length))
    best = _range_maxima(
        first_window, window_counts, priority, len(word_hashes) + window + 1
    )
    return symbols.name[best[window : window + n_windows] & 0xFFFFFFFF]


def _parse(word_hashes: np.ndarray, window: int) -> Iterator[_Symbols]:
    """Yield the single-word symbols, then the symbols created by each compression step."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = _Symbols(word_hashes, positions, positions + 1, positions, positions + 1)
    yield symbols
    # Context outside the input is unknown, so these positions exclude symbols that depend on it from every window.
    sentinels = -window, len(word_hashes) + window
    for level in range(_LEVELS):
        symbols, runs = _compress_runs(symbols, word_hashes, sentinels)
        yield runs
        symbols, pairs = _compress_pairs(symbols, level, sentinels)
        yield pairs


def _compress_runs(
    symbols: _Symbols, word_hashes: np.ndarray, sentinels: tuple[int, int]
) -> tuple[_Symbols, _Symbols]:
    run_starts = np.flatnonzero(
        np.concatenate([[True], symbols.name[1:] != symbols.name[:-1]])
    )
    run_ends = np.append(run_starts[1:], len(symbols.name)) - 1
    name = symbols.name[run_starts]
    start = symbols.start[run_starts]
    stop = symbols.stop[run_ends]
    runs = np.flatnonzero(run_ends > run_starts)
    name[runs] = combine_hashes(
        name[runs], (run_ends[runs] - run_starts[runs]).astype(np.uint64)
    )
    # A run is maximal once both neighbours are known to differ from it, which usually takes one word of context.
    first_word = word_hashes[start]
    last_word = word_hashes[stop - 1]
    left_context = np.where(
        last_word[:-1] == last_word[1:], symbols.seen_from[run_ends[:-1]], start[1:] - 1
    )
    right_context = np.where(
        first_word[:-1] == first_word[1:],
        symbols.seen_to[run_starts[1:]],
        stop[:-1] + 1,
    )
    seen_from = np.minimum(
        symbols.seen_from[run_starts], np.insert(left_context, 0, sentinels[0])
    )
    seen_to = np.maximum(
        symbols.seen_to[run_ends],
        np.insert(right_context, len(right_context), sentinels[1]),
    )
    merged = _Symbols(name, start, stop, seen_from, seen_to)
    return merged, merged.take(runs)


def _compress_pairs(
    symbols: _Symbols, level: int, sentinels: tuple[int, int]
) -> tuple[_Symbols, _Symbols]:
    is_left = (symbols.name & np.uint64(1 << level)).astype(bool)
    # Pairing extends a left symbol's context to the next symbol, and a right symbol's to the previous one.
    left_context = np.insert(symbols.seen_from[:-1], 0, sentinels[0])
    right_context = np.insert(symbols.seen_to[1:], len(is_left) - 1, sentinels[1])
    seen_from = np.where(is_left, symbols.seen_from, left_context)
    seen_to = np.where(is_left, right_context, symbols.seen_to)
    is_second = np.concatenate([[False], is_left[:-1] & ~is_left[1:]])
    merged = symbols._replace(seen_from=seen_from, seen_to=seen_to).take(
        np.flatnonzero(~is_second)
    )
    second_idx = np.flatnonzero(is_second)
    pair_idx = second_idx - np.arange(1, len(second_idx) + 1)
    merged.name[pair_idx] = combine_hashes(
        merged.name[pair_idx], symbols.name[second_idx]
    )
    merged.stop[pair_idx], merged.seen_from[pair_idx] = (
        symbols.stop[second_idx],
        seen_from[second_idx],
    )
    return merged, merged.take(pair_idx)


def _range_maxima(
    starts: np.ndarray, lengths: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return, for each of ``size`` positions, the maximum value among the ranges that cover it.

    Uses a reverse sparse table, in which each range is covered by two blocks of 2**k positions.
    """
    levels = np.frexp(lengths.astype(np.float32))[1] - 1
    table = np.zeros((levels.max() + 1, size), np.int64)
    flat_starts = levels.astype(np.int64) * size + starts
    np.maximum.at(table.ravel(), flat_starts, values)
    np.maximum.at(table.ravel(), flat_starts + lengths - (1 << levels), values)
    for level in range(len(table) - 1, 0, -1):
        parents = table[level]
        children = table[level - 1]
        child_size = 1 << (level - 1)
        np.maximum(children, parents, out=children)
        np.maximum(
            children[child_size:], parents[:-child_size], out=children[child_size:]
        )
    return table[0]
