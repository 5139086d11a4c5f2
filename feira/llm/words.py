"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text a task processes at a time. Intermediate arrays are tens of times larger.
CHUNK_BYTES = 2**21


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in order. Hashes are stable across processes."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.codes)
        )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` of ``text`` each."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        split_points = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
        yield from (
            batch[start:stop]
            for start, stop in pairwise([0, *split_points, len(batch)])
            if stop > start
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. ``texts`` must not contain nulls."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    # Leading or trailing whitespace produces an empty token.
    empty_indices = np.flatnonzero(pc.binary_length(tokens.flatten()).to_numpy() == 0)
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    codes = np.delete(encoded.indices.to_numpy(), empty_indices)
    return TokenizedTexts(
        encoded.dictionary, codes, offsets - empty_indices.searchsorted(offsets)
    )


def combine_hashes(left: np.ndarray, right: np.ndarray | np.uint64) -> np.ndarray:
    """Hash ordered pairs of 64-bit values using the SplitMix64 multipliers."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed += right
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_ngrams(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash each word together with the words at the given ``offsets``, omitting incomplete trailing n-grams."""
    count = max(len(hashes) - max(offsets, default=0), 0)
    ngram_hashes = hashes[:count]
    for offset in offsets:
        ngram_hashes = combine_hashes(
            ngram_hashes + np.uint64(offset), hashes[offset : offset + count]
        )
    return ngram_hashes


def hash_spans(hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a hash of each span ``hashes[start:stop]``."""
    view = memoryview(hashes)
    spans = (view[start:stop] for start, stop in zip(starts.tolist(), stops.tolist()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, spans), np.uint64, len(starts))


def build_list_array(
    sizes: Sequence[int] | np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values
    )
