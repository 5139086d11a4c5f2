"""Byte-level BPE over a corpus: encode text to token ids and decode token ids to text."""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.llm.array_sums import Batches
from feira.llm.bpe_transducer import MergeTransducer
from feira.llm.corpus import select_clean_texts
from feira.llm.utf8 import Utf8StreamDecoder
from feira.llm.words import build_list_array, iter_text_chunks
from feira.operators.parallelism import spread

# Pre-tokenization pattern for GPT-2-style vocabularies: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and (on the last line) digits added after Unicode 16.0. tiktoken treats them as unassigned, so
# pre-tokenization must do the same to produce matching ids.
_NEWER_CHARACTERS = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1"
    "\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011df1\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff3"
    "\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191"
    "\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    "\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5"
    "\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e"
    "\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
    "\U00011de0-\U00011de9\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ff4-\U00016ff6]"
)
_NONCHARACTER = "\uffff"

# Size limit for each worker's token id cache, measured in total characters of cached pieces.
_MAX_CACHED_CHARACTERS = 2**21


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a mapping of token bytes to id from a local file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(fields[0]): int(fields[1])
            for fields in map(bytes.split, lines)
            if fields
        }


def encode_documents(
    documents_df: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, without a shuffle. Empty text yields an empty array.

    Each match of ``pattern`` is encoded independently, and special tokens are treated as ordinary text.
    Letter and digit classes follow Unicode 16.0.
    """
    broadcast_state = documents_df.sparkSession.sparkContext.broadcast(
        {"ranks": dict(ranks)}
    )

    def encode_batches(batches: Batches) -> Batches:
        # Workers cache broadcast values between tasks, so later tasks reuse the transitions built so far.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = _PackedIdCache(
                MergeTransducer(broadcast_state.value["ranks"])
            )
        splitter = regex.compile(pattern)
        get_packed_ids = broadcast_state.value["encoder"].__getitem__
        for chunk in iter_text_chunks(batches):
            packed_docs = [
                b"".join(map(get_packed_ids, pieces))
                for pieces in _pretokenize(chunk["text"], splitter)
            ]
            ids = np.frombuffer(b"".join(packed_docs), np.int32)
            token_counts = [
                len(packed_doc) // ids.itemsize for packed_doc in packed_docs
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "token_ids": build_list_array(token_counts, ids),
                }
            )

    return spread(select_clean_texts(documents_df)).mapInArrow(
        encode_batches, "doc_id long, token_ids array<int>"
    )


def decode_documents(
    encoded_df: DataFrame, ranks: Mapping[bytes, int], step_tokens: int = 4096
) -> DataFrame:
    """Replace the ``token_ids`` column with ``text``, decoding ``step_tokens`` tokens at a time.

    A null array decodes to an empty string. Null ids, unknown ids and invalid UTF-8 decode to U+FFFD.
    """
    bytes_by_id = {rank: token for token, rank in ranks.items()}
    unknown_id = max(bytes_by_id) + 1
    vocab = [
        bytes_by_id.get(rank, "\N{REPLACEMENT CHARACTER}".encode())
        for rank in range(unknown_id + 1)
    ]
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(
        pa.array(vocab, pa.binary())
    )

    def decode_ids(ids: pa.Array) -> str:
        decoder, parts = Utf8StreamDecoder(), []
        ids = (ids.fill_null(unknown_id) if ids.null_count else ids).to_numpy()
        for start in range(0, len(ids), step_tokens):
            chunk_ids = ids[start : start + step_tokens]
            tokens = broadcast_vocab.value.take(
                np.where(
                    (chunk_ids < 0) | (chunk_ids > unknown_id), unknown_id, chunk_ids
                )
            )
            parts.append(
                decoder.feed(
                    tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
                )
            )
        return "".join(parts) + decoder.close()

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in pa.Table.from_batches([batch]).to_batches(max_chunksize=256):
                texts = [
                    decode_ids(ids.values) if ids.is_valid else ""
                    for ids in chunk["token_ids"]
                ]
                yield chunk.drop_columns("token_ids").append_column(
                    "text", pa.array(texts, pa.string())
                )

    df = encoded_df.drop("text").withColumn(
        "token_ids", F.col("token_ids").cast("array<int>")
    )
    return df.mapInArrow(
        decode_batches,
        df.drop("token_ids").withColumn("text", F.lit(None).cast("string")).schema,
    )


def _pretokenize(texts: pa.Array, splitter: regex.Pattern) -> Iterator[list[str]]:
    """Yield the list of ``splitter`` matches for each text."""
    for text, has_newer_chars in zip(
        texts.to_pylist(),
        pc.match_substring_regex(texts, _NEWER_CHARACTERS).to_pylist(),
    ):
        if has_newer_chars:
            matches = splitter.finditer(
                regex.sub(_NEWER_CHARACTERS, _NONCHARACTER, text)
            )
            yield [text[match.start() : match.end()] for match in matches]
        else:
            yield splitter.findall(text)


class _PackedIdCache(dict):
    """Caches each piece's token ids as packed 32-bit integers. Most pieces repeat, so few need the transducer."""

    def __init__(self, transducer: MergeTransducer):
        self._transducer, self._characters = transducer, 0

    def __missing__(self, piece: str) -> bytes:
        if self._characters > _MAX_CACHED_CHARACTERS:
            self.clear()
            self._characters = 0
        self._characters += len(piece)
        return self.setdefault(
            piece, array("i", self._transducer.encode(piece.encode())).tobytes()
        )
