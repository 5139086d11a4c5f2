import codecs
import hashlib
import random
from collections import Counter
from itertools import batched

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from feira.llm import queries
from feira.llm.bpe import SPLIT_PATTERN, decode_documents, encode_documents
from feira.llm.bpe_transducer import MergeTransducer
from feira.llm.utf8 import Utf8StreamDecoder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    run_corpus_sql,
    collect_row_counts,
)


@pytest.fixture(scope="module")
def ranks():
    return queries.load_multilingual_ranks()


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_query_matches_tiktoken(spark, sample, ranks):
    encode = make_tiktoken_encoder(ranks)
    expected = Counter()
    for row in run_corpus_sql(sample, "SELECT doc_id, text FROM documents"):
        ids = encode(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        expected[row["doc_id"], len(ids), *digests] += 1
    assert collect_row_counts(queries.bpe_round_trip(spark, sample)) == expected


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks):
    chars = map(chr, [*range(0x800), *range(0x2000, 0x2070), 0x3000])
    unicode_text = "".join(f"{char}{char} a{char}1" for char in chars)
    texts = [
        unicode_text,
        "<|endoftext|> it's I'LL",
        "a" * 5000,
        " " * 3000 + "x",
        "=-" * 999,
        "日本語のテキスト" * 40,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    encode = make_tiktoken_encoder(ranks)
    encoded = encode_documents(make_corpus(spark, rows), ranks)
    assert Counter((n, *ids) for n, ids in encoded.collect()) == Counter(
        (n, *encode(text or "")) for n, text in rows
    )
    assert collect_row_counts(
        decode_documents(encoded, ranks, step_tokens=7)
    ) == Counter((n, text or "") for n, text in rows)


def test_whitespace_pretokenization_matches_tiktoken(spark, ranks):
    rng = random.Random(2)
    encode = make_tiktoken_encoder(ranks)
    chars = [*filter(str.isspace, map(chr, range(0x3001))), *" " * 20, *"as'1.«€é" * 3]
    texts = ["".join(rng.choices(chars, k=rng.randrange(12))) for _ in range(5000)]
    for batch in (texts, ["", ""], [" "]):
        encoded = encode_documents(make_corpus(spark, list(enumerate(batch))), ranks)
        assert dict(encoded.collect()) == dict(enumerate(map(encode, batch)))


def test_pretokenization_matches_tiktoken_for_all_code_points(spark):
    # In this vocabulary "a" and "1" merge with any following byte, so the IDs reveal pre-token boundaries.
    single_bytes = [bytes([byte]) for byte in range(256)]
    ranks = {
        token: rank
        for rank, token in enumerate(
            prefix + byte for prefix in (b"", b"a", b"1") for byte in single_bytes
        )
    }
    chars = (
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = [
        "".join(f"a{char}1{char}" for char in batch) for batch in batched(chars, 256)
    ]
    encoded = (
        encode_documents(make_corpus(spark, list(enumerate(texts))), ranks)
        .toArrow()
        .sort_by("doc_id")
    )
    pairs = zip(
        encoded["token_ids"], map(make_tiktoken_encoder(ranks), texts), strict=True
    )
    assert [
        n
        for n, (ids, expected) in enumerate(pairs)
        if ids.values.to_numpy().tolist() != expected
    ] == []


@settings(deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True),
    st.lists(st.text("abc", min_size=1), max_size=8),
)
def test_transducer_respects_merge_order_with_small_transition_cache(tokens, pieces):
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([n]) for n in range(256)), *map(str.encode, tokens)]
        )
    }
    transducer = MergeTransducer(ranks, max_transitions=5)
    encode = make_tiktoken_encoder(ranks)
    assert [transducer.encode(piece.encode()) for piece in pieces] == list(
        map(encode, pieces)
    )


def test_transducer_lookahead_is_bounded(ranks):
    transducer = MergeTransducer(ranks)
    max_token_length = max(map(len, ranks))
    for piece in (
        b"a" * 3000,
        b"." * 3000,
        bytes(random.Random(1).choices(b"thering", k=3000)),
    ):
        state = b""
        for byte in piece:
            _, state = transducer.step(state, byte)
            assert len(state) <= 2 * max_token_length


EDGE_BYTES = [0x41, 0x80, 0x9F, 0xA0, 0xC0, 0xC3, 0xE0, 0xED, 0xF0, 0xF4, 0xFF]


@given(st.lists(st.lists(st.sampled_from(EDGE_BYTES)).map(bytes)))
def test_stream_decoder_matches_bytes_decode(chunks):
    decoder = Utf8StreamDecoder()
    assert "".join(map(decoder.feed, chunks)) + decoder.close() == b"".join(
        chunks
    ).decode(errors="replace")


def test_stream_decoder_emits_each_character_on_its_last_byte():
    single_bytes = [bytes([byte]) for byte in "aé€\U0001f44d".encode()]
    assert list(map(Utf8StreamDecoder().feed, single_bytes)) == list(
        map(codecs.getincrementaldecoder("utf-8")().decode, single_bytes)
    )


def test_invalid_token_ids_decode_to_replacement_characters(spark, ranks):
    rows = [(1, None), (2, []), (3, [None, -1, 10**8, ranks[b"a"], ranks[b"\xc3"]])]
    decoded = decode_documents(
        spark.createDataFrame(rows, "doc_id long, token_ids array<long>"), ranks
    )
    assert dict(decoded.collect()) == {1: "", 2: "", 3: "���a�"}


def test_empty_input(spark, ranks):
    assert (
        decode_documents(
            encode_documents(make_corpus(spark, []), ranks), ranks
        ).collect()
        == []
    )
