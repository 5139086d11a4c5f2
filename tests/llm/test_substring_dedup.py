import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from feira.llm import queries, queries_sql
from feira.llm.recompression import compute_window_anchors
from feira.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    run_corpus_sql,
    generate_words,
    split_words,
)
from tests.support import assert_same_rows

# Small-alphabet sequences with runs and periodic repeats, the hard cases for locally consistent parsing.
REPETITIVE_SEQUENCES = st.lists(
    st.tuples(st.lists(st.integers(0, 3), max_size=4), st.integers(1, 12)), max_size=12
).map(
    lambda parts: [symbol for pattern, repeats in parts for symbol in pattern * repeats]
)


@settings(deadline=None)
@example([0, 2, 3, 0] * 4 + [0, 0, 2, 1] * 3, 20, 98)
@given(REPETITIVE_SEQUENCES, st.sampled_from([1, 2, 7, 20, 50]), st.integers(0, 99))
def test_window_anchor_is_independent_of_surrounding_text(symbols, window, seed):
    word_hashes = np.random.default_rng(seed).integers(
        2**64, size=4, dtype=np.uint64
    )[np.array(symbols, int)]
    expected = [
        compute_window_anchors(word_hashes[n : n + window], window)[0]
        for n in range(0, len(word_hashes) - window + 1, 5)
    ]
    assert compute_window_anchors(word_hashes, window)[::5].tolist() == expected


def test_most_adjacent_windows_share_an_anchor():
    anchors = compute_window_anchors(
        np.random.default_rng(1).integers(2**64, size=20_000, dtype=np.uint64), 50
    )
    assert np.mean(anchors[1:] != anchors[:-1]) < 0.06


def test_query_matches_sql(spark, sample):
    assert_same_rows(
        queries.repeated_passages(spark, sample),
        run_corpus_sql(sample, queries_sql.REPEATED_PASSAGES_SQL),
    )


@pytest.mark.parametrize("window", [50, 3])
def test_matches_brute_force(spark, window):
    rng = random.Random(4)
    sources = [
        generate_words(rng, 400),
        ["same"] * 200,
        ["a", "b", "c"] * 70,
        generate_words(rng, 300, vocabulary=3),
    ]
    rows = list(EDGE_CASE_ROWS)
    for doc_id in rng.sample(range(1000), 150):
        words = []
        for source in rng.choices(sources, k=3):
            start = rng.randrange(len(source))
            words += source[
                start : start + rng.choice([49, 50, 51, 130])
            ] + generate_words(rng, rng.randrange(9), "x")
        rows.append(
            (doc_id, "".join(word + rng.choice(["\n", " ", " \t"]) for word in words))
        )
    rows += [rows[-1], (None, rows[-2][1]), (2**62 + 1, EDGE_CASE_ROWS[-1][1][999:])]

    first_doc_by_ngram, expected = {}, Counter()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        words, removed_indices = split_words(text), set()
        for n in range(len(words) - window + 1 if doc_id is not None else 0):
            if (
                first_doc_by_ngram.setdefault(" ".join(words[n : n + window]), doc_id)
                < doc_id
            ):
                removed_indices.update(range(n, n + window))
        expected[
            doc_id,
            len(words),
            len(removed_indices),
            " ".join(w for n, w in enumerate(words) if n not in removed_indices),
        ] += 1
    cleaned = remove_repeated_passages(make_corpus(spark, rows), window).collect()
    assert (
        Counter(
            (r.doc_id, r.n_words, r.n_removed, " ".join(split_words(r.text)))
            for r in cleaned
        )
        == expected
    )


def test_preserves_whitespace_in_remaining_text(spark):
    documents = make_corpus(spark, [(1, "a b c a b c"), (2, " x\n\na\tb c y  z")])
    cleaned = remove_repeated_passages(documents, 3).orderBy("doc_id")
    assert [(row.text, row.removed) for row in cleaned.collect()] == [
        ("a b c a b c", []),
        (" x\n\ny  z", [(1, 4)]),
    ]


def test_empty_input(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).collect() == []
