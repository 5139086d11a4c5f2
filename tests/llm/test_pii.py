"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import hashlib
import random
import re
import time
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from feira.llm import lstm_crf, pii, queries
from feira.llm.pii_patterns import PII_KINDS, Span, pattern_spans
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    run_corpus_sql,
    collect_row_counts,
)


def find_reference_spans(text):
    """Find PII spans with a minimal reference implementation of the regexes and their validators."""

    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(digits):
        return (
            sum(digits[-1::-2]) + sum(2 * n - 9 * (n > 4) for n in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


FRAGMENTS = [
    *"a_@.-+ (é",
    "1",
    "256",
    "0.0.",
    "4111111111111111",
    "b@c.d",
    "+44 20 7946",
]


@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_patterns_find_leftmost_matches(text):
    assert pattern_spans(text) == find_reference_spans(text)


def test_long_digit_runs_are_scanned_in_linear_time():
    start = time.process_time()
    assert pattern_spans("@ " + "1" * 300_000 + " 1." + "9" * 9000 + ".1.1") == []
    assert time.process_time() - start < 5


def make_small_network():
    rng = np.random.default_rng(1)
    shapes = {
        name: values.shape
        for name, values in lstm_crf.initialize_weights(4, 3, 2, rng).items()
    }
    weights = {name: rng.normal(0, 0.8, shape) for name, shape in shapes.items()}
    return weights, rng.integers(4, size=(4, 2)), rng.integers(3, size=(4, 2))


def test_gradients_match_finite_differences():
    weights, windows, tags = make_small_network()
    for name, gradient in lstm_crf.loss_and_gradients(weights, windows, tags)[
        1
    ].items():
        loss = lambda delta: lstm_crf.loss_and_gradients(
            {**weights, name: weights[name] + delta}, windows, tags
        )[0]
        deltas = 1e-6 * np.eye(gradient.size).reshape(-1, *gradient.shape)
        np.testing.assert_allclose(
            gradient.ravel(), [(loss(d) - loss(-d)) / 2e-6 for d in deltas], atol=1e-6
        )


def test_decode_returns_most_likely_tag_sequence():
    weights, windows, _ = make_small_network()
    tag_sequences = np.array(list(product(range(3), repeat=4)))
    probs = np.exp(
        [
            -lstm_crf.loss_and_gradients(weights, windows[:, :1], tags[:, None])[0]
            for tags in tag_sequences
        ]
    )
    tags, confidence = lstm_crf.decode(weights, windows)
    assert (
        probs.sum() == pytest.approx(1)
        and tags[:, 0].tolist() == tag_sequences[probs.argmax()].tolist()
    )
    np.testing.assert_allclose(confidence[:, 0], probs @ (tag_sequences == tags[:, 0]))


def test_overlap_resolution_keeps_fixed_spans_and_maximizes_total_score():
    fixed_spans = [Span("phone", 30, 40)]
    candidates = {
        Span("card", 0, 20): 15.0,
        Span("ip", 0, 10): 9.0,
        Span("ip", 10, 22): 9.0,
        Span("email", 25, 35): 99.0,
    }
    assert pii.resolve_span_overlaps(fixed_spans, candidates) == [
        ("ip", 0, 10),
        ("ip", 10, 22),
        ("phone", 30, 40),
    ]


@pytest.fixture(scope="module")
def tagger(spark, data_folder):
    return pii.fit_tagger(
        pii.generate_weak_labels(
            spark.read.parquet(f"{data_folder}/sf0.1/documents.parquet")
        )
    )


def test_tagger_masks_alternative_formats_across_window_offsets(spark, tagger):
    expected = {
        "kirsa.19 [at] mail2 [dot] example [dot] com": "[EMAIL]",
        "10[.]220[.]31[.]142": "[IP]",
        "4111.1111.1111.1111": "[CARD]",
        "(415) 555-0134": "[PHONE]",
        "415-555-0134": "[PHONE]",
        "+1 415 555 0134": "[PHONE]",
        "+1 (415) 555-0134 4111111111111111": "[PHONE] [CARD]",
        "4111111111111111 10.220.31.142": "[CARD] [IP]",
        "1987-11-23 14:35:42": "1987-11-23 14:35:42",
        "4111.1111.1111.1112": "4111.1111.1111.1112",
    }
    filler = "the rest of it is on thé other \U0001f44d side and so " * 9
    cases = list(product(expected, range(0, 140, 7)))
    rows = [
        (n, f"{filler[:offset]} {value} {filler}")
        for n, (value, offset) in enumerate(cases)
    ]
    result = pii.find_personal_data(make_corpus(spark, rows), tagger)
    masked = dict(result.select("doc_id", "text").collect())
    correct_counts = Counter(
        v
        for n, (v, offset) in enumerate(cases)
        if masked[n] == f"{filler[:offset]} {expected[v]} {filler}"
    )
    assert all(correct_counts[value] >= 18 for value in expected), correct_counts


def test_skipping_non_candidate_windows_does_not_change_spans(tagger):
    rng = random.Random(9)
    text = " ".join(
        rng.choices(
            ["(415) 555-0134", "bo(at)mail.example.com", "plain words " * 15], k=60
        )
    )
    all_windows = range(-pii.WINDOW_SIZE // 2, len(text), pii.WINDOW_SIZE // 2)
    result, expected = pii.propose_spans(
        tagger, [text, text], [pii.find_candidate_windows(text), all_windows]
    )
    assert result and result == pytest.approx(expected, rel=1e-4)


def test_query_returns_all_pattern_spans_without_false_positives(spark, sample):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, sample).collect()
    }
    for document in run_corpus_sql(sample, "SELECT doc_id, text FROM documents"):
        row, spans = rows_by_id.pop(document["doc_id"]), find_reference_spans(
            document["text"]
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert [row[f"n_{kind}"] for kind in PII_KINDS] == [
            sum(span[0] == kind for span in spans) for kind in PII_KINDS
        ]
        assert (row.base_sha256, row.spans) == (
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
    assert not rows_by_id


def test_edge_case_rows_with_empty_training_data(spark):
    untrained_tagger = pii.fit_tagger(
        pii.generate_weak_labels(make_corpus(spark, [])), steps=5
    )
    result = pii.find_personal_data(
        make_corpus(spark, [*EDGE_CASE_ROWS, (1, "a@1.2.3.4")]), untrained_tagger
    )
    expected = Counter(
        [*((n, 0, text or "") for n, text in EDGE_CASE_ROWS), (1, 2, "[EMAIL]")]
    )
    assert (
        collect_row_counts(result.selectExpr("doc_id", "size(spans)", "text"))
        == expected
    )
    assert (
        pii.find_personal_data(make_corpus(spark, []), untrained_tagger).collect() == []
    )
