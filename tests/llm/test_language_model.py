import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feira.llm import queries, queries_sql
from feira.llm.language_model import (
    LanguageModelSettings,
    fit_language_model,
    score_documents,
)
from feira.llm.log_bilinear import LogBilinear
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, run_corpus_sql, split_words
from tests.support import assert_same_rows

SMALL_MODEL_SETTINGS = LanguageModelSettings(
    word_symbols=30, spelling_classes=1, dimensions=12, folds=2, broadcast_tokens=35
)


def make_random_network():
    rng = np.random.default_rng(1)
    return LogBilinear(rng.dirichlet(np.ones(9)), 4, rng.normal(0, 0.7, 4 * 13 * 4))


def test_probabilities_sum_to_one_in_every_context():
    network = make_random_network()
    probs = np.exp(
        network.log_probabilities(
            np.indices((9, 9, 9)).reshape(3, -1).T, network.log_normalisers()
        )
    )
    np.testing.assert_allclose(probs.reshape(-1, 9).sum(axis=1), 1, rtol=1e-5)


def test_contrastive_loss_gradient_matches_finite_differences():
    network = make_random_network()
    rng = np.random.default_rng(2)
    examples = rng.integers(9, size=(6, 3))
    noise = rng.integers(9, size=(2, 5))
    noise_examples = np.column_stack(
        [examples[:, :2].repeat(5, axis=0), noise.repeat(3, axis=0).ravel()]
    )

    def loss(delta):
        perturbed = LogBilinear(network.prior, 4, network.state + delta)
        log_odds = lambda rows: perturbed.log_probabilities(
            rows, np.zeros((9, 9))
        ) - np.log(5 * network.prior[rows[:, 2]])
        return (
            np.logaddexp(0, -log_odds(examples)).sum()
            + np.logaddexp(0, log_odds(noise_examples)).sum()
        )

    deltas = 1e-6 * np.eye(len(network.state))[: len(network.state) // 2]
    numerical_gradient = [(loss(delta) - loss(-delta)) / 2e-6 for delta in deltas]
    np.testing.assert_allclose(
        network.gradient(examples, noise), numerical_gradient, atol=1e-5
    )


def test_query_matches_unigram_sql_and_beats_baseline_on_held_out_texts(spark, sample):
    scores = queries.language_model_scores(spark, sample)
    ids = [
        row["doc_id"] for row in run_corpus_sql(sample, "SELECT doc_id FROM documents")
    ]
    folds = pa.table(
        {"doc_id": ids, "held_out": [zlib.crc32(str(n).encode()) % 5 == 1 for n in ids]}
    )
    expected = run_corpus_sql(sample, queries_sql.UNIGRAM_SCORES_SQL, folds=folds)
    assert_same_rows(scores.drop("score", "perplexity"), expected)
    assert (
        scores.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
        > 0.1
    )


@pytest.fixture(scope="module")
def counting(spark):
    """Return texts that count upwards modulo 20 with occasional rare words, and a model trained on them."""
    rng = random.Random(5)
    texts = [
        " ".join(
            f"R{rng.randrange(60)}" if rng.random() < 0.03 else f"n{(start + n) % 20}"
            for n in range(200)
        )
        for start in range(900)
    ]
    return texts, fit_language_model(
        make_corpus(spark, list(enumerate(texts))).coalesce(1), SMALL_MODEL_SETTINGS
    )


def test_model_learns_word_order(spark, counting):
    ascending_words = [f"n{n}" for n in range(20)]
    rows = [(1, " ".join(ascending_words)), (2, " ".join(reversed(ascending_words)))]
    forward, backward = (
        score_documents(make_corpus(spark, rows), counting[1])
        .orderBy("doc_id")
        .collect()
    )
    assert forward.base_score == pytest.approx(backward.base_score)
    assert forward.score - 10 > forward.base_score > backward.score + 10


def test_scores_edge_case_rows_and_tokens_outside_broadcast_vocabulary(spark, counting):
    texts, model = counting
    counts = Counter(
        token for text in texts for token in [*split_words(text, lower=True), " end"]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    rows = [*EDGE_CASE_ROWS, (1, " ".join(f"r{n}" for n in range(80)))]
    expected = []
    for doc_id, text in rows:
        frequencies = [
            counts[token] for token in [*split_words(text, lower=True), " end"]
        ]
        base_score = sum(math.log10((count + 0.5) / total) for count in frequencies)
        expected.append(
            {
                "doc_id": doc_id,
                "n_tokens": len(frequencies),
                "n_known": sum(map(bool, frequencies)),
                "base_score": base_score,
            }
        )
    scores = score_documents(make_corpus(spark, rows), model)
    assert_same_rows(scores.drop("score", "perplexity"), expected)
    assert all(-math.inf < row.score < 0 for row in scores.collect())


def test_empty_training_and_scoring_input(spark):
    model = fit_language_model(make_corpus(spark, []), SMALL_MODEL_SETTINGS)
    assert score_documents(make_corpus(spark, []), model).collect() == []
    assert score_documents(make_corpus(spark, [(1, "a b")]), model).first()[:4] == (
        1,
        3,
        0,
        pytest.approx(0),
    )
