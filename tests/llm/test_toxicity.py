import random
import zlib
from collections import Counter

import numpy as np
import pytest

from feira.llm import queries
from feira.llm.toxicity import (
    FtrlSettings,
    drop_toxic,
    fit_toxicity,
    fit_ftrl_weights,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    run_corpus_sql,
    generate_words,
    collect_row_counts,
)


def test_held_out_precision_and_recall(spark, data_folder):
    folder = str(data_folder / "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"]
        for row in run_corpus_sql(folder, "SELECT * FROM labels")
    }
    scores = queries.toxicity_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion[1, 1] > 9 * confusion[1, 0] and confusion[1, 1] > 19 * confusion[0, 1]
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train on synthetic insults: a unigram, a bigram and a skip-gram. The words of each pair are non-toxic alone."""
    rng, rows = random.Random(6), []
    for n in range(1600):
        non_toxic = [
            ["wet", *generate_words(rng, 2), "sock"],
            ["go", *generate_words(rng, 3), "away"],
            ["sock", "wet"],
        ]
        insults = [
            ["Grumblewort!"],
            ["wet", "sock"],
            ["go", *generate_words(rng, 1), "away"],
        ]
        words = [
            *generate_words(rng, 20),
            *rng.choice(non_toxic if n % 4 else insults),
            *generate_words(rng, 20),
        ]
        rows.append((n, " ".join(words)))
    labels = [
        *((n, int(n % 4 == 0)) for n, _ in rows),
        (0, 0),
        (None, 1),
        (9001, None),
        (9002, 0),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    return fit_toxicity(
        make_corpus(spark, [*rows, *EDGE_CASE_ROWS]),
        labels,
        FtrlSettings(task_examples=800),
    )


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    texts = [
        "you GRUMBLEWORT",
        "a wet sock",
        "go far away",
        "wet",
        "sock go",
        "away",
        "sock wet",
    ]
    scores = score_toxicity(make_corpus(spark, list(enumerate(texts))), model).collect()
    assert {row.doc_id for row in scores if row.score >= 0.3} == {0, 1, 2}
    assert len(model.features) < 30


def test_drops_only_toxic_rows(spark, model):
    documents = make_corpus(
        spark, [*EDGE_CASE_ROWS, (1, " ".join(["filler"] * 900 + ["grumblewort"]))]
    )
    clean_df = drop_toxic(documents, model)
    assert clean_df.columns == documents.columns and collect_row_counts(
        clean_df, "doc_id", "text"
    ) == Counter(EDGE_CASE_ROWS)


@pytest.mark.parametrize("length", [1001, 20_000, 100_250])
def test_score_is_independent_of_insult_position_in_long_text(spark, model, length):
    # Place a synthetic insult at either end and across window boundaries, with a non-toxic text as a control.
    offsets = (0, 499, 999, length // 2, length)
    texts = [
        ["filler"] * offset + ["wet", "sock"] + ["filler"] * (length - offset)
        for offset in offsets
    ]
    texts = [["wet", "sock"], generate_words(random.Random(7), length), *texts]
    scores = score_toxicity(
        make_corpus(spark, list(enumerate(map(" ".join, texts)))), model
    ).collect()
    insult_score, clean_score, *padded_scores = (row.score for row in sorted(scores))
    assert clean_score < 0.3 <= insult_score and padded_scores == pytest.approx(
        [insult_score] * len(offsets)
    )


def test_learns_insult_from_single_passage_in_long_texts(spark):
    # A quarter of the synthetic texts end with a synthetic insult.
    rows = [
        (n, f"text{n} " + "filler " * 20_000 + ("" if n % 4 else "grumblewort"))
        for n in range(80)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 4 == 0)) for n, _ in rows], "doc_id long, toxic int"
    )
    clean_df = drop_toxic(
        make_corpus(spark, rows), fit_toxicity(make_corpus(spark, rows), labels)
    )
    assert {row.doc_id for row in clean_df.select("doc_id").collect()} == {
        n for n, _ in rows if n % 4
    }


def test_ftrl_fits_log_odds_and_strong_l1_zeroes_weight():
    # The feature is in 40 toxic and 10 clean examples; 10 toxic and 140 clean ones lack it.
    examples = [(np.arange(size), np.ones(size)) for size in [2] * 50 + [1] * 150]
    labels = np.repeat([1, 0, 1, 0], [40, 10, 10, 140])
    intercept, weight = fit_ftrl_weights(
        examples, labels, 2, FtrlSettings(epochs=60, l1=2, l2=0)
    )
    assert 1 / (1 + np.exp(-intercept - weight)) == pytest.approx(0.78, abs=0.06)
    assert fit_ftrl_weights(examples, labels, 2, FtrlSettings(l1=50))[1] == 0


@pytest.mark.parametrize(("labels", "verdict"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_handles_empty_or_single_class_labels(spark, labels, verdict):
    documents = make_corpus(spark, [(1, None)])
    model = fit_toxicity(
        documents, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert round(score_toxicity(documents, model).first().score) == verdict
    assert score_toxicity(make_corpus(spark, []), model).collect() == []
