import random
from collections import Counter

import pytest

from feira.llm import queries
from feira.llm.mixing import (
    predict_domain_posteriors,
    fit_domain_classifier,
    compute_mixing_rates,
    resample,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    run_corpus_sql,
    generate_words,
    collect_row_counts,
    split_words,
)


def expected_tokens(rates, column="rate") -> Counter:
    totals = Counter()
    for row in rates:
        totals.update(
            {
                domain: row[column] * row.n_tokens * posterior
                for domain, posterior in row.posteriors.items()
            }
        )
    return totals


def test_language_mix_matches_target_weights(spark, sample):
    rates = queries.language_mix(spark, sample).collect()
    documents = {
        row["doc_id"]: row for row in run_corpus_sql(sample, "SELECT * FROM documents")
    }
    token_counts = {n: len(split_words(row["text"])) for n, row in documents.items()}
    assert {row.doc_id: row.n_tokens for row in rates} == token_counts
    assert sum(
        row.posteriors[documents[row.doc_id]["lang"]] > 0.5 for row in rates
    ) > 0.9 * len(rates)
    total_tokens = sum(row.n_tokens for row in rates)
    targets = {
        language: weight * total_tokens
        for language, weight in queries.LANGUAGE_WEIGHTS.items()
    }
    assert expected_tokens(rates) == pytest.approx(targets, rel=1e-3)
    assert expected_tokens(rates, "copies") == pytest.approx(targets, rel=0.15)


@pytest.fixture(scope="module")
def sources(spark):
    """Return a corpus with a large domain, a small domain and mixed-domain texts, and a classifier trained on it."""
    rng = random.Random(7)
    web_word_counts = [20] * 200 + [0] * 40 + [rng.randrange(8, 13) for _ in range(60)]
    rows = enumerate(
        " ".join(
            generate_words(rng, n_web, "w", 50)
            + generate_words(rng, 20 - n_web, "b", 50)
        )
        for n_web in web_word_counts
    )
    documents = make_corpus(spark, [*rows, *EDGE_CASE_ROWS[:-1]])
    labels = [
        *((n, "web" if n < 200 else "books") for n in range(0, 240, 2)),
        (1, None),
        (None, "web"),
        (3, "other"),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, domain string")
    return documents, fit_domain_classifier(
        documents, labels, ["web", "books", "absent"]
    )


def test_mixed_documents_are_weighted_by_posterior_and_resampling_follows_rates(
    sources,
):
    documents, classifier = sources
    rates_df = compute_mixing_rates(
        documents, classifier, {"web": 1, "books": 1, "absent": 5}, size=0.8
    )
    rates = rates_df.collect()
    token_budget = 0.8 * sum(row.n_tokens for row in rates)
    assert expected_tokens(rates) == pytest.approx(
        {"web": token_budget / 2, "books": token_budget / 2}, rel=1e-3
    )
    assert any(
        0.1 < row.posteriors["web"] < 0.9 for row in rates if 240 <= row.doc_id < 300
    )

    resampled = resample(documents, rates_df)
    copies = {None: 1} | {row.doc_id: row.copies for row in rates}
    assert resampled.columns == documents.columns
    assert collect_row_counts(resampled) == Counter(
        tuple(row) for row in documents.collect() for _ in range(copies[row.doc_id])
    )


def test_rates_stay_within_bounds_for_infeasible_targets(sources):
    rates = {
        row.doc_id: row.rate
        for row in compute_mixing_rates(
            *sources, {"books": 1}, max_rate=2, max_steps=10
        ).collect()
    }
    assert (rates[0], rates[200]) == pytest.approx((0, 2), abs=1e-3)
    assert 0 <= min(rates.values()) and max(rates.values()) <= 2


def test_classifier_plan_has_no_python_udfs(spark, sources):
    posteriors = predict_domain_posteriors(
        make_corpus(spark, EDGE_CASE_ROWS), sources[1]
    )
    assert all(sum(row.posteriors) == pytest.approx(1) for row in posteriors.collect())
    plan = posteriors._jdf.queryExecution().executedPlan().toString()
    assert not any(name in plan for name in ("Python", "Pandas", "Arrow"))


def test_empty_labels_or_documents(spark, sources):
    documents, classifier = sources
    assert (
        compute_mixing_rates(make_corpus(spark, []), classifier, {"web": 1}).collect()
        == []
    )
    untrained_classifier = fit_domain_classifier(
        documents, spark.createDataFrame([], "doc_id long, domain string"), ["web"]
    )
    assert {
        row.copies
        for row in compute_mixing_rates(
            documents, untrained_classifier, {"web": 1}
        ).collect()
    } == {1}
