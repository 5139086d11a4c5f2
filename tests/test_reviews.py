import random
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from feira.functions.stemming import stem
from feira.functions.stemming_sql import STEMS_SQL
from feira.operators import tokens
from feira.plans.reviews import documents, documents_sql, exploration, exploration_sql
from feira.sources.tables import Shop
from feira.sources.versions import read_table
from tests.support import (
    assert_same_rows,
    collect_by_key,
    query_name,
    collect_rows,
    run_sql,
    write_tables,
)

QUERIES = [
    (exploration.review_score_histogram, exploration_sql.REVIEW_SCORE_HISTOGRAM_SQL),
    (
        exploration.review_sentiment_distribution,
        exploration_sql.REVIEW_SENTIMENT_DISTRIBUTION_SQL,
    ),
    (exploration.negative_review_words, exploration_sql.NEGATIVE_REVIEW_WORDS_SQL),
    (documents.preprocess_reviews, documents_sql.PREPROCESS_REVIEWS_SQL),
    (documents.review_text_before_after, documents_sql.REVIEW_TEXT_BEFORE_AFTER_SQL),
    (documents.review_training_set, documents_sql.REVIEW_TRAINING_SET_SQL),
    (documents.review_split_summary, documents_sql.REVIEW_SPLIT_SUMMARY_SQL),
    (documents.review_vocabulary, documents_sql.REVIEW_VOCABULARY_SQL),
    (documents.review_tfidf, documents_sql.REVIEW_TFIDF_SQL),
    (documents.top_term_matrix, documents_sql.TOP_TERM_MATRIX_SQL),
]


@pytest.mark.parametrize(("query", "sql"), QUERIES, ids=query_name)
def test_matches_sql(spark, source, query, sql):
    assert_same_rows(query(spark, source), run_sql(source, sql))


@pytest.mark.parametrize("query", [query for query, _ in QUERIES])
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []


def test_preprocessing_preserves_negations_and_does_not_truncate(spark, tmp_path):
    # Synthetic review messages.
    messages = [
        "Não é PÉSSIMO 10x",
        "na\N{COMBINING TILDE}o\xa0e\tpéssimo_10X",
        None,
        "?!",
        "a " * 30000 + "ponies",
    ]
    source = write_tables(
        tmp_path,
        order_reviews=[
            (f"r{n}", "o", 1, None, message) for n, message in enumerate(messages)
        ],
        stop_words=[("É",), ("à",)],
    )
    assert collect_by_key(
        documents.preprocess_reviews(spark, source),
        "review_id",
        "tokens",
        "processed_comment",
    ) == {
        "r0": (["nao", "pessimo", "10x"], "nao pessimo 10x"),
        "r1": (["nao", "pessimo", "10x"], "nao pessimo 10x"),
        "r2": ([], ""),
        "r3": ([], ""),
        "r4": (["ponies"], "poni"),
    }


def test_oversized_stop_word_list_is_rejected(spark, awkward, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_STOP_WORDS", 3)
    with pytest.raises(ValueError, match="stop list"):
        documents.preprocess_reviews(spark, awkward)


def test_stemmer_matches_porter_paper_examples():
    examples = """caresses:caress ponies:poni ties:ti cats:cat feed:feed agreed:agre plastered:plaster bled:bled
        motoring:motor sing:sing conflated:conflat troubled:troubl sized:size hopping:hop falling:fall hissing:hiss
        fizzed:fizz failing:fail filing:file happy:happi sky:sky relational:relat rational:ration adoption:adopt
        generalizations:gener oscillators:oscil triplicate:triplic replacement:replac probate:probat rate:rate
        cease:ceas controll:control roll:roll conformabli:conform sensibli:sensibli analogi:analogi as:as"""
    expected = dict(example.split(":") for example in examples.split())
    assert {word: stem(word) for word in expected} == expected


def test_stemmer_matches_sql():
    fragments = [
        *"aeiouybcdlstzwx1",
        *"ed ing eed ies sses ation ional iviti ful ness ement ion ize abli ll yy".split(),
    ]
    rng = random.Random(1)
    words = sorted(
        {"".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(40000)}
    )
    with duckdb.connect() as connection:
        connection.register("distinct_tokens", pa.table({"token": words}))
        sql_stems = dict(connection.sql(STEMS_SQL).fetchall())
    assert {
        word: (stem(word), sql_stems[word])
        for word in words
        if stem(word) != sql_stems[word]
    } == {}


def test_vocabulary_keeps_most_frequent_terms_with_alphabetical_tiebreak(
    spark, awkward
):
    terms = run_sql(awkward, documents_sql.REVIEW_VOCABULARY_SQL)
    top_terms = sorted(
        row["term"]
        for row in sorted(terms, key=lambda row: (-row["term_count"], row["term"]))[:6]
    )
    index_by_term = collect_by_key(
        documents.review_vocabulary(spark, awkward, max_terms=6), "term", "term_index"
    )
    assert index_by_term == {term: index for index, term in enumerate(top_terms)}


def test_training_set_writes_split_summary(spark, awkward, tmp_path):
    documents.review_training_set(spark, awkward, str(tmp_path))
    summary_df = read_table(spark, f"{tmp_path}/review_split_summary")
    assert_same_rows(
        summary_df, run_sql(awkward, documents_sql.REVIEW_SPLIT_SUMMARY_SQL)
    )


def test_histogram_with_single_distinct_score(spark, tmp_path):
    source = write_tables(
        tmp_path, order_reviews=[("a", "o", 4), ("b", "o", 4), ("b", "o", 4)]
    )
    bins = collect_by_key(
        exploration.review_score_histogram(spark, source),
        "bin_number",
        "lower_edge",
        "review_count",
    )
    assert bins == {1: (3.5, 0), 2: (3.7, 0), 3: (3.9, 2), 4: (4.1, 0), 5: (4.3, 0)}


def test_sample_has_exact_size_and_is_deterministic_and_representative(spark, source):
    columns = "review_id, order_id, review_score, review_comment_message"
    eligible_rows = run_sql(
        source,
        f"SELECT DISTINCT {columns} FROM order_reviews WHERE review_comment_message NOTNULL",
    )
    sampled_rows = collect_rows(exploration.review_sample(spark, source))
    assert len(
        {tuple(row.values()) for row in sampled_rows}
        & {tuple(row.values()) for row in eligible_rows}
    ) == len(sampled_rows)
    assert len(sampled_rows) == min(1000, len(eligible_rows))
    sampled_counts, eligible_counts = (
        Counter(row["review_score"] for row in rows)
        for rows in (sampled_rows, eligible_rows)
    )
    assert all(
        abs(
            sampled_counts[s] / len(sampled_rows)
            - eligible_counts[s] / len(eligible_rows)
        )
        < 0.05
        for s in eligible_counts
    )

    reviews_df = Shop(spark, source).reviews
    assert_same_rows(
        exploration.review_sample(
            spark, {"order_reviews": reviews_df.union(reviews_df).repartition(5)}
        ),
        sampled_rows,
    )
    assert (
        collect_rows(exploration.review_sample(spark, source, 50, seed=1))
        != sampled_rows[:50]
    )
