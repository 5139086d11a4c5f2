import random
from collections import Counter
from itertools import combinations

import pytest

from feira.llm import jaccard_join, queries, queries_sql
from feira.llm.jaccard_join import (
    SimilaritySettings,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    find_connected_components,
    make_corpus,
    run_corpus_sql,
    generate_words,
    collect_row_counts,
    split_words,
)
from tests.support import assert_same_rows


def generate_near_duplicates():
    """Generate groups of texts by randomly editing earlier variants, so similarities straddle the threshold."""
    rng = random.Random(2)
    texts = ["One two", "one TWO", "two one", "one", "É", "é"]
    for _ in range(25):
        variants = [generate_words(rng, rng.choice([8, 30, 120]), vocabulary=40)]
        for _ in range(12):
            words = list(rng.choice(variants))
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(4)] = generate_words(
                rng, rng.randrange(4)
            )
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, texts[0])]


def get_shingles(text, size):
    words = split_words(text, lower=True)
    return frozenset(
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    )


def compute_expected_pairs(rows, similarity):
    shingles = {
        n: get_shingles(text, similarity.shingle_words)
        for n, text in rows
        if n is not None and split_words(text)
    }
    overlaps = {
        (a, b): len(shingles[a] & shingles[b])
        for a, b in combinations(sorted(shingles), 2)
    }
    union_sizes = {
        (a, b): len(shingles[a]) + len(shingles[b]) - overlap
        for (a, b), overlap in overlaps.items()
    }
    return {
        pair: n / union_sizes[pair]
        for pair, n in overlaps.items()
        if 100 * n >= similarity.percent * union_sizes[pair]
    }


def test_query_matches_sql(spark, sample):
    assert_same_rows(
        queries.jaccard_components(spark, sample),
        run_corpus_sql(sample, queries_sql.JACCARD_COMPONENTS_SQL),
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilaritySettings(4, 85, 2**14), SimilaritySettings(2, 60, 7)],
    ids=["usual", "poor_order"],
)
def test_clusters_match_brute_force(spark, similarity):
    rows = generate_near_duplicates()
    roots = find_connected_components(
        [n for n, _ in rows], compute_expected_pairs(rows, similarity)
    )
    expected = Counter(
        (n, len(get_shingles(text, similarity.shingle_words)), roots[n])
        for n, text in rows
    )
    assert (
        collect_row_counts(
            cluster_near_duplicates(make_corpus(spark, rows), similarity)
        )
        == expected
    )


def test_pairs_and_set_membership_match_brute_force(spark):
    rows = generate_near_duplicates()
    similarity = SimilaritySettings(3, 75, 2**14)
    pairs, members = find_similar_pairs(make_corpus(spark, rows), similarity)
    pair_scores = compute_expected_pairs(rows, similarity)
    set_ids = dict(members.select("doc_id", "set_id").collect())
    assert set_ids == find_connected_components(
        set_ids, [pair for pair, jaccard in pair_scores.items() if jaccard == 1]
    )
    expected = {
        (*sorted((set_ids[a], set_ids[b])), jaccard)
        for (a, b), jaccard in pair_scores.items()
        if jaccard < 1
    }
    assert (
        collect_row_counts(pairs) == Counter(expected) and 0.75 in pair_scores.values()
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng, candidate_counts = random.Random(3), []
    original = generate_words(rng, 150)
    variants = [
        [*original[: n % 150], f"edit{n}", *original[n % 150 + 1 :]]
        for n in range(1000)
    ]
    original_verified = jaccard_join._PrefixIndex.verified

    def verified_spy(index, candidates):
        candidate_counts.append(candidates.count())
        return original_verified(index, candidates)

    monkeypatch.setattr(jaccard_join._PrefixIndex, "verified", verified_spy)
    documents = make_corpus(
        spark, list(enumerate(map(" ".join, [*variants, generate_words(rng, 150)])))
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns and collect_row_counts(
        deduplicated, "doc_id"
    ) == Counter([(0,), (1000,)])
    assert sum(candidate_counts) < 20 * len(variants)


def test_empty_input(spark):
    assert cluster_near_duplicates(make_corpus(spark, [])).collect() == []
