import math
from collections import Counter

import numpy as np
import pytest

from feira.llm import embedding_dedup, queries
from feira.llm.embedding_dedup import GraphSettings, find_embedding_duplicates
from feira.llm.proximity_graph import range_search, build_pruned_graph
from tests.llm.support import (
    find_connected_components,
    run_corpus_sql,
    collect_row_counts,
)
from tests.support import collect_by_key

SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_expected_adjacency(vectors, labels):
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    return adjacency & ~np.eye(len(labels), dtype=bool)


def test_range_search_from_medoid_has_high_recall():
    rng = np.random.default_rng(1)
    vectors = normalize_vectors(rng.normal(size=(800, 12)))
    adjacency = build_pruned_graph(vectors, degree=16, slack=1.2)
    query_vectors = normalize_vectors(vectors[:200] + rng.normal(0, 0.05, (200, 12)))
    result = range_search(vectors, adjacency, query_vectors, np.full(200, 799), 0.93, 8)
    expected = query_vectors @ vectors.T >= 0.93
    assert (
        adjacency.sum() <= 2 * 16 * 800
        and not (result & ~expected).any()
        and result.sum() >= 0.95 * expected.sum()
    )


def test_recall_across_many_bounded_shards(spark, monkeypatch):
    rng = np.random.default_rng(2)
    # Clusters with pairwise similarities near the threshold, one cluster larger than a shard, and singletons.
    centroids = np.repeat(
        normalize_vectors(rng.normal(size=(701, 32))),
        [6] * 200 + [300] + [1] * 500,
        axis=0,
    )
    vectors = (centroids + rng.normal(0, 0.045, centroids.shape)) * rng.uniform(
        0.1, 9, (len(centroids), 1)
    )
    labels = (np.arange(len(vectors)) % 12 == 0).astype(int)
    shard_sizes = []
    original_build = embedding_dedup._build

    def build_spy(members, *args):
        shard_sizes.extend(
            row["count"] for row in members.groupBy("shard").count().collect()
        )
        return original_build(members, *args)

    monkeypatch.setattr(embedding_dedup, "_build", build_spy)
    df = spark.createDataFrame(
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    settings = GraphSettings(shard_size=256, audit_queries=2000)
    result = (
        find_embedding_duplicates(df, 0.93, settings).toPandas().sort_values("vec_id")
    )
    adjacency = compute_expected_adjacency(vectors, labels)
    recall = result.n_links.sum() / adjacency.sum()
    assert len(shard_sizes) > 15 and max(shard_sizes) <= 256
    assert (result.n_links <= adjacency.sum(axis=1)).all() and recall >= 0.95
    assert result.n_links[:1200].sum() >= 0.9 * adjacency[:1200].sum()
    assert result.audit_recall.iloc[0] == pytest.approx(recall)
    roots = np.array(
        list(
            find_connected_components(
                range(len(vectors)), zip(*np.nonzero(adjacency))
            ).values()
        )
    )
    assert (roots[result.component_id] == roots).all() and np.mean(
        result.component_id == roots
    ) >= 0.95


@pytest.mark.parametrize(("dimensions", "shard_size"), [(64, 64), (6, 4), (8, 2048)])
def test_pairs_just_above_threshold_are_linked_exactly_once(
    spark, dimensions, shard_size
):
    rng = np.random.default_rng(3)
    base_vectors = normalize_vectors(rng.normal(size=(900, dimensions)))
    offsets = rng.normal(size=(900, dimensions))
    offsets = normalize_vectors(
        offsets - (offsets * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    )
    vectors = np.vstack(
        [
            base_vectors,
            0.935 * base_vectors + math.sqrt(1 - 0.935**2) * offsets,
            base_vectors[:50],
        ]
    )
    if shard_size == 4:
        # Add enough vectors that one split leaves oversized regions, so replicated vectors are repartitioned.
        vectors = np.vstack([vectors, rng.normal(size=(2500, dimensions))])
    df = spark.createDataFrame(
        [(n, vector, 1) for n, vector in enumerate(vectors.tolist())], SCHEMA
    )
    result = (
        find_embedding_duplicates(df, 0.93, GraphSettings(shard_size=shard_size))
        .toPandas()
        .sort_values("vec_id")
    )
    adjacency = compute_expected_adjacency(vectors, np.ones(len(vectors)))
    assert result.n_links.sum() == adjacency.sum()
    assert (result.n_links == adjacency.sum(axis=1)).all() and (
        result.audit_recall == 1
    ).all()
    assert list(result.component_id) == list(
        find_connected_components(
            range(len(vectors)), zip(*np.nonzero(adjacency))
        ).values()
    )


def test_duplicate_vectors_do_not_inflate_recall_estimate(spark):
    rows = [(0, [1.0, 0.0], 1000, 999), (1, [0.0, 1.0], 1, 0), (2, [0.1, 1.0], 1, 1)]
    points = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, copies long, n_links long"
    )
    link_counts = points.select("vec_id", "n_links")
    points = points.selectExpr("* EXCEPT (n_links)", "1L AS shard")
    assert embedding_dedup._estimate_recall(points, link_counts, 0.93, 10) == 0.5


def test_parallel_vectors_exceeding_shard_size_form_one_component(spark):
    rows = [(n, [2.0**n, 0.0], 1) for n in range(100)] + [
        (n, [3.0, 0.0], 1) for n in range(100, 600)
    ]
    result = find_embedding_duplicates(
        spark.createDataFrame(rows, SCHEMA), 0.93, GraphSettings(shard_size=64)
    )
    assert collect_row_counts(result, "n_links", "component_id") == {(599, 0): 600}


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *((n, vector, 1) for n, vector in enumerate(invalid_vectors)),
        (7, [1.0, 1.0], None),
        (8, [1.0, 1.0], None),
    ]
    rows += [
        (9, [1.0, 1.0], 2),
        (10, [1.0, 1.0, 0.0], 1),
        (None, [1.0, 1.0], 1),
        (11, [-1.0, -1.0], 1),
    ]
    duplicates = [
        (20, [1e-200, 1e-200], 1),
        (21, [1e200, 1.1e200], 1),
        (22, [1.0, 1.0], 1),
        (22, [1.0, 1.0], 1),
    ]
    df = spark.createDataFrame([*rows, *duplicates], SCHEMA).selectExpr(
        "*", "'x' AS shard", "'y' AS copies"
    )
    expected = Counter(
        [
            *((n, 0, n, True) for n, *_ in rows),
            *((n, 3, 20, n == 20) for n, *_ in duplicates),
        ]
    )
    assert (
        collect_row_counts(find_embedding_duplicates(df, 0.93).drop("audit_recall"))
        == expected
    )


def test_query_matches_brute_force(spark, sample):
    rows = run_corpus_sql(sample, "SELECT * FROM embeddings")
    adjacency = compute_expected_adjacency(
        *(np.array([row[name] for row in rows]) for name in ("embedding", "label"))
    )
    expected = dict(zip((row["vec_id"] for row in rows), adjacency.sum(axis=1)))
    assert (
        collect_by_key(queries.embedding_components(spark, sample), "vec_id", "n_links")
        == expected
    )


def test_empty_input(spark):
    assert (
        find_embedding_duplicates(spark.createDataFrame([], SCHEMA), 0.93).collect()
        == []
    )
