"""Near-duplicate detection for embeddings using a sharded, flat proximity graph.

Vectors are compared only if they have the same label and dimension. Rows with a null label or id never match,
nor do vectors that are null, zero or have a null or non-finite component. Identical vectors are indexed once.
Distinct vectors are clustered into regions and then into shards, both of bounded size. Each vector has one primary
region and shard (flagged by ``home``) and is replicated to other regions that could contain a match at the threshold.

Each vector is searched in its own shard's graph and compared by brute force with the rest of its region and with
the regions it is replicated to. Every match is therefore found exactly once, and tasks return counts and spanning
edges instead of pairs. If a label's vectors do not cluster, no region can be pruned and the cost is quadratic in
the number of vectors.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.llm.array_sums import Batches
from feira.llm.components import connected_components, find_component_roots
from feira.llm.corpus import hash_sample, stepwise
from feira.llm.proximity_graph import range_search, build_pruned_graph, add_range_edges
from feira.llm.words import combine_hashes, build_list_array
from feira.operators.joins import salted_cogroup, salted_join
from feira.operators.parallelism import get_partition_count
from feira.sources.scratch import materialize

_MATCHES_SCHEMA = "vec_id long, found long, root long"
# Vectors are replicated per region, so a region holds up to this many times as many vectors as a shard.
_SHARDS_PER_REGION = 16
# Pads the cluster boundary margin by more than the floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-9
_MAX_CLUSTERS = 64
_KMEANS_ITERATIONS = 8
_ASSIGNMENT_BATCH_SIZE = 2048
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class GraphSettings:
    """Settings for sharding, building and searching the proximity graph.

    Shards larger than ``shard_size`` are split by k-means, fitted on a hash sample of about ``shard_size`` vectors.
    ``degree`` and ``slack`` control pruning, and ``beam`` controls the search. Recall is estimated by comparing a hash
    sample of ``audit_queries`` vectors with all rows; a warning is logged if it is below ``min_recall``.
    """

    shard_size: int = 2048
    degree: int = 16
    slack: float = 1.2
    beam: int = 8
    audit_queries: int = 1024
    min_recall: float = 0.9


def find_embedding_duplicates(
    embeddings: DataFrame, threshold: float, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and the run-level ``audit_recall`` for every row.

    ``n_links`` counts the other rows found with cosine similarity of at least ``threshold``, including exact duplicates.
    ``component_id`` is the smallest id in the row's connected component, and ``kept`` flags the row with that id.
    """
    is_valid = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, value -> value != 0)
        AND forall(embedding, value -> coalesce(abs(value) < double('Infinity'), false))"""
    rows = embeddings.selectExpr(
        "CAST(vec_id AS long) AS vec_id", "label", "embedding"
    ).selectExpr(
        "vec_id",
        "embedding",
        "xxhash64(label, size(embedding)) AS shard",
        f"if({is_valid}, xxhash64(label, embedding), xxhash64(vec_id)) AS content",
        f"if({is_valid}, xxhash64(embedding, label), NULL) AS check",
    )
    with stepwise(embeddings.sparkSession) as retain:
        by_content = rows.filter("check IS NOT NULL").groupBy(
            "content", "check", "shard", "embedding"
        )
        points = materialize(
            by_content.agg(
                F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
            )
        )
        primaries, replicas = _partition_points(points, threshold, settings.shard_size)
        graph = materialize(_build(primaries, threshold, settings))
        matches = materialize(_search_within_shards(graph, threshold, settings.beam))
        matches = matches.unionByName(
            materialize(
                _search_across_shards(
                    primaries, replicas, threshold, settings.shard_size
                )
            )
        )
        links = materialize(
            matches.groupBy("vec_id").agg((F.sum("found") - 1).alias("n_links"))
        )
        components = connected_components(
            matches.select("vec_id", "root")
        ).withColumnRenamed("node", "vec_id")
        recall = _estimate_recall(points, links, threshold, settings.audit_queries)
        if recall < settings.min_recall:
            logging.getLogger(__name__).warning(
                "The search found only %.1f%% of the audited links.", 100 * recall
            )
        clustered = points.join(links, "vec_id").join(components, "vec_id", "left")
        clustered = clustered.selectExpr(
            "content",
            "check",
            "n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        members = salted_join(
            rows.drop("embedding"), clustered, ["content", "check"], ["vec_id"], "left"
        ).selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        return retain(
            members.withColumns(
                {
                    "kept": F.expr("vec_id <=> component_id"),
                    "audit_recall": F.lit(recall),
                }
            )
        )


def _normalize_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = np.asarray(pc.list_flatten(rows["embedding"]), np.float64).reshape(
        len(rows), -1
    )
    # Scale first to avoid overflow or underflow when computing the norm.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _group_by_shard(rows: DataFrame):
    return rows.repartition(get_partition_count(rows.sparkSession), "shard").groupBy(
        "shard"
    )


def _partition_points(
    points: DataFrame, threshold: float, shard_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the points with their primary ``region`` and ``shard``, and their replicas in other regions."""
    members = points.select(
        "shard", "vec_id", "copies", F.lit(True).alias("home"), "embedding"
    )
    radius = math.sqrt(max(2 - 2 * threshold, 0) + _ROUNDING_TOLERANCE)
    regions = _split_into_shards(
        members, _SHARDS_PER_REGION * shard_size, radius
    ).withColumn("region", F.col("shard"))
    return materialize(
        _split_into_shards(regions.filter("home"), shard_size)
    ), regions.filter("NOT home")


def _split_into_shards(
    members: DataFrame, shard_size: int, radius: float | None = None
) -> DataFrame:
    """Split shards until each has at most ``shard_size`` primary vectors.

    If ``radius`` is set, replicate vectors so that any two within that distance share a shard.
    """
    finished = []
    while True:
        oversized_shards = materialize(
            members.filter("home")
            .groupBy("shard")
            .count()
            .filter(F.col("count") > shard_size)
        )
        if oversized_shards.isEmpty():
            return reduce(DataFrame.unionByName, finished, members)
        finished.append(
            salted_join(members, oversized_shards, ["shard"], ["vec_id"], "left_anti")
        )
        to_split = materialize(
            salted_join(members, oversized_shards, ["shard"], ["vec_id"])
        )
        is_sampled = F.pmod(F.xxhash64("vec_id", "shard"), F.col("count")) < max(
            shard_size, 64
        )
        sample = to_split.filter(F.col("home") & is_sampled)
        centres = _group_by_shard(sample).applyInArrow(
            lambda rows: _fit_centroids(rows, shard_size), "shard long, centres binary"
        )
        cogrouped = salted_cogroup(
            to_split.drop("count"),
            materialize(centres),
            ["shard"],
            ["vec_id"],
            _ASSIGNMENT_BATCH_SIZE,
        )
        assigned = cogrouped.applyInArrow(
            lambda rows, model: _assign_to_centroids(
                rows.drop_columns("slice"), model, radius
            ),
            to_split.drop("count").schema,
        )
        members = materialize(assigned)


def _score_centroids(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Score every centroid for each vector; nearer centroids score higher."""
    mean = centres.mean(axis=0)
    return (vectors - mean) @ (centres - mean).T - ((centres - mean) ** 2).sum(
        axis=1
    ) / 2


def _fit_centroids(sample: pa.Table, shard_size: int) -> pa.Table:
    vectors = _normalize_vectors(sample.sort_by("vec_id"))
    # Target a third of shard_size on average, so few shards need another split.
    num_clusters = min(
        math.ceil(3 * sample["count"][0].as_py() / shard_size),
        _MAX_CLUSTERS,
        len(vectors),
    )
    centres = np.random.default_rng(len(vectors)).choice(
        vectors, num_clusters, replace=False
    )
    for _ in range(_KMEANS_ITERATIONS):
        membership = (
            _score_centroids(vectors, centres).argmax(axis=1)
            == np.arange(num_clusters)[:, None]
        )
        sizes = membership.sum(axis=1, keepdims=True)
        centres = np.where(
            sizes > 0, membership @ vectors / np.maximum(sizes, 1), centres
        )
    return pa.table({"shard": sample["shard"][:1], "centres": [centres.tobytes()]})


def _assign_to_centroids(
    rows: pa.Table, model: pa.Table, radius: float | None
) -> pa.Table:
    """Assign each row to its nearest centroid and replicate it to clusters whose boundary is within ``radius``.

    Primary rows are replicated only to higher-numbered clusters, so a pair split here is compared in just one cluster.
    """
    if not len(rows):
        return rows
    vectors = _normalize_vectors(rows)
    parent_shards = rows["shard"].to_numpy().view(np.uint64)
    centres = np.frombuffer(model["centres"][0].as_py()).reshape(-1, vectors.shape[1])
    scores = _score_centroids(vectors, centres)
    # Vectors with the same direction differ only by rounding error. Jitter breaks ties so splitting always terminates.
    jitter = 1e-24 * np.random.default_rng(parent_shards[0]).random(scores.shape)
    scores += jitter[pc.rank(rows["vec_id"]).to_numpy() - 1]
    nearest = scores.argmax(axis=1)
    cluster_ids = np.arange(len(centres))
    is_primary = rows["home"].to_numpy()
    membership = cluster_ids == nearest[:, None]
    if radius is not None:
        margins = (
            radius * np.linalg.norm(centres[:, None] - centres, axis=2)[nearest]
            + _ROUNDING_TOLERANCE
        )
        within_margin = scores.max(axis=1, keepdims=True) - scores <= margins
        membership |= within_margin & (
            ~is_primary[:, None] | (cluster_ids > nearest[:, None])
        )
    row_idx, cluster_idx = np.nonzero(membership)
    child_shards = combine_hashes(
        parent_shards[row_idx], cluster_idx.astype(np.uint64)
    ).view(np.int64)
    assigned = rows.take(row_idx).set_column(0, "shard", pa.array(child_shards))
    return assigned.set_column(
        3, "home", pa.array(is_primary[row_idx] & (cluster_idx == nearest[row_idx]))
    )


def _build(members: DataFrame, threshold: float, settings: GraphSettings) -> DataFrame:
    """Build each shard's proximity graph, adding shard-local ``node`` and ``neighbours`` indices to ``members``."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        vectors = _normalize_vectors(shard)
        adjacency = add_range_edges(
            vectors,
            build_pruned_graph(vectors, settings.degree, settings.slack),
            threshold,
        )
        neighbours = build_list_array(adjacency.sum(axis=1), np.nonzero(adjacency)[1])
        return shard.append_column(
            "node", pa.array(np.arange(len(shard)))
        ).append_column("neighbours", neighbours)

    schema = f"{members.schema.toDDL()}, node long, neighbours array<long>"
    return _group_by_shard(members).applyInArrow(build_shard_graph, schema)


def _search_within_shards(
    graph: DataFrame, threshold: float, beam_width: int
) -> DataFrame:
    """Run a range search for every vector in its own shard's graph.

    In the result, ``found`` counts the rows matching ``vec_id``, including itself, and ``root`` is a connected node.
    """

    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node").combine_chunks().to_batches()[0]
        vectors = _normalize_vectors(shard)
        ids = shard["vec_id"].to_numpy()
        copies = shard["copies"].to_numpy()
        adjacency = np.zeros((len(ids), len(ids)), bool)
        adjacency[
            shard["neighbours"].value_parent_indices().to_numpy(),
            shard["neighbours"].flatten().to_numpy(),
        ] = True
        counts = np.zeros_like(copies)
        nodes = ids[:0]
        roots = ids[:0]
        for batch in np.array_split(
            np.arange(len(ids)), math.ceil(len(ids) / _QUERY_BATCH_SIZE)
        ):
            is_match = range_search(
                vectors, adjacency, vectors[batch], batch, threshold, beam_width
            )
            is_match[np.arange(len(batch)), batch] = True
            counts[batch] = is_match @ copies
            query_idx, match_idx = np.nonzero(is_match)
            nodes, roots = find_component_roots(
                np.append(nodes, ids[batch][query_idx]),
                np.append(roots, ids[match_idx]),
            )
        return _build_matches_table(ids, counts, nodes, roots)

    return _group_by_shard(graph).applyInArrow(search_shard, _MATCHES_SCHEMA)


def _search_across_shards(
    primaries: DataFrame, replicas: DataFrame, threshold: float, shard_size: int
) -> DataFrame:
    """Return cross-shard matches in the same format as ``_search_within_shards``.

    Each match is found once and counted for both vectors.
    """

    def search_region(queries: pa.Table, region: pa.Table) -> pa.Table:
        query_ids = queries["vec_id"].to_numpy()
        ids = region["vec_id"].to_numpy()
        query_counts = np.zeros_like(query_ids)
        region_counts = np.zeros_like(ids)
        nodes = ids[:0]
        roots = ids[:0]
        if len(queries) and len(region):
            query_vectors = _normalize_vectors(queries)
            vectors = _normalize_vectors(region)
            shards = region["shard"].to_numpy()
            is_primary, query_shards, query_copies = (
                queries[name].to_numpy() for name in ("home", "shard", "copies")
            )
            for shard in np.unique(shards):
                members = np.flatnonzero(shards == shard)
                eligible_queries = np.flatnonzero(~is_primary | (query_shards < shard))
                shard_vectors = vectors[members]
                copies = region["copies"].to_numpy()[members]
                for batch in np.split(
                    eligible_queries,
                    range(_QUERY_BATCH_SIZE, len(eligible_queries), _QUERY_BATCH_SIZE),
                ):
                    query_idx, match_idx = np.divmod(
                        np.flatnonzero(
                            query_vectors[batch] @ shard_vectors.T >= threshold
                        ),
                        len(members),
                    )
                    if len(match_idx):
                        np.add.at(query_counts, batch[query_idx], copies[match_idx])
                        np.add.at(
                            region_counts,
                            members[match_idx],
                            query_copies[batch[query_idx]],
                        )
                        endpoints = np.append(
                            nodes, query_ids[batch[query_idx]]
                        ), np.append(roots, ids[members[match_idx]])
                        nodes, roots = find_component_roots(*endpoints)
        return _build_matches_table(
            np.append(query_ids, ids),
            np.append(query_counts, region_counts),
            nodes,
            roots,
        )

    queries = primaries.unionByName(replicas)
    cogrouped = salted_cogroup(
        queries,
        primaries.toDF(*primaries.columns),
        ["region"],
        ["vec_id"],
        4 * shard_size,
    )
    return cogrouped.applyInArrow(search_region, _MATCHES_SCHEMA)


def _build_matches_table(
    ids: np.ndarray, counts: np.ndarray, nodes: np.ndarray, roots: np.ndarray
) -> pa.Table:
    """Build a table with one row per id that has matches and one per edge from ``nodes`` to ``roots``."""
    ids, counts, nodes, roots = (
        ids[counts > 0],
        counts[counts > 0],
        nodes[nodes > roots],
        roots[nodes > roots],
    )
    match_counts = np.append(counts, np.zeros_like(nodes))
    return pa.table(
        {
            "vec_id": np.append(ids, nodes),
            "found": match_counts,
            "root": np.append(ids, roots),
        }
    )


def _estimate_recall(
    points: DataFrame, links: DataFrame, threshold: float, num_queries: int
) -> float:
    """Return the mean recall over sampled vectors, excluding exact duplicates, or 1.0 if none has a true match."""
    sample = hash_sample(points, num_queries, "vec_id")
    sample = (
        links.join(F.broadcast(sample), "vec_id")
        .select("shard", "embedding", "copies", "n_links")
        .toArrow()
    )
    shards = sample["shard"].to_numpy()
    indices_by_shard = {
        shard: np.flatnonzero(shards == shard) for shard in set(shards.tolist())
    }
    queries_by_shard = {
        shard: (indices, _normalize_vectors(sample.take(indices)))
        for shard, indices in indices_by_shard.items()
    }
    queries_bc = points.sparkSession.sparkContext.broadcast(queries_by_shard)

    def count_true_matches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in pa.Table.from_batches([batch]).to_batches(2048):
                for shard in queries_bc.value.keys() & chunk["shard"].to_pylist():
                    rows, (indices, vectors) = (
                        chunk.filter(pc.equal(chunk["shard"], shard)),
                        queries_bc.value[shard],
                    )
                    counts = (vectors @ _normalize_vectors(rows).T >= threshold) @ rows[
                        "copies"
                    ].to_numpy()
                    yield pa.record_batch(
                        {"place": indices[counts > 0], "rows": counts[counts > 0]}
                    )

    true_counts = points.select("shard", "embedding", "copies").mapInArrow(
        count_true_matches, "place long, rows long"
    )
    copies = sample["copies"].to_pylist()
    n_links = sample["n_links"].to_pylist()
    recalls = [
        min(
            (n_links[query_idx] + 1 - copies[query_idx])
            / (true_count - copies[query_idx]),
            1.0,
        )
        for query_idx, true_count in true_counts.groupBy("place").sum("rows").collect()
        if true_count > copies[query_idx]
    ]
    return math.fsum(recalls) / len(recalls) if recalls else 1.0
