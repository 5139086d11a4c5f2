"""Proximity graph over a bounded shard of unit vectors: robust pruning and greedy search (Subramanya et al. 2019)."""

from __future__ import annotations

import numpy as np


def build_pruned_graph(vectors: np.ndarray, degree: int, slack: float) -> np.ndarray:
    """Build a symmetric adjacency matrix by selecting at most ``degree`` out-neighbours per node.

    Each node repeatedly selects its nearest candidate and prunes those that are ``slack`` times closer to that
    neighbour than to the node. Candidates are its nearest nodes plus a few random ones for long-range edges.
    """
    n_nodes = len(vectors)
    nodes = np.arange(len(vectors))[:, None]
    # Centre the vectors so that distances within a tight cluster stay accurate in single precision.
    centred = (vectors - vectors.mean(axis=0)).astype(np.float32)
    sq_norms = np.einsum("nd,nd->n", centred, centred)
    sq_dists = np.maximum(sq_norms[:, None] + sq_norms - 2 * centred @ centred.T, 0)
    nearest = np.argpartition(sq_dists, min(2 * degree, n_nodes - 1), axis=1)[
        :, : 2 * degree + 1
    ]
    candidates = np.hstack(
        [
            nearest,
            np.random.default_rng(n_nodes).integers(
                n_nodes, size=(n_nodes, degree // 2)
            ),
        ]
    )
    candidates = np.take_along_axis(
        candidates,
        np.argsort(sq_dists[nodes, candidates], axis=1, kind="stable"),
        axis=1,
    )
    candidate_sq_dists = sq_dists[nodes, candidates]
    is_eligible = candidates != nodes
    adjacency = np.zeros((n_nodes, n_nodes), bool)
    for _ in range(degree):
        selected = candidates[nodes, is_eligible.argmax(axis=1, keepdims=True)]
        adjacency[nodes, selected] |= is_eligible.any(axis=1, keepdims=True)
        is_eligible &= (
            slack**2 * sq_dists[selected, candidates] >= candidate_sq_dists
        ) & (candidates != selected)
    return adjacency | adjacency.T


def add_range_edges(
    vectors: np.ndarray, adjacency: np.ndarray, threshold: float
) -> np.ndarray:
    """Return ``adjacency`` plus the edges needed for a search from any node to reach every node in its range."""
    in_range = vectors @ vectors.T >= threshold
    query_nodes = np.flatnonzero(in_range.sum(axis=1) > 1)
    seeds = query_nodes[:, None] == np.arange(len(vectors))
    missing = np.zeros_like(adjacency)
    missing[query_nodes] = in_range[query_nodes] & ~_expand_matches(
        vectors, adjacency, vectors[query_nodes], seeds, threshold
    )
    return adjacency | missing | missing.T


def range_search(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    entry_nodes: np.ndarray,
    threshold: float,
    beam_width: int,
) -> np.ndarray:
    """Return a per-query mask of the nodes found with cosine similarity of at least ``threshold``, in double precision.

    The search starts at the medoid and the query's entry node, and greedily expands the best unexpanded node until
    the top ``beam_width`` nodes are all expanded. It then traverses the neighbours of every matching node.
    """
    medoid = (vectors @ vectors.mean(axis=0)).argmax()
    rows = np.arange(len(queries))
    similarities = np.full((len(queries), len(vectors)), -np.inf)
    similarities[:, medoid] = queries @ vectors[medoid]
    similarities[rows, entry_nodes] = np.einsum(
        "qd,qd->q", queries, vectors[entry_nodes]
    )
    frontier = similarities.astype(np.float32)
    expanded = np.empty((len(queries), 0), np.float32)
    while len(rows):
        best_nodes = frontier.argmax(axis=1)[rows]
        best_scores = frontier[rows, best_nodes]
        active = (best_scores > -np.inf) & (
            (expanded >= best_scores[:, None]).sum(axis=1) < beam_width
        )
        rows = rows[active]
        best_nodes = best_nodes[active]
        expanded = np.column_stack([expanded, best_scores])[active]
        frontier[rows, best_nodes] = -np.inf
        row_idx, nodes = np.divmod(np.flatnonzero(adjacency[best_nodes]), len(vectors))
        unvisited = similarities[rows[row_idx], nodes] == -np.inf
        query_idx = rows[row_idx[unvisited]]
        nodes = nodes[unvisited]
        frontier[query_idx, nodes] = similarities[query_idx, nodes] = np.einsum(
            "nd,nd->n", queries[query_idx], vectors[nodes]
        )
    return _expand_matches(
        vectors, adjacency, queries, similarities >= threshold, threshold
    )


def _expand_matches(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    matches: np.ndarray,
    threshold: float,
) -> np.ndarray:
    rows, frontier = np.arange(len(queries)), matches
    while frontier.any():
        active = frontier.any(axis=1)
        sources = frontier.any(axis=0)
        rows = rows[active]
        reached = (
            frontier[active][:, sources].astype(np.float32)
            @ adjacency[sources].astype(np.float32)
            > 0
        )
        frontier = reached & ~matches[rows]
        candidates = frontier.any(axis=0)
        frontier[:, candidates] &= queries[rows] @ vectors[candidates].T >= threshold
        matches[rows] |= frontier
    return matches
