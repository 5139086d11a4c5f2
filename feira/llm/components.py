"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.operators.joins import salted_join
from feira.sources.scratch import materialize, scratch_scope


def connected_components(edges: DataFrame, task_edges: int = 2**20) -> DataFrame:
    """Return each non-root ``node`` with its ``component_id``, the smallest node id in its component.

    ``edges`` must have two integer columns. Each iteration contracts partitions of about ``task_edges`` edges
    into star graphs, then rewires every edge to its endpoints' smallest neighbours, which halves long paths.
    """
    endpoints = [F.col(name).cast("long") for name in edges.columns]
    oriented_edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("target")
    )
    with scratch_scope(edges.sparkSession) as retain:
        while True:
            current_edges = materialize(oriented_edges.filter("node > target"))
            num_partitions = max(1, math.ceil(current_edges.count() / task_edges))
            stars = materialize(
                current_edges.repartition(num_partitions).mapInArrow(
                    _contract_edges, "node long, target long"
                )
            )
            if _are_disjoint(stars):
                return retain(stars.withColumnRenamed("target", "component_id"))
            oriented_edges = _shortcut_edges(stars)


def find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the ``(src, dst)`` edges and the smallest node id in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        endpoints = roots[endpoints]
    return nodes, nodes[roots]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered_batches := list(batches):
        edges = pa.Table.from_batches(buffered_batches)
        nodes, roots = find_component_roots(
            edges["node"].to_numpy(), edges["target"].to_numpy()
        )
        yield pa.record_batch(
            {"node": nodes[nodes > roots], "target": roots[nodes > roots]}
        )


def _are_disjoint(stars: DataFrame) -> bool:
    endpoints = stars.selectExpr("stack(2, node, true, target, false) AS (id, is_leaf)")
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("edges"), F.bool_or("is_leaf").alias("is_leaf")
    )
    return degrees.filter("is_leaf AND edges > 1").count() == 0


def _shortcut_edges(stars: DataFrame) -> DataFrame:
    parents = materialize(stars.groupBy("node").agg(F.min("target").alias("parent")))
    edges = materialize(salted_join(stars, parents, ["node"], ["target"]))
    edges = salted_join(
        edges, parents.toDF("target", "target_parent"), ["target"], ["node"], "left"
    )
    src = F.expr("if(target = parent, node, parent)")
    dst = F.coalesce("target_parent", "target")
    return edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("target")
    ).distinct()
