"""Link chain traversal using iterative self-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feira.functions.formulas import aliased_exprs
from feira.sources.scratch import materialize


def follow_chains(
    links: DataFrame, node_col: str, successor_col: str, max_hops: int
) -> DataFrame:
    """Return each node's ``chain``: the node itself, then the nodes visited within ``max_hops`` hops.

    ``links`` must have one row per node. A chain ends at a node without a successor, and may be truncated
    anywhere after its first repeated node. Each self-join doubles the hops covered, so 20 hops take five joins.
    """
    chains = links.selectExpr(
        node_col, f"array_compact(array({node_col}, {successor_col})) AS chain"
    )
    hops = 1
    while hops < max_hops:
        is_incomplete = f"array_size(array_distinct(chain)) > {hops}"
        if chains.filter(is_incomplete).isEmpty():
            break
        suffixes = chains.filter("array_size(chain) > 1").selectExpr(
            f"{node_col} AS tip", f"slice(chain, 2, {hops}) AS rest"
        )
        extended = (
            chains.filter(is_incomplete)
            .select("*", *aliased_exprs(tip=f"get(chain, {hops})"))
            .join(suffixes, "tip", "left")
            .selectExpr(node_col, "concat(chain, coalesce(rest, array())) AS chain")
        )
        chains = materialize(
            chains.filter(f"NOT {is_incomplete}").unionByName(extended)
        )
        hops *= 2
    return chains.selectExpr(node_col, f"slice(chain, 1, {max_hops + 1}) AS chain")
