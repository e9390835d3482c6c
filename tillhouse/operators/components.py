"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import left_join
from tillhouse.sources.scratch import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for every node that the edges `(a, b)` connect to another node.

    The label is an arbitrary member of the component. Each iteration merges every node into its
    lowest-hash neighbour, roughly halving the graph regardless of its shape, so the iteration count
    is logarithmic in the longest chain. Each iteration is materialised before the next begins.
    """
    mappings = []
    edges = materialise(_deduplicate_edges(edges), "edges")
    while not edges.isEmpty():
        mapping = _merge_targets(edges, seed=len(mappings))
        mappings.append(mapping)
        lookups = {
            endpoint: mapping.toDF(endpoint, f"new_{endpoint}")
            for endpoint in ("a", "b")
        }
        contracted_edges = left_join(edges, lookups, "many_to_one").select(
            "new_a", "new_b"
        )
        edges = materialise(
            _deduplicate_edges(contracted_edges.toDF("a", "b")), "edges"
        )

    # Propagate labels from the last iteration back to the first, so that most joins are small.
    labels = edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined_df = left_join(
            mapping, {"target": labels.toDF("target", "component")}, "many_to_one"
        )
        component = coalesce("component", "target").alias("component")
        labels = materialise(joined_df.select("node", component), "components")
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours."""
    ranked_endpoints = [
        struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("target")
        )
        for endpoint in ("a", "b")
    ]
    endpoints = explode(array("a", "b"))
    candidates = edges.select(
        endpoints.alias("node"), least(*ranked_endpoints).alias("best")
    )
    return candidates.groupBy("node").agg(F.min("best")["target"].alias("target"))
