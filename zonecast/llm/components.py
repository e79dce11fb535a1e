"""Connected components by iterative graph contraction.

Each iteration relabels every node with its highest-ranked neighbour, itself included, and merges nodes with the
same label. Ranks are hashes reseeded every second iteration, which converges in a logarithmic number of
iterations on any graph (Łącki, Mirrokni and Włodarczyk, "Connected components at scale via local
contractions", 2018). The graph shrinks as it is contracted, and no task has to hold an entire component.
"""

from pyspark.sql import Column, DataFrame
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

from zonecast.llm.frames import LookupTable
from zonecast.session import checkpointed


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return checkpointed(canonical_edges.where(col("a") != col("b")).distinct())


def _build_contraction_map(edges: DataFrame, seed: int) -> LookupTable:
    def rank(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("node")
        )

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        greatest(rank("a"), rank("b")).alias("best"),
    )
    return LookupTable(
        endpoints.groupBy("node").agg(F.max("best")["node"].alias("component"))
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked to another by an ``(a, b)`` edge with a representative node as its ``component``."""
    edges, mappings = _simplify_edges(input_edges), []
    while not edges.isEmpty():
        mapping = _build_contraction_map(edges, seed=len(mappings) // 2)
        relabelled_df = mapping.onto(edges, ["a"], spread_by="b", names=["a", "new_a"])
        relabelled_df = mapping.onto(
            relabelled_df, ["b"], spread_by="a", names=["b", "new_b"]
        )
        edges = _simplify_edges(
            relabelled_df.select(col("new_a").alias("a"), col("new_b").alias("b"))
        )
        mappings.append(mapping)
    if not mappings:
        return edges.toDF("node", "component")

    # Later iterations have fewer nodes, so resolve the labels in reverse order.
    labels = mappings.pop()
    for prev_mapping in reversed(mappings):
        joined_df = labels.onto(
            prev_mapping.rows,
            ["component"],
            spread_by="node",
            names=["component", "final"],
        )
        labels = LookupTable(
            joined_df.select("node", coalesce("final", "component").alias("component"))
        )
    return labels.rows
