"""Graph algorithms whose iteration count is logarithmic in the length of the longest path."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from carbontally.operators.joins import lookup_join
from carbontally.sources.scratch import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the (``left``, ``right``) edge list with an arbitrary id for its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node takes the label with the
    lowest hash among itself and its neighbors. Edges that still connect different labels form the
    smaller graph for the next iteration.
    """
    label_mappings = []
    edges = stored(edges.filter(col("left") != col("right")).select("left", "right"))
    for iteration in count():
        label_mapping = stored(_find_min_neighbors(edges, iteration))
        label_mappings.append(label_mapping)
        edges = stored(_contract_edges(edges, label_mapping))
        if edges.isEmpty():
            break
    return reduce(_compose_label_mappings, reversed(label_mappings))


def _find_min_neighbors(edges: DataFrame, iteration: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(iteration), node_col)

    min_endpoint = when(hash_node("left") < hash_node("right"), col("left")).otherwise(
        col("right")
    )
    candidates = edges.select(
        explode(array("left", "right")).alias("node"), min_endpoint.alias("choice")
    )
    return candidates.groupBy("node").agg(
        min_by("choice", hash_node("choice")).alias("component")
    )


def _contract_edges(edges: DataFrame, label_mapping: DataFrame) -> DataFrame:
    for side in ("left", "right"):
        labels = label_mapping.toDF(side, f"new_{side}")
        edges = lookup_join(edges, labels, [side], "inner", ["left", "right"])
    endpoints = col("new_left"), col("new_right")
    remaining_edges = edges.filter(endpoints[0] != endpoints[1])
    return remaining_edges.select(
        least(*endpoints).alias("left"), greatest(*endpoints).alias("right")
    ).distinct()


def _compose_label_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = lookup_join(
        earlier, later.toDF("component", "final"), ["component"], "left", ["node"]
    )
    return stored(
        joined.select("node", coalesce("final", "component").alias("component"))
    )


def resolve_link_chains(links: DataFrame) -> DataFrame:
    """Resolve each ``node`` to the end of its chain, given a single ``target`` link per node.

    Returns ``node``, the final ``target``, the number of ``hops``, and ``ended``, which is false for nodes
    in or leading to a cycle. Uses pointer jumping: each iteration doubles the distance covered by unresolved
    paths. Every chain contains shorter ones, so once an iteration resolves no paths, no later one can.
    """
    paths = stored(
        links.select(
            "node",
            "target",
            lit(1).cast("long").alias("hops"),
            lit(False).alias("ended"),
        )
    )
    resolved: list[DataFrame] = []
    while True:
        successors = reduce(DataFrame.unionByName, resolved, paths).toDF(
            "target", "next", "more_hops", "next_ended"
        )
        extended_paths = stored(
            lookup_join(paths, successors, ["target"], "left", ["node"]).select(
                "node",
                coalesce("next", "target").alias("target"),
                (col("hops") + coalesce("more_hops", lit(0))).alias("hops"),
                coalesce("next_ended", lit(True)).alias("ended"),
            )
        )
        paths = extended_paths.filter(~col("ended"))
        newly_resolved = extended_paths.filter("ended")
        if newly_resolved.isEmpty():
            return reduce(DataFrame.unionByName, resolved, paths)
        resolved.append(newly_resolved)
