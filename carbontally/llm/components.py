"""Label each document with the minimum id in its connected component."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from carbontally.llm.runtime import prepare_workers
from carbontally.operators.graphs import connected_components
from carbontally.operators.joins import lookup_join
from carbontally.sources.scratch import stored


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a fully path-compressed union-find forest and return each node's root.

    Attaches each edge's larger root to its smaller root and compresses paths until every edge's endpoints share a root.
    """
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract_edges(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.concatenate([links["left"], links["right"]]), return_inverse=True
    )
    return pa.table(
        {
            "doc_id": nodes,
            "group": nodes[
                union_components(np.arange(len(nodes)), *endpoints.reshape(2, -1))
            ],
        }
    )


def smallest_reachable(links: DataFrame, links_per_task: int = 200_000) -> DataFrame:
    """Return each ``doc_id`` in the two-column edge list ``links`` with its component's minimum id as ``group``.

    Edges are hash-partitioned into buckets of about ``links_per_task``, which also spreads out high-degree documents,
    and each bucket is contracted in memory. A document that appears in several buckets connects their local
    components, which are then merged with Spark joins.
    """
    prepare_workers(links.sparkSession)
    links = stored(
        links.select(*[col(name).cast("long") for name in links.columns]).toDF(
            "left", "right"
        )
    )
    num_buckets = max(1, -(-links.count() // links_per_task))
    bucketed_links = links.withColumn(
        "share", pmod(xxhash64("left", "right"), lit(num_buckets))
    ).groupBy("share")
    local_components = stored(
        bucketed_links.applyInArrow(_contract_edges, "doc_id bigint, group bigint")
    )
    if num_buckets == 1:
        return local_components

    groups = stored(
        local_components.groupBy("doc_id").agg(F.min("group").alias("group"))
    )
    group_edges = local_components.toDF("doc_id", "left").join(
        groups.toDF("doc_id", "right"), "doc_id"
    )
    components = connected_components(group_edges.select("left", "right").distinct())
    min_ids = stored(
        components.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    group_mapping = stored(
        lookup_join(components, min_ids, ["component"], "inner", ["node"]).select(
            col("node").alias("group"), "smallest"
        )
    )
    resolved_groups = lookup_join(groups, group_mapping, ["group"], "left", ["doc_id"])
    return stored(
        resolved_groups.select("doc_id", coalesce("smallest", "group").alias("group"))
    )
