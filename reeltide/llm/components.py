"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltide.llm.tables import join_lookup
from reeltide.llm.tasks import Batches, map_batches
from reeltide.sources.files import Stage

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, stage: Stage, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Roots themselves have no row.

    `edges` must be a materialized table with two integer columns. In each iteration, every task contracts
    a bounded partition of the edges into stars. Stars from different tasks are then merged by one
    large-star and one small-star step (Kiveris et al., 2014), until only disjoint stars remain.
    """
    edges = edges.toDF("node", "root")
    while num_edges := edges.count():
        num_partitions = -(-num_edges // edges_per_task)
        edges = stage(
            map_batches(
                edges.repartition(num_partitions),
                _contract_edges,
                "node long, root long",
            )
        )
        if num_partitions == 1 or _are_disjoint_stars(edges):
            break
        edges = stage(_small_star(stage(_large_star(edges, stage)), stage))
    return edges


def _contract_edges(batches: Batches) -> Batches:
    """Replace a partition's edges with one from each non-root node to the smallest node in its local component."""
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    nodes, pairs = np.unique(np.hstack(endpoints), return_inverse=True)
    pairs = pairs.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
        np.minimum.at(parent, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        pairs = parent[pairs]
    is_child = parent != np.arange(len(nodes))
    yield pa.record_batch({"node": nodes[is_child], "root": nodes[parent[is_child]]})


def _are_disjoint_stars(edges: DataFrame) -> bool:
    """Check that no node has multiple roots and no root is also a child."""
    occurrences = edges.select("node").union(edges.select("root").distinct())
    return occurrences.groupBy("node").count().filter("count > 1").isEmpty()


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame, stage: Stage) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    min_roots = stage(_get_min_roots(edges).withColumnRenamed("node", "root"))
    return (
        join_lookup(edges, min_roots, ["root"], "left")
        .select("node", F.coalesce("lowest", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame, stage: Stage) -> DataFrame:
    """Attach each node, and all its other roots, to its minimum root."""
    with_min_root = join_lookup(edges, stage(_get_min_roots(edges)), ["node"])
    return with_min_root.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
