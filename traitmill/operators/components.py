"""Connected components by iterative graph contraction.

In each iteration, tasks find local components in bounded partitions of the edges. Every node picks
as its leader the connected node that ranks first in a new pseudo-random order, and the edges are
remapped to these leaders. As in randomised contraction (Bögeholz, Brand and Todor, ICDE 2020),
each iteration is expected to eliminate at least a quarter of the nodes, so even a long chain takes
a logarithmic number of iterations. Completed components drop out immediately.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from traitmill.operators.joins import lookup_join
from traitmill.sources.scratch import materialize

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return one (`node`, `component`) row per node of the undirected edges (`a`, `b`).

    Each component is labelled with one of its nodes. Nodes with only a self-loop are excluded.
    Every iteration is written to shared storage, so losing an executor costs at most one iteration.
    """
    leader_maps = []
    while True:
        edges = materialize(_normalize_edges(edges), "edges")
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        leader_maps.append(
            materialize(
                _elect_leaders(edges, num_partitions, seed=len(leader_maps)), "leaders"
            )
        )
        if num_partitions == 1:
            break
        edges = _contract_edges(edges, leader_maps[-1])

    labels = leader_maps.pop()
    for leaders in reversed(leader_maps):
        joined = lookup_join(
            leaders, labels.toDF("leader", "final"), ["leader"], "left"
        )
        labels = joined.select("node", coalesce("final", "leader").alias("leader"))
        labels = materialize(labels, "labels")
    return labels.toDF("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _elect_leaders(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    def find_local_leaders(batches):
        batches = list(batches)
        if not batches:
            return
        a, b, order_a, order_b = (
            column.to_numpy() for column in pa.Table.from_batches(batches)
        )
        nodes, first_indices, endpoints = np.unique(
            np.append(a, b), return_index=True, return_inverse=True
        )
        sort_indices = np.argsort(np.append(order_a, order_b)[first_indices])
        nodes, (a, b) = nodes[sort_indices], np.argsort(sort_indices)[
            endpoints
        ].reshape(2, -1)

        # Union-find: link each root to its lowest neighbouring root and compress paths until stable.
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "leader": nodes[root]})

    def sort_key(node_col: str):
        return xxhash64(lit(seed), node_col)

    return (
        edges.repartitionByRange(num_partitions, "a", "b")
        .select(
            "a", "b", sort_key("a").alias("order_a"), sort_key("b").alias("order_b")
        )
        .mapInArrow(find_local_leaders, "node bigint, leader bigint")
        .groupBy("node")
        .agg(min_by("leader", sort_key("leader")).alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        joined = lookup_join(edges, leaders.toDF(endpoint, "leader"), [endpoint])
        edges = joined.select(col("leader").alias(endpoint), other_endpoint)
    return edges
