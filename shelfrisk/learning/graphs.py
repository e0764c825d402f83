"""Connected components of graphs represented as edge lists with columns `a` and `b`."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from shelfrisk.operators.joins import fits_broadcast, left_join_skewed
from shelfrisk.sources.workspace import materialize, release, row_count

# Maximum number of edges processed by a single task.
TASK_EDGES = 500_000


def label_components(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the minimum node id in each node's connected component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    left = endpoints[: len(a)]
    right = endpoints[len(a) :]
    roots = np.arange(len(nodes))
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return nodes, nodes[roots]


def spanning_forest(
    a: np.ndarray, b: np.ndarray, weights: np.ndarray, node_count: int
) -> np.ndarray:
    """Return a mask selecting the minimum spanning forest of an in-memory edge list (Borůvka, 1926).

    Nodes are numbered from 0. The selected edges preserve the graph's connectivity at every weight
    threshold. Ties are broken by the lowest endpoint ids.
    """
    edges = np.lexsort((np.maximum(a, b), np.minimum(a, b), weights))
    in_forest = np.zeros(len(a), bool)
    a, b = a[edges], b[edges]
    while (crosses_components := a != b).any():
        edges = edges[crosses_components]
        a = a[crosses_components]
        b = b[crosses_components]
        min_edges = np.full(node_count, len(edges))
        labels = np.arange(node_count, dtype=a.dtype)
        for endpoints in (a, b):
            np.minimum.at(min_edges, endpoints, np.arange(len(edges)))
        selected = min_edges[min_edges < len(edges)]
        nodes, roots = label_components(a[selected], b[selected])
        in_forest[edges[selected]], labels[nodes] = True, roots
        a, b = labels[a], labels[b]
    return in_forest


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    directed_edges = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    return edges.select(
        inline(directed_edges),
        *(name for name in edges.columns if name not in ("a", "b")),
    )


def contract_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each endpoint with its `component`, if it has one, and drop the resulting self-loops.

    Both inputs should be materialized. Join keys can be skewed, as a single node may have most of the edges.
    """
    contracted = edges
    can_broadcast = fits_broadcast(components)
    for endpoint in ("a", "b"):
        component_lookup = components.select(col("node").alias(endpoint), "component")
        if can_broadcast:
            contracted = contracted.join(broadcast(component_lookup), endpoint, "left")
        else:
            contracted = left_join_skewed(
                contracted,
                component_lookup,
                endpoint,
                key_counts=edges.groupBy(endpoint).count(),
            )
        contracted = contracted.withColumn(
            endpoint, coalesce("component", endpoint)
        ).drop("component")
    return contracted.filter(col("a") != col("b")).withColumns(
        {"a": least("a", "b"), "b": greatest("a", "b")}
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of the materialized `edges` and its `component`, labelled by the minimum node id.

    While the graph is too large for one task, each node is assigned to the node with the lowest random
    priority in its neighbourhood. This randomized contraction shrinks any graph by a constant factor per
    iteration (Bögeholz, Brand and Todor, 2020).
    """

    def label_local_graph(task_edges: pa.Table) -> pa.Table:
        return pa.table(
            label_components(task_edges["a"].to_numpy(), task_edges["b"].to_numpy()),
            ["node", "component"],
        )

    mappings = []
    edge_count = row_count(edges)
    edges = edges.select("a", "b")
    while edge_count > TASK_EDGES:
        priority_a, priority_b = (
            xxhash64(lit(len(mappings)), endpoint) for endpoint in ("a", "b")
        )
        min_priority_node = when(priority_a < priority_b, col("a")).otherwise(col("b"))
        leader = min_by(min_priority_node, least(priority_a, priority_b)).alias(
            "leader"
        )
        node_leaders = materialize(
            symmetrize_edges(edges).groupBy(col("a").alias("node")).agg(leader)
        )
        component_ids = node_leaders.groupBy("leader").agg(
            F.min("node").alias("component")
        )
        mappings.append(
            materialize(
                left_join_skewed(node_leaders, component_ids, "leader").drop("leader")
            )
        )
        previous_edges = edges
        edges = materialize(contract_edges(edges, mappings[-1]).distinct())
        release(previous_edges, node_leaders)
        edge_count = row_count(edges)

    components = (
        edges.withColumn("task", lit(0))
        .groupBy("task")
        .applyInArrow(label_local_graph, "node bigint, component bigint")
    )
    for mapping in reversed(mappings):
        component_lookup = materialize(components.toDF("component", "final"))
        final_component = coalesce("final", "component").alias("component")
        components = left_join_skewed(mapping, component_lookup, "component").select(
            "node", final_component
        )
    return components


class DisjointSets:
    """Union-find with path halving."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    def find(self, item: int) -> int:
        """Return the representative of the set containing `item`."""
        parents = self._parents
        while (parent := parents.get(item, item)) != item:
            parents[item] = item = parents.get(parent, parent)
        return item

    def join(self, item: int, other: int) -> bool:
        """Merge the set containing `item` into that of `other`. Return False if they were already in the same set."""
        root = self.find(item)
        other_root = self.find(other)
        self._parents[root] = other_root
        return root != other_root
