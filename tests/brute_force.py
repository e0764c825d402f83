"""Brute-force reference implementations of the vector algorithms, and metrics for comparing results with them."""

from collections import Counter, defaultdict
from collections.abc import Sequence

import numpy as np

NOISE = -1


def distances(vectors: np.ndarray) -> np.ndarray:
    """Compute the pairwise Euclidean distance matrix."""
    return np.array(
        [np.linalg.norm(vectors - row, axis=1) for row in vectors.astype(np.float64)]
    )


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise cosine similarities between the rows of `left` and `right`. Zero vectors score 0."""
    left, right = (
        side / np.maximum(np.linalg.norm(side, axis=1, keepdims=True), 1e-30)
        for side in (left, right)
    )
    return left @ right.T


def relabel_by_size(labels: np.ndarray, min_size: int) -> np.ndarray:
    """Renumber clusters from 0 by descending size, then by first row. Clusters below `min_size` become noise."""
    new_labels = np.full(len(labels), NOISE)
    ranked_labels = [
        label
        for label, size in Counter(labels.tolist()).most_common()
        if label != NOISE and size >= min_size
    ]
    for new_label, label in enumerate(ranked_labels):
        new_labels[labels == label] = new_label
    return new_labels


def dbscan(
    vectors: np.ndarray, eps: float, min_size: int, min_samples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return DBSCAN cluster labels and a core point mask. Rows must be ordered by ID."""
    dist_matrix = distances(vectors)
    is_core = (dist_matrix <= eps).sum(axis=1) >= min_samples
    core_neighbors = (dist_matrix <= eps) & is_core
    labels = np.full(len(vectors), NOISE)
    for start in np.flatnonzero(is_core):
        stack = [start] if labels[start] == NOISE else []
        while stack:
            neighbors = np.flatnonzero(core_neighbors[stack.pop()] & (labels == NOISE))
            labels[neighbors] = start
            stack.extend(neighbors)
    for border in np.flatnonzero(~is_core & core_neighbors.any(axis=1)):
        labels[border] = labels[
            np.where(core_neighbors[border], dist_matrix[border], np.inf).argmin()
        ]
    return relabel_by_size(labels, min_size), is_core


def _spanning_tree(costs: np.ndarray) -> list[tuple[float, int, int]]:
    edges = []
    min_costs = costs[0].copy()
    parents = np.zeros(len(costs), int)
    unvisited = np.arange(len(costs)) > 0
    while unvisited.any():
        node = np.where(unvisited, min_costs, np.inf).argmin()
        edges.append((min_costs[node], parents[node], node))
        unvisited[node] = False
        parents = np.where(costs[node] < min_costs, node, parents)
        min_costs = np.minimum(min_costs, costs[node])
    return sorted(edges)


def hdbscan(vectors: np.ndarray, min_size: int, min_samples: int) -> np.ndarray:
    """Return HDBSCAN cluster labels, selected by excess of mass from the full mutual reachability dendrogram."""
    dist_matrix = distances(vectors)
    core_dists = np.maximum(np.sort(dist_matrix, axis=1)[:, min_samples - 1], 1e-9)
    members = [[row] for row in range(len(vectors))]
    splits = {}
    roots = np.arange(len(vectors))
    for distance, a, b in _spanning_tree(
        np.maximum(dist_matrix, np.maximum.outer(core_dists, core_dists))
    ):
        splits[len(members)] = (1 / distance, roots[a], roots[b])
        members.append(members[roots[a]] + members[roots[b]])
        roots[members[-1]] = len(members) - 1

    def select_clusters(cluster: int, birth_density: float) -> tuple[float, list[int]]:
        """Return the maximum total stability in a cluster's subtree and the clusters that achieve it."""
        stability, large_nodes = 0.0, [cluster]
        while len(large_nodes) == 1:
            node = large_nodes[0]
            density, *children = splits[node]
            large_nodes = [
                child for child in children if len(members[child]) >= min_size
            ]
            num_remaining = len(members[large_nodes[0]]) if len(large_nodes) == 1 else 0
            stability += (len(members[node]) - num_remaining) * (
                density - birth_density
            )
        child_results = [select_clusters(child, density) for child in large_nodes]
        child_stability = sum(total for total, _ in child_results)
        if birth_density > 0 and stability >= child_stability:
            return stability, [cluster]
        return child_stability, [
            selected for _, clusters in child_results for selected in clusters
        ]

    labels = np.full(len(vectors), NOISE)
    for cluster in select_clusters(len(members) - 1, birth_density=0.0)[1]:
        labels[members[cluster]] = cluster
    return relabel_by_size(labels, min_size)


def adjusted_rand_index(left: Sequence[int], right: Sequence[int]) -> float:
    """Compute the adjusted Rand index: 1 for identical clusterings and about 0 for independent ones."""

    def count_pairs(labels) -> int:
        return sum(size * (size - 1) // 2 for size in Counter(labels).values())

    expected = count_pairs(left) * count_pairs(right) / count_pairs([0] * len(left))
    maximum = (count_pairs(left) + count_pairs(right)) / 2
    return (
        1.0
        if maximum == expected
        else (count_pairs(zip(left, right)) - expected) / (maximum - expected)
    )


def purity(cluster_ids: Sequence[int], true_labels: Sequence) -> float:
    """Return the fraction of rows whose true label is the most common one in their cluster."""
    label_counts = defaultdict(Counter)
    for cluster_id, label in zip(cluster_ids, true_labels, strict=True):
        label_counts[cluster_id][label] += 1
    return sum(max(counts.values()) for counts in label_counts.values()) / len(
        cluster_ids
    )


def nearest_label_agreement(similarities: np.ndarray, labels: np.ndarray) -> float:
    """Return the fraction of rows whose nearest neighbor, excluding the row itself, has the same label."""
    off_diagonal = np.where(np.eye(len(labels), dtype=bool), -np.inf, similarities)
    return float((labels[off_diagonal.argmax(axis=1)] == labels).mean())
