"""Build the merge tree and select clusters for one band (a bounded set of fragments) of a density hierarchy."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np

from shelfrisk.learning.graphs import DisjointSets


@dataclass
class Branch:
    """Statistics for points connected at some level. `mass` sums the densities at which they joined their cluster."""

    size: int = 0
    mass: float = 0.0
    stability_below: float = 0.0

    def add(self, size: int, density: float, min_cluster_size: int) -> None:
        """Add `size` points to the branch at the given density."""
        # Points only count as cluster members once the branch reaches the minimum cluster size.
        self.mass = (
            self.mass + size * density
            if self.size >= min_cluster_size
            else (self.size + size) * density
        )
        self.size += size


@dataclass(frozen=True)
class MergeTree:
    """A forest of dendrograms. The leaves come first in node order and correspond to the sorted `fragments`.

    `tops` holds the level at which each node merges into its parent. A root is its own parent, has an infinite
    merge level, and becomes a fragment in the next band. `successors` maps each node to that fragment's id:
    the minimum fragment id under its root.
    """

    fragments: np.ndarray
    parents: np.ndarray
    tops: np.ndarray
    successors: np.ndarray

    @classmethod
    def of(cls, a: np.ndarray, b: np.ndarray, levels: np.ndarray) -> "MergeTree":
        """Build the dendrograms from an arbitrary edge list using Kruskal's algorithm."""
        fragments = np.union1d(a, b)
        order = np.lexsort((b, a, levels))
        parents = list(range(len(fragments)))
        merge_levels = [np.inf] * len(fragments)
        min_ids = fragments.tolist()
        union_find = DisjointSets()
        for *leaves, level in zip(
            *np.searchsorted(fragments, [a[order], b[order]]).tolist(),
            levels[order].tolist()
        ):
            children, node = set(map(union_find.find, leaves)), len(parents)
            if len(children) == 2:
                for child in children:
                    parents[child], merge_levels[child] = node, level
                    union_find.join(child, node)
                parents.append(node)
                merge_levels.append(np.inf)
                min_ids.append(min(min_ids[child] for child in children))
        successors = [min_ids[union_find.find(node)] for node in range(len(parents))]
        return cls(
            fragments, np.array(parents), np.array(merge_levels), np.array(successors)
        )

    def locate(self, fragments: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """Return the node containing each fragment at the given level, or -1 if the fragment is not in this band."""
        ancestor_table = [self.parents]
        while len(ancestor_table) < len(self.parents).bit_length():
            ancestor_table.append(ancestor_table[-1][ancestor_table[-1]])
        nodes = leaves = np.minimum(
            np.searchsorted(self.fragments, fragments), len(self.fragments) - 1
        )
        for ancestors in reversed(ancestor_table):
            nodes = np.where(
                self.tops[ancestors[nodes]] < levels, ancestors[nodes], nodes
            )
        nodes = np.where(self.tops[nodes] < levels, self.parents[nodes], nodes)
        return np.where(self.fragments[leaves] == fragments, nodes, -1)

    def condense(
        self,
        prior_branches: Mapping[int, Branch],
        point_bins: Iterable[tuple[int, float, int]],
        min_cluster_size: int,
    ) -> tuple[dict[int, int], dict[int, Branch]]:
        """Select clusters by excess of mass and return the node-to-cluster and successor-to-branch mappings.

        `prior_branches` maps fragments to their unfinished branches from earlier bands. `point_bins` holds the points
        that join in this band as (node, density, weight), where density is 1 / level. Roots are never selected.
        """
        bins_by_node = defaultdict(list)
        children = defaultdict(list)
        for node, density, weight in sorted(point_bins, reverse=True):
            bins_by_node[node].append((density, weight))
        for node, parent in enumerate(self.parents.tolist()):
            if parent != node:
                children[parent].append(node)

        branches = [
            prior_branches.get(fragment) or Branch()
            for fragment in self.fragments.tolist()
        ]
        selected = set()
        for node in range(len(self.parents)):
            if node in children:
                smaller, larger = sorted(
                    children[node], key=lambda child: branches[child].size
                )
                density = 1 / self.tops[smaller].item()
                if branches[smaller].size < min_cluster_size:
                    branches.append(branches[larger])
                    branches[node].add(
                        branches[smaller].size, density, min_cluster_size
                    )
                else:
                    branches.append(Branch())
                    for child in (smaller, larger):
                        child_branch = branches[child]
                        stability = child_branch.mass - child_branch.size * density
                        if stability >= child_branch.stability_below:
                            selected.add(child)
                        branches[node].stability_below += max(
                            stability, child_branch.stability_below
                        )
                        branches[node].add(child_branch.size, density, min_cluster_size)
            for density, weight in bins_by_node[node]:
                branches[node].add(weight, density, min_cluster_size)

        clusters = {}
        for node, parent in reversed(list(enumerate(self.parents.tolist()))):
            if parent in clusters or node in selected:
                clusters[node] = clusters.get(parent, node)
        roots = np.flatnonzero(np.isinf(self.tops)).tolist()
        return clusters, {
            self.successors[root].item(): branches[root] for root in roots
        }
