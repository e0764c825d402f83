"""Tests for reducing a large neighbour graph to spanning forests before contraction."""

import numpy as np

from shelfrisk.learning import graphs, hierarchy
from tests.builders import make_gaussian_clusters, points


def test_spanning_forest_matches_kruskal():
    src, dst, weights = np.random.default_rng(0).integers(
        0, [[300], [300], [20]], (3, 900)
    )
    union_find = graphs.DisjointSets()
    sorted_edges = sorted(
        range(900), key=lambda edge: (weights[edge], *sorted((src[edge], dst[edge])))
    )
    expected = sorted(
        edge for edge in sorted_edges if union_find.join(src[edge], dst[edge])
    )
    assert (
        np.flatnonzero(graphs.spanning_forest(src, dst, weights, 300)).tolist()
        == expected
    )


def test_contraction_starts_with_fewer_than_half_of_neighbour_edges(spark, monkeypatch):
    sizes = [500, 400, 300]
    edge_counts = []
    original_grow_fragments = hierarchy._grow_fragments

    def grow_fragments_spy(members_df, edges_df, *args):
        edge_counts.append(edges_df.count())
        return original_grow_fragments(members_df, edges_df, *args)

    for name, value in (
        ("_grow_fragments", grow_fragments_spy),
        ("BAND_EDGES", 5000),
        ("LANDMARKS", 50),
    ):
        monkeypatch.setattr(hierarchy, name, value)
    actual_df = hierarchy.hierarchical_cluster(
        points(spark, make_gaussian_clusters(sizes, [0.03] * 3, haze=0)), "id", "vector"
    )
    assert [row.cluster for row in sorted(actual_df.collect())] == np.repeat(
        [0, 1, 2], sizes
    ).tolist()
    assert edge_counts[0] < 7 * sum(sizes)
