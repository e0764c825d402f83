"""Tests that graph sparsification, used to reduce computation, preserves cluster assignments."""

from shelfrisk.learning import cells, hierarchy
from tests.builders import make_gaussian_clusters, points


def test_sparsification_preserves_clusters_with_many_cross_partition_edges(
    spark, monkeypatch
):
    monkeypatch.setattr(cells, "MIN_CELL_POINTS", 40)
    monkeypatch.setattr(hierarchy, "LANDMARKS", 100)
    points_df = points(
        spark, make_gaussian_clusters([400, 250, 120], [0.03, 0.06, 0.05], haze=200)
    )
    expected = sorted(
        hierarchy.hierarchical_cluster(points_df, "id", "vector").collect()
    )
    monkeypatch.setattr(hierarchy, "BAND_EDGES", 4000)
    monkeypatch.setattr(hierarchy, "FOREST_EDGES", 100)
    assert (
        sorted(hierarchy.hierarchical_cluster(points_df, "id", "vector").collect())
        == expected
    )
    assert {row.cluster for row in expected} == {-1, 0, 1, 2}
