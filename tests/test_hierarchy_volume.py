"""Test that hierarchical clustering limits the points and edges it shuffles while preserving connectivity."""

import numpy as np
import pytest

from shelfrisk.learning import cells, graphs, hierarchy
from shelfrisk.learning.points import PointCloud, sample_points
from tests import brute_force
from tests.builders import make_gaussian_clusters, points, table


def forest_levels(src, dst, levels, node_count):
    return np.sort(levels[graphs.spanning_forest(src, dst, levels, node_count)])


def test_most_points_are_assigned_to_fragments_before_edge_shuffle(spark, monkeypatch):
    sizes, edge_counts = [500, 400, 300], []

    def spy_connected_components(edges_df):
        edge_counts.append(edges_df.count())
        return graphs.connected_components(edges_df)

    for name, value in (
        ("connected_components", spy_connected_components),
        ("BAND_EDGES", 5000),
        ("LANDMARKS", 50),
    ):
        monkeypatch.setattr(hierarchy, name, value)
    actual = hierarchy.hierarchical_cluster(
        points(spark, make_gaussian_clusters(sizes, [0.03] * 3, haze=0)), "id", "vector"
    )
    assert [row.cluster for row in sorted(actual.collect())] == np.repeat(
        [0, 1, 2], sizes
    ).tolist()
    assert edge_counts[0] < sum(sizes) / 3


@pytest.mark.parametrize("run_points", [1, 60])
def test_fragment_assignments_and_levels_are_independent_of_run_size(
    spark, monkeypatch, run_points
):
    vectors = make_gaussian_clusters([150, 100], [0.03, 0.06], haze=80)
    assignments = []
    original_choose_groups = hierarchy._choose_groups
    points_df = points(spark, np.vstack([vectors, np.tile(vectors[-1], (120, 1))]))

    def spy_choose_groups(members_df, *args):
        assignments.append(
            sorted(members_df.select("id", "fragment", "level").collect())
        )
        return original_choose_groups(members_df, *args)

    def split_runs(batches, _, runs_fn=hierarchy._runs):
        return (
            run.slice(start, run_points)
            for run in runs_fn(batches, 1)
            for start in range(0, len(run), run_points)
        )

    monkeypatch.setattr(cells, "MIN_CELL_POINTS", 100)
    monkeypatch.setattr(hierarchy, "LANDMARKS", 1)
    monkeypatch.setattr(hierarchy, "_choose_groups", spy_choose_groups)
    hierarchy.hierarchical_cluster(points_df, "id", "vector")
    monkeypatch.setattr(hierarchy, "BAND_EDGES", 5000)
    monkeypatch.setattr(hierarchy, "_runs", split_runs)
    hierarchy.hierarchical_cluster(points_df, "id", "vector")
    expected, actual = assignments
    assert actual == expected and len(expected) == 345


def test_landmark_edges_connect_all_points_at_mutual_reachability_distance_without_shuffling_vectors(
    spark,
):
    vectors = make_gaussian_clusters([200, 100], [0.03, 0.06], haze=100)
    distances = brute_force.distances(vectors)
    core_distances = np.sort(distances, axis=1)[:, 9]
    cloud = PointCloud.of(
        points_df := points(spark, vectors), "id", points_df.vector, copies=16
    )
    levels_df = table(
        spark, "id bigint, level double", enumerate(core_distances.tolist())
    )
    landmarks = sample_points(levels_df, 400, 12, seed=0)
    edges_df = hierarchy._landmark_edges(cloud, levels_df.hint("merge"), landmarks)
    assert (
        "hashpartitioning"
        not in edges_df._jdf.queryExecution().executedPlan().toString()
    )

    src = np.repeat(landmarks["id"].to_numpy(), 400)
    dst = np.tile(np.arange(400), 12)
    expected = forest_levels(
        src,
        dst,
        np.maximum(
            np.maximum(core_distances[src], core_distances[dst]), distances[src, dst]
        ),
        400,
    )
    actual = forest_levels(
        *(column.to_numpy() for column in edges_df.toArrow().columns), 400
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-6)
