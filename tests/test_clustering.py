"""Test neighbour search, clustering and PCA against brute-force references on data with noise and duplicates."""

import numpy as np
import pytest

from shelfrisk.learning import cells, density, graphs, hierarchy, isolation, matrices
from shelfrisk.learning.neighbours import cosine_neighbours
from shelfrisk.learning.projection import Projection, reduce_dimensions
from tests import brute_force
from tests.builders import make_gaussian_clusters, points, table
from tests.support import assert_rows


@pytest.fixture(autouse=True)
def tiny_limits(monkeypatch):
    """Lower size limits so small inputs hit large-scale code paths: many cells, tiles, iterations and partial sums."""
    monkeypatch.setattr(cells, "MIN_CELL_POINTS", 30)
    monkeypatch.setattr(cells, "TILE_ROWS", 40)
    monkeypatch.setattr(cells, "SLICE_ROWS", 40)
    monkeypatch.setattr(graphs, "TASK_EDGES", 300)
    monkeypatch.setattr(hierarchy, "LANDMARKS", 100)
    monkeypatch.setattr(hierarchy, "BAND_EDGES", 30)
    monkeypatch.setattr(matrices, "MAX_COLLECTED_ENTRIES", 1)


@pytest.fixture(scope="module")
def vectors():
    """Return Gaussian clusters of varying density plus background noise, with a third of all rows identical."""
    samples = make_gaussian_clusters(
        [250, 150, 100, 15], [0.03, 0.06, 0.05, 0.02], haze=150
    )
    return np.random.default_rng(0).permutation(
        np.vstack([samples, np.tile(samples[-1], (330, 1))])
    )


def collect_sorted_by_id(df):
    return df.toPandas().sort_values("id")


@pytest.mark.parametrize("eps", [0.12, 0.6])
def test_density_clustering_matches_brute_force_dbscan(spark, vectors, eps):
    actual = collect_sorted_by_id(
        density.density_cluster(
            points(spark, vectors), "id", "vector", eps, min_cluster_size=30
        )
    )
    clusters, is_core = brute_force.dbscan(vectors, eps, min_size=30, min_samples=10)
    assert clusters.max() > 0 and (clusters[~is_core] >= 0).any()
    assert actual.cluster.tolist() == clusters.tolist()
    assert actual.is_core.tolist() == is_core.tolist()


def test_isolated_points_are_exact_within_bucket_limit_and_a_subset_otherwise(
    spark, monkeypatch
):
    noise = make_gaussian_clusters([], [], haze=800, dimensions=32)
    samples = np.vstack(
        [
            noise,
            noise[:100] + 0.1999 * noise[100:200],
            noise[200:300] + 0.2001 * noise[300:400],
        ]
    )
    expected = set(
        np.flatnonzero(
            (brute_force.distances(samples) <= 0.2).sum(axis=1) == 1
        ).tolist()
    )

    def find_isolated_ids() -> set[int]:
        return {
            row.id
            for row in isolation.find_isolated_points(
                points(spark, samples), 0.2, seed=0
            ).collect()
        }

    monkeypatch.setattr(isolation, "TYPICAL_BUCKET_ROWS", 20)
    assert len(expected) == 800 and find_isolated_ids() == expected
    monkeypatch.setattr(isolation, "MAX_BUCKET_ROWS", 35)
    assert set() < find_isolated_ids() < expected


def test_points_spaced_exactly_eps_apart_form_one_cluster_across_cells(spark):
    chain = [[i / 4, 0] for i in range(400)]
    actual = collect_sorted_by_id(
        density.density_cluster(
            points(spark, chain), "id", "vector", eps=0.25, min_samples=3
        )
    )
    assert set(actual.cluster) == {0} and actual.is_core.tolist() == [
        False,
        *[True] * 398,
        False,
    ]


def test_hierarchical_clustering_approximates_brute_force_hdbscan(spark, vectors):
    actual = collect_sorted_by_id(
        hierarchy.hierarchical_cluster(
            points(spark, vectors), "id", "vector", min_cluster_size=40
        )
    )
    expected = brute_force.hdbscan(vectors, min_size=40, min_samples=10)
    assert actual.cluster.max() == expected.max() == 3
    assert brute_force.adjusted_rand_index(actual.cluster, expected) >= 0.95


def test_hierarchical_clustering_recovers_small_and_large_clusters_across_many_bands(
    spark, monkeypatch
):
    for module, name, value in (
        (cells, "TILE_ROWS", 400),
        (graphs, "TASK_EDGES", 2000),
        (hierarchy, "BAND_EDGES", 12),
    ):
        monkeypatch.setattr(module, name, value)
    sizes = [1500, 1200, *[100] * 12]
    points_df = points(
        spark,
        make_gaussian_clusters(
            sizes, [0.05, 0.05, *[0.02] * 12], haze=0, dimensions=16
        ),
    )
    actual = collect_sorted_by_id(
        hierarchy.hierarchical_cluster(points_df, "id", "vector")
    )
    assert actual.cluster.tolist() == np.repeat(np.arange(len(sizes)), sizes).tolist()


def test_every_point_gets_k_neighbours_with_small_cells(spark, monkeypatch):
    monkeypatch.setattr(cells, "MIN_CELL_POINTS", 1)
    actual = cosine_neighbours(
        points(spark, make_gaussian_clusters([3] * 8 + [60], [0.001] * 9, 0, 9)),
        "id",
        "vector",
        recall=0.1,
    )
    assert_rows(
        actual.groupBy("id").count(), [(point_id, 15) for point_id in range(84)]
    )


@pytest.mark.parametrize(
    "shapeless",
    [
        make_gaussian_clusters([300], [0.1], haze=0),
        np.ones((300, 2)),
        np.ones((3, 2)),
        [],
    ],
)
def test_hierarchical_clustering_returns_noise_instead_of_single_root_cluster(
    spark, shapeless
):
    actual = hierarchy.hierarchical_cluster(points(spark, shapeless), "id", "vector")
    assert_rows(actual, [(point_id, -1) for point_id in range(len(shapeless))])


def test_neighbour_search_reaches_target_recall_regardless_of_vector_norm(
    spark, vectors
):
    scaled = vectors * np.random.default_rng(0).choice([1, 2, 64], (len(vectors), 1))
    actual = cosine_neighbours(
        points(spark, scaled), "id", "vector", k=5, recall=0.95
    ).toPandas()
    expected = brute_force.cosine_similarities(vectors, vectors)
    np.fill_diagonal(expected, -np.inf)
    assert actual.groupby("id").neighbour_id.nunique().tolist() == [5] * len(vectors)
    np.testing.assert_allclose(
        actual.similarity, expected[actual.id, actual.neighbour_id], atol=1e-5
    )
    assert (
        actual.similarity >= np.sort(expected, axis=1)[actual.id, -5] - 1e-5
    ).mean() >= 0.93


def test_small_input_returns_all_pairs_and_zero_vector_has_zero_similarity(spark):
    actual = cosine_neighbours(
        points(spark, [[1, 0], [2, 0], [-1, 0], [0, 0]]), "id", "vector"
    )
    neighbours_by_id = {
        0: [(1, 1.0), (3, 0.0), (2, -1.0)],
        1: [(0, 1.0), (3, 0.0), (2, -1.0)],
        2: [(3, 0.0), (0, -1.0), (1, -1.0)],
        3: [(0, 0.0), (1, 0.0), (2, 0.0)],
    }
    expected = [
        (point_id, rank, *hit)
        for point_id, hits in neighbours_by_id.items()
        for rank, hit in enumerate(hits, start=1)
    ]
    assert_rows(actual, expected)


def test_pca_matches_svd_and_saved_projection_transforms_new_vectors(
    spark, vectors, tmp_path
):
    reduced_df, projection = reduce_dimensions(
        points(spark, vectors).repartition(3), "vector", k=3
    )
    unit_vectors = matrices.normalize_rows(vectors.astype(np.float64))
    left_vectors, singular_values, _ = np.linalg.svd(
        unit_vectors - unit_vectors.mean(axis=0), full_matrices=False
    )
    coordinates = np.stack(collect_sorted_by_id(reduced_df).coordinates)
    np.testing.assert_allclose(
        abs(coordinates), abs(left_vectors * singular_values)[:, :3], atol=1e-9
    )

    projection.save(spark, str(tmp_path))
    projected_col = Projection.load(spark, str(tmp_path)).coordinates("vector")
    scaled_coords, zero_coords = (
        row[0]
        for row in points(spark, [4 * vectors[0], 0 * vectors[0]])
        .select(projected_col)
        .collect()
    )
    assert scaled_coords == coordinates[0].tolist() and np.isfinite(zero_coords).all()


def test_connected_components_handles_large_path_and_star_graphs(spark):
    path = np.random.default_rng(0).permutation(700).tolist()
    edges = [
        *zip(path, path[1:]),
        *((1400, leaf) for leaf in range(1000, 1400)),
        (2000, 2000),
    ]
    expected = [
        *((node, 0) for node in path),
        *((node, 1000) for node in range(1000, 1401)),
        (2000, 2000),
    ]
    assert_rows(
        graphs.connected_components(table(spark, "a bigint, b bigint", edges)), expected
    )
