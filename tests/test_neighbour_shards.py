"""Test that neighbour search keeps memory bounded regardless of how many cells it probes."""

import numpy as np
import pyarrow as pa

from shelfrisk.learning import cells, neighbours
from shelfrisk.learning.matrices import to_vectors
from tests.builders import make_gaussian_clusters, points


def test_probe_routing_limits_batch_size_and_sends_each_shard_only_its_cells(
    monkeypatch,
):
    monkeypatch.setattr(neighbours, "VISITS_AT_A_TIME", 1000)
    vectors = make_gaussian_clusters([], [], haze=300)
    ids = np.arange(300)
    input_batch = pa.record_batch(
        {
            "id": ids,
            "weight": np.ones_like(ids),
            "vector": to_vectors(vectors),
            "draw": ids,
        }
    )
    shards = cells.Shards(np.arange(100) // 10, np.ones(100, np.int64), 10)
    routed_batches = list(
        neighbours._route_to_shards(
            neighbours._ProbeLimits(100, 1e9),
            0.5 * vectors[:100],
            shards,
            iter([input_batch]),
        )
    )
    assert max(len(batch["cells"].flatten()) for batch in routed_batches) == 1000
    actual = [
        (row["id"], row["shard"], row["cells"])
        for batch in routed_batches
        for row in batch.to_pylist()
    ]
    assert actual == [
        (point_id, shard, list(range(10 * shard, 10 * shard + 10)))
        for point_id in ids
        for shard in range(10)
    ]


def test_neighbours_are_unchanged_when_cells_span_multiple_shards(spark, monkeypatch):
    monkeypatch.setattr(cells, "MIN_CELL_POINTS", 50)
    points_df = points(spark, make_gaussian_clusters([200], [0.1], haze=100))
    expected = sorted(
        neighbours.cosine_neighbours(points_df, "id", "vector", k=3).collect()
    )
    monkeypatch.setattr(cells, "SHARD_BYTES", 2500)
    monkeypatch.setattr(neighbours, "VISITS_AT_A_TIME", 100)
    assert (
        sorted(neighbours.cosine_neighbours(points_df, "id", "vector", k=3).collect())
        == expected
    )
    assert len(expected) == 900
