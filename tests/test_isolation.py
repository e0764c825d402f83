"""Test that isolated point detection shuffles each vector only a few times."""

import numpy as np
from pyspark.sql import GroupedData

from shelfrisk.learning import isolation
from tests import brute_force
from tests.builders import make_gaussian_clusters, points


def test_shuffles_each_vector_once_per_slice_and_finds_neighbours_across_slices(
    spark, monkeypatch
):
    noise = make_gaussian_clusters([], [], haze=400, dimensions=32)
    vectors = np.vstack(
        [
            noise,
            noise[:50] + 0.1999 * noise[50:100],
            noise[100:150] + 0.2001 * noise[150:200],
        ]
    )
    shuffled_row_counts = []
    original_apply = GroupedData.applyInArrow

    def spy_apply_in_arrow(grouped, *args):
        shuffled_row_counts.append(grouped.count().groupBy().sum("count").first()[0])
        return original_apply(grouped, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply_in_arrow)
    monkeypatch.setattr(isolation, "SLICE_BYTES", 20_000)
    isolated_ids = sorted(
        row.id
        for row in isolation.find_isolated_points(
            points(spark, vectors), 0.2, seed=0
        ).collect()
    )
    assert (
        isolated_ids
        == np.flatnonzero(
            (brute_force.distances(vectors) <= 0.2).sum(axis=1) == 1
        ).tolist()
    )
    assert len(isolated_ids) == 400 and shuffled_row_counts == [4 * len(vectors)]
