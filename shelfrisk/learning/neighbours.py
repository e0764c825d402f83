"""Approximate k-nearest-neighbour search, calibrated to a target recall.

The number of cells a query must probe depends on the data. An exact scan first finds the true
neighbours of a small sample, and the probe limits are then set just high enough to reach the
target recall on that sample.

Each task keeps the points of one shard of cells in memory and streams its queries in small batches.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from shelfrisk.learning.cells import Shards, build_shards, fit_cells
from shelfrisk.learning.matrices import (
    concatenated_ranges,
    distance_blocks,
    nearest_rows,
    squared_distances,
    to_lists,
    to_matrix,
    to_vectors,
    normalize_rows,
)
from shelfrisk.learning.points import PointCloud, sample_points
from shelfrisk.operators.ranking import top_k
from shelfrisk.schemas import DEFAULT_SEED

# Maximum number of (query, cell) pairs a task processes at once, regardless of the probe limits.
VISITS_AT_A_TIME = 1 << 18

_TRIAL_PROBES = 512
_CELLS_ALWAYS_VISITED = 4


@dataclass(frozen=True)
class _ProbeLimits:
    """Limit each query to `cells` cells whose centres are within `stretch` times the distance to the nearest."""

    cells: int
    stretch: float

    def portions(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, VISITS_AT_A_TIME // max(self.cells, _CELLS_ALWAYS_VISITED))
        return (
            batch.slice(start, step)
            for batch in batches
            for start in range(0, batch.num_rows, step)
        )

    def visits(self, vectors: np.ndarray, centres: np.ndarray) -> pa.ListArray:
        cells, distances = nearest_rows(
            vectors, centres, max(self.cells, _CELLS_ALWAYS_VISITED)
        )
        is_probed = distances <= self.stretch * distances[:, :1]
        is_probed[:, :_CELLS_ALWAYS_VISITED] = True
        return to_lists(cells[is_probed].astype(np.int32), is_probed.sum(axis=1))


def _estimate_probe_limits(
    cloud: PointCloud, centres: np.ndarray, k: int, recall: float, seed: int
) -> _ProbeLimits:
    queries = to_matrix(
        sample_points(cloud.points, cloud.size, _TRIAL_PROBES, seed + 1)["vector"]
    )

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["vector"])
            positions, distances = nearest_rows(queries, vectors, k)
            cells = nearest_rows(vectors[positions.ravel()], centres, 1)[0]
            query_idx = np.repeat(np.arange(len(queries)), positions.shape[1])
            yield pa.record_batch(
                {
                    "trial": query_idx,
                    "distance": distances.ravel(),
                    "cell": cells.ravel(),
                }
            )

    candidates = cloud.points.select("vector").mapInArrow(
        search_exact, "trial bigint, distance double, cell bigint"
    )
    ground_truth = (
        top_k(candidates, k, ["distance", "cell"], ["trial"])
        .filter(col("rank") > 1)
        .toArrow()
    )
    centre_distances = np.sqrt(squared_distances(queries, centres))
    query_idx = ground_truth["trial"].to_numpy()
    cell_idx = ground_truth["cell"].to_numpy()
    ranks = centre_distances.argsort(axis=1).argsort(axis=1)[query_idx, cell_idx] + 1
    ratios = centre_distances[query_idx, cell_idx] / np.maximum(
        centre_distances.min(axis=1)[query_idx], 1e-12
    )
    # Allocate a quarter of the allowed recall loss to the distance ratio limit and the rest to the cell limit.
    max_ratio = float(np.quantile(ratios, 1 - (1 - recall) / 4))
    ranks[(ratios > max_ratio) & (ranks > _CELLS_ALWAYS_VISITED)] = len(centres)
    return _ProbeLimits(int(np.ceil(np.quantile(ranks, recall))), max_ratio)


def _update_top_k(
    best: np.ndarray, sq_dists: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Merge a block of squared distances to the points at `positions` into each row's sorted `best` candidates.

    Candidates are encoded as squared distance + 1j * position, since NumPy sorts complex numbers lexicographically.
    Most distances exceed the row's worst candidate and are pruned before sorting.
    """
    k = best.shape[1]
    is_candidate = sq_dists <= best[:, -1:].real
    exceeds_k = np.count_nonzero(is_candidate, axis=1) > k
    if exceeds_k.any():
        is_candidate[exceeds_k] = (
            sq_dists[exceeds_k]
            <= np.partition(sq_dists[exceeds_k], k - 1, axis=1)[:, k - 1 : k]
        )
    rows, columns = np.divmod(np.flatnonzero(is_candidate), len(positions))
    slots = np.arange(len(rows)) - np.searchsorted(rows, rows)
    candidates = np.full((len(best), slots.max(initial=0) + 1), np.inf, best.dtype)
    candidates[rows, slots] = sq_dists[rows, columns] + 1j * positions[columns]
    return np.sort(np.hstack([best, candidates]), axis=1, kind="stable")[:, :k]


def _route_to_shards(
    reach: _ProbeLimits,
    centres: np.ndarray,
    shards: Shards,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a row per point and probed `shard`, including its `own_shard`, with the `cells` to probe there."""
    for points in reach.portions(batches):
        probes = reach.visits(to_matrix(points["vector"]), centres)
        home_cells = pc.list_element(probes, 0).to_numpy()
        query_idx = pc.list_parent_indices(probes).to_numpy()
        cells = np.sort(query_idx * len(centres) + probes.values.to_numpy()) % len(
            centres
        )
        starts = np.flatnonzero(
            np.diff(query_idx * shards.total + shards.firsts[cells], prepend=-1)
        )
        first_shards = shards.firsts[cells[starts]]
        shard_counts = shards.counts[cells[starts]]
        group_idx = np.repeat(np.arange(len(starts)), shard_counts)
        rows = query_idx[starts][group_idx]
        own_shards = (
            shards.firsts[home_cells]
            + points["draw"].to_numpy() % shards.counts[home_cells]
        )
        yield pa.record_batch(
            {
                **{
                    name: points[name].take(rows) for name in ("id", "weight", "vector")
                },
                "home": home_cells[rows],
                "own_shard": own_shards[rows].astype(np.int32),
                "shard": concatenated_ranges(first_shards, shard_counts).astype(
                    np.int32
                ),
                "cells": to_lists(
                    cells.astype(np.int16), np.diff(starts, append=len(cells))
                ).take(group_idx),
            }
        )


def _search_shard(
    k: int, reach: _ProbeLimits, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find up to `k` neighbours in each query's `cells`. The shard's own points must come first, sorted by `home`."""
    buffered, num_points = [], 0
    for batch in batches:
        num_local = pc.equal(batch["shard"], batch["own_shard"]).true_count
        buffered.append(batch)
        num_points += num_local
        if num_local < batch.num_rows:
            break
    if not num_points:
        return
    points = pa.Table.from_batches(buffered).slice(0, num_points)
    home_cells, (ids, positions) = points["home"].to_numpy(), np.unique(
        points["id"].to_numpy(), return_inverse=True
    )
    for chunk in reach.portions(chain(buffered, batches)):
        queries = to_matrix(chunk["vector"])
        best = np.full((chunk.num_rows, k), np.inf, np.complex64)
        query_idx = np.repeat(
            np.arange(chunk.num_rows), chunk["cells"].value_lengths().to_numpy()
        )
        cells = chunk["cells"].flatten().to_numpy()
        for cell in np.unique(cells):
            rows, (start, end) = query_idx[cells == cell], np.searchsorted(
                home_cells, np.int32([cell, cell + 1])
            )
            if start == end:
                continue
            for block, sq_dists in distance_blocks(
                queries[rows], to_matrix(points["vector"][start:end])
            ):
                # Cast to float32 so that rounding error does not break ties between equal distances.
                best[rows[block]] = _update_top_k(
                    best[rows[block]], sq_dists.astype(np.float32), positions[start:end]
                )
        is_found = np.isfinite(best)
        neighbours = best[is_found]
        lengths = is_found.sum(axis=1)
        yield pa.record_batch(
            {
                **{name: chunk[name] for name in ("id", "weight", "home", "own_shard")},
                "distances": to_lists(np.sqrt(neighbours.real), lengths),
                "ids": to_lists(ids[neighbours.imag.astype(np.int64)], lengths),
            }
        )


def _merge_neighbour_lists(k: int, found: pa.Table) -> pa.Table:
    """Merge the per-shard results into the `k` nearest neighbours of each point."""
    query_ids, first_rows, query_idx = np.unique(
        found["id"].to_numpy(), return_index=True, return_inverse=True
    )
    query_idx = np.repeat(query_idx, pc.list_value_length(found["ids"]).to_numpy())
    distances, ids = (
        pc.list_flatten(found[name]).to_numpy() for name in ("distances", "ids")
    )
    counts = np.bincount(query_idx, minlength=len(query_ids))
    lengths = np.minimum(counts, k)
    top_k_idx = np.lexsort((ids, distances, query_idx))[
        concatenated_ranges(np.cumsum(counts) - counts, lengths)
    ]
    nearest = pa.StructArray.from_arrays(
        [distances[top_k_idx], ids[top_k_idx]], ["distance", "id"]
    )
    return pa.table(
        {
            "id": query_ids,
            "weight": found["weight"].take(first_rows),
            "nearest": to_lists(nearest, lengths),
        }
    )


def nearest_points(cloud: PointCloud, k: int, seed: int, recall: float) -> DataFrame:
    """Return each point's `id`, `weight` and k `nearest` points, including itself, as sorted (`distance`, `id`) pairs.

    Recall is approximately `recall`. Every cell has at least k points, so every list has k entries.
    Rows are grouped by cell, so most of a point's neighbours are in nearby rows.
    """
    centres, sizes = fit_cells(cloud, seed, min_points=k)
    calibrate = len(centres) > _CELLS_ALWAYS_VISITED
    limits = (
        _estimate_probe_limits(cloud, centres, k, recall, seed)
        if calibrate
        else _ProbeLimits(_CELLS_ALWAYS_VISITED, 1.0)
    )
    shards = build_shards(cloud, centres, sizes)
    vector_type = cloud.points.schema["vector"].dataType.simpleString()
    routed = cloud.points.select(
        "id", "weight", "vector", xxhash64("id").alias("draw")
    ).mapInArrow(
        partial(_route_to_shards, limits, centres, shards),
        f"id bigint, weight bigint, vector {vector_type}, home int, own_shard int, shard int, cells array<smallint>",
    )
    is_remote = col("shard") != col("own_shard")
    by_shard = routed.repartitionById(shards.total, "shard")
    candidates = by_shard.sortWithinPartitions(
        is_remote.cast("int") * len(centres) + col("home")
    ).mapInArrow(
        partial(_search_shard, k, limits),
        "id bigint, weight bigint, home int, own_shard int, distances array<float>, ids array<bigint>",
    )
    by_cell = candidates.repartitionById(shards.total, "own_shard").groupBy(
        "own_shard", "home"
    )
    schema = (
        "id bigint, weight bigint, nearest array<struct<distance: float, id: bigint>>"
    )
    return by_cell.applyInArrow(lambda table: _merge_neighbour_lists(k, table), schema)


def cosine_neighbours(
    df: DataFrame,
    id_col: str,
    vector_col: str,
    k: int = 15,
    recall: float = 0.93,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each row's `k` most similar other rows, with `rank`, `neighbour_id` and exact cosine `similarity`.

    Recall is approximately `recall` or higher. A zero vector has a similarity of 1 with
    other zero vectors and 0 with all non-zero vectors.
    """

    @arrow_udf("array<float>")
    def normalize(vectors: pa.Array) -> pa.Array:
        normalized = normalize_rows(to_matrix(vectors))
        # Map zero vectors to a unit vector along an extra dimension.
        return to_vectors(
            np.column_stack([normalized, ~normalized.any(axis=1)]).astype(np.float32)
        )

    cloud = PointCloud.of(df, id_col, normalize(vector_col), copies=k + 1)
    if not cloud.size:
        return df.sparkSession.createDataFrame(
            [], f"{id_col} bigint, rank int, neighbour_id bigint, similarity double"
        )

    def score(point: Column) -> Column:
        # For unit vectors, cosine similarity is 1 - distance^2 / 2. float32 is accurate to six decimal places.
        similarity = F.round(1 - F.pow(point["distance"], 2) / 2, 6)
        return struct(
            (-similarity).alias("cost"),
            point["id"].alias("neighbour_id"),
            similarity.alias("similarity"),
        )

    scored = transform(
        F.filter("nearest", lambda point: point["id"] != col("id")), score
    )
    return (
        cloud.to_rows(nearest_points(cloud, k + 1, seed, recall))
        .select("id", posexplode(F.slice(sort_array(scored), 1, k)))
        .select(
            col("id").alias(id_col),
            (col("pos") + 1).alias("rank"),
            "col.neighbour_id",
            "col.similarity",
        )
    )
