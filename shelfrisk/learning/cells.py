"""Partition the vector space into Voronoi cells and compare vectors per cell in tasks of bounded size.

Cells are defined by a bounded set of k-means centroids. A search routes each *probe* (query vector)
to the cells that may contain its neighbours. Adjacent small cells are grouped into a *pack*, so a probe is
shuffled once for all of them. An oversized pack is split into task-sized tiles of probes and points.
Tasks reduce distances locally, so vector pairs are never emitted. When probes search many cells,
a task loads a much larger range of cells, a *shard*, and streams the probes against it.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import FloatType

from shelfrisk.learning.matrices import nearest_rows, to_matrix
from shelfrisk.learning.points import PointCloud, sample_points

MAX_CELLS = 16_384
MIN_CELL_POINTS = 500
# Rows on each side (probes and points) of a tile. Distances are computed one block at a time.
TILE_ROWS = 32_768
# Points per slice, small enough for a task to hold a pairwise boolean matrix.
SLICE_ROWS = 8_192
# Memory budget for the points that a task holds while streaming probes.
SHARD_BYTES = 192 << 20

_SAMPLE_PER_CELL = 64
_MAX_SAMPLE = 131_072
_KMEANS_STEPS = 6
_BYTES_BESIDE_VECTOR = 64
_TILE = ("pack", "probe_slice", "point_slice")


def fit_cells(
    cloud: PointCloud, seed: int, min_points: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Fit up to sqrt(n) k-means centroids on a bounded sample and return them with estimated cell sizes.

    Centroids are ordered by spatial locality, so consecutive cells form a compact region.
    Each cell has at least `min_points` in the sample, and so in the full data, unless one cell holds all points.
    """
    num_cells = max(
        1, min(math.isqrt(cloud.size), cloud.size // MIN_CELL_POINTS, MAX_CELLS)
    )
    sample_size = min(num_cells * _SAMPLE_PER_CELL, _MAX_SAMPLE)
    sample = to_matrix(
        sample_points(cloud.points, cloud.size, sample_size, seed)["vector"]
    )
    centroids = sample[:num_cells].copy()
    for _ in range(_KMEANS_STEPS):
        cell_ids = nearest_rows(sample, centroids, 1)[0][:, 0]
        sizes = np.bincount(cell_ids, minlength=num_cells)
        sums = np.zeros_like(centroids)
        np.add.at(sums, cell_ids, sample)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    sizes = np.bincount(
        nearest_rows(sample, centroids, 1)[0][:, 0], minlength=num_cells
    )
    centroids = _order_by_bisection(
        centroids[sizes >= min_points] if sizes.max() >= min_points else centroids[:1]
    )
    sizes = np.bincount(
        nearest_rows(sample, centroids, 1)[0][:, 0], minlength=len(centroids)
    )
    return centroids, sizes * (cloud.size / len(sample))


def _order_by_bisection(centroids: np.ndarray) -> np.ndarray:
    """Order centroids by recursively splitting them at the mean along their first principal component."""
    centred = centroids - centroids.mean(axis=0)
    is_above_mean = centred @ np.linalg.svd(centred, full_matrices=False).Vh[0] > 0
    if is_above_mean.all() or not is_above_mean.any():
        return centroids
    return np.vstack(
        [
            _order_by_bisection(centroids[mask])
            for mask in (~is_above_mean, is_above_mean)
        ]
    )


@dataclass(frozen=True)
class Shards:
    """Cell-to-shard mapping: the points of cell i are distributed over `counts[i]` shards, starting at `firsts[i]`."""

    firsts: np.ndarray
    counts: np.ndarray
    total: int


def build_shards(
    cloud: PointCloud, centroids: np.ndarray, cell_sizes: np.ndarray
) -> Shards:
    """Partition the ordered cells into shards of roughly equal size.

    Targets two shards per core until they reach the size limit, so that probe fan-out does not grow
    with the number of points.
    """
    element_bytes = (
        4 if cloud.points.schema["vector"].dataType.elementType == FloatType() else 8
    )
    max_rows = SHARD_BYTES / (element_bytes * centroids.shape[1] + _BYTES_BESIDE_VECTOR)
    target_rows = min(
        0.8 * max_rows,
        cloud.size / (2 * cloud.points.sparkSession.sparkContext.defaultParallelism),
    )
    _, pack_ids = np.unique(
        (np.cumsum(cell_sizes) - cell_sizes / 2) // target_rows, return_inverse=True
    )
    shard_counts = (np.bincount(pack_ids, cell_sizes) // max_rows + 1).astype(np.int64)
    return Shards(
        (np.cumsum(shard_counts) - shard_counts)[pack_ids],
        shard_counts[pack_ids],
        int(shard_counts.sum()),
    )


def rows_per_pack(points: DataFrame, size: int) -> int:
    """Return the rows per task for `size` points: a full tile, or fewer if that would leave cores idle."""
    return min(
        TILE_ROWS,
        math.ceil(size / (2 * points.sparkSession.sparkContext.defaultParallelism)),
    )


def _count_salts_per_key(df: DataFrame, key: str, rows: int, name: str) -> DataFrame:
    return df.groupBy(key).agg(ceil(count("*") / rows).alias(name))


def _salt_column(key: str, salt_count_col: str) -> Column:
    return pmod(xxhash64("id", key), col(salt_count_col))


def apply_in_salted_groups(
    points: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to the points of each `cell`, salting oversized cells into smaller groups."""
    salt_counts = broadcast(_count_salts_per_key(points, "cell", SLICE_ROWS, "slices"))
    salted_df = points.join(salt_counts, "cell").withColumn(
        "slice", _salt_column("cell", "slices")
    )
    return salted_df.groupBy("cell", "slice").applyInArrow(
        lambda group: func(group.sort_by("id")), schema
    )


def compare_in_tiles(
    probes: DataFrame,
    points: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to cogrouped tiles that cover each probe-point pair within a `pack` exactly once.

    Both inputs are read twice, so they should be materialized.
    """
    probe_salt_counts = _count_salts_per_key(probes, "pack", TILE_ROWS, "probe_slices")
    salt_counts = broadcast(
        probe_salt_counts.join(
            _count_salts_per_key(points, "pack", TILE_ROWS, "point_slices"), "pack"
        )
    )
    # Tiles cost far more per byte than Spark assumes, so set the partition count to prevent AQE coalescing.
    spark = points.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        3 * spark.sparkContext.defaultParallelism,
    )

    def group_by_tile(df: DataFrame, salt_col: str, other_salt_col: str):
        other_salts = explode(sequence(lit(0), col(f"{other_salt_col}s") - 1))
        salted_df = df.join(salt_counts, "pack").withColumns(
            {
                salt_col: _salt_column("pack", f"{salt_col}s"),
                other_salt_col: other_salts,
            }
        )
        # Alias the columns to avoid ambiguous references when both sides come from the same DataFrame.
        aliased_df = salted_df.select(
            *(col(name).alias(name) for name in (*df.columns, salt_col, other_salt_col))
        )
        return aliased_df.repartition(num_partitions, *_TILE).groupBy(*_TILE)

    def process_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        return (
            func(left, right.sort_by("id"))
            if left.num_rows and right.num_rows
            else pa.table({})
        )

    tiles = group_by_tile(probes, "probe_slice", "point_slice").cogroup(
        group_by_tile(points, "point_slice", "probe_slice")
    )
    return tiles.applyInArrow(process_tile, schema)
