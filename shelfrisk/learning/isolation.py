"""Find points with no neighbour within a radius, in far less than quadratic time.

Scattered high-dimensional points are roughly equidistant from all centroids, so centroid-based partitioning
cannot separate them. Locality-sensitive hashing (LSH) with random grids can (Datar, Immorlica, Indyk and
Mirrokni, 2004): two neighbours hash to the same bucket with a known, data-independent probability. Enough grids
are used to keep the probability of wrongly reporting any point as isolated below `ERROR_CHANCE`.

Hashing runs inside tasks to avoid shuffling each vector once per grid. Points are hash-partitioned into
slices, and each task searches for neighbours within one slice or between a pair of slices.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelfrisk.learning.matrices import distance_blocks, squared_distances, to_matrix
from shelfrisk.learning.points import sample_points

ERROR_CHANCE = 1e-9
TYPICAL_BUCKET_ROWS = 256
MAX_BUCKET_ROWS = 16_384
# Approximate upper bound on the size of one slice's vectors.
SLICE_BYTES = 128 << 20

# Bucket width in radii, and the resulting minimum collision probability of two neighbours per random projection.
_SLOT_RADII = 4
_SAME_SLOT_CHANCE = 0.8
_MAX_DIRECTIONS = 40
_SAMPLE_SIZE = 1_024
_MIN_SLICE_ROWS = 4_096
_ROWS_PER_COMPARISON = 128
_ROWS_PER_PLACEMENT = 2_048


def find_isolated_points(points: DataFrame, radius: float, seed: int) -> DataFrame:
    """Return the `id`s of materialized points with no neighbour within `radius`, excluding any in oversized buckets.

    Each point is shuffled once per slice, so there are just enough slices to use all cores and respect `SLICE_BYTES`.
    """
    num_points = points.count()
    num_cores = points.sparkSession.sparkContext.defaultParallelism
    if num_points < 2:
        return points.select("id")
    sample = sample_points(points, num_points, _SAMPLE_SIZE, seed)["vector"]
    min_slices = math.ceil(num_points * sample.nbytes / len(sample) / SLICE_BYTES)
    num_slices = max(
        min_slices,
        min(math.isqrt(num_cores) + 1, math.ceil(num_points / _MIN_SLICE_ROWS)),
    )
    bucket_width = _SLOT_RADII * radius
    max_bucket_rows = MAX_BUCKET_ROWS
    num_projections = _directions_per_grid(
        to_matrix(sample), num_points // num_slices, bucket_width
    )
    num_grids = math.ceil(
        math.log(ERROR_CHANCE / num_points)
        / math.log(1 - _SAME_SLOT_CHANCE**num_projections)
    )

    def find_non_isolated(group: pa.Table) -> pa.Table:
        vectors = (
            pc.list_flatten(group["vector"]).to_numpy().reshape(group.num_rows, -1)
        )
        in_second_slice = group["slice"].to_numpy() > pc.min(group["slice"]).as_py()
        rng = np.random.default_rng(seed)
        is_excluded = np.zeros(len(vectors), bool)
        for _ in range(num_grids):
            is_excluded |= _may_have_bucket_neighbour(
                vectors,
                in_second_slice,
                _assign_grid_buckets(vectors, num_projections, bucket_width, rng),
                radius,
                max_bucket_rows,
            )
        return group.select(["id"]).filter(is_excluded)

    low = least("slice", "other")
    high = greatest("slice", "other")
    replicated = (
        points.withColumn("slice", pmod(xxhash64("id"), lit(num_slices)))
        .withColumn("other", explode(sequence(lit(0), lit(num_slices - 1))))
        .select(
            "id",
            "vector",
            "slice",
            (high * (high + 1) / 2 + low).cast("int").alias("task"),
        )
    )
    tasks = replicated.repartitionById(
        num_slices * (num_slices + 1) // 2, "task"
    ).groupBy("task")
    return points.select("id").join(
        tasks.applyInArrow(find_non_isolated, "id bigint").distinct(), "id", "left_anti"
    )


def _may_have_bucket_neighbour(
    vectors: np.ndarray,
    in_second_slice: np.ndarray,
    buckets: np.ndarray,
    radius: float,
    max_bucket_rows: int,
) -> np.ndarray:
    """Flag points that have a neighbour in their bucket or whose bucket exceeds `max_bucket_rows`.

    If the points come from two slices, only cross-slice pairs are compared.
    """
    order = np.argsort(buckets)
    flagged = np.zeros(len(vectors), bool)
    has_two_slices = in_second_slice.any()
    bucket_sizes = np.diff(
        np.flatnonzero(np.diff(buckets[order])) + 1, prepend=0, append=len(order)
    )
    is_oversized = np.repeat(bucket_sizes > max_bucket_rows, bucket_sizes)
    flagged[order[is_oversized]] = True
    bucket_ends = np.cumsum(bucket_sizes[bucket_sizes <= max_bucket_rows])
    # Most buckets are tiny, so batch several into one distance computation.
    for indices in np.split(
        order[~is_oversized],
        bucket_ends[:-1][np.diff(bucket_ends // _ROWS_PER_COMPARISON) > 0],
    ):
        left = indices[~in_second_slice[indices]]
        right = indices[in_second_slice[indices]] if has_two_slices else left
        if not len(right):
            continue
        for rows, block in distance_blocks(
            vectors[left].astype(np.float64), vectors[right].astype(np.float64)
        ):
            left_idx, right_idx = np.divmod(
                np.flatnonzero(block <= radius * radius), len(right)
            )
            left_idx = left[rows][left_idx]
            right_idx = right[right_idx]
            flagged[left_idx[left_idx != right_idx]] = flagged[
                right_idx[left_idx != right_idx]
            ] = True
    return flagged


def _directions_per_grid(sample: np.ndarray, size: int, bucket_width: float) -> int:
    """Estimate the fewest projections that keep a typical bucket within `TYPICAL_BUCKET_ROWS` for `size` points."""
    collision_prob = bucket_width / np.maximum(
        np.sqrt(2 * math.pi * squared_distances(sample, sample)), bucket_width
    )
    np.fill_diagonal(collision_prob, 0)
    for num_projections in range(1, _MAX_DIRECTIONS):
        if (
            size * np.median((collision_prob**num_projections).mean(axis=1))
            <= TYPICAL_BUCKET_ROWS
        ):
            return num_projections
    return _MAX_DIRECTIONS


def _assign_grid_buckets(
    vectors: np.ndarray,
    num_projections: int,
    bucket_width: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Hash each vector to a bucket of a new random grid drawn from `rng`."""
    normals = rng.normal(size=(vectors.shape[1], num_projections))
    shifts = rng.random(num_projections)
    hash_coeffs = rng.integers(2**62, size=num_projections)
    hash_offset = rng.integers(2**62)
    chunks = (
        vectors[start : start + _ROWS_PER_PLACEMENT]
        for start in range(0, len(vectors), _ROWS_PER_PLACEMENT)
    )
    grid_coords = (
        np.floor(chunk.astype(np.float64) @ normals / bucket_width + shifts).astype(
            np.int64
        )
        for chunk in chunks
    )
    return np.concatenate([chunk @ hash_coeffs + hash_offset for chunk in grid_coords])
