"""Convert between Spark vector columns and the NumPy matrices used for computation inside tasks."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, spark_partition_id

# Target number of matrix entries per block of pairwise distances.
_BLOCK_ENTRIES = 1 << 18
_SCREENED_COORDINATES = 22
_SCREENED_ROWS = 1 << 10

MAX_COLLECTED_ENTRIES = 1 << 21
_SLICE_ENTRIES = 1 << 13
_FAN_IN = 64


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a float64 matrix with one row per vector."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def to_lists(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one vector per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def concatenated_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length into one array."""
    return np.repeat(starts + lengths - np.cumsum(lengths), lengths) + np.arange(
        lengths.sum()
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))
    return matrix / np.where(norms > 0, norms, 1)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of `left` and `right`."""
    return np.vstack([block for _, block in distance_blocks(left, right)])


def distance_blocks(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield (row slice, squared distances) for blocks of `left` rows to bound memory usage."""
    # Appending the squared norms as extra columns lets a single matrix product compute the distances.
    left_factor = np.column_stack(
        [-2 * left, (left * left).sum(axis=1), np.ones(len(left), left.dtype)]
    )
    right_factor = np.column_stack(
        [right, np.ones(len(right), right.dtype), (right * right).sum(axis=1)]
    ).T
    block_rows = max(64, _BLOCK_ENTRIES // len(right))
    for start in range(0, len(left), block_rows):
        sq_dists = left_factor[start : start + block_rows] @ right_factor
        yield slice(start, start + block_rows), np.maximum(sq_dists, 0, out=sq_dists)


def may_have_neighbour(
    left: np.ndarray, right: np.ndarray, radius: float
) -> np.ndarray:
    """Flag every row of `left` that has a row of `right` within `radius`, allowing false positives.

    This fast prefilter uses only the leading coordinates, whose distance is a lower bound on the full
    distance, and computes in float32 with a tolerance for rounding error.
    """
    left, right = (
        matrix[:, :_SCREENED_COORDINATES].astype(np.float32) for matrix in (left, right)
    )
    sq_norm_bound = sum((matrix * matrix).sum(axis=1).max() for matrix in (left, right))
    threshold = (
        radius * radius
        + 4 * (left.shape[1] + 2) * np.finfo(np.float32).eps * sq_norm_bound
    )
    is_candidate = np.zeros(len(left), bool)
    for start in range(0, len(right), _SCREENED_ROWS):
        unmatched = np.flatnonzero(~is_candidate)
        for rows, sq_dists in distance_blocks(
            left[unmatched], right[start : start + _SCREENED_ROWS]
        ):
            is_candidate[unmatched[rows]] = sq_dists.min(axis=1) <= threshold
    return is_candidate


def nearest_rows(
    left: np.ndarray, right: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of up to `k` nearest rows of `right` for each row of `left`, nearest first."""
    k = min(k, len(right))
    indices = np.empty((len(left), k), np.int64)
    sq_dists = np.empty((len(left), k))
    for rows, block in distance_blocks(left, right):
        nearest = (
            block.argmin(axis=1)[:, None]
            if k == 1
            else np.argpartition(block, k - 1, axis=1)[:, :k]
        )
        order = np.take_along_axis(block, nearest, axis=1).argsort(axis=1)
        indices[rows] = np.take_along_axis(nearest, order, axis=1)
        sq_dists[rows] = np.take_along_axis(block, indices[rows], axis=1)
    return indices, np.sqrt(sq_dists)


def leading_eigenvectors(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a symmetric matrix's top `k` eigenvalues and sign-normalized column eigenvectors, zero-padded to `k`."""
    values, vectors = np.linalg.eigh(matrix)
    values = values[::-1][:k]
    vectors = vectors[:, ::-1][:, :k]
    vectors = vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))]
    )
    padding = k - len(values)
    return np.pad(values, (0, padding)), np.pad(vectors, ((0, 0), (0, padding)))


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply `batch_fn` to each record batch of a materialized DataFrame and sum the resulting matrices.

    Each task computes a partial sum over its batches. The partial sums are split into slices and combined
    by tree aggregation until the result is small enough to collect to the driver.
    """
    num_entries = shape[0] * shape[1]
    starts = np.arange(0, num_entries, _SLICE_ENTRIES)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (batch_fn(batch) for batch in batches if batch.num_rows), np.zeros(shape)
        ).ravel()
        yield pa.record_batch(
            {
                "start": starts,
                "entries": to_lists(total, np.diff(starts, append=num_entries)),
            }
        )

    def sum_slices(slices: pa.Table) -> pa.Table:
        total = to_matrix(slices["entries"]).sum(axis=0, keepdims=True)
        return pa.table(
            {
                "start": slices["start"][:1],
                "entries": to_vectors(total),
                "part": slices["part"][:1],
            }
        )

    sums = df.mapInArrow(
        sum_partition, "start bigint, entries array<double>"
    ).withColumn("part", spark_partition_id())
    num_partitions = df.rdd.getNumPartitions()
    while num_partitions > max(1, MAX_COLLECTED_ENTRIES // num_entries):
        grouped = sums.withColumn(
            "part", floor(col("part") / _FAN_IN).cast("int")
        ).groupBy("start", "part")
        sums = grouped.applyInArrow(sum_slices, sums.schema)
        num_partitions = math.ceil(num_partitions / _FAN_IN)

    total = np.zeros(num_entries)
    collected = sums.toArrow()
    for start, values in zip(
        collected["start"].to_pylist(), collected["entries"].to_numpy()
    ):
        total[start : start + len(values)] += values
    return total.reshape(shape)
