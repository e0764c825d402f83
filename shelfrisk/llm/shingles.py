"""Per-task kernels for the Jaccard similarity join: build word shingle sets and find similar pairs between groups."""

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfrisk.learning.graphs import label_components
from shelfrisk.llm.words import (
    count_unique_values,
    odd_multipliers,
    split_words,
    to_utf8,
)


class ShingleSets(NamedTuple):
    """A flattened batch of non-empty sets, with each set's node id, document count, size and sorted shingles."""

    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    shingles: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the set that each shingle belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)


def shingle_sets(texts: pa.Array, words_per_shingle: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text. A text with too few words forms one shingle."""
    words = split_words(to_utf8(texts))
    multipliers = odd_multipliers(words_per_shingle)
    shingles = np.zeros(max(0, len(words.hashes) - words_per_shingle + 1), np.uint64)
    for offset, multiplier in enumerate(multipliers):
        shingles += words.hashes[offset : offset + len(shingles)] * multiplier

    def get_text_shingles(start: int, end: int) -> np.ndarray:
        if end - start >= words_per_shingle:
            return shingles[start : end - words_per_shingle + 1]
        return (words.hashes[start:end] * multipliers[: end - start]).sum(
            keepdims=True
        )[: end - start]

    return [
        count_unique_values(get_text_shingles(*span).view(np.int64))[0]
        for span in pairwise(words.bounds.tolist())
    ]


def set_digest(shingles: np.ndarray) -> bytes | None:
    """Return a 128-bit digest of a shingle set, or None for an empty set, which should never match."""
    return hashlib.sha256(shingles).digest()[:16] if len(shingles) else None


def unpack_groups(members: pa.ListArray) -> Iterator[ShingleSets]:
    """Yield one `ShingleSets` per row of a list column of (`node`, `copies`, `shingles`) structs."""
    records = members.flatten()
    nodes, copies = (records.field(name).to_numpy() for name in ("node", "copies"))
    shingle_lists = records.field("shingles")
    offsets = shingle_lists.offsets.to_numpy().astype(np.int64)
    shingles = shingle_lists.values.to_numpy()
    sizes = np.diff(offsets)
    group_offsets = members.offsets.to_numpy()
    for start, end in pairwise((group_offsets - group_offsets[0]).tolist()):
        yield ShingleSets(
            nodes[start:end],
            copies[start:end],
            sizes[start:end],
            shingles[offsets[start] : offsets[end]],
        )


def meets_jaccard_threshold(overlap, total_size, threshold: Fraction):
    """Check the Jaccard threshold from two sets' overlap and summed sizes. Accepts scalars, arrays or Spark columns."""
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def select_prefix_shingles(
    members: ShingleSets,
    shared_shingles: np.ndarray,
    group_counts: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Apply prefix filtering: return the shingles to index a group by, and a mask of those it also probes with.

    `shared_shingles` are the group's sorted shingles that also occur in other groups, and `group_counts` is the
    number of groups containing each. Every set's shingles are ordered by ascending frequency. At threshold `t`, a
    set of size `n` overlaps any match by at least `t * n`, and a match that is no smaller by `2t / (1 + t) * n`.
    The first common shingle of a matching pair therefore falls within a short probe prefix of the smaller set and
    a longer index prefix of the other.
    """
    is_indexed, is_probed = np.zeros((2, len(shared_shingles)), bool)
    positions, is_shared = _search_sorted(members.shingles, shared_shingles)
    num = threshold.numerator
    den = threshold.denominator
    for end, size in zip(np.cumsum(members.sizes).tolist(), members.sizes.tolist()):
        shared_indices = positions[end - size : end][is_shared[end - size : end]]
        by_frequency = shared_indices[
            np.argsort(group_counts[shared_indices], kind="stable")
        ]
        for mask, min_overlap in (
            (is_indexed, -(-size * num // den)),
            (is_probed, -(-2 * size * num // (num + den))),
        ):
            mask[by_frequency[: max(0, len(shared_indices) - min_overlap + 1)]] = True
    return shared_shingles[is_indexed], is_probed[is_indexed]


def link_to_group(
    queries: ShingleSets, union: np.ndarray, members: ShingleSets, threshold: Fraction
) -> np.ndarray:
    """Return one row per matched node: its connected component's minimum node id, its id and matched document count.

    A query's overlap with the group's `union` is an upper bound on its overlap with any member. Exact overlaps are
    computed only for candidates that pass this bound. A pair is counted only when the query is the smaller set,
    so each edge is found exactly once.
    """
    positions, in_union = _search_sorted(queries.shingles, union)
    query_indices = queries.owners()[in_union]
    upper_bounds = np.bincount(query_indices, minlength=len(queries.sizes))
    candidates = np.flatnonzero(
        meets_jaccard_threshold(
            upper_bounds,
            queries.sizes + np.maximum(members.sizes.min(), upper_bounds),
            threshold,
        )
    )
    if not len(candidates):
        return np.empty((0, 3), np.int64)
    query_bits = _bit_rows(
        query_indices, positions[in_union], len(queries.sizes), len(union)
    )
    member_bits = _bit_rows(
        members.owners(),
        np.searchsorted(union, members.shingles),
        len(members.sizes),
        len(union),
    )
    overlaps = np.array(
        [
            np.bitwise_count(member_bits & query_bits[row]).sum(axis=1)
            for row in candidates
        ],
        np.int64,
    )
    query_sizes = queries.sizes[candidates, None]
    query_nodes = queries.nodes[candidates, None]
    is_smaller = np.where(
        query_sizes == members.sizes,
        query_nodes < members.nodes,
        query_sizes < members.sizes,
    )
    rows, cols = np.nonzero(
        is_smaller
        & meets_jaccard_threshold(overlaps, query_sizes + members.sizes, threshold)
    )
    endpoints = queries.nodes[candidates[rows]], members.nodes[cols]
    nodes, component_ids = label_components(*endpoints)
    neighbor_doc_counts = np.append(
        members.copies[cols], queries.copies[candidates[rows]]
    )
    match_counts = np.bincount(
        np.searchsorted(nodes, np.append(*endpoints)), neighbor_doc_counts, len(nodes)
    )
    return np.column_stack([component_ids, nodes, match_counts.astype(np.int64)])


def _search_sorted(
    values: np.ndarray, sorted_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's position in a sorted, non-empty array, and a mask of the values that were found."""
    positions = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return positions, sorted_array[positions] == values


def _bit_rows(
    rows: np.ndarray, columns: np.ndarray, num_rows: int, num_columns: int
) -> np.ndarray:
    """Build a packed bit matrix with the given (row, column) positions set. Positions must be distinct."""
    words_per_row = num_columns // 64 + 1
    bits = np.zeros(num_rows * words_per_row, np.uint64)
    np.add.at(
        bits,
        rows * words_per_row + (columns >> 6),
        np.uint64(1) << (columns & 63).view(np.uint64),
    )
    return bits.reshape(num_rows, words_per_row)
