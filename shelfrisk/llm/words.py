"""Split the texts of an Arrow batch into hashed words without allocating a Python object per word."""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrisk.learning.matrices import concatenated_ranges

# Lookup tables that map each byte to a character class. A word is a run of bytes of the same nonzero class.
_SPACE = string.whitespace.encode()
_MARKS = string.punctuation.encode()
SPLIT_ON_WHITESPACE = bytes(0 if byte in _SPACE else 1 for byte in range(256))
SPLIT_DROP_PUNCTUATION = bytes(
    0 if byte in _SPACE + _MARKS else 1 for byte in range(256)
)
SPLIT_KEEP_PUNCTUATION = bytes(
    0 if byte in _SPACE else 2 if byte in _MARKS else 1 for byte in range(256)
)

# The increment and the two multipliers of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_CHUNK_BYTES = 1 << 19


class WordHashes(NamedTuple):
    """Flattened word hashes for a batch of texts. Text `i` maps to `hashes[bounds[i] : bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def iter_chunks(texts: pa.Array, max_bytes: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of about `max_bytes` each, to bound task memory regardless of Spark's batch size."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(end_offsets, end_offsets[start] + max_bytes))
        yield slice(start, stop)
        start = stop


def to_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to uint64 values, so that every output bit is pseudorandom."""
    values = values + _STEP
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def odd_multipliers(count: int) -> np.ndarray:
    """Return deterministic pseudorandom odd multipliers for deriving `count` hashes from a single hash."""
    return mix_hashes(np.arange(count, dtype=np.uint64)) | 1


def split_words(
    texts: Sequence[bytes],
    class_table: bytes = SPLIT_ON_WHITESPACE,
    fold_case: bool = True,
) -> WordHashes:
    """Split texts into words and return a 64-bit hash of each. `fold_case` lowercases ASCII letters only."""
    data = b" ".join([b"", *texts, b" " * 8])
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
    word_indices = np.flatnonzero(byte_classes[boundaries] > 0)
    starts = boundaries[word_indices]
    hashes = _hash_spans(
        data.lower() if fold_case else data,
        starts,
        boundaries[word_indices + 1] - starts,
    )
    return WordHashes(
        hashes,
        np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)])),
    )


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash variable-length spans in 8-byte blocks. `data` must have 8 bytes of padding after the last span."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def read_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]

    hashes = mix_hashes(read_blocks(starts, lengths) + lengths.view(np.uint64) * _FIRST)
    long_spans = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_spans] - 1) >> 3
    span_indices = np.repeat(long_spans, extra_block_counts)
    offsets = 8 * concatenated_ranges(1, extra_block_counts)
    extra_blocks = read_blocks(
        starts[span_indices] + offsets, lengths[span_indices] - offsets
    )
    np.add.at(
        hashes,
        span_indices,
        mix_hashes(extra_blocks + offsets.view(np.uint64) * _SECOND),
    )
    return hashes


def count_unique_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, along with their counts."""
    values = np.sort(values)
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    boundaries = np.flatnonzero(is_boundary)
    return values[boundaries[:-1]], boundaries[1:] - boundaries[:-1]
