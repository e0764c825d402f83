"""Fingerprints that are independent of paragraph order and can be updated incrementally.

Each paragraph is hashed to a vector of 32-bit lanes, and a text's fingerprint is the sum of its paragraphs' vectors
modulo 2 ** 32 (Bellare and Micciancio, 1997). Inserting a paragraph adds its vector, and deleting one subtracts it.

The leading lanes come from a cryptographic hash and determine equality. They are wide enough to resist accidental
collisions, but not adversarial ones. The remaining lanes are a count sketch of word bigrams for estimating similarity.
"""

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    pmod,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from shelfrisk.functions.nested import let
from shelfrisk.learning.matrices import to_vectors
from shelfrisk.llm.words import iter_chunks, mix_hashes, split_words, to_utf8

EQUALITY_LANES, LIKENESS_LANES = 32, 96
FINGERPRINT_LANES = EQUALITY_LANES + LIKENESS_LANES


def fingerprint(text: Column | str) -> Column:
    """Hash the multiset of all paragraphs in a text to an array of `FINGERPRINT_LANES` integers.

    A paragraph is a non-blank line, hashed without normalisation. Duplicate paragraphs count each time. A text that is
    null or has no paragraphs gives all zeros.
    """

    @arrow_udf("array<int>")
    def sum_paragraphs(texts: pa.Array) -> pa.Array:
        lanes = np.zeros((len(texts), FINGERPRINT_LANES), np.int32)
        for chunk in iter_chunks(texts):
            lanes[chunk] = _sum_vectors(to_utf8(texts[chunk]))
        return to_vectors(lanes)

    return sum_paragraphs(text)


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Add a `fingerprint` of the full `text`, all zeros for null or empty text. No shuffle is required.

    All rows are kept, including duplicates, and empty input gives empty output. An existing `fingerprint` column is
    overwritten, and all other columns are preserved.
    """
    return documents.withColumn("fingerprint", fingerprint("text"))


def update_fingerprint(
    old_fingerprint: Column | str, inserted: Column | str, deleted: Column | str
) -> Column:
    """Update a fingerprint by adding the paragraphs in the text `inserted` and removing those in `deleted`.

    Either text may be null or empty. Deleted paragraphs must exist in the original text; this cannot be verified from
    the fingerprint.
    """
    deltas = zip_with(
        fingerprint(inserted),
        fingerprint(deleted),
        lambda added, removed: added.cast("bigint") - removed,
    )
    return zip_with(
        old_fingerprint, deltas, lambda lane, delta: _wrap_to_int32(lane + delta)
    )


def merge_fingerprints(fingerprinted: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate one `fingerprint` over all paragraphs in each group, such as a source or the parts of one document.

    Partial aggregation allows groups of any size. Null keys form a group and null fingerprints count as zero.
    Without `by`, the result is a single row, even for empty input.
    """
    lane_sums = [
        F.sum(col("fingerprint")[lane].cast("decimal(10)")) % 2**32
        for lane in range(FINGERPRINT_LANES)
    ]
    aggregated = fingerprinted.groupBy(*by).agg(array(*lane_sums).alias("fingerprint"))
    return aggregated.withColumn(
        "fingerprint",
        transform("fingerprint", lambda lane: _wrap_to_int32(coalesce(lane, lit(0)))),
    )


def estimate_similarity(first: Column | str, second: Column | str) -> Column:
    """Estimate the cosine similarity of two fingerprinted texts' word bigrams, from 0 to 1, to within about 0.1.

    Returns 1 for equal fingerprints, 0 if exactly one text is empty, and null if either fingerprint is null.
    """

    def cosine_similarity(pair: Column) -> Column:
        def dot(left: int, right: int) -> Column:
            sketches = (
                F.slice(get(pair, side), EQUALITY_LANES + 1, LIKENESS_LANES)
                for side in (left, right)
            )
            return aggregate(
                zip_with(*sketches, lambda a, b: a.cast("double") * b),
                lit(0.0),
                lambda acc, x: acc + x,
            )

        estimate = greatest(
            try_divide(dot(0, 1), sqrt(dot(0, 0) * dot(1, 1))), lit(0.0)
        )
        is_equal = get(pair, 0) == get(pair, 1)
        return when(is_equal, 1.0).when(~is_equal, least(estimate, lit(1.0)))

    return let(array(first, second), cosine_similarity)


def fingerprint_to_string(lanes: Column) -> Column:
    """Format a fingerprint as a comma-separated string of its lanes."""
    return array_join(lanes.cast("array<string>"), ",")


def _wrap_to_int32(value: Column) -> Column:
    """Wrap an integer modulo 2 ** 32 into the signed 32-bit range."""
    return (pmod(value + 2**31, lit(2**32)) - 2**31).cast("int")


def _sum_vectors(texts: Sequence[bytes]) -> np.ndarray:
    lines_by_text = [
        [line for line in text.split(b"\n") if line and not line.isspace()]
        for text in texts
    ]
    paragraphs = [line for lines in lines_by_text for line in lines]
    paragraph_counts = [len(lines) for lines in lines_by_text]

    digests = b"".join(
        hashlib.shake_128(paragraph).digest(4 * EQUALITY_LANES)
        for paragraph in paragraphs
    )
    vectors = np.frombuffer(bytes(4 * EQUALITY_LANES) + digests, "<i4").reshape(
        -1, EQUALITY_LANES
    )
    equality_lanes = np.diff(
        vectors.cumsum(axis=0, dtype=np.int32)[np.cumsum([0, *paragraph_counts])],
        axis=0,
    )

    words = split_words(paragraphs)
    prev_hashes = np.roll(words.hashes, 1)
    prev_hashes[words.bounds[:-1]] = 0
    signed_lanes = (
        (mix_hashes(3 * prev_hashes + words.hashes) >> 32) * (2 * LIKENESS_LANES) >> 32
    ).view(np.int64)
    text_indices = np.repeat(
        np.repeat(np.arange(len(texts)), paragraph_counts), np.diff(words.bounds)
    )
    counts = np.bincount(
        text_indices * 2 * LIKENESS_LANES + signed_lanes,
        minlength=len(texts) * 2 * LIKENESS_LANES,
    )
    return np.hstack(
        [equality_lanes, (counts[::2] - counts[1::2]).reshape(-1, LIKENESS_LANES)]
    )
