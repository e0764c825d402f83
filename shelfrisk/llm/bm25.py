"""BM25 retrieval within one shard of a corpus, using corpus-wide statistics.

A document's terms are its hashed words. Each is packed into four bytes: a hash in the upper 24 bits and the term
frequency in the lower 8. Frequencies are capped at 255, well past the point where BM25 saturates.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfrisk.learning.matrices import concatenated_ranges
from shelfrisk.llm.words import (
    SPLIT_DROP_PUNCTUATION,
    count_unique_values,
    split_words,
    to_utf8,
)

FREQUENCY_BUCKETS = 1 << 20

_TERM_BITS, _COUNT_BITS = 24, 8
_MAX_COUNT = (1 << _COUNT_BITS) - 1
# Standard BM25 parameters for term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75


class Terms(NamedTuple):
    """Concatenated packed terms of a batch of documents, sorted within each document, and each one's term count."""

    packed: np.ndarray
    sizes: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return each term's word hash."""
        return self.packed >> _COUNT_BITS

    def counts(self) -> np.ndarray:
        """Return each term's frequency in its document."""
        return self.packed & _MAX_COUNT

    def buckets(self) -> np.ndarray:
        """Return each term's bucket index in the document frequency table."""
        return self.hashes() & (FREQUENCY_BUCKETS - 1)


def count_terms(texts: pa.Array) -> Terms:
    """Compute term frequencies over each full text, dropping punctuation and lowercasing ASCII letters."""
    words = split_words(to_utf8(texts), SPLIT_DROP_PUNCTUATION)
    keys, counts = count_unique_values(
        words.owners() << _TERM_BITS | (words.hashes >> 64 - _TERM_BITS).view(np.int64)
    )
    packed = (keys << _COUNT_BITS | np.minimum(counts, _MAX_COUNT)).astype(np.uint32)
    return Terms(
        packed, np.diff(np.searchsorted(keys, np.arange(len(texts) + 1) << _TERM_BITS))
    )


def inverse_document_frequencies(
    doc_frequencies: np.ndarray, num_docs: float
) -> np.ndarray:
    """Compute the Robertson IDF, which is zero for terms that occur in more than half of the documents."""
    odds = (np.maximum(num_docs - doc_frequencies, 0) + 1) / (doc_frequencies + 0.5)
    return np.log(np.maximum(odds, 1)).astype(np.float32)


class InvertedIndex:
    """Maps each term in a shard to a posting list of documents and their BM25 score contributions."""

    def __init__(self, terms: Terms, idf: np.ndarray, avg_doc_length: float) -> None:
        doc_idx = np.repeat(np.arange(len(terms.sizes)), terms.sizes)
        tf = terms.counts().astype(np.float32)
        length_norm = _K1 * (
            1 - _B + _B * np.bincount(doc_idx, tf, len(terms.sizes)) / avg_doc_length
        )
        term_scores = (
            idf[terms.buckets()]
            * tf
            * (_K1 + 1)
            / (tf + np.repeat(length_norm, terms.sizes))
        )
        positive_idx = np.flatnonzero(term_scores > 0)
        by_term = np.sort(
            terms.hashes()[positive_idx].astype(np.int64) << 32 | positive_idx
        )
        order = by_term & 0xFFFFFFFF
        list_starts = np.flatnonzero(np.diff(by_term >> 32, prepend=-1))
        list_sizes = np.diff(list_starts, append=len(order))
        self._owners = doc_idx[order]
        self._gains = term_scores[order]
        self._bounds = np.append(0, np.cumsum(terms.sizes))
        self._list_starts, self._list_sizes = np.zeros((2, len(doc_idx)), np.int64)
        self._list_starts[order] = np.repeat(list_starts, list_sizes)
        self._list_sizes[order] = np.repeat(list_sizes, list_sizes)

    def scores(self, doc_idx: int) -> np.ndarray:
        """Score every document in the shard, using all terms of document `doc_idx` as the query."""
        query = slice(self._bounds[doc_idx], self._bounds[doc_idx + 1])
        postings = concatenated_ranges(
            self._list_starts[query], self._list_sizes[query]
        )
        return np.bincount(
            self._owners.take(postings),
            self._gains.take(postings),
            len(self._bounds) - 1,
        )
