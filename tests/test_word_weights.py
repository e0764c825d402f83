"""Tests for per-text and per-word weight sums over a batch of texts."""

import tracemalloc

import numpy as np

from shelfrisk.learning.word_weights import Occurrences


def test_copies_weights_only_for_words_in_batch():
    weights = np.random.default_rng(0).normal(size=(50_000, 32))
    occurrences = Occurrences(
        np.array([0, 0, 2]),
        np.array([7, 40_000, 7]),
        text_count=3,
        word_count=len(weights),
    )
    tracemalloc.start()
    text_sums = occurrences.sum_by_text(weights)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < weights.nbytes / 4
    np.testing.assert_array_equal(
        text_sums, [weights[7] + weights[40_000], np.zeros(32), weights[7]]
    )
    expected = np.zeros_like(weights)
    expected[[7, 40_000]] = text_sums[0] + text_sums[2], text_sums[0]
    np.testing.assert_array_equal(occurrences.sum_by_word(text_sums), expected)
