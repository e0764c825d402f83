"""Linear models over bag-of-words features.

Feature hashing maps words to a fixed number of buckets, with one row of weights per used bucket.
This bounds the model size for any vocabulary without dropping rare words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, pmod, transform, xxhash64

from shelfrisk.learning.matrices import to_matrix, to_vectors
from shelfrisk.sources.files import read_parquet, write_single_file


def word_bucket(word: Column | str, num_buckets: int) -> Column:
    """Hash a word to a bucket index in [0, `num_buckets`)."""
    return pmod(xxhash64(word), lit(num_buckets))


def word_buckets(words: Column, num_buckets: int) -> Column:
    """Apply `word_bucket` to each word in an array column."""
    return transform(words, lambda word: word_bucket(word, num_buckets))


@dataclass(frozen=True)
class Occurrences:
    """A sparse document-term matrix for a batch: vocabulary word `words[i]` occurs in text `texts[i]`."""

    texts: np.ndarray
    words: np.ndarray
    text_count: int
    word_count: int

    @classmethod
    def of(cls, word_lists: pa.Array, vocabulary: pa.Array) -> "Occurrences":
        """Build the matrix from lists of hashed words, ignoring out-of-vocabulary words."""
        word_idx = pc.index_in(pc.list_flatten(word_lists), vocabulary)
        text_idx = pc.list_parent_indices(word_lists).filter(word_idx.is_valid())
        return cls(
            text_idx.to_numpy(),
            word_idx.drop_null().to_numpy(),
            len(word_lists),
            len(vocabulary),
        )

    def lengths(self) -> np.ndarray:
        """Return the number of in-vocabulary words in each text."""
        return np.bincount(self.texts, minlength=self.text_count)

    def sum_by_text(self, word_rows: np.ndarray) -> np.ndarray:
        """Sum `word_rows` over the words in each text."""
        used_words, inverse = self._used_words()
        return _scatter_sum(word_rows[used_words], inverse, self.texts, self.text_count)

    def sum_by_word(self, text_rows: np.ndarray) -> np.ndarray:
        """Sum `text_rows` over the occurrences of each word."""
        (used_words, inverse), sums = self._used_words(), np.zeros(
            (self.word_count, text_rows.shape[1])
        )
        sums[used_words] = _scatter_sum(text_rows, self.texts, inverse, len(used_words))
        return sums

    def _used_words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the batch's distinct words (a small part of the vocabulary) and each occurrence's index into them."""
        is_used = np.bincount(self.words, minlength=self.word_count) > 0
        return np.flatnonzero(is_used), (np.cumsum(is_used) - 1)[self.words]


def _scatter_sum(
    rows: np.ndarray, source_idx: np.ndarray, target_idx: np.ndarray, size: int
) -> np.ndarray:
    sums = [
        np.bincount(target_idx, column[source_idx], size)
        for column in np.ascontiguousarray(rows.T)
    ]
    return np.column_stack(sums).astype(np.float64, copy=False)


@dataclass(frozen=True)
class WordWeights:
    """Weights for hashed words. Row i of `weights` corresponds to entry i of the sorted `vocabulary`."""

    vocabulary: pa.Array
    weights: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights as Parquet with one row per hashed word, overwriting `path`."""
        table = pa.table({"word": self.vocabulary, "weights": to_vectors(self.weights)})
        write_single_file(spark.createDataFrame(table), path, "parquet")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WordWeights":
        """Load weights written by `save`."""
        table = read_parquet(spark, path).toArrow().sort_by("word")
        return cls(
            table["word"].combine_chunks(),
            to_matrix(table["weights"]) if table.num_rows else np.zeros((0, 1)),
        )
