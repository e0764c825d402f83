"""Score document quality with random-indexing word vectors and a small neural network.

Every word has a fixed, sparse, random index vector. A word's embedding is the sum of the index vectors of its
context words across the corpus (Sahlgren, 2005), so it is learned in a single scan by adding up per-task partial
sums. Punctuation runs count as words and case is preserved, as both help identify low-quality text.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from shelfrisk.learning.matrices import sum_over_batches, to_vectors, normalize_rows
from shelfrisk.llm.documents import id_and_text
from shelfrisk.llm.network import Network, fit_network
from shelfrisk.llm.words import (
    SPLIT_KEEP_PUNCTUATION,
    WordHashes,
    iter_chunks,
    split_words,
    to_utf8,
)
from shelfrisk.sources.workspace import materialize, release

_CONTEXT_WINDOW = 2
# Distinct words used in similar contexts have similar vectors, but their cosine similarity rarely exceeds this.
_SIMILARITY_THRESHOLD = 0.99
_POOLED_WORDS = 1 << 14


@dataclass(frozen=True)
class QualityModel:
    """A unit-length word vector per hash bucket, and the network that classifies pooled vectors."""

    word_vectors: np.ndarray
    network: Network


def learn_word_vectors(
    documents: DataFrame, buckets: int, dimensions: int
) -> np.ndarray:
    """Learn random-indexing word vectors from the full corpus, with a context window of two words on each side."""

    def sum_context_vectors(batch: pa.RecordBatch) -> np.ndarray:
        sums = np.zeros(buckets * dimensions, np.int32)
        for row_slice in iter_chunks(batch["text"]):
            words = _tokenize(batch["text"][row_slice])
            doc_indices = words.owners()
            bucket_offsets = _hash_to_index(words.hashes, 0, buckets) * dimensions
            # An index vector has one +1 entry and one -1 entry, in dimensions derived from the word's hash.
            positive_dims = _hash_to_index(words.hashes, 20, dimensions)
            negative_dims = (
                positive_dims + 1 + _hash_to_index(words.hashes, 40, dimensions - 1)
            ) % dimensions
            for distance in range(1, _CONTEXT_WINDOW + 1):
                same_doc = (doc_indices[distance:] == doc_indices[:-distance]).astype(
                    np.int32
                )
                for dims, increments in (
                    (positive_dims, same_doc),
                    (negative_dims, -same_doc),
                ):
                    np.add.at(
                        sums, bucket_offsets[distance:] + dims[:-distance], increments
                    )
                    np.add.at(
                        sums, bucket_offsets[:-distance] + dims[distance:], increments
                    )
        return sums.reshape(buckets, dimensions)

    contexts = sum_over_batches(
        documents.select("text"), sum_context_vectors, (buckets, dimensions)
    )
    # All words co-occur with the most frequent ones. Project out that common direction to keep their vectors distinct.
    common_direction = normalize_rows(contexts.sum(axis=0, keepdims=True))
    return normalize_rows(
        contexts
        - (contexts * common_direction).sum(axis=1, keepdims=True) * common_direction
    ).astype(np.float32)


def pool_word_vectors(texts: pa.Array, word_vectors: np.ndarray) -> np.ndarray:
    """Pool word vectors into one feature row per text.

    The features are the vectors' mean and standard deviation, the rate at which nearby vectors exceed the similarity
    threshold, and the log word count.
    """
    dimensions = word_vectors.shape[1]
    sums, sum_squares = np.zeros((2, len(texts), dimensions))
    similar_counts = np.zeros((len(texts), _CONTEXT_WINDOW))
    lengths = np.zeros((len(texts), 1))
    for row_slice in iter_chunks(texts):
        words = _tokenize(texts[row_slice])
        buckets = _hash_to_index(words.hashes, 0, len(word_vectors))
        lengths[row_slice, 0] = np.diff(words.bounds)
        for row, (doc_start, doc_end) in enumerate(
            pairwise(words.bounds.tolist()), row_slice.start
        ):
            for start in range(doc_start, doc_end, _POOLED_WORDS):
                with_lookahead = word_vectors.take(
                    buckets[
                        start : min(start + _POOLED_WORDS + _CONTEXT_WINDOW, doc_end)
                    ],
                    axis=0,
                )
                vectors = with_lookahead[:_POOLED_WORDS]
                sums[row] += np.einsum("ij->j", vectors)
                sum_squares[row] += np.einsum("ij,ij->j", vectors, vectors)
                for gap in range(_CONTEXT_WINDOW):
                    shifted = with_lookahead[gap + 1 :][:_POOLED_WORDS]
                    similar_counts[row, gap] += np.count_nonzero(
                        np.einsum("ij,ij->i", shifted, vectors[: len(shifted)])
                        > _SIMILARITY_THRESHOLD
                    )
    means = sums / np.maximum(lengths, 1)
    stds = np.sqrt(np.maximum(sum_squares / np.maximum(lengths, 1) - means * means, 0))
    return np.hstack(
        [means, stds, similar_counts / np.maximum(lengths, 1), np.log1p(lengths)]
    )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    buckets: int = 1 << 15,
    dimensions: int = 32,
    hidden_units: int = 32,
    seed: int = 42,
) -> QualityModel:
    """Learn word vectors from all `documents`, and train the network on `labels` (`doc_id`, `quality` 0 or 1).

    The network uses at most `max_examples` labelled documents, sampled by a hash of their id. The word vectors
    hold `buckets * dimensions` values regardless of corpus size.

    Labels with a null id, a null quality or no matching document are ignored. Labels are deduplicated by id, keeping
    the lowest on conflict. Duplicate documents count as one example. If either class is missing from the examples,
    as with empty inputs, the model predicts the smoothed positive rate for every text.
    """
    word_vectors = learn_word_vectors(documents, buckets, dimensions)
    broadcast_vectors = documents.sparkSession.sparkContext.broadcast(word_vectors)

    @arrow_udf("array<float>")
    def pool(texts: pa.Array) -> pa.Array:
        return to_vectors(
            pool_word_vectors(texts, broadcast_vectors.value).astype(np.float32)
        )

    texts = id_and_text(documents)
    sample_key = xxhash64(lit(seed), "doc_id")
    valid_labels = labels.filter(col("quality").isNotNull()).join(
        texts, "doc_id", "left_semi"
    )
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        (F.min(col("quality").cast("int")) > 0).cast("int").alias("label")
    )
    sampled_labels = broadcast(deduped_labels.orderBy(sample_key).limit(max_examples))
    training_df = materialize(
        texts.join(sampled_labels, "doc_id").select(
            sample_key.alias("draw"), "label", pool("text").alias("pooled")
        )
    )
    examples = (
        training_df.distinct().orderBy("draw", "pooled").limit(max_examples).toArrow()
    )
    release(training_df)
    features = (
        examples["pooled"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, 2 * dimensions + _CONTEXT_WINDOW + 1)
    )
    network = fit_network(
        features.astype(np.float64), examples["label"].to_numpy(), hidden_units, seed
    )
    return QualityModel(word_vectors, network)


def score_quality(
    documents: DataFrame, model: QualityModel, score_col: str = "score"
) -> DataFrame:
    """Add `score_col`, the calibrated probability that each full text is high quality. Requires no shuffle.

    The score depends only on the text, so all rows and their order are preserved, including duplicates. A null text
    is scored as an empty string, whose pooled vector is zero. Empty input gives empty output. An existing
    `score_col` column is overwritten, and all other columns are preserved.
    """
    broadcast_vectors = documents.sparkSession.sparkContext.broadcast(
        model.word_vectors
    )
    network = model.network

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            network.probabilities(pool_word_vectors(texts, broadcast_vectors.value))
        )

    return documents.withColumn(score_col, score("text"))


def _tokenize(texts: pa.Array) -> WordHashes:
    return split_words(to_utf8(texts), SPLIT_KEEP_PUNCTUATION, fold_case=False)


def _hash_to_index(hashes: np.ndarray, bit_offset: int, size: int) -> np.ndarray:
    """Map each hash to an index in `[0, size)`, using the 24 bits starting at `bit_offset`."""
    return ((hashes >> bit_offset & 0xFFFFFF) * size >> 24).view(np.int64)
