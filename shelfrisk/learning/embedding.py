"""Text embeddings from word vectors trained on the input corpus or from a user-supplied encoder."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    explode,
    lit,
    lower,
)

from shelfrisk.functions.text import find_all
from shelfrisk.learning.matrices import (
    leading_eigenvectors,
    sum_over_batches,
    to_lists,
    to_vectors,
    normalize_rows,
)
from shelfrisk.learning.word_weights import (
    Occurrences,
    WordWeights,
    word_bucket,
    word_buckets,
)
from shelfrisk.schemas import DEFAULT_SEED
from shelfrisk.sources.files import read_parquet, write_single_file
from shelfrisk.sources.workspace import materialize, release

WORD_BUCKETS = 1 << 17

# Match stop words in a much larger hash space to avoid dropping other words that share their bucket.
_FINE_BUCKETS = WORD_BUCKETS << 7
_PASSES = 5


class TextEncoder(Protocol):
    """Interface for encoding a text column as fixed-length vectors."""

    def encode(self, text: Column) -> Column:
        """An `array<float>` of unit length, or of zeros for a text that says nothing."""


def _distinct_word_hashes(text: Column) -> Column:
    """Tokenize the text and return its distinct word hashes in the `_FINE_BUCKETS` hash space."""
    return array_distinct(
        word_buckets(
            find_all(lower(coalesce(text, lit(""))), "[a-z0-9]{2,}"), _FINE_BUCKETS
        )
    )


def _content_buckets(hash_lists: pa.Array, stop_words: pa.Array) -> pa.Array:
    """Remove stop words from each list of word hashes and map the remaining hashes to `WORD_BUCKETS` buckets."""
    hashes = pc.list_flatten(hash_lists)
    is_content = pc.invert(pc.is_in(hashes, stop_words))
    lengths = np.bincount(
        pc.list_parent_indices(hash_lists).filter(is_content).to_numpy(),
        minlength=len(hash_lists),
    )
    return to_lists(hashes.filter(is_content).to_numpy() % WORD_BUCKETS, lengths)


@dataclass(frozen=True)
class CorpusEncoder:
    """Encoder that embeds a text as the sum of its word vectors. Co-occurring words get similar vectors.

    The word vectors come from a correspondence analysis of the document-term matrix. Unlike plain
    latent semantic analysis, it downweights words that co-occur with everything. Words are
    hashed into `WORD_BUCKETS` buckets, so even the rarest words contribute.
    """

    words: WordWeights
    stop_words: pa.Array

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        col: str,
        stop_words: DataFrame,
        dimensions: int = 32,
        min_df: int = 2,
        seed: int = DEFAULT_SEED,
    ) -> "CorpusEncoder":
        """Fit word vectors by subspace iteration, using a few linear-time passes over the corpus."""
        stop_hashes = (
            stop_words.select(word_bucket("word", _FINE_BUCKETS))
            .distinct()
            .toArrow()[0]
            .combine_chunks()
        )
        content_buckets_udf = arrow_udf(
            lambda hash_lists: _content_buckets(hash_lists, stop_hashes),
            "array<bigint>",
        )
        tokenized = materialize(
            df.select(
                content_buckets_udf(_distinct_word_hashes(F.col(col))).alias("words")
            )
        )
        counts = (
            tokenized.select(explode("words").alias("word")).groupBy("word").count()
        )
        vocab_counts = counts.filter(F.col("count") >= min_df).toArrow().sort_by("word")
        vocabulary = vocab_counts["word"].combine_chunks()
        frequencies = vocab_counts["count"].to_numpy()
        if not vocab_counts.num_rows:
            return cls(WordWeights(vocabulary, np.zeros((0, dimensions))), stop_hashes)
        # Each task emits a model-sized matrix, so coalesce to one task per core instead of one per file split.
        corpus = tokenized.coalesce(df.sparkSession.sparkContext.defaultParallelism)
        # Additive smoothing stops a few rare words that co-occur by chance from dominating a dimension.
        scale = 1 / np.sqrt(frequencies + frequencies.mean() / 4)[:, None]

        def multiply_by_cooccurrence(basis: np.ndarray) -> np.ndarray:
            scaled = scale * basis

            def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
                occurrences = Occurrences.of(batch["words"], vocabulary)
                return occurrences.sum_by_word(
                    occurrences.sum_by_text(scaled)
                    / np.maximum(occurrences.lengths(), 1)[:, None]
                )

            return scale * sum_over_batches(corpus, multiply_batch, basis.shape)

        subspace = np.random.default_rng(seed).standard_normal(
            (len(vocabulary), 3 * dimensions)
        )
        for _ in range(_PASSES):
            basis = np.linalg.qr(subspace).Q
            subspace = multiply_by_cooccurrence(basis)
        eigenvalues, eigenvectors = leading_eigenvectors(basis.T @ subspace, dimensions)
        # The first component is common to all non-empty texts; downweight it so they do not all look similar.
        eigenvalues[0] /= 4
        release(tokenized)
        return cls(
            WordWeights(vocabulary, scale * (basis @ eigenvectors) * eigenvalues),
            stop_hashes,
        )

    def encode(self, text: Column) -> Column:
        """Return the L2-normalized embedding, or a zero vector if the text has no in-vocabulary words."""
        words, stop_words = self.words, self.stop_words

        @arrow_udf("array<float>")
        def embed_batch(hash_lists: pa.Array) -> pa.Array:
            occurrences = Occurrences.of(
                _content_buckets(hash_lists, stop_words), words.vocabulary
            )
            return to_vectors(
                normalize_rows(occurrences.sum_by_text(words.weights)).astype(
                    np.float32
                )
            )

        return embed_batch(_distinct_word_hashes(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite the `stop_words` and `word_vectors` tables under `path`."""
        write_single_file(
            spark.createDataFrame(pa.table({"hash": self.stop_words})),
            f"{path}/stop_words",
            "parquet",
        )
        self.words.save(spark, f"{path}/word_vectors")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CorpusEncoder":
        """Load an encoder written by `save`."""
        stop_hashes = (
            read_parquet(spark, f"{path}/stop_words").toArrow()["hash"].combine_chunks()
        )
        return cls(WordWeights.load(spark, f"{path}/word_vectors"), stop_hashes)


@dataclass(frozen=True)
class ModelEncoder:
    """Adapter for a user-supplied sentence encoder.

    `load_model` runs once per task and returns a function that maps texts to an embedding matrix.
    """

    load_model: Callable[[], Callable[[Sequence[str]], np.ndarray]]
    batch_size: int = 32

    def encode(self, text: Column) -> Column:
        """Return the model's L2-normalized embedding, or a zero vector for null or empty text."""

        @arrow_udf("array<float>")
        def run_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = self.load_model()
            for batch in batches:
                # Deduplicate texts before encoding; tagging passes an empty string for every positive review.
                dict_encoded = batch.fill_null("").dictionary_encode()
                texts = dict_encoded.dictionary.to_pylist()
                embeddings = [
                    model(list(text_batch))
                    for text_batch in batched(texts, self.batch_size)
                ]
                has_text = np.array([[bool(text)] for text in texts])
                yield to_vectors(
                    normalize_rows(np.vstack(embeddings) * has_text).astype(np.float32)
                ).take(dict_encoded.indices)

        return run_model(text)


def embed_text(
    df: DataFrame,
    col: str,
    stop_words: DataFrame,
    encoder: TextEncoder | None = None,
    output: str = "vector",
) -> DataFrame:
    """Add an embedding column using `encoder`, which defaults to a `CorpusEncoder` fitted on `col`."""
    return df.withColumn(
        output, (encoder or CorpusEncoder.fit(df, col, stop_words)).encode(F.col(col))
    )
