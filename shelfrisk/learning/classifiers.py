"""Naive Bayes text classifiers for complaint reasons and language detection."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    lit,
    lower,
    regexp_replace,
)
from pyspark.sql.pandas.types import from_arrow_type

from shelfrisk.functions.text import find_all, normalize_letters
from shelfrisk.learning.word_weights import Occurrences, WordWeights, word_buckets
from shelfrisk.operators.columns import compute_once
from shelfrisk.operators.language import LanguageDetector
from shelfrisk.sources.files import read_parquet, write_single_file

# Maximum number of weights in a model, across all classes.
MAX_WEIGHTS = 1 << 23


def _num_feature_buckets(num_classes: int) -> int:
    return max(1, MAX_WEIGHTS // max(1, num_classes))


@dataclass(frozen=True)
class NaiveBayes:
    """Multinomial naive Bayes model with sorted `labels`, their log priors and per-word log likelihoods."""

    labels: pa.Array
    priors: np.ndarray
    words: WordWeights

    @classmethod
    def fit(cls, df: DataFrame, words: Column, label_col: str) -> "NaiveBayes":
        """Fit on all words of the labelled rows. At most `MAX_WEIGHTS` counts are collected to the driver."""
        train_df = df.filter(isnotnull(label_col)).select(
            col(label_col).alias("label"), words.alias("words")
        )
        classes = train_df.groupBy("label").count().toArrow().sort_by("label")
        hashed_word = explode(
            word_buckets(col("words"), _num_feature_buckets(classes.num_rows))
        ).alias("word")
        word_counts = (
            train_df.select("label", hashed_word)
            .groupBy("word", "label")
            .count()
            .toArrow()
        )

        labels = classes["label"].combine_chunks()
        class_counts = classes["count"].to_numpy()
        vocabulary = pc.unique(word_counts["word"]).sort()
        smoothed_counts = np.ones((len(vocabulary), max(len(labels), 1)))
        indices = (
            pc.index_in(word_counts["word"], vocabulary).to_numpy(),
            pc.index_in(word_counts["label"], labels).to_numpy(),
        )
        smoothed_counts[indices] += word_counts["count"].to_numpy()
        log_likelihoods = WordWeights(
            vocabulary, np.log(smoothed_counts / smoothed_counts.sum(axis=0))
        )
        return cls(labels, np.log(class_counts / class_counts.sum()), log_likelihoods)

    def predict(self, words: Column) -> Column:
        """Return the most likely label (the lowest on a tie), or null if all words are out of vocabulary."""

        @arrow_udf(from_arrow_type(self.labels.type))
        def predict_batch(word_lists: pa.Array) -> pa.Array:
            occurrences = Occurrences.of(word_lists, self.words.vocabulary)
            if not len(occurrences.words):
                return pa.nulls(len(word_lists), self.labels.type)
            scores = occurrences.sum_by_text(self.words.weights) + self.priors
            return self.labels.take(
                pa.array(scores.argmax(axis=1), mask=occurrences.lengths() == 0)
            )

        return predict_batch(
            word_buckets(words, _num_feature_buckets(len(self.labels)))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model's `words` and `classes` tables under `path`, overwriting existing ones."""
        self.words.save(spark, f"{path}/words")
        classes = spark.createDataFrame(
            pa.table({"label": self.labels, "log_prior": self.priors})
        )
        write_single_file(classes, f"{path}/classes", "parquet")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NaiveBayes":
        """Load a model written by `save`."""
        classes = read_parquet(spark, f"{path}/classes").toArrow().sort_by("label")
        word_weights = WordWeights.load(spark, f"{path}/words")
        return cls(
            classes["label"].combine_chunks(),
            classes["log_prior"].to_numpy(),
            word_weights,
        )


def spelling_features(text: Column | str) -> Column:
    """Extract language detection features: words and their three-letter prefixes and suffixes, keeping accents.

    Tags and URLs are removed. Text without letters produces no features.
    """
    plain_text = regexp_replace(
        lower(text), r"(?U)</?[a-z][^<>\n]*+>|(?:https?://|www\.)\S+", " "
    )
    with_boundaries = concat(
        lit("^"), regexp_replace(plain_text, r"\P{L}+", r"\$^"), lit("$")
    )
    return concat(
        *(
            find_all(with_boundaries, pattern)
            for pattern in (r"\p{L}+", r"\^\p{L}{3}", r"\p{L}{3}\$")
        )
    )


def train_language_detector(samples: DataFrame) -> LanguageDetector:
    """Train a language detector on the samples' `text` and `lang`, normalising the text in the same way as reviews.

    Reviews with no known features fall back to the most frequent training language, so that none are dropped.
    """
    model = NaiveBayes.fit(
        samples, spelling_features(normalize_letters("text")), "lang"
    )
    fallback_language = (
        model.labels[model.priors.argmax()].as_py() if len(model.labels) else None
    )

    def detect(reviews: DataFrame) -> DataFrame:
        language = coalesce(
            model.predict(spelling_features("review_text")), lit(fallback_language)
        )
        return compute_once(reviews, "detected_language", language)

    return detect
