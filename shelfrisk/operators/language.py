"""Language detection, English translation and stop word removal for reviews."""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    isnotnull,
    left,
    lit,
    lower,
    regexp_replace,
    size,
    split,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

from shelfrisk.functions.nested import digest
from shelfrisk.functions.text import find_all, normalize_letters, review_text
from shelfrisk.operators.columns import replace_column, union_by_name
from shelfrisk.operators.distributions import value_distribution
from shelfrisk.operators.duplicates import dedup_by_keys
from shelfrisk.operators.filters import filter_nonblank
from shelfrisk.operators.joins import left_join_skewed
from shelfrisk.operators.lookups import drop_listed_words, look_up_words, vote_by_words
from shelfrisk.sources.workspace import materialize

ENGLISH = "en"
REPOST_KEY = ("user_id", "asin", "title", "text")

# Takes reviews with a `review_text` and returns them with a `detected_language`.
LanguageDetector = Callable[[DataFrame], DataFrame]
# Takes reviews with a `detected_language` and translates them to English. English reviews pass through unchanged.
Translator = Callable[[DataFrame], DataFrame]
# Takes a batch of texts and their source language and returns one English translation per text.
TranslationModel = Callable[[Sequence[str], str], Sequence[str]]


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's default English stop words, for callers without a custom list."""
    return spark.createDataFrame(
        pd.DataFrame({"word": StopWordsRemover.loadDefaultStopWords("english")})
    )


def dedup_reposts(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews by user, product variation, title and text."""
    return dedup_by_keys(reviews, REPOST_KEY)


def with_review_text(reviews: DataFrame) -> DataFrame:
    """Add `review_text`: the title and body normalized to the letters a-z and single spaces."""
    return reviews.withColumn("review_text", normalize_letters(review_text()))


def detect_language(df: DataFrame, col: str, glossary: DataFrame) -> DataFrame:
    """Add `detected_language`: the `lang` in `glossary` that matches the most words in the normalized text.

    Ties prefer English, then the first language alphabetically. The result is null if no word matches.
    """
    weights = glossary.select(
        "word", F.col("lang").alias("choice"), lit(1).alias("weight")
    )
    return vote_by_words(
        df,
        split(col, " "),
        weights,
        "detected_language",
        lambda language: language != ENGLISH,
    )


def tag_languages(
    reviews: DataFrame, glossary: DataFrame, detector: LanguageDetector | None = None
) -> DataFrame:
    """Drop blank reviews, deduplicate reposts, and add `review_text` and `detected_language`.

    Uses `detector` if provided, otherwise glossary-based detection.
    """
    prepared = with_review_text(dedup_reposts(filter_nonblank(reviews, "text")))
    return (
        detector(prepared)
        if detector
        else detect_language(prepared, "review_text", glossary)
    )


def language_distribution(tagged: DataFrame) -> DataFrame:
    """Count reviews per detected language, including null."""
    return value_distribution(tagged, "detected_language", count_col="review_count")


def filter_language(tagged: DataFrame, language: str = ENGLISH) -> DataFrame:
    """Keep reviews whose detected language is `language`."""
    return tagged.filter(F.col("detected_language") == language)


def _look_up_english(
    tagged: DataFrame, words: Column, glossary: DataFrame
) -> DataFrame:
    """Add `_english`: an array of each word's translation from the row's language, with null for unknown words."""
    dictionary = glossary.groupBy(concat_ws(" ", "lang", "word").alias("word")).agg(
        F.min("english").alias("entry")
    )
    lookup_keys = transform(
        words, lambda word: concat_ws(" ", "detected_language", word)
    )
    return look_up_words(tagged, lookup_keys, dictionary, "_english")


def glossary_translator(glossary: DataFrame) -> Translator:
    """Build a translator that replaces glossary matches for the review's language and leaves other words unchanged."""

    def translate(tagged: DataFrame) -> DataFrame:
        source_words = when(
            F.col("detected_language") != ENGLISH, split("review_text", " ")
        )
        english = array_join(
            zip_with(
                "_english", source_words, lambda entry, word: coalesce(entry, word)
            ),
            " ",
        )
        with_translations = _look_up_english(tagged, source_words, glossary)
        return with_translations.withColumn(
            "review_text", coalesce(english, "review_text")
        ).drop("_english")

    return translate


def model_translator(
    load_model: Callable[[], TranslationModel],
    col: str = "review_text",
    batch_size: int = 64,
) -> Translator:
    """Build a translator for `col` that loads the model once per task and translates each distinct text once."""

    def translate_batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = None
        for frame in frames:
            model = model or load_model()
            for language, texts in frame.groupby("detected_language"):
                for start in range(0, len(texts), batch_size):
                    batch = texts.iloc[start : start + batch_size]
                    yield batch[["_text_key"]].assign(
                        _english=list(model(batch[col].tolist(), language))
                    )

    def translate(tagged: DataFrame) -> DataFrame:
        materialized = materialize(tagged)
        non_english = materialized.filter(F.col("detected_language") != ENGLISH)
        keyed = non_english.withColumn("_text_key", digest("detected_language", col))
        texts = materialize(
            keyed.groupBy("_text_key", "detected_language", col).count()
        )
        # Repartition because model inference costs far more per byte than Spark assumes when sizing partitions.
        repartitioned = texts.dropna().repartition(
            tagged.sparkSession.sparkContext.defaultParallelism, "_text_key"
        )
        translations = materialize(
            repartitioned.mapInPandas(
                translate_batches, "_text_key binary, _english string"
            )
        )
        translated = left_join_skewed(
            keyed, translations, "_text_key", key_counts=texts
        ).drop("_text_key")
        return union_by_name(
            filter_language(materialized), replace_column(translated, col, "_english")
        )

    return translate


def word_for_word_translator(glossary: DataFrame, col: str) -> Translator:
    """Build a model-free fallback translator that preserves the punctuation, capitalization and word order of `col`."""

    def translate_token(token: Column, translation: Column) -> Column:
        capitalized = concat(
            upper(left(translation, lit(1))), substr(translation, lit(2))
        )
        return coalesce(
            when(token.rlike(r"^\p{Lu}"), capitalized).otherwise(translation), token
        )

    def translate(tagged: DataFrame) -> DataFrame:
        tokens = when(
            F.col("detected_language") != ENGLISH, find_all(col, r"\p{L}+|\P{L}+")
        )
        normalized_tokens = transform(
            "_pieces", lambda token: regexp_replace(lower(token), "[^a-z]+", "")
        )
        with_translations = _look_up_english(
            tagged.withColumn("_pieces", tokens), normalized_tokens, glossary
        )
        english = array_join(zip_with("_pieces", "_english", translate_token), "")
        return with_translations.withColumn(col, coalesce(english, col)).drop(
            "_pieces", "_english"
        )

    return translate


def translate_non_english(tagged: DataFrame, translator: Translator) -> DataFrame:
    """Translate non-English reviews and keep English ones. Reviews with no detected language are dropped."""
    return translator(tagged.filter(isnotnull("detected_language")))


def remove_stopwords(
    df: DataFrame,
    col: str,
    stop_words: DataFrame | None = None,
    output: str = "cleaned_review_text",
) -> DataFrame:
    """Add `output`: the lowercased words of `col` with stop words removed. Null text yields an empty string."""
    excluded_words = (
        english_stop_words(df.sparkSession) if stop_words is None else stop_words
    )
    filtered = drop_listed_words(
        df, find_all(lower(col), r"(?U)\w+"), excluded_words, output
    )
    return filtered.withColumn(output, concat_ws(" ", output))


def prepare_review_text(
    tagged: DataFrame, translator: Translator, stop_words: DataFrame | None = None
) -> DataFrame:
    """Translate the output of `tag_languages` to English and add `cleaned_review_text` with stop words removed."""
    return remove_stopwords(
        translate_non_english(tagged, translator), "review_text", stop_words
    )


def glossary_coverage(tagged: DataFrame, glossary: DataFrame) -> DataFrame:
    """Add `word_count` and `unknown_word_count` (words missing from the glossary for the review's language)."""
    with_translations = _look_up_english(
        tagged, find_all("review_text", "[a-z]+"), glossary
    )
    counts = {
        "word_count": size("_english"),
        "unknown_word_count": size(
            F.filter("_english", lambda translation: translation.isNull())
        ),
    }
    return with_translations.withColumns(counts).drop("_english")
