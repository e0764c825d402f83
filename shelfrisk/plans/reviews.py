"""Jobs that clean reviews and preprocess their text."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, trim

from shelfrisk.functions.numbers import nan_to_null
from shelfrisk.functions.ratings import is_negative
from shelfrisk.functions.text import normalize_for_topics
from shelfrisk.operators.filters import filter_nonblank
from shelfrisk.operators.language import (
    ENGLISH,
    REPOST_KEY,
    LanguageDetector,
    TranslationModel,
    Translator,
    glossary_translator,
    language_distribution,
    model_translator,
    prepare_review_text,
    tag_languages,
    translate_non_english,
    with_review_text,
    word_for_word_translator,
)
from shelfrisk.operators.reviews import (
    clean_reviews,
    curate_reviews,
    low_rating_corpus,
    review_kpis,
    risk_training_sample,
)
from shelfrisk.operators.tagging import TopicAssigner, tag_reviews
from shelfrisk.plans.result import JobResult, observe_counts, finish_job, validate_paths
from shelfrisk.schemas import DEFAULT_SEED
from shelfrisk.sources.files import write_csv, write_to_new_path, write_parquet
from shelfrisk.sources.json_lines import read_reviews

TRAINING_SAMPLE_SIZE = 200_000


def build_review_kpis(spark: SparkSession, source: str, target: str) -> JobResult:
    """Overwrite `target` with review KPIs computed from the raw JSON Lines at `source`."""
    validate_paths(source=source, target=target)
    return finish_job(
        "review KPIs",
        write_parquet(review_kpis(read_reviews(spark, source)), target),
        target=target,
    )


def export_clean_reviews(
    reviews: DataFrame, target: str, single_file: bool = False
) -> JobResult:
    """Write the cleaned reviews as JSON Lines to a `target` that must not exist yet.

    `rows_before` is observed during the export's scan, so an input split reread after a failure is counted again.
    """
    raw, get_raw_counts = observe_counts(reviews, rows_before=lit(True))
    cleaned, get_cleaned_counts = observe_counts(
        clean_reviews(raw), rows_after=lit(True)
    )
    output_df = write_to_new_path(cleaned, target, "json", single_file)
    return finish_job(
        "clean reviews", output_df, **get_raw_counts(), **get_cleaned_counts()
    )


def store_curated_reviews(reviews: DataFrame, target: str) -> JobResult:
    """Overwrite `target` with the curated reviews, partitioned by `source_category`."""
    output_df = write_parquet(
        curate_reviews(reviews), target, partition_by=["source_category"]
    )
    return finish_job("curated reviews", output_df, target=target)


def export_low_rating_corpus(reviews: DataFrame, target: str) -> JobResult:
    """Overwrite `target` with the topic discovery corpus as CSV."""
    corpus, get_counts = observe_counts(low_rating_corpus(reviews), rows=lit(True))
    output_df = write_csv(corpus, target)
    return finish_job("low-rating corpus", output_df, **get_counts())


def store_training_sample(
    reviews: DataFrame,
    target: str,
    size: int = TRAINING_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Overwrite `target` with a sample of `size` negative reviews per category for topic model training."""
    output_df = write_parquet(risk_training_sample(reviews, size, seed), target)
    return finish_job(
        "training sample",
        output_df,
        negative_reviews=reviews.filter(is_negative()).count(),
    )


def _observe_missing_language(
    tagged: DataFrame,
) -> tuple[DataFrame, Callable[[], dict]]:
    return observe_counts(tagged, rows_without_language=isnull("detected_language"))


def store_prepared_text(
    reviews: DataFrame,
    glossary: DataFrame,
    stop_words: DataFrame | None,
    target: str,
    translator: Translator | None = None,
    detector: LanguageDetector | None = None,
) -> JobResult:
    """Translate reviews to English, remove stop words and overwrite `target`.

    Language detection and translation use the glossary unless overridden by `detector` and `translator` respectively.
    """
    tagged, get_counts = _observe_missing_language(
        tag_languages(reviews, glossary, detector)
    )
    output_df = write_parquet(
        prepare_review_text(
            tagged, translator or glossary_translator(glossary), stop_words
        ),
        target,
    )
    return finish_job("prepared text", output_df, **get_counts())


def store_translated_reviews(
    reviews: DataFrame,
    glossary: DataFrame,
    target: str,
    load_model: Callable[[], TranslationModel] | None = None,
) -> JobResult:
    """Overwrite `target` with the reviews, adding the translated body as `english_text`.

    The model receives the raw body, since normalization would strip accents and punctuation.
    """
    tagged, get_counts = _observe_missing_language(tag_languages(reviews, glossary))
    text_col = "english_text"
    translator = (
        model_translator(load_model, text_col)
        if load_model
        else word_for_word_translator(glossary, text_col)
    )
    translated = translate_non_english(
        tagged.drop("review_text").withColumn(text_col, col("text")), translator
    )
    output_df = write_parquet(
        translated.withColumn("is_translated", col("detected_language") != ENGLISH),
        target,
    )
    return finish_job("translation", output_df, **get_counts())


def store_multilingual_tags(
    reviews: DataFrame,
    detector: LanguageDetector,
    translator: Translator,
    stop_words: DataFrame,
    assigner: TopicAssigner,
    labels: DataFrame,
    target: str,
) -> JobResult:
    """Overwrite `target` with translated reviews and their `risk_category`, so non-English complaints are included.

    Reposts are deduplicated, keeping the lowest rating. Reviews with no words are dropped and counted in the report.
    """
    deduped = (
        filter_nonblank(reviews, "text")
        .groupBy(*REPOST_KEY)
        .agg(F.min(nan_to_null("rating")).alias("rating"))
    )
    has_words = trim("review_text") != ""
    observed, get_counts = observe_counts(
        with_review_text(deduped), rows_without_word=~has_words
    )
    translated = prepare_review_text(
        detector(observed.filter(has_words)), translator, stop_words
    )
    tagged = tag_reviews(
        translated.withColumn("final_text", normalize_for_topics("review_text")),
        assigner,
        labels,
    )
    output_cols = (
        "rating",
        "detected_language",
        "review_text",
        "cleaned_review_text",
        "risk_category",
    )
    output_df = write_parquet(tagged.select(*REPOST_KEY, *output_cols), target)
    language_counts = dict(sorted(language_distribution(output_df).collect()))
    return finish_job(
        "multilingual tags",
        output_df,
        rows_per_language=language_counts,
        **get_counts(),
    )
