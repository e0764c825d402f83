"""Queries that normalise review text, detect its language and emotion, and translate it to English."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from shelfrisk.functions.ratings import is_valid_rating
from shelfrisk.functions.text import is_blank
from shelfrisk.learning.classifiers import train_language_detector
from shelfrisk.operators import emotions, language
from shelfrisk.operators.columns import union_by_name
from shelfrisk.operators.profiling import count_rows_by_stage
from shelfrisk.operators.reviews import dedup_reviews
from shelfrisk.plans.reviews import (
    export_low_rating_corpus,
    store_curated_reviews,
    store_multilingual_tags,
    store_prepared_text,
    store_translated_reviews,
)
from shelfrisk.plans.topics import learn_languages
from shelfrisk.queries.cleaning import CLEAN_REVIEWS_SQL
from shelfrisk.queries.risk import load_tagging_rules
from shelfrisk.queries.shared_sql import FINAL_TEXT, REVIEWS, WHITE_SPACE, topic_text
from shelfrisk.sources.catalog import query_temp_view
from shelfrisk.sources.tables import load_repartitioned, load_table
from shelfrisk.sources.workspace import new_scratch_path

LANGUAGE_TAGGED_VIEW = "language_tagged_reviews"

_LANGUAGE_TAGGED_SQL = r"""(
    WITH worded AS MATERIALIZED (
        SELECT *, regexp_replace(regexp_replace(regexp_replace(
            lower(concat_ws(' ', title, text)), '<[^\n\r]*?>', '', 'g'), '[^a-z\s\v]', '', 'g'), '[\s\v]+', ' ', 'g'
        ) AS review_text
        FROM (SELECT DISTINCT user_id, asin, title, text FROM reviews WHERE trim(text, ' ') <> '')
    ),
    words AS (SELECT *, unnest(string_split(review_text, ' ')) AS word FROM (SELECT DISTINCT review_text FROM worded)),
    votes AS (SELECT review_text, lang, count(*) AS n FROM words JOIN glossary USING (word) GROUP BY ALL)
    SELECT * FROM worded LEFT JOIN (
        SELECT review_text, first(lang ORDER BY n DESC, lang <> 'en', lang) AS detected_language FROM votes GROUP BY ALL
    ) USING (review_text)
)"""


def _load_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "reviews").select(*language.REPOST_KEY)


def _load_language_tagged_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return language.tag_languages(
        _load_review_texts(spark, data_dir), load_table(spark, data_dir, "glossary")
    )


def curate_final_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every review with the normalised text column used for topic training and risk tagging.

    Title and body are reduced to lowercase alphanumeric tokens. No rows are filtered, and the output is
    partitioned by category.
    """
    return store_curated_reviews(
        load_repartitioned(spark, data_dir, "reviews"),
        new_scratch_path(spark, "curated"),
    ).table


CURATE_FINAL_TEXT_SQL = f"""
    SELECT source_category, parent_asin, asin, timestamp, rating, {FINAL_TEXT} AS final_text FROM {REVIEWS}
"""


def low_rating_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned text of all one- to three-star reviews as the corpus for topic discovery.

    Titles are ignored. Reviews with a fractional rating or empty cleaned text are excluded.
    """
    return export_low_rating_corpus(
        load_repartitioned(spark, data_dir, "reviews"),
        new_scratch_path(spark, "corpus"),
    ).table


LOW_RATING_CORPUS_SQL = f"""
    SELECT * FROM (
        SELECT rating, {topic_text("text")} AS text,
               regexp_replace(coalesce(parent_asin, ''), '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g') AS parent_asin
        FROM reviews WHERE rating IN (1, 2, 3)
    ) WHERE text <> ''
"""


def language_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by detected language, including those with no detected language.

    Each review is assigned the language with the most glossary matches. Reposts are deduplicated.
    """
    return language.language_distribution(
        _load_language_tagged_reviews(spark, data_dir)
    )


LANGUAGE_DISTRIBUTION_SQL = f"SELECT detected_language, count(*) AS review_count FROM {_LANGUAGE_TAGGED_SQL} GROUP BY ALL"


def learn_review_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language detector on the labelled samples and apply it to every distinct review text.

    Unlike glossary-based detection, this needs no word lists and handles out-of-vocabulary words by their spelling.
    """
    samples = load_table(spark, data_dir, "language_samples")
    reviews = load_table(spark, data_dir, "reviews")
    return learn_languages(
        samples, reviews, new_scratch_path(spark, "language_profiles")
    ).table


def english_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated English-language reviews with their normalised text."""
    return language.filter_language(
        _load_language_tagged_reviews(spark, data_dir)
    ).drop("detected_language")


ENGLISH_REVIEWS_SQL = f"""
    SELECT user_id, asin, title, text, review_text FROM {_LANGUAGE_TAGGED_SQL} WHERE detected_language = 'en'
"""


def prepare_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reposts and blank reviews, then normalise the text, translate it to English and remove stop words.

    Reviews with no glossary match have no detected language and are dropped; the job reports the dropped row
    count.
    """
    glossary = load_table(spark, data_dir, "glossary")
    stop_words = load_table(spark, data_dir, "stop_words")
    result = store_prepared_text(
        _load_review_texts(spark, data_dir),
        glossary,
        stop_words,
        new_scratch_path(spark, "prepared"),
    )
    return result.table.select(
        *language.REPOST_KEY, "detected_language", "review_text", "cleaned_review_text"
    )


PREPARE_REVIEW_TEXT_SQL = f"""
    WITH tagged AS MATERIALIZED (SELECT * FROM {_LANGUAGE_TAGGED_SQL} WHERE detected_language IS NOT NULL),
    words AS (
        SELECT review_text, lang, unnest(parts) AS word, generate_subscripts(parts, 1) AS position
        FROM (SELECT DISTINCT review_text, detected_language AS lang, string_split(review_text, ' ') parts FROM tagged)
    ),
    in_english AS (
        SELECT review_text, position, CASE WHEN lang = 'en' THEN word ELSE coalesce(english, word) END AS meaning
        FROM words LEFT JOIN glossary USING (lang, word)
    ),
    joined AS (
        SELECT review_text, string_agg(meaning, ' ' ORDER BY position) AS english_text,
               string_agg(meaning, ' ' ORDER BY position) FILTER (meaning <> '' AND word IS NULL) AS cleaned
        FROM in_english LEFT JOIN stop_words ON word = meaning GROUP BY ALL
    )
    SELECT user_id, asin, title, text, detected_language, english_text AS review_text,
           coalesce(cleaned, '') AS cleaned_review_text
    FROM tagged JOIN joined USING (review_text)
"""


def machine_translate_reviews(
    spark: SparkSession,
    data_dir: str,
    load_model: Callable[[], language.TranslationModel] | None = None,
) -> DataFrame:
    """Translate review bodies to English with the supplied model, defaulting to word-by-word glossary lookup.

    Only non-English reviews are sent to the model, once per distinct text.
    """
    glossary = load_table(spark, data_dir, "glossary")
    output_path = new_scratch_path(spark, "translated")
    return store_translated_reviews(
        _load_review_texts(spark, data_dir), glossary, output_path, load_model
    ).table


def tag_multilingual_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate each distinct review to English and tag its complaint reason, so non-English complaints are included.

    Language is detected by a model trained on the labelled samples, so reviews with no glossary match are kept.
    """
    reviews = load_table(spark, data_dir, "reviews")
    stop_words = load_table(spark, data_dir, "stop_words")
    detector = train_language_detector(load_table(spark, data_dir, "language_samples"))
    translator = language.glossary_translator(load_table(spark, data_dir, "glossary"))
    rules = load_tagging_rules(spark, data_dir)
    output_path = new_scratch_path(spark, "multilingual")
    return store_multilingual_tags(
        reviews, detector, translator, stop_words, *rules, output_path
    ).table


def translation_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct text that needs translation, with counts of its reviews and words missing from the glossary.

    The language-tagged reviews remain registered as the temp view `language_tagged_reviews`.
    """
    non_english_sql = f"""
        SELECT review_text, detected_language, count(*) AS review_count FROM {LANGUAGE_TAGGED_VIEW}
        WHERE detected_language <> '{language.ENGLISH}' GROUP BY review_text, detected_language
    """
    worklist = query_temp_view(
        _load_language_tagged_reviews(spark, data_dir),
        LANGUAGE_TAGGED_VIEW,
        non_english_sql,
    )
    return language.glossary_coverage(worklist, load_table(spark, data_dir, "glossary"))


TRANSLATION_WORKLIST_SQL = f"""
    WITH texts AS (
        SELECT review_text, detected_language AS lang, count(*) AS review_count FROM {_LANGUAGE_TAGGED_SQL}
        WHERE detected_language <> 'en' GROUP BY ALL
    )
    SELECT review_text, lang AS detected_language, review_count, count(*)::INTEGER AS word_count,
           (count(*) - count(english))::INTEGER AS unknown_word_count
    FROM (SELECT *, unnest(regexp_extract_all(review_text, '[a-z]+')) AS word FROM texts)
    LEFT JOIN glossary USING (lang, word) GROUP BY ALL
"""


def cleaning_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each stage of review cleaning and text preparation.

    A sharp drop at one stage shows which rule is filtering out the rows.
    """
    reviews = load_table(spark, data_dir, "reviews").drop(
        "images", "style", "source_category"
    )
    deduped_reviews = language.with_review_text(
        language.dedup_reposts(reviews.select(*language.REPOST_KEY))
    )
    tagged_reviews = language.detect_language(
        deduped_reviews, "review_text", load_table(spark, data_dir, "glossary")
    )
    always_true = lit(True)
    language_col = col("detected_language")
    text_stages = {
        "deduplicated": always_true,
        "nonblank": ~is_blank("text"),
        "merged": language_col.isNotNull(),
        "english": language_col == language.ENGLISH,
    }
    counts_by_job = {
        "clean_reviews": count_rows_by_stage(
            dedup_reviews(reviews),
            {"deduplicated": always_true, "valid_rating": is_valid_rating()},
        ),
        "prepare_review_text": count_rows_by_stage(tagged_reviews, text_stages),
    }
    raw_counts = count_rows_by_stage(reviews, {"raw": always_true}).withColumn(
        "job", explode(lit(list(counts_by_job)))
    )
    stage_counts = [
        counts.withColumn("job", lit(job)) for job, counts in counts_by_job.items()
    ]
    return union_by_name(raw_counts, *stage_counts).select("job", "stage", "row_count")


CLEANING_STAGE_COUNTS_SQL = f"""
    WITH tagged AS MATERIALIZED {_LANGUAGE_TAGGED_SQL}
    SELECT 'clean_reviews' AS job, 'raw' AS stage, count(*) AS row_count FROM reviews
    UNION ALL SELECT 'clean_reviews', 'deduplicated', count(DISTINCT (user_id, asin, timestamp)) FROM reviews
    UNION ALL SELECT 'clean_reviews', 'valid_rating', count(*) FROM ({CLEAN_REVIEWS_SQL})
    UNION ALL SELECT 'prepare_review_text', 'raw', count(*) FROM reviews
    UNION ALL SELECT 'prepare_review_text', 'deduplicated', count(DISTINCT (user_id, asin, title, text)) FROM reviews
    UNION ALL SELECT 'prepare_review_text', 'nonblank', count(*) FROM tagged
    UNION ALL SELECT 'prepare_review_text', 'merged', count(detected_language) FROM tagged
    UNION ALL SELECT 'prepare_review_text', 'english', count(*) FROM tagged WHERE detected_language = 'en'
"""


def review_emotion_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the emotion distribution per category and each emotion's lift in the negative review rate.

    Emotions are detected with the English-only `emotion_lexicon`, so non-English reviews are mostly `neutral`.
    """
    reviews = load_repartitioned(spark, data_dir, "reviews")
    lexicon = load_table(spark, data_dir, "emotion_lexicon")
    return emotions.emotion_risk(emotions.detect_emotion(reviews, lexicon))


_TEXT_WITHOUT_NEGATIONS_SQL = f"regexp_replace(lower(concat_ws(chr(10), title, text)), $${emotions.NEGATED_PHRASE}$$, ' ', 'g')"

REVIEW_EMOTION_TONE_SQL = f"""
    WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM {REVIEWS}),
    votes AS (
        SELECT id, emotion, count(*) AS n
        FROM (SELECT id, unnest(string_split({topic_text(_TEXT_WITHOUT_NEGATIONS_SQL)}, ' ')) AS word FROM numbered)
        JOIN emotion_lexicon USING (word) GROUP BY ALL
    ),
    tones AS (
        SELECT source_category, coalesce(strongest, 'neutral') AS emotion, count(*) AS review_count,
               avg(rating) AS avg_rating, count(rating) AS rated_count, count(*) FILTER (rating <= 3) AS negative_count
        FROM numbered
        LEFT JOIN (SELECT id, first(emotion ORDER BY n DESC, emotion) AS strongest FROM votes GROUP BY id) USING (id)
        GROUP BY ALL
    )
    SELECT *, review_count / sum(review_count) OVER category AS share,
           negative_count / nullif(rated_count, 0) AS negative_share,
           negative_share * sum(rated_count) OVER category / nullif(sum(negative_count) OVER category, 0) negative_lift
    FROM tones WINDOW category AS (PARTITION BY source_category)
"""
