"""Tests for word lookups, language detection, translation, emotion detection and product name extraction."""

from math import nan

import pytest
from pyspark.sql.functions import split

from shelfrisk.learning.classifiers import train_language_detector
from shelfrisk.operators import emotions, language, lookups
from shelfrisk.operators.products import extract_core_product_name
from shelfrisk.operators.tagging import make_keyword_assigner
from shelfrisk.plans.reviews import (
    store_multilingual_tags,
    store_prepared_text,
    store_translated_reviews,
)
from tests.builders import glossary, make_keywords, labels, reviews, table, words
from tests.support import assert_rows


@pytest.fixture(params=["inline", "joined"])
def either_lookup(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(lookups, "MAX_INLINE_WORDS", 1)


def texts(spark, *values):
    return table(spark, "text string", [(text,) for text in values])


@pytest.mark.usefixtures("either_lookup")
def test_word_lookups_handle_special_characters(spark):
    special_words = ["it's", "back\\slash", '"é😀"', "${word}"]
    lookup_df = table(
        spark, "entry int, word string", [*enumerate(special_words), (9, None)]
    )
    df = texts(spark, " ".join([*special_words, "other"]), "other", "other", None)
    actual_df = lookups.look_up_words(df, split("text", " "), lookup_df, "found").drop(
        "text"
    )
    assert_rows(actual_df, [([0, 1, 2, 3, None],), ([None],), ([None],), (None,)])
    filtered_df = lookups.drop_listed_words(
        df, split("text", " "), lookup_df, "kept"
    ).drop("text")
    assert_rows(filtered_df, [(["other"],)] * 3 + [(None,)])


@pytest.mark.usefixtures("either_lookup")
@pytest.mark.parametrize("unused_choices", [0, 20])
def test_vote_by_words_sums_weights_per_occurrence_and_breaks_ties_by_lowest_choice(
    spark, unused_choices
):
    weights = [("heavy", 2, 3), ("light", 1, 1), ("both", 1, 1), ("both", 2, 1)]
    weights += [(f"unused{choice}", 10 + choice, 1) for choice in range(unused_choices)]
    expected = [
        ("heavy light light", 2),
        ("heavy light light light", 1),
        ("both", 1),
        ("other", None),
        (None, None),
    ]
    df = texts(spark, *(text for text, _ in expected))
    weights_df = table(spark, "word string, choice bigint, weight int", weights)
    assert_rows(
        lookups.vote_by_words(df, split("text", " "), weights_df, "winner"), expected
    )


def test_empty_lookup_tables_match_no_words(spark):
    df = texts(spark, "Good fit")
    assert (
        language.remove_stopwords(df, "text", words(spark)).first().cleaned_review_text
        == "good fit"
    )
    assert (
        language.detect_language(df, "text", glossary(spark).limit(0))
        .first()
        .detected_language
        is None
    )


def test_removes_default_stop_words_and_keeps_repeated_words(spark):
    cleaned_df = language.remove_stopwords(
        texts(spark, "Not a good GOOD café", None), "text"
    ).drop("text")
    assert_rows(cleaned_df, [("good good café",), ("",)])


def test_detect_language_breaks_ties_by_english_first_then_alphabetically(spark):
    expected = [
        ("no", "en"),
        ("no muy", "es"),
        ("muy gut", "de"),
        ("zzz", None),
        ("", None),
    ]
    df = texts(spark, *(text for text, _ in expected))
    assert_rows(language.detect_language(df, "text", glossary(spark)), expected)


@pytest.mark.usefixtures("either_lookup")
def test_store_prepared_text_translates_and_drops_duplicates_blanks_and_unknown_languages(
    spark, tmp_path
):
    review_texts = ["No good!", "No good!", "¡Muy rápido, no Acme! ", "???", "  ", None]
    df = reviews(
        spark,
        [
            {"text": text, "timestamp": timestamp}
            for timestamp, text in enumerate(review_texts)
        ],
    )
    result = store_prepared_text(
        df, glossary(spark), words(spark, "no", "not"), str(tmp_path / "prepared")
    )
    assert result.report == {"rows_without_language": 1}
    assert_rows(
        result.table.select("detected_language", "review_text", "cleaned_review_text"),
        [("en", "no good", "good"), ("es", "very fast not acme ", "very fast acme")],
    )


def test_custom_translator_receives_each_distinct_non_english_text_once_unmodified(
    spark, tmp_path
):
    translated_count = spark.sparkContext.accumulator(0)

    def load_model():
        def translate(batch, source_language):
            translated_count.add(len(batch))
            return [f"{source_language}: {text}" for text in batch]

        return translate

    review_texts = ["Very good", "???", None, "Sehr gut!", *["Muy rápido"] * 3]
    df = reviews(
        spark,
        [
            {"user_id": str(user_id), "text": text}
            for user_id, text in enumerate(review_texts)
        ],
    )
    result = store_translated_reviews(
        df, glossary(spark), str(tmp_path / "translated"), load_model
    )
    expected = [
        ("Very good", False),
        ("de: Sehr gut!", True),
        *[("es: Muy rápido", True)] * 3,
    ]
    assert_rows(result.table.select("english_text", "is_translated"), expected)
    assert translated_count.value == 2 and result.report == {"rows_without_language": 1}


@pytest.mark.usefixtures("either_lookup")
def test_fallback_translator_preserves_case_punctuation_and_unknown_words(spark):
    df = table(
        spark,
        "text string, detected_language string",
        [("¡Muy rápido, Acme 3!", "es"), ("Muy", "en")],
    )
    translated_df = language.word_for_word_translator(glossary(spark), "text")(df)
    assert_rows(translated_df, [("¡Very fast, Acme 3!", "es"), ("Muy", "en")])


@pytest.fixture(scope="module")
def detector(spark):
    samples = [
        ("en", "the lid is leaking"),
        ("en", "nothing works"),
        ("de", "Der Deckel ist undicht, sehr schlecht"),
    ]
    return train_language_detector(table(spark, "lang string, text string", samples))


def test_trained_detector_keeps_reviews_without_glossary_matches(
    spark, detector, tmp_path
):
    df = reviews(spark, [{"text": "Deckel undicht"}, {"text": "zzz"}])
    result = store_prepared_text(
        df, glossary(spark), words(spark), str(tmp_path), detector=detector
    )
    assert_rows(
        result.table.select("review_text", "detected_language"),
        [("deckel undicht", "de"), ("zzz", "en")],
    )


def test_tags_non_english_complaints_and_keeps_lowest_rating_among_duplicates(
    spark, detector, tmp_path
):
    records = [("Der Deckel ist undicht!", rating) for rating in (5, 2, nan, None)]
    records += [
        ("the lid is fine", 4),
        ("nothing works", nan),
        ("123 ?", 1),
        (" ", 1),
        (None, 1),
    ]
    glossary_df = table(
        spark, glossary(spark).schema, [("undicht", "de", "leak"), ("der", "de", "the")]
    )
    result = store_multilingual_tags(
        reviews(spark, [{"text": text, "rating": rating} for text, rating in records]),
        detector,
        language.glossary_translator(glossary_df),
        words(spark, "the"),
        make_keyword_assigner(make_keywords(spark)),
        labels(spark),
        str(tmp_path),
    )
    expected = [
        (2.0, "de", "the deckel ist leak", "deckel ist leak", "Leak"),
        (4.0, "en", "the lid is fine", "lid is fine", "Safe/No Risk"),
        (None, "en", "nothing works", "nothing works", None),
    ]
    assert_rows(result.table.drop(*language.REPOST_KEY), expected)
    assert result.report == {
        "rows_per_language": {"de": 1, "en": 2},
        "rows_without_word": 1,
    }


def test_detect_emotion_ignores_negated_keywords(spark):
    expected = [
        ("Love it, great! A bit cheap", "joy"),
        ("Not great. A scam", "anger"),
        ("I don't love it", "neutral"),
    ]
    df = reviews(spark, [*({"text": text} for text, _ in expected), {}])
    assert_rows(
        emotions.detect_emotion(df).select("text", "emotion"),
        [*expected, (None, "neutral")],
    )


@pytest.mark.usefixtures("either_lookup")
def test_core_product_name_keeps_up_to_three_nouns_and_leading_adjective(spark):
    pos_tags = [
        ("red", "adjective"),
        ("small", "adjective"),
        ("for", "other"),
        ("widget", "noun"),
    ]
    expected = [
        ("Red small Widget (2 pack) - promo", "Red Widget"),
        ("Acme red widget for Boats Cars", "Acme widget Boats"),
        ("[new] 12, for widget", "12, for"),
        ("  ", ""),
        (None, None),
    ]
    df = texts(spark, *(title for title, _ in expected))
    assert_rows(
        extract_core_product_name(
            df, "text", table(spark, "word string, word_class string", pos_tags)
        ),
        expected,
    )
