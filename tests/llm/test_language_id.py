"""Test language identification on held-out texts in synthetic languages."""

import random

import pytest

from shelfrisk.llm import queries
from shelfrisk.llm.language_id import identify_language, train_language_filters
from tests.builders import table
from tests.llm.corpus import (
    documents,
    random_text,
    vocabulary,
    with_conflicting_columns,
)
from tests.support import rows, run_sql

# Use more than eight languages so that each slot's bitmask needs a second byte.
SYLLABLES = [
    "ba do ki lu me no",
    "sch ein ung keit ver",
    "ñez ción ía llo rra",
    "жи ра ко ст ов",
    "ми ль це ют ай",
    "東 京 都 市 語 人",
    "θε ος πα λι κο",
    "th ing ed wh ly",
    "aa kk ii ss uu",
    "eau oi qu ré eux",
]
WORDS = {f"l{i}": vocabulary(300, syllables) for i, syllables in enumerate(SYLLABLES)}


def make_samples(spark, records):
    return with_conflicting_columns(table(spark, "lang string, text string", records))


def predict_languages(spark, filters, texts):
    predictions_df = identify_language(
        documents(spark, enumerate(texts)), filters
    ).orderBy("doc_id")
    return [(row.lang_pred, row.score) for row in predictions_df.collect()]


@pytest.fixture(scope="module")
def filters(spark):
    rng = random.Random(0)
    shared_phrase = random_text(rng, WORDS["l0"], 3)
    records = [
        (lang, f"{random_text(rng, words, 300)} {shared_phrase}")
        for lang, words in WORDS.items()
    ]
    return train_language_filters(
        make_samples(
            spark, [*records, records[0], (None, "xq"), ("none", None), ("none", "12")]
        )
    )


def test_identifies_held_out_texts_case_insensitively(spark, filters):
    texts = [random_text(random.Random(1), words, 6) for words in WORDS.values()]
    predictions = predict_languages(spark, filters, [*texts, *map(str.upper, texts)])
    assert sorted(filters.languages) == list(WORDS)
    assert [lang for lang, _ in predictions] == 2 * list(WORDS) and all(
        0.7 < score <= 1 for _, score in predictions
    )


def test_only_texts_without_letters_are_undetermined(spark, filters):
    rng = random.Random(2)
    long_text = f"{random_text(rng, WORDS['l1'], 20_000)} {random_text(rng, WORDS['l2'], 40_000)}"
    predictions = predict_languages(
        spark, filters, [None, "", " 12 ?! 😀", "́", "ъ", long_text]
    )
    assert predictions[:4] == [("und", 0.0)] * 4
    assert predictions[4] == (filters.languages[0], 0.0) and predictions[5][0] == "l2"


def test_scores_correct_for_false_positives_in_saturated_filter(spark):
    rng = random.Random(3)
    large_vocab = vocabulary(900, " ".join("жиракостовмельцуютай"))
    records = [
        ("rich", random_text(rng, large_vocab, 3000)),
        ("poor", random_text(rng, WORDS["l0"], 300)),
    ]
    small_filters = train_language_filters(make_samples(spark, records), slot_bits=12)
    assert (
        small_filters.false_positive_rates()[small_filters.languages.index("rich")]
        > 0.7
    )
    ((lang, score),) = predict_languages(
        spark,
        small_filters,
        [f"{random_text(rng, WORDS['l0'], 200)} {random_text(rng, WORDS['l8'], 200)}"],
    )
    assert lang == "poor" and score == pytest.approx(0.5, abs=0.1)


def test_handles_empty_training_set_and_empty_input(spark):
    empty_filters = train_language_filters(make_samples(spark, []))
    assert (
        predict_languages(spark, empty_filters, ["word"]) == [("und", 0.0)]
        and predict_languages(spark, empty_filters, []) == []
    )


def test_query_is_accurate_on_held_out_split(spark, data_dir):
    predictions = rows(
        queries.document_languages(spark, data_dir)
        .filter("held_out")
        .select("doc_id", "lang_pred")
    )
    true_labels = dict(
        zip(
            *run_sql("SELECT doc_id, lang FROM documents", data_dir)
            .to_pydict()
            .values()
        )
    )
    assert (
        sum(true_labels[doc_id] == lang for doc_id, lang in predictions)
        >= 0.98 * len(predictions)
        > 0
    )
