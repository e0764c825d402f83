"""Tests for the classifiers and the risk forecast, evaluated on held-out data."""

from datetime import UTC, datetime
from math import nan

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shelfrisk.learning.classifiers import NaiveBayes, spelling_features
from shelfrisk.learning.forecast import RiskForecast, build_product_features
from shelfrisk.plans.risk import forecast_review_risk
from shelfrisk.plans.topics import classify_complaints, learn_languages
from tests.builders import (
    DAY_MS,
    THEMES,
    labels,
    products,
    reviews,
    table,
    make_themed_texts,
    words,
)
from tests.support import assert_rows, rows

COMPLAINT_SCHEMA = "complaint_id bigint, topic_id bigint, final_text string"
RARE_WORDS = ["zipper", "broke", "teeth", "snapped"] * 2
CUTOFF = datetime(2023, 1, 1, tzinfo=UTC)
CUTOFF_MS = int(CUTOFF.timestamp() * 1000)


def test_unlabelled_complaints_are_classified_by_topic(spark, tmp_path):
    topic_ids = {theme: topic_id for topic_id, theme in enumerate(THEMES)}
    labelled = [
        *((topic_ids[theme], text) for theme, text in make_themed_texts(40)),
        (0, None),
        (-1, "whatever"),
    ]
    unlabelled = [
        *((topic_ids[theme], text) for theme, text in make_themed_texts(5, seed=1)),
        (-1, None),
        (-1, "unheard"),
    ]
    records = [
        (i, *row)
        for i, row in enumerate([*((None, text) for _, text in unlabelled), *labelled])
    ]
    result = classify_complaints(
        table(spark, COMPLAINT_SCHEMA, records),
        labels(spark),
        words(spark, "the"),
        str(tmp_path),
    )
    topic_names = {0: "Leak", 1: "Noise"}
    assert_rows(
        result.table,
        [
            (i, topic, topic_names.get(topic, "General Risk"))
            for i, (topic, _) in enumerate(unlabelled)
        ],
    )
    assert result.report["held_out"] > 10 and result.report["accuracy"] >= 0.9
    assert (
        spark.range(1)
        .select(NaiveBayes.load(spark, str(tmp_path)).predict(lit(["buzz"])))
        .first()[0]
        == 1
    )


def test_naive_bayes_retains_rare_words_and_classes_with_large_vocabulary(spark):
    common_rows = [
        (label, [f"w{label}x{i}" for i in range(100)] * 3) for label in range(600)
    ]
    train_df = table(
        spark, "label int, words array<string>", [*common_rows, (600, RARE_WORDS)]
    )
    model = NaiveBayes.fit(train_df, col("words"), "label")
    assert spark.range(1).select(
        *(model.predict(lit(tokens)) for tokens in (RARE_WORDS, common_rows[7][1]))
    ).first() == (600, 7)


def test_complaints_default_to_outlier_topic_without_labelled_data(spark, tmp_path):
    unlabelled_df = table(spark, COMPLAINT_SCHEMA, [(1, None, "leak")])
    result = classify_complaints(
        unlabelled_df, labels(spark), words(spark), str(tmp_path)
    )
    assert_rows(result.table, [(1, -1, "General Risk")])
    assert result.report == {"held_out": 0, "accuracy": None}


def test_language_classifier_learns_from_samples_and_is_case_insensitive(
    spark, tmp_path
):
    train_rows = [
        ("en", "the lid is leaking and nothing works"),
        ("de", "der Deckel ist undicht und die Dichtung fehlt"),
    ]
    expected = [
        ("Nothing is working", "en", 2),
        ("NOTHING IS WORKING", "en", 1),
        ("Die Lieferung", "de", 1),
    ]
    expected += [("123 !!", None, 1), ("", None, 1)]
    df = reviews(
        spark,
        [{}, *({"text": text} for text, _, count in expected for _ in range(count))],
    )
    assert_rows(
        learn_languages(
            table(spark, "lang string, text string", train_rows), df, str(tmp_path)
        ).table,
        expected,
    )
    loaded_model = NaiveBayes.load(spark, str(tmp_path))
    assert (
        spark.range(1)
        .select(loaded_model.predict(spelling_features(lit("Rechnung"))))
        .first()[0]
        == "de"
    )


@pytest.fixture(scope="module")
def shop(spark):
    """Return a catalog and its reviews before and after the cutoff. One of two stores has a high 1-star rate."""
    rng = np.random.default_rng(0)
    store_by_asin = {f"p{i}": "Poor" if i % 2 else "Sound" for i in range(2000)}
    listings = [
        {"parent_asin": key, "store": store, "price": "9.99"}
        for key, store in store_by_asin.items()
    ]
    listings += [
        {"parent_asin": f"new {store}", "store": store} for store in ("Poor", "Sound")
    ]
    catalog_df = products(spark, [*listings, listings[0], {"parent_asin": "bare"}, {}])

    def make_reviews(day_offsets):
        return [
            {
                "parent_asin": key,
                "timestamp": CUTOFF_MS + day * DAY_MS,
                "rating": 1 if rng.random() < negative_rate else 5,
            }
            for key, negative_rate in (
                (key, 0.6 if store == "Poor" else 0.1)
                for key, store in store_by_asin.items()
            )
            for day in day_offsets
        ]

    invalid_reviews = [
        {"parent_asin": "p0", "timestamp": 0, "rating": nan},
        {"timestamp": 0, "rating": 1},
    ]
    return (
        catalog_df,
        make_reviews([-800, -400, -200, -1]) + invalid_reviews,
        make_reviews([0, 50, 100]),
    )


def test_forecast_learns_store_effect_without_leakage_from_post_cutoff_or_undated_reviews(
    spark, shop, tmp_path
):
    catalog_df, pre_cutoff, post_cutoff = shop
    result = forecast_review_risk(
        catalog_df, reviews(spark, pre_cutoff + post_cutoff), CUTOFF, str(tmp_path)
    )
    predictions = {
        key: (review_count, risk) for key, review_count, risk in rows(result.table)
    }
    assert (
        len(predictions) == 2003
        and predictions["p0"][0] == 4
        and predictions["bare"][0] == 0
    )
    assert (
        predictions["new Poor"][1]
        > predictions["bare"][1]
        > predictions["new Sound"][1]
    )
    assert result.report["area_under_roc"] >= 0.7
    assert result.report["mean_predicted_risk"] == pytest.approx(
        result.report["negative_share"], abs=0.05
    )

    features_df = build_product_features(
        catalog_df,
        reviews(spark, [*pre_cutoff, {"parent_asin": "p0", "rating": 1}]),
        CUTOFF,
    )
    assert_rows(RiskForecast.fit(features_df).predict(features_df), result.table)
    assert_rows(
        RiskForecast.load(spark, str(tmp_path)).predict(features_df), result.table
    )


def test_forecast_falls_back_to_prior_without_review_history(spark, shop, tmp_path):
    catalog_df, _, post_cutoff = shop
    result = forecast_review_risk(
        catalog_df, reviews(spark, post_cutoff), CUTOFF, str(tmp_path)
    )
    assert_rows(result.table.drop("parent_asin").distinct(), [(0, 0.3333333)])
