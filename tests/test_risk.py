"""Tests for review KPIs, tagging, risk KPIs and downstream reports, using hand-computed expected values."""

from math import nan

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfrisk.operators import risk, scorecards
from shelfrisk.operators.reviews import review_kpis
from shelfrisk.operators.tagging import make_keyword_assigner, tag_reviews, tag_risk
from shelfrisk.plans.risk import (
    report_actionable_risks,
    score_reviews,
    store_tagged_reviews,
)
from shelfrisk.schemas import GENERAL_RISK, NO_DEFECTS, SAFE_LABEL, UNSPECIFIED_RISK
from tests.builders import DAY_MS, make_keywords, labels, products, reviews, table
from tests.support import assert_rows

TAGGED_SCHEMA = "parent_asin string, timestamp bigint, rating double, risk_category string, is_high_risk int"


@pytest.fixture(scope="module")
def rules(spark):
    return make_keyword_assigner(make_keywords(spark)), labels(spark)


@pytest.fixture(scope="module")
def tagged(spark):
    histories = {
        "liked": [(5, SAFE_LABEL), (5, SAFE_LABEL)],
        "vague": [(1, GENERAL_RISK), (1, GENERAL_RISK)],
        "falling": [(5, SAFE_LABEL), (3, "Leak"), (1, "Leak")],
        "tied": [(1, "Noise"), (2, "Leak")],
        "unspecified": [(1, UNSPECIFIED_RISK)] * 3,
        None: [(1, "Leak")],
    }
    records = [
        (key, day * DAY_MS, rating, label, int(rating <= 3))
        for key, history in histories.items()
        for day, (rating, label) in enumerate(history)
    ]
    return table(spark, TAGGED_SCHEMA, records)


def make_rated_reviews(spark, **ratings_by_product):
    """Build a DataFrame with one review per year from each product's list of ratings."""
    records = [
        (key, *entry)
        for key, ratings in ratings_by_product.items()
        for entry in enumerate(ratings)
    ]
    return reviews(
        spark,
        [
            {"parent_asin": k, "timestamp": year * 366 * DAY_MS, "rating": r}
            for k, year, r in records
        ],
    )


def test_review_kpis_exclude_missing_values_per_metric(spark):
    records = [
        ("a", 5, True, 2),
        ("a", 3, False, 0),
        ("a", 1, None, None),
        ("a", nan, None, -1),
        (None, 4, True, 0),
    ]
    df = table(
        spark,
        "parent_asin string, rating double, verified_purchase boolean, helpful_vote bigint",
        records,
    )
    assert_rows(
        review_kpis(df), [("a", 4, 3.0, 2.0, 1, 1, 1), (None, 1, 4.0, None, 1, 0, 0)]
    )


def test_tagging_assigns_topics_only_to_negative_reviews_and_skips_unrated(
    spark, rules, tmp_path
):
    expected = {
        (1, "LEAK", "loud"): (0, "Leak", 1),
        (2, None, "loud loud leak"): (1, "Noise", 1),
        (2.5, None, "tight"): (2, GENERAL_RISK, 1),
        (3, "<leak>", "www.leak.invalid"): (-1, GENERAL_RISK, 1),
        (3.5, None, "leak"): (-2, SAFE_LABEL, 0),
    }
    df = table(
        spark,
        "rating double, title string, text string",
        [*expected, (None, "", "leak"), (nan, "", "leak")],
    )
    result = store_tagged_reviews(df, *rules, str(tmp_path))
    assert_rows(
        result.table,
        [(float(rating), *tags) for (rating, _, _), tags in expected.items()],
    )
    assert result.report == {"negative_reviews": 4, "positive_reviews": 1}


@pytest.mark.parametrize(
    "ratings, negative, positive",
    [([5], 0, 1), ([1], 1, 0), ([None], 0, 0), ([], 0, 0)],
)
def test_tagging_handles_no_positive_or_no_negative_reviews(
    spark, rules, tmp_path, ratings, negative, positive
):
    result = store_tagged_reviews(
        make_rated_reviews(spark, only=ratings), *rules, str(tmp_path)
    )
    assert result.report == {"negative_reviews": negative, "positive_reviews": positive}
    assert result.table.count() == negative + positive


def test_risk_kpis_return_expected_values_and_defaults(spark, tagged):
    product_keys = tagged.select("parent_asin").union(
        table(spark, "parent_asin string", [("unsampled",)])
    )
    expected = [
        ("liked", 2, 0.2, SAFE_LABEL, 0, 0.0),
        ("vague", 2, 0.6, NO_DEFECTS, 2, 0.0),
        ("falling", 3, 0.5, "Leak", 2, -1.0),
        ("tied", 2, 0.6, "Leak", 2, 1.0),
        ("unspecified", 3, 4 / 6, UNSPECIFIED_RISK, 3, 0.0),
        ("unsampled", 0, 0.0, NO_DEFECTS, 0, 0.0),
        (None, 0, 0.0, NO_DEFECTS, 0, 0.0),
    ]
    assert_rows(risk.risk_kpis(product_keys, tagged), expected)


def test_individual_kpis_accept_custom_parameters(tagged):
    falling_df = tagged.filter(col("parent_asin") == "falling")
    assert_rows(risk.defect_counts(falling_df), [("falling", 3, 2)])
    assert_rows(
        risk.risk_probability(falling_df, prior_defects=0, prior_reviews=1),
        [("falling", 0.5)],
    )
    assert_rows(
        risk.dominant_risk_driver(falling_df, exclude=["Leak"]),
        [("falling", SAFE_LABEL)],
    )
    assert_rows(risk.sentiment_velocity(falling_df), [("falling", -1.0)])


@pytest.mark.parametrize("step_ms", [1, 60_000, 10**17])
def test_sentiment_velocity_is_numerically_stable_with_direct_and_merged_statistics(
    spark, step_ms
):
    rng = np.random.default_rng(0)
    ratings = rng.choice([1, 2.5, 3, 5], 200).tolist()
    offsets = (rng.integers(0, 50, 200) * step_ms).tolist()
    records = [
        ("a", 1_700_000_000_000 + offset, rating, str(offset % 3), 0)
        for offset, rating in zip(offsets, ratings)
    ]
    first, second = (
        table(spark, TAGGED_SCHEMA, batch)
        for batch in (records[:3], [*records[3:], ("a", None, 1, "undated", 1)])
    )
    merged_stats = risk.merge_statistics(
        risk.compute_risk_statistics(first).union(risk.compute_risk_statistics(second))
    )
    expected = pytest.approx(np.corrcoef(ratings, offsets)[0, 1], abs=1e-12)
    assert (
        risk.sentiment_velocity(first.union(second)).first().sentiment_velocity
        == expected
    )
    assert (
        risk.kpis_from_statistics(merged_stats).first().sentiment_velocity == expected
    )


def test_single_pass_kpis_match_join_based_kpis(spark, rules):
    edge_cases = [
        {"rating": 1, "text": "leak"},
        {"parent_asin": "unrated", "rating": nan, "timestamp": 5},
    ]
    df = make_rated_reviews(spark, mixed=[5, None, 1, nan, 2]).union(
        reviews(spark, edge_cases)
    )
    df = df.union(
        reviews(
            spark,
            [{"parent_asin": "same time", "rating": r, "timestamp": 7} for r in (1, 5)],
        )
    )
    assert_rows(
        risk.compute_risk_kpis_single_pass(tag_reviews(df, *rules)),
        risk.risk_kpis(df, tag_risk(df, *rules)),
    )


def test_rankings_break_ties_by_key_and_count_qualifying_products(spark, tagged):
    kpis = risk.risk_kpis(tagged, tagged)
    top_products = risk.top_risk_products(kpis, k=2).select(
        "rank", "parent_asin", "qualifying_products"
    )
    assert_rows(top_products, [(1, "unspecified", 4), (2, "tied", 4)])
    versions = [("Tap", nan), ("Hose", 2.0), (None, 3.0)]
    catalog = products(
        spark,
        [
            {"parent_asin": "tied", "title": title, "average_rating": r}
            for title, r in versions
        ],
    )
    result = report_actionable_risks(kpis, catalog, k=2)
    actual = result.table.select("rank", "parent_asin", "title", "average_rating")
    assert_rows(actual, [(1, "tied", "Hose", 3.0), (2, "vague", None, None)])
    assert result.report == {"qualifying": 3}


def test_half_sample_scores_match_kpis_from_stored_sample(spark, rules, tmp_path):
    reviews_df = make_rated_reviews(
        spark, **{f"p{i}": [1, 5, 2][: i % 3 + 1] for i in range(21)}
    )
    result = score_reviews(reviews_df, *rules, str(tmp_path), fraction=0.5)
    sampled_df = spark.read.parquet(str(tmp_path / "tagged"))
    assert sampled_df.count() == 21 == result.table.count()
    assert_rows(result.table, risk.risk_kpis(reviews_df, sampled_df))


def test_category_risk_scores_deduplicate_products_per_category(spark):
    listings = [
        ("a", ["Home", "Taps"]),
        ("a", ["Home", None, ""]),
        ("unreviewed", ["Home", "Fans"]),
        (None, ["Lost"]),
    ]
    catalog = table(spark, "parent_asin string, categories array<string>", listings)
    expected = [
        (1, "Home", 2, 2, 1, 0.4),
        (2, "Taps", 1, 2, 1, 0.4),
        (2, "Fans", 1, 0, 0, None),
    ]
    assert_rows(
        scorecards.category_risk_scores(
            catalog, make_rated_reviews(spark, a=[1, 5, nan])
        ),
        expected,
    )


def test_store_scorecard_counts_year_as_worse_only_if_defect_rate_is_strictly_higher(
    spark,
):
    listings = [("a", "Bad"), ("b", "Good"), ("c", "New"), ("a", "null")]
    catalog = table(spark, "parent_asin string, store string", listings)
    expected = [
        ("Bad", 1, 2, 2, 0.6, 2, 1),
        ("Good", 1, 2, 1, 0.4, 2, 0),
        ("New", 1, 0, 0, None, 0, 0),
    ]
    assert_rows(
        scorecards.store_risk_scorecard(
            catalog, make_rated_reviews(spark, a=[1, 1], b=[1, 5])
        ),
        expected,
    )


def test_alternatives_have_strictly_lower_risk_and_same_leaf_category(spark):
    listings = [*((key, ["Home", "Taps"]) for key in "abc"), ("d", ["Home", "Fans"])]
    catalog = table(spark, "parent_asin string, categories array<string>", listings)
    actual = scorecards.lower_risk_alternatives(
        catalog, make_rated_reviews(spark, a=[1], b=[5], c=[5], d=[5, 5])
    )
    assert_rows(
        actual, [("a", 1, "Taps", 0.5, "b", 0.25), ("a", 2, "Taps", 0.5, "c", 0.25)]
    )
