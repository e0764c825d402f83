"""Test built-in queries against hand-computed rows on a small synthetic dataset with ties, nulls, NaN and duplicates."""

from math import nan

import pytest

from shelfrisk.queries.index import all_queries
from tests import builders
from tests.builders import DAY_MS
from tests.support import assert_rows

NEXT_YEAR = 365 * DAY_MS
NANOSECONDS = 1_700_000_000 * 10**9
DATE_KEY = "Date First Available"

REVIEW_FIELDS = "parent_asin user_id timestamp rating text helpful_vote verified_purchase source_category".split()
REVIEWS = [
    ("a", "ann", 1, 1, "very leak", 5, True, "Tools"),
    ("a", "ann", 1, 1, "very leak", 5, True, "Tools"),
    ("a", "bo", NEXT_YEAR - 1, 2, "loud", 5, False, "Tools"),
    ("a", "cy", None, 2, "muy muy loud", 5, None, "Tools"),
    ("a", "di", NEXT_YEAR, 3, "tight", 1, True, "Tools"),
    ("a ", "ed", NEXT_YEAR, 0, " ", None, True, "Tools"),
    ("b", "flo", NEXT_YEAR, nan, "Muy muy loud!", 9, True, "Tools"),
    ("b", "gus", NANOSECONDS, 3.5, None, -1, False, "Tools"),
    (None, None, NEXT_YEAR, 1, "gut leak", 2, True, "Toys"),
]
LISTING_FIELDS = "parent_asin main_category average_rating rating_number price store categories details".split()
LISTINGS = [
    (
        "a",
        "Home",
        4.0,
        10,
        " $1,000.00",
        "",
        ["Taps", "Taps", None],
        {"Brand": "", DATE_KEY: "June 9, 2016"},
    ),
    ("a", "Bath", nan, 1, "100", None, ["Taps"], {"brand": None, DATE_KEY: "20160"}),
    ("b", None, 4.0, None, "from 9.99", "Acme", ["Fans"], {}),
    ("c", "Home", 4.0, 2, "0", "Acme", [], {"Brand": "", DATE_KEY: "2016-06-09"}),
    (None, "Lost", None, 3, "-", None, ["Unrated"], None),
]

EXPECTED = {
    "risk_by_price_band": [
        ("Tools", 100, 1, 5, 5, 0.75),
        ("Tools", None, 2, 2, 1, 0.4),
        ("Toys", None, 0, 1, 1, 0.5),
    ],
    "catalog_review_coverage": [
        ("a", "matched", 2, 5, 4.0, 1.8),
        ("a ", "unlisted", 0, 1, None, 0.0),
        ("b", "matched", 1, 2, 4.0, 3.5),
        ("c", "unreviewed", 1, 0, 4.0, None),
    ],
    "sentiment_by_category": [
        ("Bath", "Negative", 3, 0.75, 25 / 3, 1),
        ("Bath", "Neutral", 1, 0.25, 5.0, 1),
        (None, "Negative", 2, 1.0, 8.0, 1),
    ],
    "most_helpful_complaints": [
        ("a", 1, 5, 1.0, 1, "ann", "very leak"),
        ("a", 2, 5, 2.0, NEXT_YEAR - 1, "bo", "loud"),
        ("a", 3, 5, 2.0, None, "cy", "muy muy loud"),
    ],
    "risk_drivers_by_category": [
        ("Tools", "Leak", 2, 1 / 3, 1, 10),
        ("Tools", "Noise", 2, 1 / 3, 1, 10),
        ("Tools", "General Risk", 2, 1 / 3, 2, 1),
        ("Toys", "Leak", 1, 1.0, 0, 2),
    ],
    "product_complaint_drivers": [("a", 5, "Leak", 2, 0.4), ("a ", 1, None, 0, 0.0)],
    "detail_key_census": [
        ("Brand", 2, 1, 2, 3),
        ("brand", 1, 0, 2, 3),
        (DATE_KEY, 3, 3, 1, 3),
    ],
    "product_profile_report": [("Tools", 5, 3, 4, 3, 3, 3)],
    "rating_verified_pivot": [
        (True, 3, None, 1, None, None, 1, 1, 6),
        (False, None, 1, None, None, None, 1, None, 2),
        (None, None, 1, None, None, None, None, None, 1),
    ],
    "price_by_rating": [(4.0, 3, 2, 500.0), (None, 2, 1, 100.0)],
    "category_rating_stats": [
        (1, "Fans", 4.0, None),
        (2, "Taps", 4.0, 21),
        (3, None, 4.0, 10),
        (4, "Unrated", None, 3),
    ],
    "yearly_review_trend": [
        ("Tools", 1970, 3, 4 / 3),
        ("Tools", 1971, 3, 1.5),
        ("Tools", None, 2, 2.75),
        ("Toys", 1971, 1, 1.0),
    ],
    "products_per_year": [("Tools", 2016, 2), ("Tools", None, 3)],
    "cleaning_stage_counts": [
        *(
            ("clean_reviews", *stage)
            for stage in {"raw": 9, "deduplicated": 8, "valid_rating": 6}.items()
        ),
        *(
            ("prepare_review_text", *stage)
            for stage in {"raw": 9, "deduplicated": 8, "nonblank": 6}.items()
        ),
        *(
            ("prepare_review_text", *stage)
            for stage in {"merged": 4, "english": 1}.items()
        ),
    ],
    "translation_worklist": [
        ("muy muy loud", "es", 2, 3, 1),
        ("gut leak", "de", 1, 2, 1),
    ],
    "newest_reviews_preview": [
        (rank, REVIEWS[index][2], REVIEWS[index][1], None, None, REVIEWS[index][4])
        for rank, index in enumerate([7, 4, 5, 6, 8, 2, 0, 1, 3], start=1)
    ],
    "rating_distribution": [
        *(("Tools", rating, 2, 0.25) for rating in (1.0, 2.0)),
        *(("Tools", rating, 1, 0.125) for rating in (0.0, 3.0, 3.5, None)),
        ("Toys", 1.0, 1, 1.0),
    ],
    "helpful_vote_distribution": [(1, 1), (2, 1), (5, 4), (9, 1)],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("shop")
    tables = {
        "reviews": builders.reviews(
            spark, (dict(zip(REVIEW_FIELDS, row)) for row in REVIEWS)
        ),
        "products": builders.products(
            spark, (dict(zip(LISTING_FIELDS, row)) for row in LISTINGS)
        ),
        "topic_keywords": builders.make_keywords(spark),
        "topic_labels": builders.labels(spark),
        "glossary": builders.glossary(spark),
    }
    for name, df in tables.items():
        df.write.parquet(f"{dataset_dir}/{name}.parquet")
    return str(dataset_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, shop, name):
    assert_rows(all_queries()[name].run(spark, shop), EXPECTED[name])
