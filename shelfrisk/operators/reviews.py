"""Clean reviews, normalise their text and aggregate them into KPIs per product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    stddev_samp,
    when,
)

from shelfrisk.functions.dates import review_date
from shelfrisk.functions.numbers import nan_to_null
from shelfrisk.functions.ratings import is_helpful, is_negative, sentiment
from shelfrisk.functions.text import (
    clean_key,
    normalize_for_topics,
    review_text,
    text_length,
)
from shelfrisk.operators.columns import cast_columns, compute_once, nans_to_nulls
from shelfrisk.operators.duplicates import dedup_by_keys, descending_tiebreakers
from shelfrisk.operators.filters import (
    filter_nonblank,
    filter_rating_in,
    filter_valid_ratings,
)
from shelfrisk.operators.ranking import top_k
from shelfrisk.operators.sampling import sample_n
from shelfrisk.schemas import DEFAULT_SEED

REVIEW_KEY = ("user_id", "asin", "timestamp")

_DEDUP_ORDER_COLUMNS = (
    "helpful_vote",
    "rating",
    "text",
    "title",
    "parent_asin",
    "verified_purchase",
)
_TRAINING_METADATA_COLUMNS = ("rating", "asin", "parent_asin", "timestamp")


def flag_helpful(reviews: DataFrame) -> DataFrame:
    """Add `has_helpful_vote`: 1 if the review has at least one helpful vote, otherwise 0."""
    return reviews.withColumn("has_helpful_vote", when(is_helpful(), 1).otherwise(0))


def label_sentiment(reviews: DataFrame) -> DataFrame:
    """Add a `sentiment` label derived from the rating."""
    return reviews.withColumn("sentiment", sentiment())


def review_kpis(reviews: DataFrame) -> DataFrame:
    """Compute volume, mean rating, rating volatility, and verified and helpful counts per product from raw reviews.

    This is a single aggregation, so it also supports streaming DataFrames.
    """
    rating = nan_to_null("rating")
    is_verified = col("verified_purchase")
    return (
        flag_helpful(reviews)
        .groupBy("parent_asin")
        .agg(
            count("*").alias("total_reviews"),
            F.round(avg(rating), 2).alias("avg_rating"),
            F.round(stddev_samp(rating), 2).alias("rating_volatility"),
            count_if(is_verified).alias("verified_reviews"),
            count_if(~is_verified).alias("unverified_reviews"),
            F.sum("has_helpful_vote").alias("reviews_with_helpful_votes"),
        )
    )


def dedup_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews on `REVIEW_KEY`, preferring the most helpful votes, then the highest rating."""
    order_by = [
        *map(desc, _DEDUP_ORDER_COLUMNS),
        *descending_tiebreakers(reviews, REVIEW_KEY + _DEDUP_ORDER_COLUMNS),
    ]
    return dedup_by_keys(nans_to_nulls(reviews), REVIEW_KEY, order_by)


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews, then drop invalid ratings and add `review_date`, `review_length` and `sentiment`."""
    valid = filter_valid_ratings(dedup_reviews(reviews))
    return label_sentiment(
        valid.withColumns(
            {"review_date": review_date(), "review_length": text_length("text")}
        )
    )


def with_final_text(reviews: DataFrame) -> DataFrame:
    """Add `final_text`, the normalised title and body, unless the column already exists."""
    if "final_text" in reviews.columns:
        return reviews
    return reviews.withColumn("final_text", normalize_for_topics(review_text()))


def curate_reviews(reviews: DataFrame) -> DataFrame:
    """Prepare the columns needed for topic training and risk tagging, keeping all rows."""
    curated = with_final_text(nans_to_nulls(reviews))
    return curated.select(
        "source_category", "parent_asin", "asin", "timestamp", "rating", "final_text"
    )


def low_rating_corpus(reviews: DataFrame) -> DataFrame:
    """Return the rating, normalised body and product key of one-, two- and three-star reviews with non-blank text."""
    low_rated = filter_rating_in(cast_columns(reviews, {"rating": "double"}))
    cleaned = compute_once(low_rated, "text", normalize_for_topics("text"))
    return filter_nonblank(cleaned, "text").select(
        "rating", "text", clean_key("parent_asin").alias("parent_asin")
    )


def risk_training_sample(
    reviews: DataFrame,
    n: int,
    seed: int = DEFAULT_SEED,
    by: Sequence[str] = ("source_category",),
) -> DataFrame:
    """Sample up to `n` negative reviews per group, with a random `draw_order`. Only sampled texts are normalised."""
    text_cols = ["final_text"] if "final_text" in reviews.columns else ["title", "text"]
    negative = reviews.filter(is_negative()).select(
        *by, *text_cols, *_TRAINING_METADATA_COLUMNS
    )
    return with_final_text(sample_n(negative, n, by, seed)).select(
        *by, "draw_order", "final_text", *_TRAINING_METADATA_COLUMNS
    )


def most_helpful_complaints(reviews: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` distinct negative reviews per product by helpful votes, excluding those with no votes."""
    detail_cols = ("rating", "timestamp", "user_id", "text")
    complaints = reviews.filter(isnotnull("parent_asin") & is_helpful() & is_negative())
    deduplicated = complaints.select(
        "parent_asin", "helpful_vote", *detail_cols
    ).distinct()
    return top_k(
        deduplicated,
        k,
        [desc("helpful_vote"), *map(asc_nulls_last, detail_cols)],
        ["parent_asin"],
    )
