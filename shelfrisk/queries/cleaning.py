"""Queries for duplicate detection, cleaning and sampling of reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import map_keys

from shelfrisk.functions.nested import array_length
from shelfrisk.operators.columns import nans_to_nulls, reorder_columns
from shelfrisk.operators.duplicates import (
    dedup_rows,
    duplicate_keys,
    duplicate_stats,
    find_duplicate_candidates,
)
from shelfrisk.operators.reviews import REVIEW_KEY
from shelfrisk.operators.sampling import sample_bernoulli, sample_fraction
from shelfrisk.plans.reviews import export_clean_reviews, store_training_sample
from shelfrisk.queries.shared_sql import REVIEWS
from shelfrisk.sources.tables import load_table
from shelfrisk.sources.workspace import new_scratch_path

_SAMPLED_COLUMNS = (
    "source_category",
    "parent_asin",
    "asin",
    "user_id",
    "timestamp",
    "rating",
    "title",
    "text",
)

_IDENTICAL_REVIEWS = """(
    SELECT *, count(*) AS copies FROM (SELECT * REPLACE (list_sort(map_entries(style)) AS style) FROM reviews)
    GROUP BY ALL
)"""


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export deduplicated reviews with valid ratings, adding date, length and sentiment columns.

    Deduplication keeps the most helpful row per user, variation and timestamp. Ratings are validated afterwards,
    so a review is dropped entirely if the retained row has an out-of-range rating.
    """
    result = export_clean_reviews(
        load_table(spark, data_dir, "reviews"), new_scratch_path(spark, "clean_reviews")
    )
    return reorder_columns(
        result.table.drop("images", "style", "source_category"), REVIEW_KEY
    )


CLEAN_REVIEWS_SQL = f"""
    SELECT user_id, asin, timestamp, parent_asin, rating, title, text, helpful_vote, verified_purchase,
           epoch_ms(timestamp)::DATE AS review_date, length(text)::INTEGER AS review_length,
           CASE WHEN rating >= 4 THEN 'Positive' WHEN rating = 3 THEN 'Neutral' ELSE 'Negative' END AS sentiment
    FROM {REVIEWS}
    QUALIFY rating BETWEEN 1 AND 5 AND 1 = row_number() OVER (
        PARTITION BY user_id, asin, timestamp
        ORDER BY helpful_vote DESC, rating DESC, text DESC, title DESC, parent_asin DESC, verified_purchase DESC
    )
"""


def review_duplicate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate reviews per category.

    Three identical rows count as three `duplicated_rows` and two `surplus_rows` (those deduplication would remove).
    """
    return duplicate_stats(load_table(spark, data_dir, "reviews"), ["source_category"])


REVIEW_DUPLICATE_STATS_SQL = f"""
    SELECT source_category, sum(copies)::BIGINT AS total_rows, count(*) AS distinct_rows,
           total_rows - distinct_rows AS surplus_rows, 100 * surplus_rows / total_rows AS surplus_percent,
           coalesce(sum(copies) FILTER (copies > 1), 0)::BIGINT AS duplicated_rows
    FROM {_IDENTICAL_REVIEWS} GROUP BY source_category
"""


def repeat_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who reviewed the same variation more than once, with counts of duplicate timestamps.

    Identical timestamps suggest a faulty delivery, while different timestamps suggest a genuine repeat review.
    """
    keys = ["user_id", "asin"]
    duplicates = duplicate_keys(
        find_duplicate_candidates(
            load_table(spark, data_dir, "reviews").select(*REVIEW_KEY), keys
        ),
        keys,
    )
    return duplicates.withColumnsRenamed(
        {
            "row_count": "review_count",
            "distinct_versions": "distinct_times",
            "repeated_versions": "repeated_times",
            "max_copies": "max_same_time",
        }
    )


REPEAT_REVIEWERS_SQL = """
    SELECT user_id, asin, sum(n)::BIGINT AS review_count, count(*) AS distinct_times,
           count(*) FILTER (n > 1) AS repeated_times, max(n) AS max_same_time
    FROM (SELECT user_id, asin, timestamp, count(*) AS n FROM reviews GROUP BY ALL)
    GROUP BY ALL HAVING sum(n) > 1
"""


def dedup_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews on all columns, including arrays and maps, and count the copies of each row."""
    deduplicated = nans_to_nulls(
        dedup_rows(load_table(spark, data_dir, "reviews"), "copies")
    )
    scalar_columns = deduplicated.drop(
        "source_category", "images", "style", "copies"
    ).columns
    return deduplicated.select(
        "source_category",
        *scalar_columns,
        array_length("images").alias("image_count"),
        array_length(map_keys("style")).alias("style_count"),
        "copies",
    )


DEDUP_REVIEW_ROWS_SQL = f"""
    SELECT source_category, parent_asin, asin, user_id, timestamp, if(isnan(rating), NULL, rating) AS rating, title,
           text, helpful_vote, verified_purchase, len(images)::INTEGER AS image_count,
           len(style)::INTEGER AS style_count, copies
    FROM {_IDENTICAL_REVIEWS}
"""


def _load_sampling_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return nans_to_nulls(
        load_table(spark, data_dir, "reviews").select(*_SAMPLED_COLUMNS)
    )


def bernoulli_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic Bernoulli sample of reviews with inclusion probability 0.1.

    Intended for charts and exploration. Duplicate rows are sampled independently, and the result does not
    depend on row order or partitioning.
    """
    return sample_bernoulli(_load_sampling_input(spark, data_dir), fraction=0.1)


def exact_half_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of exactly half the reviews.

    The sample size is rounded down. All rows, including duplicates, are equally likely to be selected.
    """
    return sample_fraction(_load_sampling_input(spark, data_dir), fraction=0.5)


def risk_training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a randomly ordered sample of up to 200,000 negative reviews per category for topic model training.

    `draw_order` is random, so the first N rows of a category form an unbiased subsample.
    """
    return store_training_sample(
        load_table(spark, data_dir, "reviews"),
        new_scratch_path(spark, "training_sample"),
    ).table
