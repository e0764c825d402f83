"""Profiling, distribution and chart queries for the review history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc

from shelfrisk.functions.ratings import is_helpful
from shelfrisk.functions.text import text_length
from shelfrisk.operators import charts, distributions, profiling, ranking
from shelfrisk.operators.columns import nans_to_nulls
from shelfrisk.operators.quantiles import approximate_quartiles
from shelfrisk.plans.result import finish_job
from shelfrisk.queries.shared_sql import REVIEWS
from shelfrisk.schemas import REVIEW_SCHEMA
from shelfrisk.sources.tables import load_table


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "reviews")


def _load_reviews_with_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return nans_to_nulls(_reviews(spark, data_dir)).withColumn(
        "review_length", text_length("text")
    )


def review_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, invalid rating and helpful review counts, time range and vote-rating correlation per category."""
    reviews = _reviews(spark, data_dir)
    audit = profiling.audit_reviews(reviews, ["source_category"])
    return finish_job(
        "review profile",
        audit,
        column_count=len(reviews.columns),
        columns=dict(reviews.dtypes),
    ).table


REVIEW_PROFILE_REPORT_SQL = f"""
    SELECT source_category, count(*) AS row_count, count(*) FILTER (rating < 1 OR rating > 5) AS invalid_ratings,
           count(*) FILTER (helpful_vote > 0) AS helpful_reviews,
           epoch_ms(min(timestamp)) AS first_review_at, epoch_ms(max(timestamp)) AS last_review_at,
           nullif(corr(helpful_vote, rating), 'NaN') AS vote_rating_correlation
    FROM {REVIEWS} GROUP BY ALL
"""


def review_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, non-null and missing (null or NaN) values in each review column.

    Blank strings, the literal string `null` and empty arrays do not count as missing.
    """
    return profiling.profile_missing_values(_reviews(spark, data_dir))


REVIEW_MISSING_VALUES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count,
           count(*) - count("{name}") AS null_count, count("{name}") AS non_null_count,
           count(*) - (SELECT count("{name}") FROM {REVIEWS}) AS missing_count,
           100 * (count(*) - (SELECT count("{name}") FROM {REVIEWS})) / nullif(count(*), 0) AS missing_percent
    FROM reviews
    """
    for name, data_type in [
        *((f.name, f.dataType.simpleString()) for f in REVIEW_SCHEMA),
        ("source_category", "string"),
    ]
)


def review_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min and max of ratings, helpful votes and review lengths."""
    return profiling.describe_columns(
        _load_reviews_with_length(spark, data_dir),
        ["rating", "helpful_vote", "review_length"],
    )


REVIEW_NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"""
    SELECT '{measure}' AS measure, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS stddev,
           min(x) AS min_value, max(x) AS max_value
    FROM (SELECT CAST({expr} AS DOUBLE) AS x FROM {REVIEWS})
    """
    for measure, expr in {
        "rating": "rating",
        "helpful_vote": "helpful_vote",
        "review_length": "length(text)",
    }.items()
)


def newest_reviews_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent reviews."""
    detail_columns = ("user_id", "asin", "title", "text")
    reviews = _reviews(spark, data_dir).select("timestamp", *detail_columns)
    return ranking.preview(
        reviews, 20, [desc("timestamp"), *map(asc_nulls_last, detail_columns)]
    )


NEWEST_REVIEWS_PREVIEW_SQL = """
    SELECT row_number() OVER (ORDER BY timestamp DESC, user_id, asin, title, text)::INTEGER AS rank,
           timestamp, user_id, asin, title, text
    FROM reviews QUALIFY rank <= 20
"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of reviews per star rating within each category."""
    group_columns = ["source_category"]
    counts = distributions.value_distribution(
        _reviews(spark, data_dir), "rating", group_columns, "review_count"
    )
    return counts.select("*", distributions.share_within("review_count", group_columns))


RATING_DISTRIBUTION_SQL = f"""
    SELECT source_category, rating, count(*) AS review_count,
           count(*) / sum(count(*)) OVER (PARTITION BY source_category) AS share
    FROM {REVIEWS} GROUP BY source_category, rating
"""


def helpful_vote_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by number of helpful votes, for reviews with at least one vote."""
    return distributions.helpful_vote_distribution(_reviews(spark, data_dir))


HELPFUL_VOTE_DISTRIBUTION_SQL = """
    SELECT helpful_vote, count(*) AS review_count FROM reviews WHERE helpful_vote > 0 GROUP BY ALL
"""


def rating_by_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by star rating and verified purchase status."""
    return distributions.rating_by_verified(_reviews(spark, data_dir))


RATING_BY_VERIFIED_SQL = f"SELECT verified_purchase, rating, count(*) AS review_count FROM {REVIEWS} GROUP BY ALL"


def rating_verified_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot review counts by verified purchase status and star rating for a heat map."""
    return distributions.rating_verified_pivot(_reviews(spark, data_dir))


RATING_VERIFIED_PIVOT_SQL = f"""
    SELECT verified_purchase,
           {", ".join(f"nullif(count(*) FILTER (rating = {stars}), 0) AS rating_{stars}" for stars in range(1, 6))},
           nullif(count(*) FILTER (rating NOT IN (1, 2, 3, 4, 5)), 0) AS rating_other,
           nullif(count(*) FILTER (rating IS NULL), 0) AS rating_missing, count(*) AS review_count
    FROM {REVIEWS} GROUP BY ALL
"""


def yearly_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review count and mean rating per category and year.

    A falling mean is an early sign of declining quality. Years are in UTC; undated reviews have a null year.
    """
    return distributions.yearly_rating(_reviews(spark, data_dir), ["source_category"])


YEARLY_REVIEW_TREND_SQL = f"""
    SELECT source_category, year(epoch_ms(timestamp))::INTEGER AS review_year, count(*) AS review_count,
           avg(rating) AS avg_rating
    FROM {REVIEWS} GROUP BY ALL
"""


def review_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of review lengths."""
    bins = charts.histogram(_reviews(spark, data_dir), text_length("text"), 50)
    return bins.withColumnRenamed("count", "review_count")


REVIEW_LENGTH_HISTOGRAM_SQL = """
    WITH bounds AS (SELECT min(length(text)) AS lo, max(length(text)) - lo AS span FROM reviews HAVING lo IS NOT NULL),
    filled AS (
        SELECT least(coalesce(50 * (length(text) - lo) // nullif(span, 0), 0), 49) AS bin, count(*) AS n
        FROM reviews, bounds WHERE text IS NOT NULL GROUP BY ALL
    )
    SELECT bin::INTEGER AS bin, lo + bin * span / 50 AS bin_start, lo + (bin + 1) * span / 50 AS bin_end,
           coalesce(n, 0) AS review_count
    FROM (SELECT *, unnest(range(50)) AS bin FROM bounds) LEFT JOIN filled USING (bin)
"""


def rating_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Gaussian kernel density estimate of all ratings at 200 points."""
    return charts.density_curve(_reviews(spark, data_dir), "rating")


RATING_DENSITY_CURVE_SQL = f"""
    WITH shape AS (
        SELECT stddev_samp(rating) * pow(count(rating), -0.2) AS h, min(rating) AS lo, max(rating) AS hi
        FROM {REVIEWS} HAVING lo < hi
    ),
    grid AS (SELECT point, h, lo - 3 * h + point * (hi - lo + 6 * h) / 199 AS x FROM shape, range(200) t(point))
    SELECT point::INTEGER AS point, x, avg(exp(-0.5 * pow((x - rating) / h, 2)) / (h * sqrt(2 * pi()))) AS density
    FROM grid, {REVIEWS} GROUP BY ALL
"""


def length_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean review length per star rating."""
    return distributions.length_by_rating(_reviews(spark, data_dir))


LENGTH_BY_RATING_SQL = (
    f"SELECT rating, avg(length(text)) AS avg_length FROM {REVIEWS} GROUP BY ALL"
)


def length_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of review length per star rating."""
    stats = charts.box_stats(
        _load_reviews_with_length(spark, data_dir), "review_length", ["rating"]
    )
    return stats.withColumnsRenamed({"count": "review_count", "mean": "avg_length"})


LENGTH_BOX_STATS_SQL = f"""
    WITH lengths AS (SELECT rating, length(text)::INTEGER AS x FROM {REVIEWS} WHERE text IS NOT NULL),
    boxed AS (
        SELECT *, x BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
        FROM (SELECT *, quantile_cont(x::DOUBLE, [0.25, 0.5, 0.75]) OVER (PARTITION BY rating) AS q FROM lengths)
    )
    SELECT rating, count(*) AS review_count, avg(x) AS avg_length, q[1] AS q1, q[2] AS median, q[3] AS q3,
           min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
           count(*) FILTER (NOT inside) AS outlier_count
    FROM boxed GROUP BY ALL
"""


def approx_length_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of review length per category and rating.

    Each estimate is an observed length with a relative rank error of at most 0.0001. Requires a single scan.
    """
    group_columns = ["source_category", "rating"]
    quartiles = approximate_quartiles(
        _load_reviews_with_length(spark, data_dir), "review_length", group_columns
    )
    return quartiles.withColumnRenamed("value_count", "review_count")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of users, products and variations per category and overall.

    Estimates are accurate to about 1%. The row with a null category covers the whole table.
    """
    columns_by_alias = {
        "reviewer_count": "user_id",
        "product_count": "parent_asin",
        "variation_count": "asin",
    }
    estimates = profiling.approximate_distinct_counts(
        _reviews(spark, data_dir), columns_by_alias, "source_category"
    )
    return estimates.withColumnRenamed("row_count", "review_count")


def votes_rating_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scatter plot points of helpful votes against rating, for reviews with at least one vote."""
    points = charts.scatter_points(
        _reviews(spark, data_dir).filter(is_helpful()), "rating", "helpful_vote"
    )
    return points.withColumnRenamed("count", "review_count")


VOTES_RATING_SCATTER_SQL = f"""
    SELECT rating, helpful_vote, count(*) AS review_count FROM {REVIEWS}
    WHERE helpful_vote > 0 AND rating IS NOT NULL GROUP BY ALL
"""


def most_reviewed_variations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten variations by review count in each category."""
    return ranking.top_values(
        _reviews(spark, data_dir),
        "asin",
        by=["source_category"],
        count_col="review_count",
    )


MOST_REVIEWED_VARIATIONS_SQL = """
    SELECT source_category, row_number() OVER (PARTITION BY source_category ORDER BY count(*) DESC, asin)::INTEGER rank,
           asin, count(*) AS review_count
    FROM reviews GROUP BY source_category, asin QUALIFY rank <= 10
"""


def top_rated_variations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten variations by mean rating in each category, among those with at least 50 reviews."""
    return ranking.top_rated_products(_reviews(spark, data_dir), by=["source_category"])


TOP_RATED_VARIATIONS_SQL = f"""
    SELECT source_category,
           row_number() OVER (PARTITION BY source_category ORDER BY avg(rating) DESC, asin)::INTEGER AS rank,
           asin, count(*) AS total_reviews, avg(rating) AS avg_rating
    FROM {REVIEWS} GROUP BY source_category, asin HAVING count(*) >= 50 QUALIFY rank <= 10
"""
