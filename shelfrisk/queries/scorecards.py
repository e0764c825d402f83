"""Queries that join reviews with the catalog to score categories, sellers and prices."""

from pyspark.sql import DataFrame, SparkSession

from shelfrisk.operators import prices, reviews, scorecards
from shelfrisk.operators.columns import union_by_name
from shelfrisk.plans.ingest import parse_delivered_reviews
from shelfrisk.queries.cleaning import CLEAN_REVIEWS_SQL
from shelfrisk.queries.shared_sql import (
    DELIVERED_DIMENSION,
    NUMERIC_PRICE,
    PARSED_REVIEWS,
    PRODUCTS,
    VALID_STORE_PREDICATE,
    REVIEWS,
)
from shelfrisk.sources.json_lines import parse_products
from shelfrisk.sources.tables import load_table

_RATED_REVIEWS_SQL = f"(SELECT *, year(epoch_ms(timestamp)) AS year FROM {REVIEWS} WHERE rating IS NOT NULL)"
_RISK_SCORE_SQL = """
    count(rating) AS analyzed_review_count, count(*) FILTER (rating <= 3) AS defect_count,
    (count(*) FILTER (rating <= 3) + 1) / (nullif(count(rating), 0) + 3) AS risk_score
"""


def _load_catalog_and_reviews(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "products"), load_table(
        spark, data_dir, "reviews"
    )


def category_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each category and subcategory by the smoothed negative review rate of its products.

    A product counts once per level of its category path, even if it has duplicate listings.
    """
    return scorecards.category_risk_scores(*_load_catalog_and_reviews(spark, data_dir))


CATEGORY_RISK_SCORES_SQL = f"""
    WITH members AS (
        SELECT DISTINCT parent_asin, generate_subscripts(categories, 1) AS depth, unnest(categories) AS category
        FROM products WHERE parent_asin IS NOT NULL
    )
    SELECT depth::INTEGER AS depth, category, count(DISTINCT parent_asin) AS product_count, {_RISK_SCORE_SQL}
    FROM members LEFT JOIN {_RATED_REVIEWS_SQL} USING (parent_asin) WHERE category <> '' GROUP BY ALL
"""


def store_risk_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sellers by negative review rate and count the years in which each was worse than average.

    Comparing against each year's marketplace-wide rate distinguishes consistently poor sellers from one bad year.
    """
    return scorecards.store_risk_scorecard(*_load_catalog_and_reviews(spark, data_dir))


STORE_RISK_SCORECARD_SQL = f"""
    WITH offers AS (SELECT DISTINCT store, parent_asin FROM products WHERE parent_asin IS NOT NULL AND {VALID_STORE_PREDICATE}),
    shop AS (SELECT year, count(*) FILTER (rating <= 3) / count(*) AS shop_share FROM {_RATED_REVIEWS_SQL} GROUP BY ALL),
    sold AS (SELECT * FROM offers LEFT JOIN {_RATED_REVIEWS_SQL} USING (parent_asin)),
    worse AS (
        SELECT store, count(*) AS years
        FROM (SELECT store, year, count(*) FILTER (rating <= 3) / count(*) AS share FROM sold GROUP BY ALL)
        JOIN shop USING (year) WHERE share > shop_share GROUP BY ALL
    )
    SELECT store, count(DISTINCT parent_asin) AS product_count, {_RISK_SCORE_SQL}, count(DISTINCT year) AS active_years,
           coalesce(max(years), 0) AS worse_years
    FROM sold LEFT JOIN worse USING (store) GROUP BY ALL
"""


def lower_risk_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three lower-risk alternatives for each product from the same leaf category.

    Only reviewed products are considered. Products with no strictly lower-risk alternative are omitted.
    """
    return scorecards.lower_risk_alternatives(
        *_load_catalog_and_reviews(spark, data_dir)
    )


LOWER_RISK_ALTERNATIVES_SQL = f"""
    WITH scored AS (
        SELECT parent_asin, category, {_RISK_SCORE_SQL}
        FROM (SELECT parent_asin, min(nullif(categories[-1], '')) AS category FROM products GROUP BY ALL)
        JOIN {_RATED_REVIEWS_SQL} USING (parent_asin) GROUP BY ALL
    )
    SELECT own.parent_asin,
           row_number() OVER (PARTITION BY own.parent_asin ORDER BY other.risk_score, other.parent_asin)::INTEGER rank,
           own.category, own.risk_score AS risk_probability, other.parent_asin AS alternative_parent_asin,
           other.risk_score AS alternative_risk
    FROM scored own JOIN scored other ON own.category = other.category AND other.risk_score < own.risk_score
    QUALIFY rank <= 3
"""


def risk_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed negative review rate by category and price band."""
    return scorecards.risk_by_price_band(*_load_catalog_and_reviews(spark, data_dir))


RISK_BY_PRICE_BAND_SQL = f"""
    SELECT source_category, CASE WHEN amount < 1 THEN 0 ELSE pow(10, floor(log10(amount)))::BIGINT END AS price_band,
           count(DISTINCT parent_asin) AS product_count, {_RISK_SCORE_SQL}
    FROM {_RATED_REVIEWS_SQL}
    LEFT JOIN (SELECT parent_asin, min({NUMERIC_PRICE}) AS amount FROM products GROUP BY ALL) USING (parent_asin)
    GROUP BY ALL
"""


def price_history_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's price history from the catalog and landed updates, and score each period by its reviews.

    This shows whether a price change coincided with a change in the negative review rate.
    """
    catalog, historical_reviews = _load_catalog_and_reviews(spark, data_dir)
    periods = prices.price_periods(
        catalog, parse_products(load_table(spark, data_dir, "product_lines"))
    )
    landed_reviews = parse_delivered_reviews(
        load_table(spark, data_dir, "review_lines")
    )
    return prices.score_periods(
        periods, union_by_name(historical_reviews, landed_reviews, fill_missing=True)
    )


PRICE_HISTORY_RISK_SQL = f"""
    WITH quotes AS (
        SELECT parent_asin, landed_at, arg_max(amount, line_id) AS price
        FROM (SELECT *, {NUMERIC_PRICE} AS amount FROM {DELIVERED_DIMENSION}) WHERE amount IS NOT NULL GROUP BY ALL
        UNION ALL SELECT parent_asin, NULL, min({NUMERIC_PRICE}) FROM products GROUP BY parent_asin
    ),
    changes AS (
        FROM quotes WHERE parent_asin IS NOT NULL AND price IS NOT NULL
        QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY parent_asin ORDER BY landed_at NULLS FIRST)
    ),
    periods AS (
        SELECT parent_asin, (row_number() OVER in_time)::INTEGER AS period, price, landed_at AS valid_from,
               lead(landed_at) OVER in_time AS valid_to
        FROM changes WINDOW in_time AS (PARTITION BY parent_asin ORDER BY landed_at NULLS FIRST)
    ),
    written AS (
        SELECT parent_asin, timestamp, rating FROM {REVIEWS}
        UNION ALL SELECT parent_asin, timestamp, rating FROM {PARSED_REVIEWS}
    )
    SELECT p.*, {_RISK_SCORE_SQL}
    FROM periods p LEFT JOIN written w ON w.parent_asin = p.parent_asin AND timestamp IS NOT NULL
         AND (timestamp >= epoch_us(valid_from) / 1000) IS NOT FALSE
         AND (timestamp < epoch_us(valid_to) / 1000) IS NOT FALSE
    GROUP BY ALL
"""


def catalog_review_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the catalog with reviews, reporting each product's match status and listed vs. observed rating.

    The master table drops `unlisted` products and has no KPIs for `unreviewed` ones.
    """
    return scorecards.catalog_review_coverage(
        *_load_catalog_and_reviews(spark, data_dir)
    )


CATALOG_REVIEW_COVERAGE_SQL = f"""
    SELECT parent_asin,
           CASE WHEN listings IS NULL THEN 'unlisted' WHEN n IS NULL THEN 'unreviewed' ELSE 'matched' END AS status,
           coalesce(listings, 0) AS listing_count, coalesce(n, 0) AS review_count, listed_rating, observed_rating
    FROM (SELECT parent_asin, count(*) AS listings, max(average_rating) AS listed_rating FROM {PRODUCTS} GROUP BY ALL)
    FULL JOIN (SELECT parent_asin, count(*) AS n, avg(rating) AS observed_rating FROM {REVIEWS} GROUP BY ALL)
    USING (parent_asin) WHERE parent_asin IS NOT NULL
"""


def sentiment_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned reviews by main category and sentiment, with average length and verified purchase counts."""
    catalog, raw_reviews = _load_catalog_and_reviews(spark, data_dir)
    cleaned_reviews = reviews.clean_reviews(
        raw_reviews.drop("images", "style", "source_category")
    )
    return scorecards.sentiment_by_department(catalog, cleaned_reviews)


SENTIMENT_BY_CATEGORY_SQL = f"""
    SELECT main_category, sentiment, count(*) AS review_count,
           count(*) / sum(count(*)) OVER (PARTITION BY main_category) AS share, avg(review_length) AS avg_length,
           count(*) FILTER (verified_purchase) AS verified_reviews
    FROM ({CLEAN_REVIEWS_SQL})
    LEFT JOIN (SELECT parent_asin, min(main_category) AS main_category FROM products GROUP BY ALL) USING (parent_asin)
    GROUP BY main_category, sentiment
"""


def most_helpful_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top three negative reviews by helpful votes."""
    return reviews.most_helpful_complaints(load_table(spark, data_dir, "reviews"))


MOST_HELPFUL_COMPLAINTS_SQL = """
    SELECT parent_asin,
           row_number() OVER (
               PARTITION BY parent_asin ORDER BY helpful_vote DESC, rating, timestamp, user_id, text
           )::INTEGER AS rank,
           helpful_vote, rating, timestamp, user_id, text
    FROM (SELECT DISTINCT parent_asin, helpful_vote, rating, timestamp, user_id, text FROM reviews)
    WHERE parent_asin IS NOT NULL AND helpful_vote > 0 AND rating <= 3 QUALIFY rank <= 3
"""
