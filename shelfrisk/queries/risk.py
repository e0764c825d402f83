"""Queries that tag reviews, score and forecast product risk, and build the master table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfrisk.learning.topic_model import load_topic_model
from shelfrisk.operators import risk, scorecards
from shelfrisk.operators.products import product_dimension
from shelfrisk.operators.reviews import review_kpis
from shelfrisk.operators.tagging import (
    TopicAssigner,
    make_keyword_assigner,
    tag_negative_reviews,
    tag_reviews,
)
from shelfrisk.plans.master import MasterPaths, rebuild_master
from shelfrisk.plans.refresh import refresh_risk
from shelfrisk.plans.risk import (
    export_risk_kpis,
    forecast_review_risk,
    report_actionable_risks,
    score_reviews,
    store_tagged_reviews,
)
from shelfrisk.plans.topics import train_topic_model
from shelfrisk.queries import shared_sql
from shelfrisk.queries.shared_sql import CATALOG_DIMENSION, PRODUCTS, REVIEWS
from shelfrisk.sources.files import write_parquet
from shelfrisk.sources.landing import write_lines
from shelfrisk.sources.tables import load_repartitioned, load_table
from shelfrisk.sources.workspace import materialize, new_scratch_path, unique_name

FORECAST_CUTOFF = datetime(2023, 1, 1, tzinfo=UTC)

_TAGGED_REVIEWS_SQL = shared_sql.tagged(REVIEWS)


def load_tagging_rules(
    spark: SparkSession, data_dir: str
) -> tuple[TopicAssigner, DataFrame]:
    """Load the keyword-based topic assigner and the topic labels."""
    return make_keyword_assigner(
        load_table(spark, data_dir, "topic_keywords")
    ), load_table(spark, data_dir, "topic_labels")


def _load_tagged_negative_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_negative_reviews(
        load_repartitioned(spark, data_dir, "reviews"),
        *load_tagging_rules(spark, data_dir),
    )


def _compute_risk_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = load_repartitioned(spark, data_dir, "reviews")
    return risk.compute_risk_kpis_single_pass(
        tag_reviews(reviews, *load_tagging_rules(spark, data_dir))
    )


def tag_review_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each rated review with a complaint topic, risk label and high-risk flag, and write the result.

    Reviews above three stars are marked safe without analysing their text. The rest count as defects and get the
    topic with the highest total keyword weight. With no keyword match or topic label, the label is `General Risk`.
    """
    reviews = load_repartitioned(spark, data_dir, "reviews")
    return store_tagged_reviews(
        reviews, *load_tagging_rules(spark, data_dir), new_scratch_path(spark, "tagged")
    ).table


TAG_REVIEW_RISK_SQL = f"""
    SELECT parent_asin, asin, user_id, timestamp, rating, predicted_topic, risk_category, is_high_risk FROM {_TAGGED_REVIEWS_SQL}
"""


def product_risk_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five risk KPIs for every product that appears in the reviews.

    Products with no rated reviews and the null key get zeros and the label `Low Risk / No Defects`. That label
    also applies when all of a product's reviews are tagged `General Risk`, regardless of its defect count.
    """
    return export_risk_kpis(
        _compute_risk_kpis(spark, data_dir), new_scratch_path(spark, "risk_kpis")
    ).table


PRODUCT_RISK_KPIS_SQL = shared_sql.risk_kpis(REVIEWS)


def half_sample_risk_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk KPIs for every reviewed product from a 50% random sample of reviews.

    Sampling halves the cost of tagging. Counts reflect the sample and are not extrapolated.
    """
    reviews = load_table(spark, data_dir, "reviews")
    scratch_dir = new_scratch_path(spark, "sampled_risk")
    return score_reviews(
        reviews, *load_tagging_rules(spark, data_dir), scratch_dir, fraction=0.5
    ).table


def learned_risk_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a topic model, then use it to compute risk KPIs from a 50% sample of reviews.

    No keywords are required; risk drivers are named after the terms of the learned topics.
    """
    reviews = load_table(spark, data_dir, "reviews")
    scratch_dir = new_scratch_path(spark, "learned_risk")
    train_topic_model(
        reviews, load_table(spark, data_dir, "stop_words"), f"{scratch_dir}/model"
    )
    model = load_topic_model(spark, f"{scratch_dir}/model")
    return score_reviews(
        reviews, model.assigner(), model.labels(), scratch_dir, fraction=0.5
    ).table


def master_table_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product dimension and both KPI tables, then rebuild the master table from them.

    Every listing is preserved, including duplicate and null keys. All nine KPIs are null for unreviewed listings.
    """
    base_dir = new_scratch_path(spark, "reporting")
    paths = MasterPaths(
        f"{base_dir}/dimension",
        f"{base_dir}/review_kpis",
        f"{base_dir}/risk_kpis",
        f"{base_dir}/master",
    )
    write_parquet(
        product_dimension(load_table(spark, data_dir, "products")), paths.dimension
    )
    write_parquet(
        review_kpis(load_table(spark, data_dir, "reviews")), paths.review_kpis
    )
    write_parquet(_compute_risk_kpis(spark, data_dir), paths.risk_kpis)
    return rebuild_master(
        spark, paths, table_prefix=f"{unique_name('reporting')}_"
    ).table


MASTER_TABLE_REBUILD_SQL = f"""
    SELECT parent_asin, main_category, category, brand, manufacturer, date_first_available, store, price,
           average_rating AS product_avg_rating, rating_number, total_reviews, rating_volatility, verified_reviews,
           unverified_reviews, reviews_with_helpful_votes, risk_probability, dominant_risk_driver, defect_count,
           sentiment_velocity
    FROM {CATALOG_DIMENSION}
    LEFT JOIN ({shared_sql.review_kpis(REVIEWS)}) USING (parent_asin)
    LEFT JOIN ({PRODUCT_RISK_KPIS_SQL}) USING (parent_asin)
"""


def full_risk_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the landed JSON lines, from raw files through topic discovery to the master table.

    Each stage writes its output, and the master table is replaced only after all stages succeed.
    """
    base_dir = new_scratch_path(spark, "risk_refresh")
    write_lines(
        load_repartitioned(spark, data_dir, "review_lines"), f"{base_dir}/review"
    )
    write_lines(load_table(spark, data_dir, "product_lines"), f"{base_dir}/meta")
    stop_words = load_table(spark, data_dir, "stop_words")
    return refresh_risk(
        spark,
        f"{base_dir}/review",
        f"{base_dir}/meta",
        f"{base_dir}/output",
        stop_words,
    ).table


def predict_review_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each catalog product's probability of a negative review from 2023 on, training on earlier data.

    Products without reviews are scored from their store, brand, category and price.
    """
    products = load_table(spark, data_dir, "products")
    reviews = load_table(spark, data_dir, "reviews")
    return forecast_review_risk(
        products, reviews, FORECAST_CUTOFF, new_scratch_path(spark, "risk_forecast")
    ).table


def top_risk_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by smoothed risk among those with defects.

    Smoothing prevents a product with one negative review from outranking one with hundreds.
    """
    return risk.top_risk_products(materialize(_compute_risk_kpis(spark, data_dir)))


TOP_RISK_PRODUCTS_SQL = f"""
    SELECT row_number() OVER (ORDER BY risk_probability DESC, parent_asin)::INTEGER AS rank, parent_asin,
           risk_probability, dominant_risk_driver, sentiment_velocity, defect_count, analyzed_review_count,
           count(*) OVER () AS qualifying_products
    FROM ({PRODUCT_RISK_KPIS_SQL}) WHERE defect_count > 0 QUALIFY rank <= 20
"""


def top_actionable_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 riskiest products with a non-generic risk driver, including title and catalog rating."""
    return report_actionable_risks(
        _compute_risk_kpis(spark, data_dir), load_table(spark, data_dir, "products")
    ).table


TOP_ACTIONABLE_RISKS_SQL = f"""
    SELECT row_number() OVER (ORDER BY risk_probability DESC, parent_asin)::INTEGER AS rank, parent_asin, title,
           average_rating, risk_probability, dominant_risk_driver, sentiment_velocity, defect_count,
           analyzed_review_count
    FROM ({PRODUCT_RISK_KPIS_SQL}) LEFT JOIN (
        SELECT parent_asin, min(title) AS title, max(average_rating) AS average_rating FROM {PRODUCTS} GROUP BY ALL
    ) USING (parent_asin)
    WHERE defect_count > 0 AND dominant_risk_driver NOT IN ('General Risk', 'General/Unspecified Risk')
    QUALIFY rank <= 20
"""


def product_complaint_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's most frequent non-generic complaint, even when most of its reviews are positive.

    The dominant risk driver of a highly rated product is `Safe/No Risk`, which a manufacturer cannot act on.
    """
    return risk.complaint_drivers(_load_tagged_negative_reviews(spark, data_dir))


PRODUCT_COMPLAINT_DRIVERS_SQL = f"""
    WITH per_label AS (
        SELECT parent_asin, nullif(risk_category, 'General Risk') AS label, count(*) AS n FROM {_TAGGED_REVIEWS_SQL}
        WHERE is_high_risk = 1 AND parent_asin IS NOT NULL GROUP BY ALL
    )
    SELECT parent_asin, sum(n)::BIGINT AS defect_count,
           first(label ORDER BY n DESC, label) FILTER (label IS NOT NULL) AS complaint_driver,
           coalesce(max(n) FILTER (label IS NOT NULL), 0) AS driver_count, driver_count / defect_count AS driver_share
    FROM per_label GROUP BY parent_asin
"""


def risk_drivers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate negative reviews by category and complaint reason, with product counts and helpful vote totals."""
    return scorecards.risk_drivers_by_category(
        _load_tagged_negative_reviews(spark, data_dir)
    )


RISK_DRIVERS_BY_CATEGORY_SQL = f"""
    SELECT source_category, risk_category, count(*) AS defect_count,
           count(*) / sum(count(*)) OVER (PARTITION BY source_category) AS share,
           count(DISTINCT parent_asin) AS product_count, coalesce(sum(helpful_vote), 0)::BIGINT AS helpful_votes
    FROM {_TAGGED_REVIEWS_SQL} WHERE is_high_risk = 1 GROUP BY source_category, risk_category
"""
