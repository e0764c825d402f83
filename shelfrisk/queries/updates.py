"""Queries that incrementally update tables from streams or new deliveries, and return the final table."""

from pyspark.sql import DataFrame, SparkSession

from shelfrisk.operators.columns import reorder_columns
from shelfrisk.operators.reviews import REVIEW_KEY
from shelfrisk.plans import incremental
from shelfrisk.plans.topics import train_topic_model
from shelfrisk.queries import shared_sql
from shelfrisk.queries.risk import load_tagging_rules
from shelfrisk.queries.shared_sql import (
    DELIVERED_DIMENSION,
    CATALOG_DIMENSION,
    PARSED_REVIEWS,
    REVIEWS,
)
from shelfrisk.sources.tables import load_repartitioned, load_table, stream_table
from shelfrisk.sources.workspace import new_scratch_path
from shelfrisk.streaming import ingest, kpis, topics


def stream_review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw review lines into a deduplicated table with the latest valid version of each review."""
    scratch_dir = new_scratch_path(spark, "review_ingest")
    ingest.start_review_ingest(
        stream_table(spark, data_dir, "review_lines"), scratch_dir
    ).awaitTermination()
    reviews = ingest.ingested_reviews(spark, scratch_dir).read()
    return reorder_columns(reviews.drop("images", "style", "landed_at"), REVIEW_KEY)


STREAM_REVIEW_INGEST_SQL = f"""
    SELECT user_id, asin, timestamp, parent_asin, rating, title, text, helpful_vote, verified_purchase, line_id
    FROM {PARSED_REVIEWS}
    WHERE user_id IS NOT NULL AND asin IS NOT NULL AND timestamp IS NOT NULL AND rating BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY user_id, asin, timestamp ORDER BY landed_at DESC, line_id DESC) = 1
"""


def stream_review_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the reviews into a table of review KPIs per product."""
    scratch_dir = new_scratch_path(spark, "live_review_kpis")
    kpis.start_review_kpis(
        stream_table(spark, data_dir, "reviews"), scratch_dir
    ).awaitTermination()
    return kpis.live_review_kpis(spark, scratch_dir).read()


STREAM_REVIEW_KPIS_SQL = shared_sql.review_kpis(REVIEWS)


def stream_monthly_risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the reviews into monthly counts of negative reviews per category and complaint reason."""
    scratch_dir = new_scratch_path(spark, "live_risk_drivers")
    reviews = stream_table(spark, data_dir, "reviews")
    kpis.start_monthly_risk_drivers(
        reviews, *load_tagging_rules(spark, data_dir), scratch_dir
    ).awaitTermination()
    return kpis.live_monthly_risk_drivers(spark, scratch_dir).read()


STREAM_MONTHLY_RISK_DRIVERS_SQL = f"""
    SELECT source_category, date_trunc('month', epoch_ms(timestamp))::DATE AS review_month, risk_category,
           count(*) AS defect_count, count(*) FILTER (helpful_vote > 0) AS helpful_defects
    FROM {shared_sql.tagged(REVIEWS)} WHERE is_high_risk = 1 AND timestamp IS NOT NULL GROUP BY ALL
"""


def stream_topic_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the complaint topic model on historical reviews, then use it to tag the review stream."""
    scratch_dir = new_scratch_path(spark, "live_topics")
    historical_reviews = load_repartitioned(spark, data_dir, "reviews")
    train_topic_model(
        historical_reviews,
        load_table(spark, data_dir, "stop_words"),
        f"{scratch_dir}/model",
    )
    lines = stream_table(spark, data_dir, "review_lines")
    topics.start_topic_scoring(
        lines, f"{scratch_dir}/model", scratch_dir
    ).awaitTermination()
    return topics.live_tagged_reviews(spark, scratch_dir)


def merge_risk_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the risk KPIs of historical reviews, then merge in new deliveries without rescanning the history."""
    path = new_scratch_path(spark, "merged_risk_kpis")
    rules = load_tagging_rules(spark, data_dir)
    incremental.initialize_risk_kpi_table(
        load_table(spark, data_dir, "reviews"), *rules, path
    )
    return incremental.merge_review_deliveries(
        load_table(spark, data_dir, "review_lines"), *rules, path
    ).table


MERGE_RISK_KPIS_SQL = shared_sql.risk_kpis(f"""(
    SELECT parent_asin, timestamp, rating, title, text FROM {REVIEWS}
    UNION ALL SELECT parent_asin, timestamp, rating, title, text FROM {PARSED_REVIEWS} WHERE status <> 'malformed'
)""")


def upsert_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product dimension from the catalog, then upsert deliveries, keeping the latest row per product."""
    scratch_dir = new_scratch_path(spark, "current_dimension")
    incremental.store_catalog_dimension(
        load_table(spark, data_dir, "products"), f"{scratch_dir}/dimension"
    )
    lines = load_table(spark, data_dir, "product_lines")
    return incremental.upsert_product_deliveries(
        lines, f"{scratch_dir}/dimension", f"{scratch_dir}/quarantine"
    ).table


UPSERT_PRODUCT_DIMENSION_SQL = f"""
    SELECT * EXCLUDE (landed_at, line_id), landed_at AS updated_at
    FROM (SELECT * FROM {DELIVERED_DIMENSION} UNION ALL BY NAME SELECT * FROM {CATALOG_DIMENSION})
    WHERE parent_asin IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY parent_asin
        ORDER BY landed_at DESC, line_id DESC, rating_number DESC, main_category DESC, category DESC, brand DESC,
                 manufacturer DESC, store DESC, date_first_available DESC, price DESC, average_rating DESC
    )
"""
