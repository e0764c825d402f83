"""Train, label and apply a separate complaint topic model for each category."""

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shelfrisk.learning.embedding import TextEncoder
from shelfrisk.learning.topic_model import TopicSettings, load_topic_model
from shelfrisk.operators.columns import concat_frames
from shelfrisk.operators.reviews import risk_training_sample
from shelfrisk.operators.risk import risk_kpis
from shelfrisk.operators.tagging import tag_risk
from shelfrisk.plans.result import JobResult, finish_job, validate_paths
from shelfrisk.plans.risk import export_risk_kpis
from shelfrisk.plans.topics import train_topic_model
from shelfrisk.sources.files import write_parquet
from shelfrisk.sources.mixed_parquet import read_stored_reviews

# A category has few complaints of each type. Small clusters separate the types, and the largest become topics.
CATEGORY_TOPICS = TopicSettings(min_topic_size=20, texts_per_topic=80)

_MAX_CONCURRENT_CATEGORIES = 4
_TAGGED_SCHEMA = """
    source_category string, parent_asin string, asin string, timestamp bigint, rating double, final_text string,
    predicted_topic bigint, risk_category string, is_high_risk int
"""


def category_output_path(target: str, category: str) -> str:
    """Return the directory for a category's `model`, `tagged` and `kpis` outputs."""
    return f"{target}/category-{quote(category, safe='')}"


def score_categories(
    spark: SparkSession,
    source: str,
    stop_words: DataFrame,
    target: str,
    labels: DataFrame | None = None,
    sample_size: int | None = None,
    encoder: TextEncoder | None = None,
    settings: TopicSettings = CATEGORY_TOPICS,
) -> JobResult:
    """Train and save a topic model, tag the curated reviews at `source` and export KPIs per `source_category`.

    Each model is trained on all negative reviews in its category, or on `sample_size` of them if set. Topics are named
    after their terms, and the report lists each category's largest topics. If `labels` (`source_category`, `topic_id`,
    `label`) has rows for a category, they replace all its generated names, and unlabelled topics become `General Risk`.
    The files at `source` may mix integer and floating-point ratings. The result table contains all tagged reviews.
    """
    validate_paths(source=source, target=target)
    curated = read_stored_reviews(spark, source)
    categories = sorted(
        category
        for (category,) in curated.select("source_category")
        .dropna()
        .distinct()
        .collect()
    )

    def score_category(category: str) -> JobResult:
        output_dir = category_output_path(target, category)
        in_category = col("source_category") == category
        reviews = curated.filter(in_category)
        train_df = (
            reviews
            if sample_size is None
            else risk_training_sample(reviews, sample_size, settings.seed)
        )
        train_result = train_topic_model(
            train_df,
            stop_words,
            f"{output_dir}/model",
            encoder=encoder,
            settings=settings,
        )
        model = load_topic_model(spark, f"{output_dir}/model", encoder)
        topic_labels = (
            model.labels()
            if labels is None or labels.filter(in_category).isEmpty()
            else labels.filter(in_category)
        )
        tagged = write_parquet(
            tag_risk(reviews, model.assigner(), topic_labels), f"{output_dir}/tagged"
        )
        export_risk_kpis(risk_kpis(reviews, tagged), f"{output_dir}/kpis")
        return JobResult(tagged, train_result.report["topics"])

    # Training runs many short sequential Spark jobs, so process categories concurrently to keep the cluster busy.
    with ThreadPoolExecutor(_MAX_CONCURRENT_CATEGORIES) as pool:
        futures = {
            category: pool.submit(
                inheritable_thread_target(spark)(score_category), category
            )
            for category in categories
        }
    results = {category: future.result() for category, future in futures.items()}
    table = concat_frames(
        spark,
        [result.table for result in results.values()],
        StructType.fromDDL(_TAGGED_SCHEMA),
    )
    largest_topics = {category: result.report for category, result in results.items()}
    return finish_job(
        "category topics", table, sample_size=sample_size, largest_topics=largest_topics
    )
