"""Restartable end-to-end pipeline: raw file parsing, topic discovery, risk scoring and the master table.

Each stage is checkpointed under `target/stages` in a directory keyed by a fingerprint of its inputs.
A completed stage is therefore reused after a restart, or when only the labels have changed and it
does not depend on them, but is invalidated when its source files change.
"""

from collections.abc import Callable
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from shelfrisk.functions.ratings import is_negative
from shelfrisk.learning.embedding import TextEncoder
from shelfrisk.learning.topic_model import (
    TopicModel,
    TopicSettings,
    discover_topics,
    is_saved_topic_model,
    load_topic_model,
    save_topic_model,
)
from shelfrisk.operators.products import master_table, product_dimension
from shelfrisk.operators.reviews import review_kpis, with_final_text
from shelfrisk.operators.risk import risk_kpis
from shelfrisk.operators.tagging import tag_risk
from shelfrisk.plans.result import JobResult, finish_job, validate_paths
from shelfrisk.sources.files import read_parquet, write_parquet
from shelfrisk.sources.folders import exists, is_write_complete, rename
from shelfrisk.sources.json_lines import read_products, read_reviews
from shelfrisk.sources.workspace import unique_name


def _fingerprint_rows(df: DataFrame) -> str:
    """Return a short, order-independent hash of the DataFrame's rows."""
    hash_sum = df.agg(F.sum(xxhash64(*df.columns).cast("decimal(28,0)"))).first()[0]
    return f"{int(hash_sum or 0) % 2**48:012x}"


def _fingerprint_files(spark: SparkSession, source: str) -> str:
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
    )
    return _fingerprint_rows(files.select("path", "length", "modificationTime"))


class _StageRunner:
    """Build each stage unless its output is already checkpointed, and track which stages were built."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.paths: dict[str, str] = {}
        self.built: list[str] = []

    def table(
        self, name: str, cache_key: str, build: Callable[[], DataFrame]
    ) -> DataFrame:
        path = self.paths[name] = f"{self.folder}/{name}/{cache_key}"
        if is_write_complete(self.spark, path):
            return read_parquet(self.spark, path)
        self.built.append(name)
        return write_parquet(build(), path)

    def topic_model(
        self,
        name: str,
        cache_key: str,
        build: Callable[[], TopicModel],
        encoder: TextEncoder | None,
    ) -> TopicModel:
        path = self.paths[name] = f"{self.folder}/{name}/{cache_key}"
        if not is_saved_topic_model(self.spark, path):
            self.built.append(name)
            save_topic_model(build(), path)
        return load_topic_model(self.spark, path, encoder)


def _select_scoring_columns(reviews: DataFrame) -> DataFrame:
    """Select the columns downstream stages need, so the JSON is parsed once. Only negative reviews keep their text."""
    complaint_text = when(is_negative(), col("final_text")).alias("final_text")
    kpi_input_cols = (
        "parent_asin",
        "asin",
        "user_id",
        "timestamp",
        "rating",
        "helpful_vote",
        "verified_purchase",
    )
    return with_final_text(reviews).select(*kpi_input_cols, complaint_text)


def _publish(master: DataFrame, target: str) -> DataFrame:
    """Write the table to a staging path, then rename it to `master`. The previous version is archived in `editions`."""
    spark = master.sparkSession
    master_path = f"{target}/master"
    staging_path = f"{target}/editions/{unique_name('draft')}"
    write_parquet(master, staging_path)
    if exists(spark, master_path):
        rename(spark, master_path, f"{target}/editions/{unique_name('replaced')}")
    rename(spark, staging_path, master_path)
    return read_parquet(spark, master_path)


def refresh_risk(
    spark: SparkSession,
    review_source: str,
    product_source: str,
    target: str,
    stop_words: DataFrame,
    labels: DataFrame | None = None,
    settings: TopicSettings = TopicSettings(),
    encoder: TextEncoder | None = None,
    encoder_name: str = "",
    sample_size: int | None = None,
) -> JobResult:
    """Rebuild `target/master` from raw JSON Lines. It is replaced only after every stage has succeeded.

    Topics are named after their terms. To label them manually, inspect the topic model at the path in
    the report, then rerun the job with `labels` (`topic_id`, `label`).

    The model is trained on all negative review texts, or on `sample_size` of them if set. A custom
    `encoder` requires an `encoder_name`, which distinguishes it from other encoders in stage cache keys.
    """
    if (encoder is None) != (not encoder_name):
        raise ValueError("Give an encoder together with its encoder_name")
    validate_paths(
        review_source=review_source, product_source=product_source, target=target
    )
    product_cache_key = _fingerprint_files(spark, product_source)
    review_cache_key = _fingerprint_files(spark, review_source)
    options = (*astuple(settings), encoder_name or "learned", sample_size or "all")
    topic_cache_key = "-".join(
        [review_cache_key, _fingerprint_rows(stop_words), *map(str, options)]
    )
    tag_cache_key = f"{topic_cache_key}-{'unlabelled' if labels is None else _fingerprint_rows(labels.select('topic_id', 'label'))}"
    stages = _StageRunner(spark, f"{target}/stages")

    def train_model() -> TopicModel:
        complaints = reviews.filter(col("final_text") != "")
        return discover_topics(
            complaints, "final_text", stop_words, sample_size, encoder, settings
        )

    def tag_reviews() -> DataFrame:
        return tag_risk(reviews, model.assigner(), model.labels(labels)).drop(
            "final_text"
        )

    dimension = stages.table(
        "dimension",
        product_cache_key,
        lambda: product_dimension(read_products(spark, product_source)),
    )
    reviews = stages.table(
        "reviews",
        review_cache_key,
        lambda: _select_scoring_columns(read_reviews(spark, review_source)),
    )
    review_kpis_df = stages.table(
        "review_kpis", review_cache_key, lambda: review_kpis(reviews)
    )
    model = stages.topic_model("topic_model", topic_cache_key, train_model, encoder)
    tagged = stages.table("tagged_reviews", tag_cache_key, tag_reviews)
    risk_kpis_df = stages.table(
        "risk_kpis", tag_cache_key, lambda: risk_kpis(reviews, tagged)
    )
    master = stages.table(
        "master",
        f"{product_cache_key}-{tag_cache_key}",
        lambda: master_table(dimension, review_kpis_df, risk_kpis_df),
    )
    report = {
        "built_stages": stages.built,
        "stage_paths": stages.paths,
        "sample_size": sample_size,
    }
    return finish_job("risk refresh", _publish(master, target), **report)
