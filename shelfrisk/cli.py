"""Command-line interface: `python -m shelfrisk <command> --help`.

Each command is a function that takes the Spark session first. Its remaining parameters become CLI options,
and those without a default are required.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfrisk.learning.classifiers import train_language_detector
from shelfrisk.learning.topic_model import load_topic_model
from shelfrisk.operators.tagging import make_keyword_assigner
from shelfrisk.plans import (
    categories,
    incremental,
    ingest,
    master,
    products,
    refresh,
    reviews,
    risk,
    topics,
)
from shelfrisk.plans.result import JobResult, finish_job, log
from shelfrisk.plans.reviews import TRAINING_SAMPLE_SIZE
from shelfrisk.queries.index import all_queries
from shelfrisk.schemas import DEFAULT_SEED
from shelfrisk.session import build_session
from shelfrisk.sources.files import read_parquet, stream_parquet, write_parquet
from shelfrisk.sources.mixed_parquet import read_stored_reviews
from shelfrisk.streaming.ingest import ingested_reviews, start_review_ingest
from shelfrisk.streaming.kpis import live_review_kpis, start_review_kpis
from shelfrisk.streaming.topics import live_tagged_reviews, start_topic_scoring

Command = Callable[..., JobResult]

COMMANDS: dict[str, Command] = {}


def command(function: Command) -> Command:
    """Register a function as a CLI subcommand."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _read_tables(spark: SparkSession, *paths: str) -> list[DataFrame]:
    return [read_parquet(spark, path) for path in paths]


def _write_result(result: JobResult, target: str) -> JobResult:
    return JobResult(write_parquet(result.table, target), result.report)


@command
def land(
    spark,
    root: str,
    review_files: list[str],
    product_files: list[str],
    review_target: str,
    product_target: str,
):
    """Copy raw files into the landing zone."""
    return ingest.ingest_categories(
        spark, root, review_files, product_files, review_target, product_target
    )


@command
def load_reviews(spark, source: str, target: str):
    """Parse review lines from the landing zone into a typed table."""
    return ingest.load_reviews(spark, source, target)


@command
def load_products(spark, source: str, target: str):
    """Parse product lines from the landing zone into a typed table."""
    return ingest.load_products(spark, source, target)


@command
def product_dimension(spark, source: str, target: str):
    """Flatten raw product JSON Lines into the product dimension."""
    return products.build_product_dimension(spark, source, target)


@command
def review_kpis(spark, source: str, target: str):
    """Aggregate raw review JSON Lines into KPIs per product."""
    return reviews.build_review_kpis(spark, source, target)


@command
def flat_catalog(spark, source: str, target: str, single_file_target: str = ""):
    """Export the catalog as JSON Lines with a column per main attribute."""
    return products.export_flat_catalog(
        read_parquet(spark, source), target, single_file_target
    )


@command
def catalog_csv(spark, source: str, target: str):
    """Export the catalog as CSV."""
    return products.export_catalog_csv(read_parquet(spark, source), target)


@command
def enrich_catalog(
    spark, source: str, word_classes: str, target: str, single_file: bool = False
):
    """Shorten the titles of a CSV catalog and fill in its departments."""
    return products.enrich_catalog_csv(
        spark, source, read_parquet(spark, word_classes), target, single_file
    )


@command
def clean_reviews(spark, source: str, target: str, single_file: bool = False):
    """Export reviews after dropping duplicates and invalid ratings."""
    return reviews.export_clean_reviews(
        read_parquet(spark, source), target, single_file
    )


@command
def curate_reviews(spark, source: str, target: str):
    """Write reviews with a single normalised text column, partitioned by category."""
    return reviews.store_curated_reviews(read_parquet(spark, source), target)


@command
def prepare_text(
    spark,
    source: str,
    glossary: str,
    stop_words: str,
    target: str,
    language_samples: str = "",
):
    """Convert reviews to normalised English and remove stop words. Optional samples train a language detector."""
    detector = (
        train_language_detector(read_parquet(spark, language_samples))
        if language_samples
        else None
    )
    return reviews.store_prepared_text(
        *_read_tables(spark, source, glossary, stop_words), target, detector=detector
    )


@command
def low_rating_corpus(spark, source: str, target: str):
    """Export the cleaned text of one- to three-star reviews as CSV."""
    return reviews.export_low_rating_corpus(read_parquet(spark, source), target)


@command
def training_sample(
    spark,
    source: str,
    target: str,
    size: int = TRAINING_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
):
    """Sample negative reviews from each category for topic model training."""
    return reviews.store_training_sample(
        read_parquet(spark, source), target, size, seed
    )


@command
def train_topics(spark, source: str, stop_words: str, model: str, size: int = 0):
    """Train and save a complaint topic model on all negative reviews or a sample, and list the topics to label."""
    reviews_df = read_stored_reviews(spark, source)
    return topics.train_topic_model(
        reviews_df, read_parquet(spark, stop_words), model, size or None
    )


@command
def discover_topics(spark, source: str, stop_words: str, model: str, target: str):
    """Train a complaint topic model on low-rated reviews and write each review's topic."""
    reviews_df = read_stored_reviews(spark, source)
    return _write_result(
        topics.discover_review_topics(
            reviews_df, read_parquet(spark, stop_words), model
        ),
        target,
    )


@command
def score_categories(
    spark, source: str, stop_words: str, target: str, labels: str = "", size: int = 0
):
    """Train a topic model per category of the curated reviews, tag them and export each category's risk KPIs."""
    labels_df = read_parquet(spark, labels) if labels else None
    return categories.score_categories(
        spark, source, read_parquet(spark, stop_words), target, labels_df, size or None
    )


@command
def score_by_keywords(
    spark, source: str, keywords: str, labels: str, target: str, fraction: float = 1.0
):
    """Tag reviews, or a fraction of them, by keyword matching and export the risk KPIs."""
    reviews_df, keywords_df, labels_df = _read_tables(spark, source, keywords, labels)
    return risk.score_reviews(
        reviews_df, make_keyword_assigner(keywords_df), labels_df, target, fraction
    )


@command
def score_by_model(
    spark, source: str, model: str, target: str, labels: str = "", fraction: float = 1.0
):
    """Tag reviews, or a fraction of them, with a saved topic model and export the risk KPIs."""
    topic_model = load_topic_model(spark, model)
    labels_df = topic_model.labels(read_parquet(spark, labels) if labels else None)
    return risk.score_reviews(
        read_stored_reviews(spark, source),
        topic_model.assigner(),
        labels_df,
        target,
        fraction,
    )


@command
def forecast_risk(
    spark, catalog: str, source: str, cutoff: str, model: str, target: str
):
    """Predict each product's negative review rate from a UTC cutoff date onwards."""
    cutoff_ts = datetime.fromisoformat(cutoff).replace(tzinfo=UTC)
    return _write_result(
        risk.forecast_review_risk(
            *_read_tables(spark, catalog, source), cutoff_ts, model
        ),
        target,
    )


@command
def rebuild_master(
    spark,
    dimension: str,
    review_kpis: str,
    risk_kpis: str,
    target: str,
    table_prefix: str = "",
):
    """Join the stored dimension and KPIs into the master table."""
    return master.rebuild_master(
        spark,
        master.MasterPaths(dimension, review_kpis, risk_kpis, target),
        table_prefix,
    )


@command
def refresh_risk(
    spark,
    review_source: str,
    product_source: str,
    stop_words: str,
    target: str,
    labels: str = "",
):
    """Run the full pipeline from raw files to the master table, resuming after the last completed stage."""
    labels_df = read_parquet(spark, labels) if labels else None
    return refresh.refresh_risk(
        spark,
        review_source,
        product_source,
        target,
        read_parquet(spark, stop_words),
        labels_df,
    )


@command
def apply_products(spark, source: str, target: str, quarantine: str, catalog: str = ""):
    """Upsert a table of incoming product lines into the dimension, optionally initializing it from a catalog."""
    if catalog:
        incremental.store_catalog_dimension(read_parquet(spark, catalog), target)
    return incremental.upsert_product_deliveries(
        read_parquet(spark, source), target, quarantine
    )


@command
def merge_reviews(
    spark, source: str, keywords: str, labels: str, target: str, history: str = ""
):
    """Merge a table of incoming review lines into the stored risk KPIs. Pass the history for the initial load."""
    lines_df, keywords_df, labels_df = _read_tables(spark, source, keywords, labels)
    if history:
        incremental.initialize_risk_kpi_table(
            read_parquet(spark, history),
            make_keyword_assigner(keywords_df),
            labels_df,
            target,
        )
    return incremental.merge_review_deliveries(
        lines_df, make_keyword_assigner(keywords_df), labels_df, target
    )


@command
def stream_reviews(spark, source: str, target: str, interval: str = ""):
    """Ingest a stream of review lines. Without an interval, process the available data and stop."""
    start_review_ingest(
        stream_parquet(spark, source), target, interval
    ).awaitTermination()
    return finish_job(
        "review stream", ingested_reviews(spark, target).read(), target=target
    )


@command
def stream_kpis(spark, source: str, target: str, interval: str = ""):
    """Maintain KPIs over a stream of reviews. Without an interval, process the available data and stop."""
    start_review_kpis(
        stream_parquet(spark, source), target, interval
    ).awaitTermination()
    return finish_job(
        "KPI stream", live_review_kpis(spark, target).read(), target=target
    )


@command
def stream_topics(spark, source: str, model: str, target: str, interval: str = ""):
    """Tag streamed review lines with a saved topic model. Without an interval, process the available data and stop."""
    start_topic_scoring(
        stream_parquet(spark, source), model, target, interval
    ).awaitTermination()
    return finish_job("topic stream", live_tagged_reviews(spark, target), target=target)


@command
def query(spark, name: str, data_dir: str, target: str = ""):
    """Run a predefined query, and write its result or show its first rows."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(
            f"No query is called {name}. There are: {', '.join(sorted(queries))}"
        )
    # A query returns only a DataFrame, so enable logging to show the underlying jobs' reports.
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    result = JobResult(queries[name].run(spark, data_dir), {"query": name})
    if target:
        return _write_result(result, target)
    result.table.show(truncate=40)
    return result


def _add_options(parser: argparse.ArgumentParser, function: Command) -> None:
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.annotation is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.annotation == list[str]:
            parser.add_argument(flag, nargs="+", required=True)
        else:
            is_required = parameter.default is parameter.empty
            parser.add_argument(
                flag,
                type=parameter.annotation,
                required=is_required,
                default=parameter.default,
            )
    parser.set_defaults(command=function)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its report as JSON."""
    parser = argparse.ArgumentParser(
        prog="shelfrisk", description="Product review analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in COMMANDS.items():
        _add_options(
            subparsers.add_parser(
                name, help=function.__doc__, description=function.__doc__
            ),
            function,
        )
    options = vars(parser.parse_args(argv))
    result = options.pop("command")(
        SparkSession.getActiveSession() or build_session(), **options
    )
    print(json.dumps(result.report, indent=2))
