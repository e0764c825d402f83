"""Build the reporting table that joins every product with its review KPIs and risk KPIs."""

from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from shelfrisk.operators.products import master_table
from shelfrisk.plans.result import JobResult, finish_job, validate_paths
from shelfrisk.sources.catalog import create_external_table, create_table_as
from shelfrisk.sources.folders import exists

_DIMENSION_SCHEMA = """
    parent_asin STRING, main_category STRING, category STRING, brand STRING, manufacturer STRING, store STRING,
    date_first_available STRING, price STRING, average_rating DOUBLE, rating_number BIGINT
"""
# Omit the stored mean rating to avoid ambiguity with the catalog's `average_rating`.
_REVIEW_KPI_SCHEMA = """
    parent_asin STRING, total_reviews BIGINT, rating_volatility DOUBLE, verified_reviews BIGINT,
    unverified_reviews BIGINT, reviews_with_helpful_votes BIGINT
"""
_RISK_KPI_SCHEMA = """
    parent_asin STRING, analyzed_review_count BIGINT, risk_probability DOUBLE, dominant_risk_driver STRING,
    defect_count BIGINT, sentiment_velocity DOUBLE
"""


@dataclass(frozen=True)
class MasterPaths:
    """Parquet locations of the master table and its three inputs."""

    dimension: str
    review_kpis: str
    risk_kpis: str
    master: str


def rebuild_master(
    spark: SparkSession, paths: MasterPaths, table_prefix: str = ""
) -> JobResult:
    """Replace the `product_master` table, registering its three inputs as external tables if needed.

    `table_prefix`, such as `reporting.`, is prepended to all four table names. Fails if an input table is already
    registered at a different location. The previous master table is dropped only after the new one is written.
    """
    validate_paths(**asdict(paths))
    inputs = []
    for name, schema, path in (
        ("product_dimension", _DIMENSION_SCHEMA, paths.dimension),
        ("review_kpis", _REVIEW_KPI_SCHEMA, paths.review_kpis),
        ("risk_kpis", _RISK_KPI_SCHEMA, paths.risk_kpis),
    ):
        if not exists(spark, path):
            raise FileNotFoundError(f"The master table needs {name} at {path}")
        inputs.append(create_external_table(spark, table_prefix + name, schema, path))
    master_name = f"{table_prefix}product_master"
    output_df = create_table_as(master_table(*inputs), master_name, paths.master)
    return finish_job(
        "master table", output_df, table_name=master_name, location=paths.master
    )
