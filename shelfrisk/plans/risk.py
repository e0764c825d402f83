"""Jobs that tag reviews and score product risk."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfrisk.learning.forecast import (
    RiskForecast,
    build_product_features,
    evaluate_forecast,
)
from shelfrisk.operators.columns import select_existing
from shelfrisk.operators.duplicates import duplicated_row_count
from shelfrisk.operators.risk import actionable, risk_kpis, top_actionable_risks
from shelfrisk.operators.sampling import sample_fraction
from shelfrisk.operators.tagging import TopicAssigner, tag_risk
from shelfrisk.plans.result import JobResult, observe_counts, finish_job
from shelfrisk.schemas import DEFAULT_SEED
from shelfrisk.sources.files import write_csv, write_parquet
from shelfrisk.sources.workspace import materialize

_REVIEW_COLUMNS = ("parent_asin", "asin", "user_id", "timestamp", "rating")
_TEXT_COLUMNS = ("title", "text", "final_text")
_TAG_COLUMNS = ("predicted_topic", "risk_category", "is_high_risk")


def store_tagged_reviews(
    reviews: DataFrame, assigner: TopicAssigner, labels: DataFrame, target: str
) -> JobResult:
    """Overwrite `target` with the keys, rating and tags of every rated review."""
    tagged = select_existing(
        tag_risk(reviews, assigner, labels), _REVIEW_COLUMNS + _TAG_COLUMNS
    )
    risk_flag = col("is_high_risk")
    observed, get_counts = observe_counts(
        tagged, negative_reviews=risk_flag == 1, positive_reviews=risk_flag == 0
    )
    return finish_job("tag reviews", write_parquet(observed, target), **get_counts())


def export_risk_kpis(kpis: DataFrame, target: str) -> JobResult:
    """Overwrite `target/parquet` (an input to the master table) and `target/csv` with the risk KPIs.

    Duplicate keys raise `ValueError` because they would fan out the master table join. Unique keys also
    rule out duplicate rows.
    """
    output_df = write_parquet(kpis, f"{target}/parquet")
    duplicate_count = duplicated_row_count(output_df, ["parent_asin"])
    if duplicate_count:
        raise ValueError(f"{duplicate_count} rows of {target} share their parent_asin")
    return finish_job(
        "risk KPIs",
        write_csv(output_df, f"{target}/csv"),
        repeated_products=duplicate_count,
    )


def score_reviews(
    reviews: DataFrame,
    assigner: TopicAssigner,
    labels: DataFrame,
    target: str,
    fraction: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Write the tagged reviews to `target/tagged` and export the risk KPIs under `target/kpis`.

    If only a random `fraction` is tagged, every product is still listed, and counts are not scaled up.
    """
    projected = select_existing(reviews, _REVIEW_COLUMNS + _TEXT_COLUMNS)
    sample = projected if fraction == 1 else sample_fraction(projected, fraction, seed)
    tag_result = store_tagged_reviews(sample, assigner, labels, f"{target}/tagged")
    kpi_result = export_risk_kpis(
        risk_kpis(reviews, tag_result.table), f"{target}/kpis"
    )
    return JobResult(kpi_result.table, {**tag_result.report, **kpi_result.report})


def report_actionable_risks(
    kpis: DataFrame, products: DataFrame, k: int = 20
) -> JobResult:
    """Return the top `k` actionable products by risk and report the total number of actionable products."""
    actionable_kpis = materialize(actionable(kpis))
    return finish_job(
        "actionable risks",
        top_actionable_risks(actionable_kpis, products, k),
        qualifying=actionable_kpis.count(),
    )


def forecast_review_risk(
    products: DataFrame, reviews: DataFrame, cutoff: datetime, model_path: str
) -> JobResult:
    """Fit a risk forecast on data available before `cutoff`, save it and evaluate it on later reviews."""
    features = build_product_features(products, reviews, cutoff)
    model = RiskForecast.fit(features)
    model.save(products.sparkSession, model_path)
    predictions = model.predict(features)
    return finish_job(
        "risk forecast", predictions, **evaluate_forecast(predictions, reviews, cutoff)
    )
