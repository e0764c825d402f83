"""Predict the probability that a product's next review is negative, as a proxy for a return.

Features are the product's own review history, the histories of other products in the same store, brand
and category, and its price. A logistic regression learns their weights from features computed as of
one year before the cutoff, with labels from the reviews in that final year.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    exp,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    lower,
    posexplode,
    trim,
    when,
)

from shelfrisk.functions.nested import get_product_detail, last_category
from shelfrisk.functions.numbers import parse_price, sum_or_zero
from shelfrisk.functions.ratings import is_negative, is_rated
from shelfrisk.functions.text import is_placeholder
from shelfrisk.operators.joins import left_join_skewed
from shelfrisk.operators.scorecards import count_defects_by
from shelfrisk.sources.files import read_parquet, write_single_file
from shelfrisk.sources.workspace import materialize

_PEER_GROUPS = ("store", "brand", "category")
_FEATURES = ("own", *_PEER_GROUPS, "price")
_INTERCEPT = "intercept"

_TRAINING_WINDOW = timedelta(days=365)
# Half-life of the exponential time decay applied to review weights.
_HALF_LIFE = timedelta(days=730)
# Smoothing pseudo-count that shrinks rates based on few reviews towards the base rate.
_PRIOR_REVIEWS = 15
# Upper bound on a product's effective review count in peer group aggregates and in training.
_MAX_EFFECTIVE_REVIEWS = 50
# L2 regularization strength, measured in reviews; its effect decreases as the data grows.
_RIDGE_REVIEWS = 100
# Price is scaled to a bounded feature that is 0 at this price and when the price is missing.
_REFERENCE_PRICE = 30


def _epoch_ms(dt: datetime) -> int:
    return round(dt.timestamp() * 1000)


def _prepare_listings(products: DataFrame) -> DataFrame:
    """Deduplicate listings to one row per product. Listing ratings are excluded because they leak later reviews."""
    groups = {
        "store": col("store"),
        "brand": get_product_detail("Brand"),
        "category": last_category(),
    }
    normalized_names = {
        group: when(~is_placeholder(value), lower(trim(value)))
        for group, value in groups.items()
    }
    return (
        products.filter(isnotnull("parent_asin"))
        .groupBy("parent_asin")
        .agg(
            *(F.min(name).alias(group) for group, name in normalized_names.items()),
            F.min(parse_price("price")).alias("price"),
        )
    )


def _aggregate_review_history(reviews: DataFrame, cutoff: datetime) -> DataFrame:
    """Compute per-product time-decayed counts as of the cutoff and a year earlier, plus raw counts for that year."""
    timestamp, decayed_counts = col("timestamp"), []
    window_start_ms = _epoch_ms(cutoff - _TRAINING_WINDOW)
    for period, as_of_ms in (("then", window_start_ms), ("now", _epoch_ms(cutoff))):
        weight = when(
            timestamp < as_of_ms,
            F.pow(
                0.5, (float(as_of_ms) - timestamp) / (_HALF_LIFE.total_seconds() * 1000)
            ),
        )
        decayed_counts.append(F.sum(weight).alias(f"{period}_reviews"))
        decayed_counts.append(
            F.sum(when(is_negative(), weight)).alias(f"{period}_defects")
        )
    return (
        reviews.filter(is_rated() & (timestamp < _epoch_ms(cutoff)))
        .groupBy("parent_asin")
        .agg(
            *decayed_counts,
            count("*").alias("history_reviews"),
            count_if(timestamp >= window_start_ms).alias("window_reviews"),
            count_if((timestamp >= window_start_ms) & is_negative()).alias(
                "window_defects"
            ),
        )
    )


def _review_weight(review_count: Column) -> Column:
    return _MAX_EFFECTIVE_REVIEWS / (_MAX_EFFECTIVE_REVIEWS + review_count)


def _with_peer_counts(history: DataFrame) -> DataFrame:
    """Add leave-one-out review and defect totals for each peer group, as `<period>_<group>_<metric>`."""
    period_metrics = [
        (period, metric)
        for period in ("then", "now")
        for metric in ("reviews", "defects")
    ]
    group_keys = [concat(lit(f"{group}:"), group) for group in _PEER_GROUPS]
    weighted_counts = {
        f"{period}_{metric}": col(f"{period}_{metric}")
        * _review_weight(col(f"{period}_reviews"))
        for period, metric in period_metrics
    }
    peer_key = explode(array_compact(array(*group_keys))).alias("peers")
    members = history.withColumns(weighted_counts).select(
        "parent_asin", peer_key, *weighted_counts
    )
    sums = [
        F.sum(f"{period}_{metric}").alias(f"all_{period}_{metric}")
        for period, metric in period_metrics
    ]
    totals = materialize(members.groupBy("peers").agg(count("*").alias("count"), *sums))
    leave_one_out_sums = [
        sum_or_zero(
            when(
                col("peers").startswith(f"{group}:"),
                col(f"all_{period}_{metric}") - col(f"{period}_{metric}"),
            )
        ).alias(f"{period}_{group}_{metric}")
        for group in _PEER_GROUPS
        for period, metric in period_metrics
    ]
    peer_counts = (
        left_join_skewed(members, totals, "peers", key_counts=totals)
        .groupBy("parent_asin")
        .agg(*leave_one_out_sums)
    )
    return history.join(peer_counts, "parent_asin", "left").fillna(
        0, peer_counts.columns[1:]
    )


def build_product_features(
    products: DataFrame, reviews: DataFrame, cutoff: datetime
) -> DataFrame:
    """Build and materialize one feature row per listed product, using only reviews before `cutoff`."""
    review_counts = _aggregate_review_history(reviews, cutoff)
    history = materialize(
        _prepare_listings(products)
        .join(review_counts, "parent_asin", "left")
        .fillna(0, review_counts.columns[1:])
    )
    return materialize(_with_peer_counts(history))


@dataclass(frozen=True)
class RiskForecast:
    """Risk model with a base rate of negative reviews (`usual`) and feature coefficients that adjust a baseline."""

    usual: float
    coefficients: Mapping[str, float]

    def _features(self, period: str) -> dict[str, Column]:
        def log_odds_ratio(prefix: str) -> Column:
            """Return the log odds ratio of the smoothed defect rate to the base rate."""
            defects = col(f"{prefix}_defects") + _PRIOR_REVIEWS * self.usual
            rate = defects / (col(f"{prefix}_reviews") + _PRIOR_REVIEWS)
            return log(rate / (1 - rate)) - math.log(self.usual / (1 - self.usual))

        peer_features = {
            group: log_odds_ratio(f"{period}_{group}") for group in _PEER_GROUPS
        }
        scaled_price = coalesce(
            col("price") / (col("price") + _REFERENCE_PRICE) - 0.5, lit(0.0)
        )
        return {"own": log_odds_ratio(period), **peer_features, "price": scaled_price}

    def _log_odds(self, period: str) -> Column:
        features = self._features(period)
        baseline = math.log(self.usual / (1 - self.usual)) + features["own"]
        terms = (
            coefficient * features.get(name, lit(1.0))
            for name, coefficient in self.coefficients.items()
        )
        return sum(terms, baseline)

    @classmethod
    def fit(cls, product_features: DataFrame) -> "RiskForecast":
        """Fit the model on the output of `build_product_features`.

        With insufficient training data, fall back to each product's own smoothed defect rate.
        """
        reviews, defects, window_reviews, window_defects, example_count = (
            product_features.agg(
                *(
                    sum_or_zero(f"{period}_{metric}")
                    for period in ("now", "window")
                    for metric in ("reviews", "defects")
                ),
                count_if(col("window_reviews") > 0),
            ).first()
        )
        baseline = cls((defects + 1) / (reviews + 3), {})
        if example_count <= len(_FEATURES) or window_defects in (0, window_reviews):
            return baseline
        review_count = col("window_reviews")
        training = product_features.filter(review_count > 0).select(
            *(value.alias(name) for name, value in baseline._features("then").items()),
            baseline._log_odds("then").alias("offset"),
            (col("window_defects") / review_count).alias("label"),
            (review_count * _review_weight(review_count)).alias("weight"),
        )
        regression = GeneralizedLinearRegression(
            family="binomial",
            weightCol="weight",
            offsetCol="offset",
            regParam=_RIDGE_REVIEWS / window_reviews,
        )
        model = regression.fit(
            VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(
                training
            )
        )
        return cls(
            baseline.usual,
            {
                _INTERCEPT: model.intercept,
                **dict(zip(_FEATURES, model.coefficients.tolist())),
            },
        )

    def predict(self, product_features: DataFrame) -> DataFrame:
        """Each product's `history_reviews` and its `predicted_risk`, strictly between 0 and 1."""
        clipped_log_odds = greatest(least(self._log_odds("now"), lit(10.0)), lit(-10.0))
        # Round away floating-point differences caused by nondeterministic summation order across tasks.
        risk = F.round(1 / (1 + exp(-clipped_log_odds)), 7)
        return product_features.select(
            "parent_asin", "history_reviews", risk.alias("predicted_risk")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single Parquet row, overwriting `path`."""
        coefficients = create_map(
            *(lit(item) for pair in self.coefficients.items() for item in pair)
        )
        model_df = spark.range(1).select(
            lit(self.usual).alias("usual"),
            coefficients.cast("map<string,double>").alias("coefficients"),
        )
        write_single_file(model_df, path, "parquet")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskForecast":
        """Load a model written by `save`."""
        return cls(**read_parquet(spark, path).first().asDict())


def evaluate_forecast(
    predictions: DataFrame, reviews: DataFrame, cutoff: datetime
) -> dict[str, float | None]:
    """Compute ROC AUC and calibration metrics against the rated reviews at or after `cutoff`."""
    holdout_counts = count_defects_by(
        reviews.filter(col("timestamp") >= _epoch_ms(cutoff)), "parent_asin"
    )
    scored = materialize(holdout_counts.join(predictions, "parent_asin"))
    review_count, defects, expected_defects = scored.agg(
        sum_or_zero("reviews"),
        sum_or_zero("defects"),
        F.sum(col("reviews") * col("predicted_risk")),
    ).first()
    outcomes = scored.select(
        "predicted_risk",
        posexplode(array(col("reviews") - col("defects"), "defects")).alias(
            "label", "weight"
        ),
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="predicted_risk", weightCol="weight"
    )
    return {
        "later_reviews": review_count,
        "negative_share": defects / review_count if review_count else None,
        "mean_predicted_risk": (
            expected_defects / review_count if review_count else None
        ),
        "area_under_roc": (
            evaluator.evaluate(outcomes) if 0 < defects < review_count else None
        ),
    }
