"""Risk scorecards by category, seller and price, and other reports that join reviews with the catalog.

Reviews are always aggregated per product before joining to the catalog, so heavily reviewed
products do not skew the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    posexplode,
    try_divide,
    when,
)

from shelfrisk.functions.dates import review_month, review_year
from shelfrisk.functions.nested import last_category
from shelfrisk.functions.numbers import (
    nan_to_null,
    parse_price,
    power_of_ten_floor,
    smoothed_rate,
    sum_or_zero,
)
from shelfrisk.functions.ratings import is_helpful, is_negative, is_rated
from shelfrisk.operators.distributions import share_within
from shelfrisk.operators.filters import filter_placeholders
from shelfrisk.operators.joins import left_join_skewed
from shelfrisk.operators.ranking import top_k
from shelfrisk.sources.workspace import materialize


def count_defects_by(reviews: DataFrame, *keys: Column | str) -> DataFrame:
    """Count rated reviews (`reviews`) and negative reviews (`defects`), grouped by `keys`."""
    rated = reviews.filter(is_rated())
    return rated.groupBy(*keys).agg(
        count("*").alias("reviews"), count_if(is_negative()).alias("defects")
    )


def _drop_null_keys(df: DataFrame) -> DataFrame:
    return df.filter(isnotnull("parent_asin"))


def _risk_score_aggregates() -> list[Column]:
    """Build risk score aggregates over `count_defects_by` output. Groups without rated reviews get a null score."""
    return [
        sum_or_zero("reviews").alias("analyzed_review_count"),
        sum_or_zero("defects").alias("defect_count"),
        smoothed_rate(F.sum("defects"), F.sum("reviews")).alias("risk_score"),
    ]


def category_risk_scores(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the smoothed negative review rate per category and `depth` in the category path."""
    exploded = _drop_null_keys(products).select(
        "parent_asin", posexplode("categories").alias("position", "category")
    )
    return (
        exploded.filter(col("category") != "")
        .distinct()
        .join(count_defects_by(reviews, "parent_asin"), "parent_asin", "left")
        .groupBy((col("position") + 1).alias("depth"), "category")
        .agg(count("*").alias("product_count"), *_risk_score_aggregates())
    )


def store_risk_scorecard(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each seller's risk score, years with reviews, and years with a defect rate above the overall rate."""
    listings = (
        filter_placeholders(_drop_null_keys(products), "store")
        .select("store", "parent_asin")
        .distinct()
    )
    product_year_counts = materialize(
        count_defects_by(reviews, "parent_asin", review_year().alias("year"))
    )
    # There are fewer than 10,000 possible years, so the yearly totals are safe to broadcast.
    # Cast to decimal because cross-multiplying counts to compare rates exactly can overflow 64 bits.
    yearly_totals = product_year_counts.groupBy("year").agg(
        *(
            F.sum(name).cast("decimal(18,0)").alias(f"shop_{name}")
            for name in ("reviews", "defects")
        )
    )
    is_worse = col("defects") * col("shop_reviews") > col("reviews") * col(
        "shop_defects"
    )
    scores = (
        listings.join(product_year_counts, "parent_asin")
        .groupBy("store", "year")
        .agg(F.sum("reviews").alias("reviews"), F.sum("defects").alias("defects"))
        .join(broadcast(yearly_totals), "year", "left")
        .groupBy("store")
        .agg(
            *_risk_score_aggregates(),
            count("year").alias("active_years"),
            count_if(is_worse).alias("worse_years"),
        )
    )
    product_counts = listings.groupBy("store").agg(count("*").alias("product_count"))
    return product_counts.join(scores, "store", "left").fillna(
        0, ["analyzed_review_count", "defect_count", "active_years", "worse_years"]
    )


def lower_risk_alternatives(
    products: DataFrame, reviews: DataFrame, k: int = 3
) -> DataFrame:
    """Find up to `k` lower-risk alternatives in each reviewed product's leaf category, ranked by ascending risk.

    These are always among the category's `k` lowest-risk products, so each product needs only `k` comparisons.
    """
    leaf_categories = (
        products.select("parent_asin", last_category().alias("category"))
        .filter(col("category") != "")
        .groupBy("parent_asin")
        .agg(F.min("category").alias("category"))
    )
    risk = smoothed_rate(col("defects"), col("reviews")).alias("risk_probability")
    scored = materialize(
        leaf_categories.join(
            count_defects_by(reviews, "parent_asin"), "parent_asin"
        ).select("parent_asin", "category", risk)
    )
    lowest_risk = top_k(
        scored, k, ["risk_probability", "parent_asin"], ["category"]
    ).withColumnsRenamed(
        {
            "parent_asin": "alternative_parent_asin",
            "risk_probability": "alternative_risk",
        }
    )
    return (
        left_join_skewed(scored, lowest_risk, "category")
        .filter(col("alternative_risk") < col("risk_probability"))
        .select(
            "parent_asin",
            "rank",
            "category",
            "risk_probability",
            "alternative_parent_asin",
            "alternative_risk",
        )
    )


def risk_by_price_band(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the risk score per category and power-of-ten price band.

    Products are banded by their lowest price. Those without a price form a separate band.
    """
    prices = (
        _drop_null_keys(products)
        .groupBy("parent_asin")
        .agg(F.min(parse_price("price")).alias("price"))
    )
    return (
        count_defects_by(reviews, "source_category", "parent_asin")
        .join(prices, "parent_asin", "left")
        .groupBy(
            "source_category", power_of_ten_floor(col("price")).alias("price_band")
        )
        .agg(count("parent_asin").alias("product_count"), *_risk_score_aggregates())
    )


def catalog_review_coverage(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Classify each product key as `matched`, `unlisted` or `unreviewed`, with its listed and observed ratings."""
    listing_stats = products.groupBy("parent_asin").agg(
        count("*").alias("listing_count"),
        F.max(nan_to_null("average_rating")).alias("listed_rating"),
    )
    review_stats = reviews.groupBy("parent_asin").agg(
        count("*").alias("review_count"),
        avg(nan_to_null("rating")).alias("observed_rating"),
    )
    status = when(isnull("listing_count"), "unlisted").when(
        isnull("review_count"), "unreviewed"
    )
    return (
        _drop_null_keys(listing_stats)
        .join(_drop_null_keys(review_stats), "parent_asin", "full")
        .withColumn("status", status.otherwise("matched"))
        .fillna(0, ["listing_count", "review_count"])
        .select(
            "parent_asin",
            "status",
            "listing_count",
            "review_count",
            "listed_rating",
            "observed_rating",
        )
    )


def sentiment_by_department(
    products: DataFrame, cleaned_reviews: DataFrame
) -> DataFrame:
    """Compute the sentiment distribution per `main_category`, with mean review length and verified review counts."""
    departments = products.groupBy("parent_asin").agg(
        F.min("main_category").alias("main_category")
    )
    product_stats = cleaned_reviews.groupBy("parent_asin", "sentiment").agg(
        count("*").alias("reviews"),
        count("review_length").alias("texts"),
        F.sum("review_length").alias("characters"),
        count_if("verified_purchase").alias("verified"),
    )
    distribution = (
        product_stats.join(departments, "parent_asin", "left")
        .groupBy("main_category", "sentiment")
        .agg(
            F.sum("reviews").alias("review_count"),
            try_divide(F.sum("characters"), F.sum("texts")).alias("avg_length"),
            F.sum("verified").alias("verified_reviews"),
        )
    )
    share = share_within("review_count", ["main_category"])
    return distribution.select(
        "main_category",
        "sentiment",
        "review_count",
        share,
        "avg_length",
        "verified_reviews",
    )


def risk_drivers_by_category(negative_reviews: DataFrame) -> DataFrame:
    """Count tagged negative reviews, distinct products and helpful votes per category and risk label."""
    counts = negative_reviews.groupBy("source_category", "risk_category").agg(
        count("*").alias("defect_count"),
        count_distinct("parent_asin").alias("product_count"),
        sum_or_zero("helpful_vote").alias("helpful_votes"),
    )
    share = share_within("defect_count", ["source_category"])
    return counts.select(
        "source_category",
        "risk_category",
        "defect_count",
        share,
        "product_count",
        "helpful_votes",
    )


def monthly_risk_drivers(negative_reviews: DataFrame) -> DataFrame:
    """Count tagged negative reviews per category, UTC month and risk label.

    Reviews without a timestamp are excluded. Also supports streaming DataFrames.
    """
    return (
        negative_reviews.filter(isnotnull("timestamp"))
        .groupBy(
            "source_category", review_month().alias("review_month"), "risk_category"
        )
        .agg(
            count("*").alias("defect_count"),
            count_if(is_helpful()).alias("helpful_defects"),
        )
    )
