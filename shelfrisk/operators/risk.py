"""Compute the five product risk KPIs and rank products by risk.

Tagged reviews are first pre-aggregated into *statistics*: one row of counts and integer sums per product,
label and rating. Statistics from different batches merge exactly, so full and incremental runs share
the same code, and the reviews of a skewed product key are aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    struct,
    try_divide,
    try_multiply,
    try_subtract,
    try_sum,
    when,
)

from shelfrisk.functions.numbers import (
    correlation_from_moments,
    nan_to_null,
    smoothed_rate,
)
from shelfrisk.operators.columns import fill_nulls, select_existing
from shelfrisk.operators.duplicates import distinct_values
from shelfrisk.operators.ranking import top_k
from shelfrisk.schemas import GENERAL_RISK, NO_DEFECTS, UNSPECIFIED_RISK

# KPI columns in output order, with the defaults for products that have no analysed reviews.
KPI_DEFAULTS = {
    "analyzed_review_count": 0,
    "risk_probability": 0.0,
    "dominant_risk_driver": NO_DEFECTS,
    "defect_count": 0,
    "sentiment_velocity": 0.0,
}

_STATISTICS_KEY = ("parent_asin", "risk_category", "rating")
_REPORT_COLUMNS = (
    "rank",
    "parent_asin",
    "title",
    "average_rating",
    "risk_probability",
    "dominant_risk_driver",
    "sentiment_velocity",
    "defect_count",
    "analyzed_review_count",
    "qualifying_products",
)


def compute_risk_statistics(tagged: DataFrame) -> DataFrame:
    """Aggregate review counts and the sum and sum of squares of non-null timestamps per product, label and rating.

    The sums use exact decimals because doubles lose second-level precision once timestamps are squared.
    Only invalid timestamps, such as nanosecond values, can overflow `squares`. It is then null, and
    `rough_squares` is used as a fallback.
    """
    timestamp = col("timestamp").cast("decimal(19)")
    return tagged.groupBy(*_STATISTICS_KEY).agg(
        count("is_high_risk").alias("reviews"),
        F.sum("is_high_risk").alias("defects"),
        count(timestamp).alias("dated"),
        F.sum(timestamp.cast("decimal(38)")).alias("times"),
        try_sum(timestamp * timestamp).alias("squares"),
        F.sum(F.pow("timestamp", 2)).alias("rough_squares"),
    )


def merge_statistics(statistics: DataFrame) -> DataFrame:
    """Merge statistics from multiple batches, giving the same result as computing them in one batch."""
    sums = (
        F.sum(name).alias(name) for name in ("reviews", "defects", "dated", "times")
    )
    return statistics.groupBy(*_STATISTICS_KEY).agg(
        *sums,
        _sum_of_squares().alias("squares"),
        F.sum("rough_squares").alias("rough_squares")
    )


def _sum_of_squares() -> Column:
    """Build an aggregate that sums `squares`, returning null if the total or any partial sum overflowed."""
    return when(count("squares") == count("rough_squares"), try_sum("squares"))


def _most_frequent_label(exclude: Sequence[str], count_col: str = "reviews") -> Column:
    """Build an aggregate that returns a struct of the most frequent `label` and its negated count, `deficit`.

    Null and excluded labels are ignored. Ties are broken by lowest label.
    """
    label = col("risk_category")
    sort_key = struct((-col(count_col)).alias("deficit"), label.alias("label"))
    return F.min(when(label.isNotNull() & ~label.isin(*exclude), sort_key))


def kpis_from_statistics(
    statistics: DataFrame, exclude: Sequence[str] = (GENERAL_RISK,)
) -> DataFrame:
    """Compute the five KPIs per product in `statistics`. The risk driver is null if every label is excluded."""
    product_window = Window.partitionBy("parent_asin")
    dated_count = col("dated")
    rating = when(dated_count > 0, col("rating"))

    def product_mean(total: Column) -> Column:
        return try_divide(
            F.sum(total).over(product_window), F.sum(dated_count).over(product_window)
        )

    # Centre timestamps on their rounded mean to limit precision loss when they are converted to doubles.
    centred = statistics.withColumns(
        {
            "origin": F.round(product_mean(col("times"))).cast("decimal(19)"),
            "deviation": rating - product_mean(dated_count * rating),
            "label_reviews": F.sum("reviews").over(
                Window.partitionBy("parent_asin", "risk_category")
            ),
        }
    )
    time_offsets = col("times") - dated_count * col("origin")
    correction = try_multiply(F.max("origin"), F.sum("times") + F.sum(time_offsets))
    time_moment = coalesce(
        try_subtract(_sum_of_squares(), correction)
        - try_divide(F.pow(F.sum(time_offsets), 2), F.sum(dated_count)),
        F.sum("rough_squares")
        - try_divide(F.pow(F.sum("times"), 2), F.sum(dated_count)),
    )
    deviation = col("deviation")
    review_count = F.sum("reviews")
    defect_count = F.sum("defects")
    corr = correlation_from_moments(
        F.sum(deviation * time_offsets),
        F.sum(dated_count * deviation * deviation),
        time_moment,
    )
    is_corr_defined = (F.min(rating) < F.max(rating)) & (time_moment > 0)
    return centred.groupBy("parent_asin").agg(
        review_count.alias("analyzed_review_count"),
        smoothed_rate(defect_count, review_count).alias("risk_probability"),
        _most_frequent_label(exclude, "label_reviews")["label"].alias(
            "dominant_risk_driver"
        ),
        defect_count.alias("defect_count"),
        coalesce(when(is_corr_defined, corr), lit(0.0)).alias("sentiment_velocity"),
    )


def defect_counts(tagged: DataFrame) -> DataFrame:
    """Count analysed reviews and negative reviews per product."""
    return tagged.groupBy("parent_asin").agg(
        count("*").alias("analyzed_review_count"),
        F.sum("is_high_risk").alias("defect_count"),
    )


def risk_probability(
    tagged: DataFrame, prior_defects: float = 1.0, prior_reviews: float = 3.0
) -> DataFrame:
    """Compute each product's negative review rate, smoothed with the given prior."""
    rate = smoothed_rate(
        col("defect_count"), col("analyzed_review_count"), prior_defects, prior_reviews
    )
    return defect_counts(tagged).select("parent_asin", rate.alias("risk_probability"))


def dominant_risk_driver(
    tagged: DataFrame, exclude: Sequence[str] = (GENERAL_RISK,)
) -> DataFrame:
    """Return each product's most frequent label not in `exclude`. `SAFE_LABEL` is not excluded by default."""
    return kpis_from_statistics(compute_risk_statistics(tagged), exclude).select(
        "parent_asin", "dominant_risk_driver"
    )


def sentiment_velocity(tagged: DataFrame) -> DataFrame:
    """Compute the correlation between rating and time per product: negative if ratings decline, 0 if undefined."""
    return kpis_from_statistics(compute_risk_statistics(tagged)).select(
        "parent_asin", "sentiment_velocity"
    )


def join_kpis_to_all_products(reviews: DataFrame, kpis: DataFrame) -> DataFrame:
    """Left join `kpis` to the distinct products in `reviews`, using defaults for unmatched and null keys."""
    product_keys = distinct_values(reviews, "parent_asin", drop_null=False)
    return fill_nulls(product_keys.join(kpis, "parent_asin", "left"), KPI_DEFAULTS)


def risk_kpis(reviews: DataFrame, tagged: DataFrame) -> DataFrame:
    """Compute the five KPIs for every product in `reviews` from `tagged`, which may be a sample of the reviews."""
    return join_kpis_to_all_products(
        reviews, kpis_from_statistics(compute_risk_statistics(tagged))
    )


def compute_risk_kpis_single_pass(tagged: DataFrame) -> DataFrame:
    """Compute `risk_kpis` in one scan with no join. Expects the output of `tag_reviews`, which keeps every review."""
    is_eligible = isnotnull("parent_asin") & isnotnull("is_high_risk")
    input_cols = ("timestamp", "rating", "risk_category", "is_high_risk")
    masked = tagged.withColumns(
        {name: when(is_eligible, col(name)) for name in input_cols}
    )
    return fill_nulls(
        kpis_from_statistics(compute_risk_statistics(masked)), KPI_DEFAULTS
    )


def complaint_drivers(negative_reviews: DataFrame) -> DataFrame:
    """Return each product's most frequent label other than `GENERAL_RISK` and its share of tagged negative reviews."""
    by_label = negative_reviews.dropna(subset="parent_asin").groupBy(
        "parent_asin", "risk_category"
    )
    driver = _most_frequent_label([GENERAL_RISK])
    defect_count = F.sum("reviews")
    driver_count = coalesce(-driver["deficit"], lit(0))
    return (
        by_label.agg(count("*").alias("reviews"))
        .groupBy("parent_asin")
        .agg(
            defect_count.alias("defect_count"),
            driver["label"].alias("complaint_driver"),
            driver_count.alias("driver_count"),
            (driver_count / defect_count).alias("driver_share"),
        )
    )


def filter_products_with_defects(kpis: DataFrame) -> DataFrame:
    """Keep products with at least one negative review."""
    return kpis.filter(col("defect_count") > 0)


def actionable(kpis: DataFrame) -> DataFrame:
    """Keep products with at least one negative review and a risk driver other than the two generic labels."""
    return filter_products_with_defects(kpis).filter(
        ~col("dominant_risk_driver").isin(GENERAL_RISK, UNSPECIFIED_RISK)
    )


def _top_k_by_risk(kpis: DataFrame, k: int) -> DataFrame:
    return top_k(kpis, k, [desc("risk_probability"), "parent_asin"])


def top_risk_products(kpis: DataFrame, k: int = 20) -> DataFrame:
    """Return the `k` highest-risk products with defects. `qualifying_products` counts all products with defects."""
    qualifying = filter_products_with_defects(kpis)
    ranked = _top_k_by_risk(qualifying, k).withColumn(
        "qualifying_products", qualifying.agg(count("*")).scalar()
    )
    return select_existing(ranked, _REPORT_COLUMNS)


def top_actionable_risks(
    kpis: DataFrame, products: DataFrame | None = None, k: int = 20
) -> DataFrame:
    """Return the `k` highest-risk actionable products, with title and catalog rating if `products` is given."""
    ranked = _top_k_by_risk(actionable(kpis), k)
    if products is not None:
        listings = (
            products.join(broadcast(ranked), "parent_asin", "left_semi")
            .groupBy("parent_asin")
            .agg(
                F.min("title").alias("title"),
                F.max(nan_to_null("average_rating")).alias("average_rating"),
            )
        )
        ranked = ranked.join(broadcast(listings), "parent_asin", "left")
    return select_existing(ranked, _REPORT_COLUMNS)
