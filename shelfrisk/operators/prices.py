"""Product price history and review metrics per price period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    lag,
    lead,
    lit,
    max_by,
    row_number,
)

from shelfrisk.functions.dates import ceil_to_epoch_ms
from shelfrisk.functions.numbers import parse_price, smoothed_rate
from shelfrisk.functions.ratings import is_rated
from shelfrisk.operators.columns import union_by_name
from shelfrisk.operators.joins import left_join_skewed
from shelfrisk.operators.scorecards import count_defects_by
from shelfrisk.sources.workspace import materialize


def price_periods(products: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per product: `period` (1-based), `price`, `valid_from` and `valid_to`.

    The lowest catalog price is the initial price and has a null `valid_from`. The last period has a null `valid_to`.
    Parsed `deliveries` apply in `landed_at` order, using the last line's price in each. Rows without a key or a
    numeric price are ignored. Updates are deduplicated by product and delivery time before the window sort.
    """

    def clean_prices(df: DataFrame) -> DataFrame:
        return df.withColumn("price", parse_price("price")).dropna(
            subset=["parent_asin", "price"]
        )

    baseline = (
        clean_prices(products).groupBy("parent_asin").agg(F.min("price").alias("price"))
    )
    by_delivery = clean_prices(deliveries).groupBy(
        "parent_asin", col("landed_at").alias("valid_from")
    )
    prices = union_by_name(
        by_delivery.agg(max_by("price", "line_id").alias("price")),
        baseline,
        fill_missing=True,
    )
    product_window = Window.partitionBy("parent_asin").orderBy(
        asc_nulls_first("valid_from")
    )
    changes = prices.withColumn(
        "is_change", ~col("price").eqNullSafe(lag("price").over(product_window))
    )
    return changes.filter("is_change").select(
        "parent_asin",
        row_number().over(product_window).alias("period"),
        "price",
        "valid_from",
        lead("valid_from").over(product_window).alias("valid_to"),
    )


def score_periods(periods: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the rated review count, defect count and smoothed `risk_score` to each row of `price_periods`.

    Periods are start-inclusive and end-exclusive. Undated reviews are ignored, and periods without reviews have a
    null score. Reviews are matched against a per-product array of start times to avoid join fan-out.
    """
    history = materialize(periods)
    start_ms = coalesce(
        ceil_to_epoch_ms("valid_from", history.schema["valid_from"].dataType),
        lit(-(2**63)),
    )
    period_starts = history.groupBy("parent_asin").agg(
        collect_list(start_ms).alias("starts")
    )
    valid_reviews = materialize(
        reviews.filter(is_rated()).select("parent_asin", "timestamp", "rating").dropna()
    )
    period = array_size(
        F.filter("starts", lambda start: start <= col("timestamp"))
    ).alias("period")
    counts = count_defects_by(
        left_join_skewed(valid_reviews, period_starts, "parent_asin"),
        "parent_asin",
        period,
    )
    return history.join(counts, ["parent_asin", "period"], "left").select(
        *history.columns,
        coalesce("reviews", lit(0)).alias("analyzed_review_count"),
        coalesce("defects", lit(0)).alias("defect_count"),
        smoothed_rate(col("defects"), col("reviews")).alias("risk_score"),
    )
