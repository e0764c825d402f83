"""Frequency tables and trends for reviews and products."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, count, count_if, when

from shelfrisk.functions.dates import EpochUnit, review_year
from shelfrisk.functions.nested import explode_values
from shelfrisk.functions.numbers import nan_to_null, parse_price
from shelfrisk.functions.ratings import is_helpful, is_rated
from shelfrisk.functions.text import text_length
from shelfrisk.operators.columns import nans_to_nulls
from shelfrisk.operators.ranking import top_k

_STARS = (1, 2, 3, 4, 5)


def share_within(count_col: str, by: Sequence[str]) -> Column:
    """Return each row's `share` of its group total. Intended for aggregated data with few rows per group."""
    return (F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*by))).alias(
        "share"
    )


def value_distribution(
    df: DataFrame, col: str, by: Sequence[str] = (), count_col: str = "count"
) -> DataFrame:
    """Count rows per value. NaN is treated as null, and nulls form their own group."""
    return (
        nans_to_nulls(df.select(*by, col))
        .groupBy(*by, col)
        .agg(count("*").alias(count_col))
    )


def helpful_vote_distribution(reviews: DataFrame) -> DataFrame:
    """Count reviews by number of helpful votes, excluding those with none."""
    return value_distribution(
        reviews.filter(is_helpful()), "helpful_vote", count_col="review_count"
    )


def rating_counts(reviews: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count reviews and verified purchases per rating."""
    return reviews.groupBy(*by, nan_to_null("rating").alias("rating")).agg(
        count("*").alias("review_count"),
        count_if("verified_purchase").alias("verified_count"),
    )


def rating_by_verified(reviews: DataFrame) -> DataFrame:
    """Count reviews by `verified_purchase` and rating."""
    return value_distribution(reviews, "rating", ["verified_purchase"], "review_count")


def rating_verified_pivot(reviews: DataFrame) -> DataFrame:
    """Pivot `rating_by_verified` to one column per star rating, plus other and missing; empty cells are null."""
    rating = F.col("rating")
    conditions = {f"rating_{stars}": rating == stars for stars in _STARS}
    conditions |= {"rating_other": ~rating.isin(*_STARS), "rating_missing": ~is_rated()}
    return (
        rating_by_verified(reviews)
        .groupBy("verified_purchase")
        .agg(
            *(
                F.sum(when(condition, F.col("review_count"))).alias(name)
                for name, condition in conditions.items()
            ),
            F.sum("review_count").alias("review_count"),
        )
    )


def length_by_rating(reviews: DataFrame) -> DataFrame:
    """Compute the mean review length per rating."""
    return reviews.groupBy(nan_to_null("rating").alias("rating")).agg(
        avg(text_length("text")).alias("avg_length")
    )


def yearly_counts(
    df: DataFrame, year: Column, by: Sequence[str] = (), count_col: str = "count"
) -> DataFrame:
    """Count rows per `year`, an aliased expression. Rows with a null year form their own group."""
    return df.groupBy(*by, year).agg(count("*").alias(count_col))


def yearly_rating(
    reviews: DataFrame, by: Sequence[str] = (), unit: EpochUnit = "ms"
) -> DataFrame:
    """Compute the review count and mean rating per UTC year."""
    return reviews.groupBy(
        *by, review_year("timestamp", unit).alias("review_year")
    ).agg(
        count("*").alias("review_count"), avg(nan_to_null("rating")).alias("avg_rating")
    )


def price_by_rating(products: DataFrame) -> DataFrame:
    """Compute the product count, count with a numeric price, and mean price for each average rating."""
    price = parse_price("price")
    return products.groupBy(nan_to_null("average_rating").alias("average_rating")).agg(
        count("*").alias("product_count"),
        count(price).alias("priced_count"),
        avg(price).alias("avg_price"),
    )


def category_rating_stats(products: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` categories by unweighted mean product rating, with their total rating counts."""
    category_stats = (
        products.withColumn("category", explode_values("categories"))
        .groupBy("category")
        .agg(
            avg(nan_to_null("average_rating")).alias("mean_rating"),
            F.sum("rating_number").alias("total_ratings"),
        )
    )
    # Round so that means differing only by floating-point summation order are treated as ties.
    return top_k(
        category_stats,
        k,
        [F.round("mean_rating", 9).desc(), asc_nulls_last("category")],
    )
