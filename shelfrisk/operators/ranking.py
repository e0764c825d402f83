"""Top-k reports and running totals. All sorts use a total ordering, so results do not depend on partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    count,
    desc,
    isnotnull,
    row_number,
)

from shelfrisk.functions.nested import explode_values
from shelfrisk.functions.numbers import nan_to_null
from shelfrisk.operators.filters import filter_placeholders
from shelfrisk.operators.joins import join_null_safe


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows per group, or overall if `by` is empty, with a 1-based `rank`.

    Each task keeps only its local top `k` rows per group before the shuffle, so large groups stay cheap.
    """
    candidates = df if by else df.orderBy(*order_by).limit(k)
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by)).alias("rank")
    other_cols = [name for name in df.columns if name not in by]
    return candidates.select(*by, rank, *other_cols).filter(F.col("rank") <= k)


def preview(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the first `n` rows in sort order, with their `rank`."""
    return top_k(df, n, order_by)


def top_values(
    df: DataFrame,
    col: str,
    k: int = 10,
    by: Sequence[str] = (),
    count_col: str = "count",
) -> DataFrame:
    """Return the `k` most frequent values, including null. Ties are broken by ascending value, nulls last."""
    counts = df.groupBy(*by, col).agg(count("*").alias(count_col))
    return top_k(counts, k, [desc(count_col), asc_nulls_last(col)], by)


def top_array_elements(
    df: DataFrame,
    col: str,
    k: int = 10,
    by: Sequence[str] = (),
    count_col: str = "count",
) -> DataFrame:
    """Return the `k` most frequent elements of an array column, counting every occurrence."""
    return top_values(
        df.select(*by, explode_values(col).alias(col)), col, k, by, count_col
    )


def top_stores(products: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` stores with the most listings, excluding placeholder names."""
    return top_values(
        filter_placeholders(products, "store"), "store", k, count_col="product_count"
    )


def top_rated_products(
    reviews: DataFrame, min_reviews: int = 50, k: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` product variations by mean rating among those with at least `min_reviews` reviews."""
    variation_stats = reviews.groupBy(*by, "asin").agg(
        count("*").alias("total_reviews"),
        avg(nan_to_null("rating")).alias("avg_rating"),
    )
    eligible = variation_stats.filter(F.col("total_reviews") >= min_reviews)
    return top_k(eligible, k, [desc("avg_rating"), asc_nulls_last("asin")], by)


def group_mode(
    df: DataFrame, value_col: str, by: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Return the most frequent non-null value of `value_col` per group, breaking ties by lowest value.

    Rows are weighted by `weight` if given. Groups with only null values are omitted.
    """
    occurrences = count("*") if weight is None else F.sum(weight)
    counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*by, value_col)
        .agg(occurrences.alias("_occurrences"))
    )
    return top_k(counts, 1, [desc("_occurrences"), value_col], by).select(
        *by, value_col
    )


def compute_bucket_offsets(
    df: DataFrame, by: Sequence[str], weight: Column
) -> DataFrame:
    """Compute exclusive (`before`) and inclusive (`through`) cumulative weights per group and `bucket`.

    Also returns each group's `total`. `bucket` must increase with the row order and have bounded cardinality.
    """
    bucket_sizes = df.groupBy(*by, "bucket").agg(F.sum(weight).alias("size"))
    group_window = Window.partitionBy(*by)
    cumulative_size = F.sum("size").over(group_window.orderBy("bucket"))
    return bucket_sizes.select(
        *by,
        "bucket",
        (cumulative_size - F.col("size")).alias("before"),
        cumulative_size.alias("through"),
        F.sum("size").over(group_window).alias("total"),
    )


def with_running_total(
    df: DataFrame,
    offsets: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
) -> DataFrame:
    """Add the group's `total` weight and the `running` weight up to and including each row.

    Each bucket is sorted independently and starts from its offset, so no task has to hold an entire group.
    Rows whose bucket was filtered out of `offsets` are dropped before sorting.
    """
    bucket_window = (
        Window.partitionBy(*by, "bucket")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = join_null_safe(df, offsets, [*by, "bucket"])
    return joined.withColumn(
        "running", F.col("before") + F.sum(weight).over(bucket_window)
    ).drop("before", "through")
