"""Chart aggregations, computed over the full dataset rather than a sample.

Each operator first aggregates its input to counts per distinct value and works on those.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    create_map,
    exp,
    explode,
    floor,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from shelfrisk.functions.numbers import power_of_ten_floor, sum_or_zero
from shelfrisk.operators.columns import to_long
from shelfrisk.operators.filters import filter_complete
from shelfrisk.operators.joins import join_null_safe
from shelfrisk.operators.quantiles import QUARTILES, exact_quartiles, value_counts

# Prevents floating-point error from assigning a value on a bin edge to the lower bin.
_EDGE_TOLERANCE = 1e-9
_WHISKER_IQR_MULTIPLIER = 1.5
_DENSITY_MARGIN = 3


def histograms(df: DataFrame, charts: Mapping[str, tuple[Column, int]]) -> DataFrame:
    """Compute equal-width histograms in one scan; `charts` maps each name to a value expression and bin count.

    Empty bins are included, the maximum falls into the last bin, and a chart with no values produces no rows.
    """
    values = to_long(
        df,
        {name: value.cast("double") for name, (value, _) in charts.items()},
        "chart",
        "value",
    )
    counts = value_counts(values, "value", ["chart"])
    bins_by_chart = create_map(
        *(lit(item) for name, (_, bins) in charts.items() for item in (name, bins))
    )
    ranges = counts.groupBy("chart").agg(
        F.min("value").alias("low"), (F.max("value") - F.min("value")).alias("span")
    )
    ranges = ranges.withColumn("bins", bins_by_chart[F.col("chart")])

    low = F.col("low")
    span = F.col("span")
    bins = F.col("bins")
    bin_index = F.col("bin")
    position = coalesce(try_divide(bins * (F.col("value") - low), span), lit(0))
    bin_counts = (
        counts.join(broadcast(ranges), "chart")
        .groupBy(
            "chart",
            least(floor(position + _EDGE_TOLERANCE), bins - 1).cast("int").alias("bin"),
        )
        .agg(F.sum("count").alias("count"))
    )
    return (
        ranges.withColumn("bin", explode(sequence(lit(0), bins - 1)))
        .join(broadcast(bin_counts), ["chart", "bin"], "left")
        .select(
            "chart",
            "bin",
            (low + bin_index * span / bins).alias("bin_start"),
            (low + (bin_index + 1) * span / bins).alias("bin_end"),
            coalesce("count", lit(0)).alias("count"),
        )
    )


def histogram(df: DataFrame, value: Column, bins: int) -> DataFrame:
    """Compute a single equal-width histogram; see `histograms`."""
    return histograms(df, {"histogram": (value, bins)}).drop("chart")


def density_curve(df: DataFrame, col: str, num_points: int = 200) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth; empty if the values do not vary.

    The curve extends three bandwidths beyond the minimum and maximum values.
    """
    counts = value_counts(df.select(F.col(col).alias("value")), "value")
    value, count = F.col("value"), F.col("count")
    n, total, low, high = counts.agg(
        F.sum(count), F.sum(value * count), F.min(value), F.max(value)
    ).first()
    if low == high:
        return df.sparkSession.createDataFrame(
            [], "point int, x double, density double"
        )
    sum_of_squares = counts.agg(F.sum(count * (value - total / n) ** 2)).first()[0]
    bandwidth = math.sqrt(sum_of_squares / (n - 1)) * n**-0.2
    start = low - _DENSITY_MARGIN * bandwidth
    end = high + _DENSITY_MARGIN * bandwidth
    kernel = exp(-0.5 * ((F.col("x") - value) / bandwidth) ** 2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    return (
        counts.withColumn("point", explode(sequence(lit(0), lit(num_points - 1))))
        .withColumn("x", start + F.col("point") * ((end - start) / (num_points - 1)))
        .groupBy("point", "x")
        .agg((F.sum(count * kernel) / n).alias("density"))
    )


def box_stats(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Compute box plot statistics per group: count, mean, quartiles, whiskers and outlier count.

    The whiskers end at the furthest values within 1.5 interquartile ranges of the box.
    """
    counts = value_counts(df, value_col, by)
    value = F.col(value_col)
    count = F.col("count")
    q1 = F.col("q1")
    q3 = F.col("q3")
    is_inlier = value.between(
        q1 - _WHISKER_IQR_MULTIPLIER * (q3 - q1),
        q3 + _WHISKER_IQR_MULTIPLIER * (q3 - q1),
    )
    return (
        join_null_safe(counts, exact_quartiles(counts, value_col, by), by)
        .groupBy(*by)
        .agg(
            F.sum(count).alias("count"),
            (F.sum(value * count) / F.sum(count)).alias("mean"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.min(when(is_inlier, value)).alias("whisker_low"),
            F.max(when(is_inlier, value)).alias("whisker_high"),
            sum_or_zero(when(~is_inlier, count)).alias("outlier_count"),
        )
    )


def scatter_points(df: DataFrame, x: str, y: str, log_x: bool = False) -> DataFrame:
    """Return each distinct point with its `count`. With `log_x`, positive x values are binned by power of ten."""
    valid_rows = filter_complete(df, [x, y], {x: (0, None)} if log_x else None)
    return valid_rows.groupBy(
        power_of_ten_floor(F.col(x)).alias(x) if log_x else x, y
    ).count()
