"""Exact and approximate quartiles per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    floor,
    log1p,
    percentile_approx,
    rint,
    signum,
    when,
)

from shelfrisk.operators.ranking import compute_bucket_offsets, with_running_total
from shelfrisk.sources.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Buckets are log-scaled: values with a relative difference above about 1 / resolution fall into different buckets.
_BUCKET_RESOLUTION = 256


def value_counts(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Count occurrences of each value per group, excluding null and NaN, and materialize the result for reuse."""
    return materialize(df.dropna(subset=[col]).groupBy(*by, col).count())


def exact_quartiles(counts: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute `q1`, `median` and `q3` from `value_counts`, interpolating at position p * (n - 1) of the sorted values.

    Spark's `percentile` collects all of a group's distinct values in one task. To avoid that, values
    are bucketed by magnitude and each bucket is sorted separately.
    """
    value = F.col(col).cast("double")
    count = F.col("count")
    bucketed = counts.withColumn(
        "bucket", rint(signum(value) * log1p(F.abs(value)) * _BUCKET_RESOLUTION)
    )
    ranked = with_running_total(
        bucketed, compute_bucket_offsets(bucketed, by, count), by, [col], count
    )

    def quantile(probability: float) -> Column:
        position = (F.col("total") - 1) * probability
        lower = F.min(when(F.col("running") > floor(position), value))
        upper = F.min(when(F.col("running") > ceil(position), value))
        return when(upper == lower, lower).otherwise(
            lower + (upper - lower) * F.max(position - floor(position))
        )

    return ranked.groupBy(*by).agg(
        *(quantile(probability).alias(name) for name, probability in QUARTILES.items())
    )


def approximate_quartiles(
    df: DataFrame, col: str, by: Sequence[str] = (), accuracy: int = 10_000
) -> DataFrame:
    """Compute the exact `value_count` and quartiles from a mergeable sketch with relative rank error 1 / `accuracy`."""
    aggregated = (
        df.dropna(subset=[col])
        .groupBy(*by)
        .agg(
            F.count("*").alias("value_count"),
            percentile_approx(col, list(QUARTILES.values()), accuracy).alias(
                "quartiles"
            ),
        )
    )
    return aggregated.select(
        *by,
        "value_count",
        *(
            F.col("quartiles")[index].alias(name)
            for index, name in enumerate(QUARTILES)
        ),
    )
