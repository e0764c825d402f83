"""Data quality profiles. Each scans its table once, regardless of the number of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    stddev_samp,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType

from shelfrisk.functions.dates import EpochUnit, epoch_to_timestamp
from shelfrisk.functions.numbers import nan_to_null, safe_correlation, sum_or_zero
from shelfrisk.functions.ratings import is_helpful, is_rated, is_valid_rating
from shelfrisk.operators.columns import to_long, union_by_name
from shelfrisk.operators.quantiles import (
    QUARTILES,
    approximate_quartiles,
    exact_quartiles,
    value_counts,
)

# A theta sketch with 2**14 entries is exact up to that many distinct values, with about 1% error beyond that.
_SKETCH_BITS = 14


def _aggregate_as_rows(
    df: DataFrame, agg_specs: Sequence[Mapping[str, Column]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute several sets of aggregates in one pass and return each set as a row."""
    structs = [
        struct(*(expr.alias(name) for name, expr in spec.items())) for spec in agg_specs
    ]
    return (
        df.groupBy(*by).agg(array(*structs).alias("_rows")).select(*by, inline("_rows"))
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Return each column's position, name and type, with the table's `column_count` and `row_count`."""
    agg_specs = [
        {
            "position": lit(position),
            "column_name": lit(name),
            "data_type": lit(data_type),
            "column_count": lit(len(df.columns)),
            "row_count": count("*"),
        }
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return _aggregate_as_rows(df, agg_specs)


def profile_missing_values(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count null, non-null and missing values per group for each non-grouping column.

    Missing means null or NaN. Blank strings and empty arrays do not count as missing.
    """
    row_count = count("*")
    agg_specs = []
    for field in df.schema:
        if field.name not in by:
            value = F.col(f"`{field.name}`")
            cleaned_value = (
                nan_to_null(value)
                if isinstance(field.dataType, DoubleType | FloatType)
                else value
            )
            agg_specs.append(
                {
                    "column_name": lit(field.name),
                    "data_type": lit(field.dataType.simpleString()),
                    "row_count": row_count,
                    "non_null_count": count(value),
                    "usable_count": count(cleaned_value),
                }
            )
    missing_count = F.col("row_count") - F.col("usable_count")
    return _aggregate_as_rows(df, agg_specs, by).select(
        *by,
        "column_name",
        "data_type",
        "row_count",
        (F.col("row_count") - F.col("non_null_count")).alias("null_count"),
        "non_null_count",
        missing_count.alias("missing_count"),
        try_divide(100 * missing_count, "row_count").alias("missing_percent"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Count the nulls in each column."""
    return profile_missing_values(df).select("column_name", "null_count")


def non_null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count the non-null values in each of `cols` (all columns by default)."""
    return profile_missing_values(df if cols is None else df.select(*cols)).select(
        "column_name", "non_null_count"
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Count the null or NaN values in each column."""
    return profile_missing_values(df).select("column_name", "missing_count")


def missing_percent(df: DataFrame) -> DataFrame:
    """Return the percentage of null or NaN values in each column, or null for an empty table."""
    return profile_missing_values(df).select("column_name", "missing_percent")


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max per numeric column, ignoring null and NaN."""
    values = {name: nan_to_null(name) for name in cols}
    agg_specs = [
        {
            "measure": lit(name),
            "value_count": count(value),
            "mean": avg(value),
            "stddev": stddev_samp(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }
        for name, value in values.items()
    ]
    return _aggregate_as_rows(df, agg_specs)


def column_quartiles(
    df: DataFrame, cols: Sequence[str], exact: bool = True
) -> DataFrame:
    """Compute quartiles for each numeric column that has values: interpolated if `exact`, otherwise approximate."""
    unpivoted = to_long(
        df, {name: F.col(name).cast("double") for name in cols}, "measure", "value"
    )
    if exact:
        return exact_quartiles(
            value_counts(unpivoted, "value", ["measure"]), "value", ["measure"]
        )
    return approximate_quartiles(unpivoted, "value", ["measure"])


def summarize_columns(
    df: DataFrame, cols: Sequence[str], exact: bool = True
) -> DataFrame:
    """Extend `describe_columns` with quartiles, which require a second scan."""
    quartiles_by_column = broadcast(
        column_quartiles(df, cols, exact).select("measure", *QUARTILES)
    )
    return (
        describe_columns(df, cols)
        .join(quartiles_by_column, "measure", "left")
        .select(
            "measure",
            "value_count",
            "mean",
            "stddev",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def audit_reviews(
    reviews: DataFrame, by: Sequence[str] = (), unit: EpochUnit = "ms"
) -> DataFrame:
    """Report row count, invalid ratings, helpful reviews, time range and the correlation of votes with rating."""
    return reviews.groupBy(*by).agg(
        count("*").alias("row_count"),
        _invalid_rating_count(),
        _helpful_review_count(),
        *_time_range(unit),
        _correlation("helpful_vote", "rating").alias("vote_rating_correlation"),
    )


def count_invalid_ratings(reviews: DataFrame) -> DataFrame:
    """Count ratings below 1 or above 5. Missing ratings do not count as invalid."""
    return reviews.agg(_invalid_rating_count())


def count_helpful(reviews: DataFrame) -> DataFrame:
    """Count reviews with at least one helpful vote."""
    return reviews.agg(_helpful_review_count())


def time_range(reviews: DataFrame, unit: EpochUnit = "ms") -> DataFrame:
    """Return the earliest and latest review timestamps."""
    return reviews.agg(*_time_range(unit))


def correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return the Pearson correlation of two columns over rows where both are present, or null if undefined."""
    return df.agg(_correlation(x, y).alias("correlation"))


def _invalid_rating_count() -> Column:
    return count_if(is_rated() & ~is_valid_rating()).alias("invalid_ratings")


def _helpful_review_count() -> Column:
    return count_if(is_helpful()).alias("helpful_reviews")


def _time_range(unit: EpochUnit) -> list[Column]:
    return [
        epoch_to_timestamp(F.min("timestamp"), unit).alias("first_review_at"),
        epoch_to_timestamp(F.max("timestamp"), unit).alias("last_review_at"),
    ]


def _correlation(x: str, y: str) -> Column:
    return safe_correlation(nan_to_null(x), nan_to_null(y))


def count_rows_by_stage(df: DataFrame, stages: Mapping[str, Column]) -> DataFrame:
    """Return the `row_count` remaining after each `stage` in a chain of filters."""
    cumulative_condition, agg_specs = lit(True), []
    for stage, condition in stages.items():
        cumulative_condition = cumulative_condition & condition
        agg_specs.append(
            {"stage": lit(stage), "row_count": count_if(cumulative_condition)}
        )
    return _aggregate_as_rows(df, agg_specs)


def approximate_distinct_counts(
    df: DataFrame, cols: Mapping[str, str], by: str
) -> DataFrame:
    """Return `row_count` and approximate distinct counts per group, plus a grand total row with a null group key.

    `cols` maps output names to input columns. The total merges the per-group sketches, so the
    table is scanned once. Estimates are unaffected by row order or duplicate values.
    """
    sketches = df.groupBy(by).agg(
        count("*").alias("row_count"),
        *(
            theta_sketch_agg(when(isnotnull(col), xxhash64(col)), _SKETCH_BITS).alias(
                name
            )
            for name, col in cols.items()
        ),
    )
    merged_sketches = [theta_union_agg(name, _SKETCH_BITS).alias(name) for name in cols]
    grand_total = sketches.agg(
        sum_or_zero("row_count").alias("row_count"), *merged_sketches
    )
    combined = union_by_name(sketches, grand_total, fill_missing=True)
    return combined.withColumns({name: theta_sketch_estimate(name) for name in cols})
