"""Tests for data profiling, quartiles and chart data."""

from datetime import datetime
from math import nan

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, when

from shelfrisk.operators import charts, profiling, quantiles
from tests.builders import DAY_MS, table
from tests.support import assert_rows


def numbers(spark, values):
    return table(spark, "x double", [(value,) for value in values])


def test_nan_counts_as_missing_but_not_null_and_blank_strings_as_present(spark):
    df = table(
        spark,
        "rating double, text string",
        [(1, ""), (nan, "null"), (None, None), (2, " ")],
    )
    assert_rows(profiling.null_counts(df), [("rating", 1), ("text", 1)])
    assert_rows(profiling.non_null_counts(df, ["rating"]), [("rating", 3)])
    assert_rows(profiling.missing_counts(df), [("rating", 2), ("text", 1)])
    assert_rows(profiling.missing_percent(df), [("rating", 50.0), ("text", 25.0)])
    assert_rows(
        profiling.missing_percent(df.limit(0)), [("rating", None), ("text", None)]
    )
    assert_rows(
        profiling.table_shape(df),
        [(1, "rating", "double", 2, 4), (2, "text", "string", 2, 4)],
    )


def test_individual_audits_match_combined_audit(spark):
    reviews = [(0, 0, 1), (6, 3, DAY_MS), (3, None, None), (nan, 9, 5), (None, -1, 5)]
    df = table(spark, "rating double, helpful_vote bigint, timestamp bigint", reviews)
    time_range = datetime(1970, 1, 1, microsecond=1000), datetime(1970, 1, 2)
    assert_rows(profiling.audit_reviews(df), [(5, 2, 2, *time_range, 1.0)])
    assert_rows(profiling.count_invalid_ratings(df), [(2,)])
    assert_rows(profiling.count_helpful(df), [(2,)])
    assert_rows(profiling.time_range(df), [time_range])
    assert_rows(profiling.correlation(df, "rating", "helpful_vote"), [(1.0,)])


def test_exact_quartiles_interpolate_and_approximate_quartiles_do_not(spark):
    df = numbers(spark, [1, 2, 3, 4, None, nan]).withColumn(
        "empty", lit(None).cast("int")
    )
    empty_summary = ("empty", 0, *[None] * 7)
    stddev = float(np.std([1, 2, 3, 4], ddof=1))
    exact_df, approx_df = (
        profiling.summarize_columns(df, df.columns, exact) for exact in (True, False)
    )
    assert_rows(
        exact_df, [("x", 4, 2.5, stddev, 1.0, 1.75, 2.5, 3.25, 4.0), empty_summary]
    )
    assert_rows(
        approx_df, [("x", 4, 2.5, stddev, 1.0, 1.0, 2.0, 3.0, 4.0), empty_summary]
    )


def test_exact_quartiles_match_numpy(spark):
    rng = np.random.default_rng(0)
    groups = {
        "wide": rng.standard_cauchy(501),
        None: [7.0] * 300 + list(range(200)),
        "single": [0.5],
    }
    df = table(
        spark,
        "name string, x double",
        [(name, x) for name, values in groups.items() for x in values],
    )
    actual = quantiles.exact_quartiles(
        quantiles.value_counts(df, "x", ["name"]), "x", ["name"]
    )
    assert_rows(
        actual,
        [
            (name, *np.quantile(values, [0.25, 0.5, 0.75]))
            for name, values in groups.items()
        ],
    )


def test_approximate_quartiles_are_within_rank_tolerance_on_large_input(spark):
    actual = quantiles.approximate_quartiles(
        spark.range(400_000, numPartitions=7), "id"
    ).first()
    assert list(actual) == pytest.approx([400_000, 100_000, 200_000, 300_000], abs=400)


def test_approximate_distinct_counts_are_within_tolerance_and_ignore_duplicates_and_nulls(
    spark,
):
    user_col = when(col("id") >= 1000, col("id").cast("string")).alias("user")
    df = spark.range(201_000).select(user_col, explode(lit(["a", "b"])).alias("shelf"))
    baseline, doubled = (
        profiling.approximate_distinct_counts(input_df, {"users": "user"}, "shelf")
        for input_df in (df, df.union(df))
    )
    estimates = dict(baseline.drop("row_count").collect())
    assert estimates == dict.fromkeys(
        ["a", "b", None], pytest.approx(200_000, rel=0.03)
    )
    assert estimates == dict(doubled.drop("row_count").collect())


@pytest.mark.parametrize(
    "values, expected",
    [
        (
            [0, 0.1, 0.3, None, nan],
            [(0, 0.0, 0.1, 1), (1, 0.1, 0.2, 1), (2, 0.2, 0.3, 1)],
        ),
        ([5, 5], [(0, 5.0, 5.0, 2), (1, 5.0, 5.0, 0), (2, 5.0, 5.0, 0)]),
        ([None], []),
    ],
)
def test_histogram_handles_boundary_constant_and_missing_values(
    spark, values, expected
):
    assert_rows(charts.histogram(numbers(spark, values), col("x"), bins=3), expected)


def test_density_curve_integrates_to_one_and_is_empty_for_constant_input(spark):
    curve = (
        charts.density_curve(numbers(spark, [1, 2, 2, 5, 5, 5, nan]), "x")
        .toPandas()
        .sort_values("point")
    )
    assert len(curve) == 200 and np.trapezoid(curve.density, curve.x) == pytest.approx(
        1, abs=0.003
    )
    assert charts.density_curve(numbers(spark, [3, 3]), "x").isEmpty()


def test_box_plot_whiskers_end_at_extreme_values_within_iqr_fences(spark):
    df = numbers(spark, [1, 2, 3, 4, 100]).withColumn(
        "rating", lit(None).cast("double")
    )
    assert_rows(
        charts.box_stats(df, "x", ["rating"]),
        [(None, 5, 22.0, 2.0, 3.0, 4.0, 1.0, 4.0, 1)],
    )


def test_log_scale_bins_positive_values_by_power_of_ten(spark):
    df = table(
        spark, "x bigint, y double", [(0, 1), (9, 1), (10, 1), (99, 1), (5, nan)]
    )
    assert_rows(
        charts.scatter_points(df, "x", "y", log_x=True), [(1, 1.0, 1), (10, 1.0, 2)]
    )
