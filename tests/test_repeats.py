"""Test that unique keys are filtered out before aggregation without losing duplicates. All users are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, spark_partition_id

from shelfrisk.operators import duplicates
from shelfrisk.queries import cleaning
from tests.builders import table
from tests.support import assert_matches_sql, assert_rows

REVIEW_SCHEMA = "user_id string, asin string, timestamp bigint"
KEYS = ["user_id", "asin"]
DUPLICATE_ROWS = [
    ("ann", "a", 1),
    ("ann", "a", 1),
    ("ann", "a", None),
    (None, "a", 1),
    (None, "a", 2),
    *[("", "", None)] * 2,
]
UNIQUE_ROWS = [("a", None, 1), ("Ann", "a", 1), ("ann", "b", 1)]


def make_unique_reviews(spark, count):
    return spark.range(count, numPartitions=2).select(
        concat(lit("u"), "id"), lit("a"), "id"
    )


def test_repeat_reviewers_filters_most_unique_keys_before_aggregation(
    spark, tmp_path, monkeypatch
):
    input_counts = []

    def spy_duplicate_keys(df, keys):
        input_counts.append(df.count())
        return duplicates.duplicate_keys(df, keys)

    monkeypatch.setattr(cleaning, "duplicate_keys", spy_duplicate_keys)
    reviews_df = table(spark, REVIEW_SCHEMA, DUPLICATE_ROWS + UNIQUE_ROWS).union(
        make_unique_reviews(spark, 50_000)
    )
    reviews_df.write.parquet(str(tmp_path / "reviews.parquet"))
    assert_matches_sql(
        cleaning.repeat_reviewers(spark, str(tmp_path)),
        cleaning.REPEAT_REVIEWERS_SQL,
        str(tmp_path),
    )
    assert input_counts[0] < 50_000 / 4


def test_candidates_include_rare_duplicates_even_with_null_or_empty_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(duplicates, "MAX_HOT_KEYS", 2)
    df = (
        table(spark, REVIEW_SCHEMA, DUPLICATE_ROWS + UNIQUE_ROWS)
        .union(make_unique_reviews(spark, 100))
        .coalesce(1)
    )
    candidates_df = duplicates.find_duplicate_candidates(df, KEYS)
    expected = [("ann", "a", 3, 2, 1, 2), (None, "a", 2, 2, 0, 1), ("", "", 2, 1, 1, 2)]
    assert_rows(duplicates.duplicate_keys(candidates_df, KEYS), expected)
    assert candidates_df.count() <= len(DUPLICATE_ROWS) + 2


@pytest.mark.parametrize(("user", "times"), [("ann", 4000), ("ann", 1), (None, 1)])
def test_hot_key_rows_are_retained_and_distributed_across_partitions(
    spark, user, times
):
    ids_df = spark.range(4000, numPartitions=16)
    df = ids_df.select(lit(user).cast("string"), lit("a"), col("id") % times).toDF(
        *KEYS, "timestamp"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_sizes = (
            duplicates.find_duplicate_candidates(df, KEYS)
            .groupBy(spark_partition_id())
            .count()
        )
        max_partition_size, total_rows = partition_sizes.agg(
            F.max("count"), F.sum("count")
        ).first()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert total_rows == 4000 and max_partition_size <= total_rows / 2


def test_empty_input_has_no_duplicate_candidates(spark):
    assert_rows(
        duplicates.find_duplicate_candidates(table(spark, REVIEW_SCHEMA, []), KEYS), []
    )
