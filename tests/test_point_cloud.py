"""Tests for preparing vectors for search with PointCloud."""

from pyspark.sql.functions import arrow_udf, col

from shelfrisk.learning.points import PointCloud
from tests.builders import points
from tests.support import assert_rows


def test_vectors_are_computed_once_and_duplicates_share_result_of_first_occurrence(
    spark,
):
    vectors_computed = spark.sparkContext.accumulator(0)

    def count_vectors(vectors):
        vectors_computed.add(len(vectors))
        return vectors

    points_df = points(spark, [[1, 0]] * 5 + [[0, 1]] * 2 + [[1, 1]])
    cloud = PointCloud.of(
        points_df, "id", arrow_udf(count_vectors, "array<float>")("vector"), copies=2
    )
    assert (cloud.size, cloud.weight) == (5, 8)
    assert_rows(
        cloud.points.select("id", "weight"), [(0, 4), (1, 1), (5, 1), (6, 1), (7, 1)]
    )
    actual = cloud.to_rows(cloud.points.select("id", col("id").alias("source")))
    assert_rows(actual, list(enumerate([0, 0, 0, 0, 0, 5, 5, 7])))
    assert vectors_computed.value == 8
