"""Tests for the data materialized to disk during topic fitting."""

from pyspark.sql.functions import col, when

from shelfrisk.learning import topic_model
from tests.builders import make_gaussian_clusters, points, table
from tests.support import assert_rows


def test_fit_topics_does_not_materialize_text_column(spark, monkeypatch):
    materialized_columns = set()
    original_materialize = topic_model.materialize

    def materialize_spy(df):
        materialized_columns.update(df.columns)
        return original_materialize(df)

    monkeypatch.setattr(topic_model, "materialize", materialize_spy)
    text_expr = when(col("id") < 150, "leak").otherwise("noise")
    texts_df = points(
        spark, make_gaussian_clusters([150, 100], [0.02, 0.02], haze=0)
    ).withColumn("text", text_expr)
    model, assigned_df = topic_model.fit_topics(
        texts_df, "id", "text", "vector", table(spark, "word string", [("the",)])
    )
    assert_rows(
        model.topics.select("topic_name", "size"), [("0_leak", 150), ("1_noise", 100)]
    )
    assert_rows(assigned_df, [(row_id, int(row_id >= 150)) for row_id in range(250)])
    assert "text" not in materialized_columns
