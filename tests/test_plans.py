"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    spark_partition_id,
    when,
)

from shelfrisk.operators import joins, language, ranking, sampling, tagging
from shelfrisk.operators.duplicates import dedup_rows, duplicated_row_count
from shelfrisk.operators.products import product_dimension
from shelfrisk.operators.profiling import profile_missing_values
from shelfrisk.operators.reviews import clean_reviews, review_kpis
from shelfrisk.operators.risk import compute_risk_kpis_single_pass
from shelfrisk.operators.scorecards import store_risk_scorecard
from shelfrisk.plans.ingest import parse_delivered_reviews
from shelfrisk.sources.json_lines import OK, parse_products, parse_reviews
from shelfrisk.sources.tables import load_table
from shelfrisk.sources.workspace import materialize, release, row_count
from tests.builders import glossary, make_keywords, labels
from tests.support import assert_rows, physical_plan


@pytest.fixture(scope="module")
def history(spark, data_dir):
    return load_table(spark, data_dir, "reviews")


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange\b", plan))


def test_review_kpis_prune_text_column_and_partially_aggregate_before_single_shuffle(
    history,
):
    plan = physical_plan(review_kpis(history))
    assert count_shuffles(plan) == 1 and "partial_count" in plan and "text#" not in plan


def test_missing_value_profile_uses_single_scan(history):
    assert physical_plan(profile_missing_values(history)).count("FileScan") == 1


@pytest.fixture(scope="module")
def rules(spark):
    return tagging.make_keyword_assigner(make_keywords(spark)), labels(spark)


def test_tagging_uses_single_scan_without_python_udfs_or_shuffles(history, rules):
    negative_plan, risk_plan = (
        physical_plan(tag(history, *rules))
        for tag in (tagging.tag_negative_reviews, tagging.tag_risk)
    )
    assert "LessThanOrEqual(rating,3.0)" in negative_plan
    for plan in (negative_plan, risk_plan):
        assert (
            plan.count("FileScan") == 1
            and "Python" not in plan
            and count_shuffles(plan) == 0
        )


def test_risk_kpis_use_single_scan_and_shuffle_only_aggregates(history, rules):
    plan = physical_plan(
        compute_risk_kpis_single_pass(tagging.tag_reviews(history, *rules))
    )
    assert (
        plan.count("FileScan") == 1
        and count_shuffles(plan) == 2
        and "SortMergeJoin" not in plan
    )


@pytest.mark.parametrize(
    "sample", [sampling.sample_bernoulli, sampling.sample_fraction]
)
def test_sampling_shuffles_only_duplicate_rows(history, sample, monkeypatch):
    dedup_input_counts = []
    monkeypatch.setattr(
        sampling,
        "dedup_rows",
        lambda df, count: dedup_input_counts.append(df.count())
        or dedup_rows(df, count),
    )
    unique_rows_plan = physical_plan(sample(history)).partition("FileScan")[0]
    assert "LeftAnti" in unique_rows_plan and count_shuffles(unique_rows_plan) == 0
    assert dedup_input_counts == [duplicated_row_count(history)]


def test_small_year_and_file_lookups_use_broadcast_joins(spark, data_dir, history):
    catalog_df = load_table(spark, data_dir, "products")
    merged_files_df = history.select("source_category").distinct()
    assert re.search(
        r"BroadcastHashJoin \[year",
        physical_plan(store_risk_scorecard(catalog_df, history)),
    )
    unmerged_df = joins.anti_join_lookup(
        history, merged_files_df.hint("merge"), "source_category"
    )
    assert "BroadcastHashJoin" in physical_plan(unmerged_df) and unmerged_df.isEmpty()


def test_fallback_translator_avoids_python_udfs_and_shuffles(spark, history):
    spanish_df = history.withColumn("detected_language", lit("es"))
    plan = physical_plan(
        language.word_for_word_translator(glossary(spark), "text")(spanish_df)
    )
    assert "Python" not in plan and count_shuffles(plan) == 0


def test_text_preparation_normalizes_once_and_shuffles_only_to_deduplicate(
    spark, history
):
    tagged_df = language.tag_languages(history, glossary(spark))
    plan = physical_plan(
        language.prepare_review_text(
            tagged_df, language.glossary_translator(glossary(spark))
        )
    )
    assert plan.count(r"[^a-z\s]+") == 1 and plan.count("FileScan") == 1
    assert "Python" not in plan and count_shuffles(plan) == 1


def test_json_is_parsed_once_regardless_of_downstream_filters(spark, data_dir):
    valid_df = parse_reviews(load_table(spark, data_dir, "review_lines")).filter(
        col("status") == OK
    )
    dim_df = product_dimension(
        parse_products(load_table(spark, data_dir, "product_lines"))
    )
    for plan in map(physical_plan, (valid_df, dim_df)):
        assert plan.count("parseJson") == 1 and count_shuffles(plan) == 0


def test_only_selected_fields_are_type_checked(spark, data_dir):
    plan = physical_plan(
        parse_delivered_reviews(load_table(spark, data_dir, "review_lines")).select(
            "rating"
        )
    )
    assert "['rating']" in plan and "['text']" not in plan


def test_ranking_applies_window_group_limit_before_shuffle(history):
    for df in (
        clean_reviews(history),
        ranking.top_k(history, 3, ["timestamp"], ["parent_asin"]),
    ):
        assert re.search(r"WindowGroupLimit .* Partial", physical_plan(df))


@pytest.mark.parametrize("hot_key", [-1, None])
def test_skewed_join_keeps_hot_key_rows_distributed_across_partitions(spark, hot_key):
    facts_df = spark.range(30_000, numPartitions=10).select(
        when(col("id") % 3 > 0, col("id")).otherwise(hot_key)
    )
    lookup_df = spark.range(-1, 30_000).withColumn("found", lit(True)).hint("merge")
    joined_df = joins.left_join_skewed(
        facts_df.toDF("id"), lookup_df, "id", hot_rows=1000
    )
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count_if(col("id").eqNullSafe(hot_key)).alias("hot")
    )
    assert partition_counts_df.agg(F.max("hot"), F.sum("hot")).first() == (1000, 10_000)


def test_lookup_is_broadcast_only_within_row_limit(spark, monkeypatch):
    facts_df = spark.range(3)
    lookup_df = spark.range(2).withColumn("found", lit(True)).hint("merge")
    for limit, is_broadcast in ((2, True), (1, False)):
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
        joined_df = joins.left_join_lookup(facts_df, lookup_df, "id")
        assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast
        assert_rows(joined_df, [(0, True), (1, True), (2, None)])


@pytest.fixture
def fixed_partitions(spark):
    """Use 16 shuffle partitions and disable AQE so Spark does not coalesce or split them."""
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("hot_key", [-1, None])
def test_salted_join_distributes_identical_rows_and_matches_unsalted_join(
    spark, fixed_partitions, hot_key
):
    join_key = when(col("id") % 3 > 0, col("id")).otherwise(hot_key).alias("id")
    facts_df = spark.range(3000, numPartitions=10).select(join_key)
    lookup_df = spark.range(-1, 2000).withColumn(
        "side", explode(lit(["left", "right"]))
    )
    joined_df = joins.join_salted(
        facts_df, lookup_df, "id", "left", spread_by=(), hot_rows=100
    )
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count_if(col("id").eqNullSafe(hot_key)).alias("hot")
    )
    assert partition_counts_df.agg(F.max("hot") / F.sum("hot")).first()[0] <= 0.4
    assert_rows(joined_df, facts_df.join(lookup_df, "id", "left"))


def test_skewed_join_salts_hot_key_when_lookup_rows_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    facts_df = spark.range(30).select(greatest("id", lit(25)).alias("id"))
    lookup_df = spark.range(25, 28).withColumn("entry", explode(lit([1, 2, 3])))
    joined_df = joins.left_join_skewed(facts_df, lookup_df, "id", hot_rows=10)
    assert re.search(r"SortMergeJoin \[id#\d+L, _salt", physical_plan(joined_df))
    assert_rows(joined_df, facts_df.join(lookup_df, "id", "left"))


def test_row_count_does_not_scan_materialized_table(spark):
    range_df = spark.range(50)
    empty_join_df = range_df.join(spark.range(50, 60).distinct(), "id")
    for df, size in (
        (range_df, 50),
        (range_df.orderBy(desc("id")), 50),
        (range_df.limit(0), 0),
        (empty_join_df, 0),
    ):
        materialized_df = materialize(df)
        release(materialized_df)
        assert row_count(materialized_df) == row_count(df) == size
