"""Tests for shuffle avoidance and ID handling in representative text selection. All texts are synthetic."""

import re
from math import sqrt

import pytest

from shelfrisk.operators import joins, ranking, terms
from tests.builders import table, make_themed_texts, words
from tests.support import assert_rows, physical_plan

TEXT_SCHEMA = "id bigint, topic_id bigint, text string"


@pytest.fixture(scope="module")
def stop_words(spark):
    return words(spark, "the")


def test_scoring_tokenizes_once_and_does_not_shuffle_by_term(
    spark, stop_words, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        terms,
        "top_k",
        lambda df, *args: plans.append(physical_plan(df)) or ranking.top_k(df, *args),
    )
    df = table(
        spark, TEXT_SCHEMA, [(1, 0, "lid leak"), (2, 0, "leak leak"), (3, 1, "loud")]
    )
    terms.representative_texts(df, "id", "text", stop_words, min_df=1)
    (scoring_plan,) = plans
    assert scoring_plan.count("sort_array") == 1 and not re.search(
        r"hashpartitioning\([^)]*term#", scoring_plan
    )


@pytest.mark.parametrize(("limit", "is_shuffled"), [(2, False), (1, True)])
def test_text_join_avoids_shuffle_when_top_ids_fit_broadcast_limit(
    spark, stop_words, monkeypatch, limit, is_shuffled
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    df = table(spark, TEXT_SCHEMA, [(1, 0, "leak"), (2, 0, "the leak"), (3, 1, "loud")])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        actual_df = terms.representative_texts(
            df, "id", "text", stop_words, k=1, min_df=1
        )
        assert ("hashpartitioning" in physical_plan(actual_df)) == is_shuffled
        assert_rows(actual_df, [(0, 1, 1, "leak", 1.0), (1, 1, 3, "loud", 1.0)])
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_per_row_term_counts_match_grouped_counts(spark, stop_words):
    edge_cases = [
        None,
        "",
        "the",
        "x",
        "leak",
        "Leak the leak, LEAK",
        "aa bb aa bb zz zz",
        "lid leak " * 5000,
    ]
    texts = [*edge_cases, *(text for _, text in make_themed_texts(10))]
    df = table(
        spark,
        TEXT_SCHEMA,
        [(i or None, 0, text) for i, text in enumerate(reversed(texts))],
    )
    grouped_df = terms.count_terms(df, "text", stop_words, ["id"])
    per_row_df = terms.count_terms(df, "text", stop_words, ["id"], by_is_unique=True)
    assert per_row_df.dtypes == grouped_df.dtypes
    assert_rows(per_row_df, grouped_df)


def test_texts_with_same_id_are_scored_as_one_document(spark, stop_words):
    df = table(
        spark,
        TEXT_SCHEMA,
        [(1, 0, "leak"), (1, 0, "the leak"), (1, 0, "bad"), (1, 0, None)],
    )
    expected = [(0, 1, 1, text, 1.0) for text in ("leak", "the leak", "bad", None)]
    assert_rows(
        terms.representative_texts(df, "id", "text", stop_words, min_df=1), expected
    )


@pytest.mark.parametrize("second_text", ["leak", "the leak"])
def test_texts_with_null_id_occupy_one_rank_but_are_excluded_from_output(
    spark, stop_words, second_text
):
    df = table(
        spark,
        TEXT_SCHEMA,
        [(None, 0, "leak"), (None, 0, second_text), (1, 0, "bad"), (1, 0, "bad")],
    )
    assert_rows(
        terms.representative_texts(df, "id", "text", stop_words, min_df=1),
        [(0, 2, 1, "bad", sqrt(0.5))],
    )


@pytest.mark.parametrize("records", [[], [(1, 0, None), (2, 0, ""), (3, None, "leak")]])
def test_representative_texts_excludes_rows_without_topic_or_terms(
    spark, stop_words, records
):
    assert_rows(
        terms.representative_texts(
            table(spark, TEXT_SCHEMA, records), "id", "text", stop_words, min_df=1
        ),
        [],
    )
