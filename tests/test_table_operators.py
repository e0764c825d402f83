"""Tests for projections, filters, deduplication, rankings and joins."""

from math import nan

import pytest
from pyspark.errors import NumberFormatException
from pyspark.sql.functions import asc_nulls_last

from shelfrisk.operators import columns, duplicates, filters, joins, ranking
from tests.builders import products, reviews, table
from tests.support import assert_rows


def values(df) -> list:
    return [row[0] for row in df.collect()]


def test_selects_reorders_and_replaces_columns(spark):
    df = table(spark, "a int, b int, c int", [(1, 2, 3)])
    assert columns.select_existing(df, ["c", "absent", "a"]).columns == ["c", "a"]
    assert columns.reorder_columns(df, ["c"]).columns == ["c", "a", "b"]
    assert columns.replace_column(df, "a", "c").first().asDict() == {"b": 2, "a": 3}


def test_invalid_cast_returns_null_unless_strict(spark):
    df = table(spark, "rating string", [("4.5",), ("many",)])
    assert values(columns.cast_columns(df, {"rating": "double"})) == [4.5, None]
    with pytest.raises(NumberFormatException):
        columns.cast_columns(df, {"rating": "double"}, strict=True).collect()


def test_fills_and_filters_blanks_and_nulls_without_trimming(spark):
    df = table(spark, "brand string", [(None,), ("",), ("  ",), ("\t",), (" Acme ",)])
    assert values(columns.fill_blank(df, {"brand": "?"})) == [
        "?",
        "?",
        "?",
        "\t",
        " Acme ",
    ]
    assert values(columns.fill_nulls(df, {"brand": "?"})) == [
        "?",
        "",
        "  ",
        "\t",
        " Acme ",
    ]
    assert values(filters.filter_nonblank(df, "brand")) == ["\t", " Acme "]


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    first_df = table(spark, "a int, b int", [(1, 2)])
    second_df = table(spark, "b int, a int", [(2, 1)])
    assert_rows(columns.union_by_name(first_df, second_df), [(1, 2), (1, 2)])
    assert_rows(
        columns.concat_frames(spark, [second_df, first_df.limit(0)], first_df.schema),
        [(1, 2)],
    )
    assert columns.concat_frames(spark, [], first_df.schema).isEmpty()


def test_rating_filters_handle_fractional_ratings_and_drop_null_and_nan(spark):
    df = table(
        spark,
        "rating double",
        [(rating,) for rating in (0, 1, 2.5, 3, 3.5, 5, 6, None, nan)],
    )
    assert values(filters.filter_valid_ratings(df)) == [1, 2.5, 3, 3.5, 5]
    assert values(filters.filter_rating_in(df)) == [1, 3]
    assert [values(split_df) for split_df in filters.split_by_rating(df)] == [
        [0, 1, 2.5, 3],
        [3.5, 5, 6],
    ]
    assert values(filters.filter_complete(df, ["rating"], {"rating": (1, 5)})) == [
        2.5,
        3,
        3.5,
    ]


def test_only_null_price_counts_as_unpriced(spark):
    records = [
        ("kept", None, 4.0),
        ("blank", " ", 5.0),
        ("poor", None, 3.9),
        ("unrated", None, nan),
    ]
    df = table(spark, "title string, price string, average_rating double", records)
    assert values(filters.unpriced_high_rated(df)) == ["kept"]


def test_dedup_rows_ignores_map_key_order_and_distinguishes_nan_from_null(spark):
    styles = [{"Size": "M", "Color": "Red"}, {"Color": "Red", "Size": "M"}]
    df = reviews(
        spark,
        [
            *({"rating": nan, "style": style} for style in [*styles, styles[0]]),
            {"style": styles[0]},
        ],
    )
    deduped_df = duplicates.dedup_rows(df, "copies")
    assert deduped_df.drop("copies").dtypes == df.dtypes
    assert sorted((row.copies, row.style) for row in deduped_df.collect()) == [
        (1, styles[0]),
        (3, styles[0]),
    ]
    assert_rows(duplicates.duplicate_stats(df), [(4, 2, 2, 50.0, 3)])
    assert duplicates.duplicated_row_count(df, ["source_category"]) == 4


def test_duplicate_keys_compares_maps_nested_in_arrays(spark):
    video_arrays = [[{"a": "1", "b": "2"}], [{"b": "2", "a": "1"}], [None]]
    df = products(
        spark,
        [*({"videos": videos} for videos in video_arrays), {"parent_asin": "once"}],
    )
    assert_rows(duplicates.duplicate_keys(df, ["parent_asin"]), [(None, 3, 2, 1, 2)])


def test_dedup_by_keys_uses_default_or_custom_ordering(spark):
    df = table(
        spark,
        "key string, value int",
        [("a", 1), ("a", 2), ("a", None), (None, 3), (None, 4)],
    )
    assert_rows(duplicates.dedup_by_keys(df, ["key"]), [("a", 2), (None, 4)])
    assert_rows(
        duplicates.dedup_by_keys(df, ["key"], [asc_nulls_last("value")]),
        [("a", 1), (None, 3)],
    )
    assert_rows(duplicates.distinct_values(df, "key"), [("a",)])
    assert_rows(
        duplicates.distinct_values(df, "key", drop_null=False), [("a",), (None,)]
    )


def test_ranking_breaks_ties_by_lowest_value_with_nulls_last(spark):
    df = table(
        spark,
        "shelf int, store string",
        [(1, store) for store in ("b", "b", None, None, "a", "a", "NULL")],
    )
    assert_rows(
        ranking.top_values(df, "store", k=3), [(1, "a", 2), (2, "b", 2), (3, None, 2)]
    )
    assert_rows(ranking.top_stores(df), [(1, "a", 2), (2, "b", 2)])
    assert_rows(ranking.group_mode(df, "store", ["shelf"]), [(1, "a")])


def test_top_array_elements_counts_every_occurrence(spark):
    df = table(spark, "features array<string>", [(["a", "a", "b"],), ([],), (None,)])
    assert_rows(ranking.top_array_elements(df, "features"), [(1, "a", 2), (2, "b", 1)])


def test_unrated_reviews_count_towards_min_reviews_but_not_mean_rating(spark):
    df = table(
        spark,
        "asin string, rating double",
        [("a", 4), ("a", nan), ("b", 5), ("c", 1), ("c", 2)],
    )
    assert_rows(
        ranking.top_rated_products(df, min_reviews=2),
        [(1, "a", 2, 4.0), (2, "c", 2, 1.5)],
    )


@pytest.mark.parametrize("max_hot_keys", [1, 10])
def test_skewed_join_matches_standard_left_join(spark, monkeypatch, max_hot_keys):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", max_hot_keys)
    join_keys = (
        ["hot"] * 9 + [None] * 7 + ["hot and unlisted"] * 5 + ["cold", "unlisted"]
    )
    fact_df = table(spark, "number int, key string", enumerate(join_keys))
    lookup_df = table(
        spark,
        "key string, value int",
        [("hot", 1), ("hot", 2), ("cold", 3), (None, 4), ("unused", 5)],
    )
    assert_rows(
        joins.left_join_skewed(fact_df, lookup_df, "key", hot_rows=5),
        fact_df.join(lookup_df, "key", "left"),
    )
