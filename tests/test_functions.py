"""Unit tests for column expressions. The malformed text inputs are synthetic."""

from datetime import date
from math import nan

import pytest
from pyspark.sql.functions import col, concat, lit, repeat

from shelfrisk.functions import dates, nested, numbers, ratings, text
from tests.builders import table

CASES = {
    "normalize_letters": (
        text.normalize_letters,
        "string",
        [
            ("Don't<br>BUY 2!", "dontbuy "),
            (" Très\t\n bien", " trs bien"),
            ("a < b\nc > d", "a b c d"),
            ("no break", "nobreak"),
            (None, None),
        ],
    ),
    "normalize_for_topics": (
        text.normalize_for_topics,
        "string",
        [
            ("Won't<br>FIT 2! WWW.x.invalid", "won t fit 2"),
            ("see https://x.invalid/a now", "see now"),
            ("http://x.invalid<br>next", "next"),
            ("www. alone", "www alone"),
            ("1 <2 <b>x\n<y\nz>", "1 x y z"),
            ("Très 😀", "tr s"),
            (None, ""),
        ],
    ),
    "strip_brackets": (
        text.strip_brackets,
        "string",
        [
            ("a (b) c [d]", "a  c "),
            ("a (b (c) d)", "a  d)"),
            ("a (b", "a (b"),
            ("(a\nb)", "(a\nb)"),
            (None, None),
        ],
    ),
    "clean_key": (text.clean_key, "string", [("\t A 1 \n", "A 1"), (None, "")]),
    "text_length": (text.text_length, "string", [(" é😀", 3), ("", 0), (None, None)]),
    "is_placeholder": (
        text.is_placeholder,
        "string",
        [(None, True), ("  ", True), ("NuLL", True), (" null ", False), ("\t", False)],
    ),
    "file_category": (
        lambda col_name: text.file_category(col_name, "meta_"),
        "string",
        [
            ("a/b/meta_Tools.jsonl", "Tools"),
            ("Big_meta_.jsonl.gz", "Big_meta_.jsonl.gz"),
        ],
    ),
    "with_word_pairs": (
        lambda col_name: text.with_word_pairs(col(col_name)),
        "array<string>",
        [(["a", "b", "c"], ["a", "b", "c", "a b", "b c"]), (["a"], ["a"]), ([], [])],
    ),
    "parse_price": (
        numbers.parse_price,
        "string",
        [
            ("$1,299.50", 1299.5),
            (" 0.0 ", 0.0),
            *(
                (invalid, None)
                for invalid in (" ", "from 9.99", "1e3", "-1", "5\n", None)
            ),
        ],
    ),
    "power_of_ten_floor": (
        lambda col_name: numbers.power_of_ten_floor(col(col_name)),
        "double",
        [(0.99, 0), (1.0, 1), (999.99, 100), (1000.0, 1000), (None, None)],
    ),
    "sentiment": (
        ratings.sentiment,
        "double",
        [
            (4.0, "Positive"),
            (3.0, "Neutral"),
            (3.5, "Negative"),
            (None, "Negative"),
            (nan, "Negative"),
        ],
    ),
    "review_date": (
        dates.review_date,
        "bigint",
        [
            (1588687728923, date(2020, 5, 5)),
            (86_399_999, date(1970, 1, 1)),
            (-1, date(1969, 12, 31)),
            (None, None),
        ],
    ),
    "review_year_of_seconds": (
        lambda col_name: dates.review_year(col_name, unit="s"),
        "bigint",
        [(1672531199, 2022), (1672531200, 2023)],
    ),
    "year_in_text": (
        dates.year_in_text,
        "string",
        [
            ("June 9, 2016", 2016),
            ("12345 2016-06-09", 2016),
            ("soon", None),
            (None, None),
        ],
    ),
    "first_category": (
        nested.first_category,
        "array<string>",
        [(["a", "b"], "a"), ([], None), (None, None)],
    ),
    "last_category": (
        nested.last_category,
        "array<string>",
        [(["a", "b"], "b"), ([], None), (None, None)],
    ),
    "array_length": (
        nested.array_length,
        "array<string>",
        [(["a", None], 2), ([], 0), (None, None)],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_function_returns_expected_values(spark, name):
    function, data_type, cases = CASES[name]
    df = table(spark, f"value {data_type}", [(value,) for value, _ in cases])
    assert [actual for (actual,) in df.select(function("value")).collect()] == [
        expected for _, expected in cases
    ]


def test_normalization_handles_long_text_with_unclosed_tags(spark):
    df = spark.range(1).select(
        concat(repeat(lit("< "), 500_000), lit("end")).alias("text")
    )
    assert df.select(
        text.normalize_for_topics("text"), text.normalize_letters("text")
    ).first() == ("end", " end")


def test_correlation_is_null_when_undefined(spark):
    records = [
        ("rising", 1, 1),
        ("rising", 2, 3),
        ("rising", 9, None),
        ("flat", 5, 1),
        ("flat", 5, 2),
        ("one", 1, 1),
    ]
    grouped = table(spark, "name string, x double, y double", records).groupBy("name")
    actual = dict(grouped.agg(numbers.safe_correlation(col("x"), col("y"))).collect())
    assert actual == {"rising": pytest.approx(1), "flat": None, "one": None}


def test_fingerprint_distinguishes_rows_but_ignores_map_entry_order(spark):
    distinct_rows = [
        ("x", None, None, None),
        (None, "x", None, None),
        ("x", "", None, None),
        (None, None, ["x", None], None),
        (None, None, [None, "x"], None),
        (None, None, [], None),
        (None, None, None, {"a": "1", "b": "2"}),
    ]
    reordered_row = (None, None, None, {"b": "2", "a": "1"})
    df = table(
        spark,
        "a string, b string, list array<string>, map map<string,string>",
        [*distinct_rows, reordered_row],
    )
    fingerprints = df.select(nested.fingerprint(df.schema.fields)).collect()
    assert (
        len(set(fingerprints)) == len(distinct_rows)
        and fingerprints[-1] == fingerprints[-2]
    )


def test_review_date_is_null_for_out_of_range_timestamps(spark):
    expected = {
        -62_135_596_800_000: date.min,
        253_402_300_799_999: date.max,
        253_402_300_800_000: None,
        -(2**63): None,
    }
    actual = table(spark, "timestamp bigint", zip(expected)).select(
        "timestamp", dates.review_date()
    )
    assert dict(actual.collect()) == expected


def test_running_totals_handles_arrays_of_any_length(spark):
    arrays = [list(range(1, size + 1)) for size in (0, 1, 2, 9, 10, 500)]
    actual = table(spark, "numbers array<int>", zip(arrays)).select(
        nested.running_totals(col("numbers"))
    )
    assert [totals for (totals,) in actual.collect()] == [
        [n * (n + 1) // 2 for n in values] for values in arrays
    ]
