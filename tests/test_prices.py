"""Tests for price periods and their review metrics, using hand-computed expected values."""

from datetime import UTC, datetime
from math import nan

import pytest
from pyspark.sql.functions import convert_timezone, lit

from shelfrisk.operators.prices import price_periods, score_periods
from shelfrisk.sources.json_lines import parse_products
from tests.builders import delivery, table
from tests.support import assert_rows

SECOND_DAY = datetime(2023, 10, 2)
THIRD_DAY = datetime(2023, 10, 3)
CHANGE_MS = int(SECOND_DAY.replace(tzinfo=UTC).timestamp() * 1000)


@pytest.mark.parametrize("has_zone", [True, False])
def test_price_periods_merge_consecutive_equal_prices_and_exclude_end_time(
    spark, has_zone
):
    def make_price_batch(day, *prices):
        return delivery(
            spark, day, [{"parent_asin": key, "price": price} for key, price in prices]
        )

    catalog = table(
        spark,
        "parent_asin string, price string",
        [("a", "$10"), ("a", "12"), ("b", "-"), (None, "1")],
    )
    second_batch = make_price_batch(2, ("a", 7), ("a", "8"), ("a", None), ("b", 5))
    lines = (
        make_price_batch(1, ("a", 10.0))
        .union(second_batch)
        .union(make_price_batch(3, ("a", 10)))
    )
    if not has_zone:
        lines = lines.withColumn(
            "landed_at", convert_timezone(None, lit("UTC"), "landed_at")
        )
    review_rows = [
        ("a", CHANGE_MS - 1, 5),
        *[("a", CHANGE_MS, 3)] * 2,
        ("a", None, 1),
        ("a", 0, nan),
        ("b", 0, 1),
    ]
    reviews = table(
        spark, "parent_asin string, timestamp bigint, rating double", review_rows
    )
    expected = [
        ("a", 1, 10.0, None, SECOND_DAY, 1, 0, 0.25),
        ("a", 2, 8.0, SECOND_DAY, THIRD_DAY, 2, 2, 0.6),
        ("a", 3, 10.0, THIRD_DAY, None, 0, 0, None),
        ("b", 1, 5.0, SECOND_DAY, None, 0, 0, None),
    ]
    assert_rows(
        score_periods(price_periods(catalog, parse_products(lines)), reviews), expected
    )
