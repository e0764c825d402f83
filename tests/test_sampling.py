"""Tests for exact sample sizes, unbiased sampling of duplicate rows and independence from partitioning."""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import desc

from shelfrisk.operators import sampling
from shelfrisk.plans.reviews import store_training_sample
from tests.builders import reviews, table
from tests.support import rows

COPIED, ALL_NULL = ("a", -1), (None, None)
POPULATION = (
    [COPIED] * 400
    + [ALL_NULL] * 201
    + [("b", number) for number in range(590)]
    + [("c", 0)] * 10
)


@pytest.fixture
def pool(spark, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES_PER_TASK", 150)
    return table(spark, "shelf string, number int", POPULATION)


@pytest.mark.parametrize("fraction, size", [(0, 0), (0.001, 1), (0.5, 600), (1, 1201)])
def test_sample_fraction_returns_exact_size_rounded_down(pool, fraction, size):
    sample_counts = Counter(rows(sampling.sample_fraction(pool, fraction)))
    assert sample_counts.total() == size and sample_counts <= Counter(POPULATION)


@pytest.mark.parametrize(
    "sample", [sampling.sample_bernoulli, sampling.sample_fraction]
)
def test_duplicate_rows_are_sampled_individually(pool, sample):
    counts = Counter(rows(sample(pool, 0.5)))
    assert counts[COPIED] == pytest.approx(200, abs=40) and counts[
        ALL_NULL
    ] == pytest.approx(100, abs=30)


@pytest.mark.parametrize(
    "sample", [sampling.sample_bernoulli, sampling.sample_fraction]
)
def test_rejects_fraction_above_one(pool, sample):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sample(pool, 1.5)


@pytest.mark.parametrize(
    "sample",
    [
        sampling.sample_bernoulli,
        sampling.sample_fraction,
        partial(sampling.sample_n, n=50),
    ],
)
def test_sample_depends_on_seed_but_not_row_order_or_partitioning(pool, sample):
    sampled = rows(sample(pool))
    assert sampled == rows(
        sample(pool.repartition(5).sortWithinPartitions(desc("number")))
    )
    assert sampled != rows(sample(pool, seed=7))


def test_sample_n_returns_prefix_of_each_shuffled_group(pool):
    shuffled, sampled = (
        rows(sampling.sample_n(pool, n, ["shelf"])) for n in (len(POPULATION), 30)
    )
    assert Counter((shelf, number) for shelf, _, number in shuffled) == Counter(
        POPULATION
    )
    group_sizes = Counter(shelf for shelf, _ in POPULATION)
    assert {row[:2] for row in shuffled} == {
        (shelf, i + 1) for shelf, size in group_sizes.items() for i in range(size)
    }
    assert sampled == [row for row in shuffled if row[1] <= 30]


def test_training_sample_contains_only_negative_reviews_and_reports_their_total(
    spark, tmp_path
):
    ratings = (1, 2.5, 3, 3, 3.5, None, float("nan"))
    df = reviews(
        spark, [{"rating": rating, "title": "Bad!", "text": None} for rating in ratings]
    )
    result = store_training_sample(df, str(tmp_path / "sample"), size=3)
    assert result.report == {"negative_reviews": 4}
    assert [(row.final_text, row.rating <= 3) for row in result.table.collect()] == [
        ("bad", True)
    ] * 3


@pytest.mark.parametrize("condition", ["true", "shelf = 'b'"])
def test_random_ids_are_unique_and_independent_of_duplicate_detection_key(
    pool, condition
):
    df = pool.filter(condition)
    baseline, *keyed_results = (
        rows(sampling.with_random_ids(df, "id", key=key))
        for key in (None, "shelf", "number")
    )
    assert (
        keyed_results == [baseline, baseline]
        and len({row[0] for row in baseline}) == df.count()
    )
