"""Streaming and incremental jobs match batch results despite out-of-order input, replays and restarts.

The malformed lines are synthetic test data.
"""

from contextlib import contextmanager
from datetime import date, datetime

import pytest

from shelfrisk.learning.topic_model import TopicModel, save_topic_model
from shelfrisk.operators import lookups
from shelfrisk.operators.reviews import review_kpis
from shelfrisk.operators.risk import risk_kpis
from shelfrisk.operators.tagging import make_keyword_assigner, tag_risk
from shelfrisk.plans import incremental
from shelfrisk.sources.files import stream_parquet
from shelfrisk.sources.keyed_table import KeyedTable
from shelfrisk.streaming import ingest, kpis, topics
from tests.builders import (
    DAY_MS,
    delivery,
    make_keywords,
    labels,
    products,
    reviews,
    table,
    make_theme_encoder,
)
from tests.support import assert_rows, with_failing_tasks, rows


def review(parent_asin, day, rating, text=None):
    return {
        "parent_asin": parent_asin,
        "timestamp": None if day is None else day * DAY_MS,
        "rating": rating,
        "text": text,
    }


HISTORY = [
    review("a", 40, 5),
    review("a", 41, 1, "loud"),
    review("untouched", 40, 2),
    review("unrated", 40, None),
]
FIRST_BATCH = [
    review("a", 45, 2, "leak"),
    review("a", None, 1, "leak"),
    review("new", 45, None),
    review(None, 45, 1),
]
SECOND_BATCH = [
    review("a", 3, 1, "leak"),
    review("a", 41, 1, "loud"),
    review("unrated", 50, 4),
]


@pytest.fixture(scope="module")
def rules(spark):
    return make_keyword_assigner(make_keywords(spark)), labels(spark)


@contextmanager
def stopped(after_the_write: bool):
    """Inject a failure during or right after the job's first upsert, and assert that the job raises it."""
    original_upsert = KeyedTable.upsert

    def failing_upsert(keyed_table, changes, ledger=None):
        original_upsert(
            keyed_table,
            changes if after_the_write else with_failing_tasks(changes),
            ledger,
        )
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        yield


def test_incremental_kpis_match_full_recompute(spark, rules, tmp_path):
    path = str(tmp_path)
    first_df = delivery(spark, 1, [*FIRST_BATCH, "{"])
    second_df = delivery(spark, 2, SECOND_BATCH)
    initial_rows = rows(
        incremental.initialize_risk_kpi_table(
            reviews(spark, HISTORY), *rules, path
        ).table
    )
    with stopped(after_the_write=False):
        incremental.merge_review_deliveries(second_df, *rules, path)
    assert_rows(
        incremental.risk_kpi_table(spark, path).read().drop("statistics"), initial_rows
    )

    deliveries = (second_df, first_df.union(second_df), first_df)
    results = [
        incremental.merge_review_deliveries(lines_df, *rules, path)
        for lines_df in deliveries
    ]
    assert [result.report["merged_files"] for result in results] == [1, 1, 0]
    all_reviews_df = reviews(spark, HISTORY + FIRST_BATCH + SECOND_BATCH)
    assert_rows(
        results[-1].table, risk_kpis(all_reviews_df, tag_risk(all_reviews_df, *rules))
    )
    with pytest.raises(FileExistsError):
        incremental.initialize_risk_kpi_table(all_reviews_df, *rules, path)


def test_product_upsert_replaces_row_with_latest_record_regardless_of_delivery_order(
    spark, tmp_path
):
    dimension_path = str(tmp_path / "dimension")
    quarantine_path = str(tmp_path / "quarantine")
    catalog_rows = [
        ("changed", "Old", 5),
        ("listed", "Few", 1),
        ("listed", "Many", 9),
        (None, "Keyless", 1),
    ]
    catalog_df = products(
        spark,
        [
            {"parent_asin": key, "store": store, "rating_number": n}
            for key, store, n in catalog_rows
        ],
    )
    incremental.store_catalog_dimension(catalog_df, dimension_path)
    older_df = delivery(
        spark,
        1,
        [
            {"parent_asin": "changed", "store": "Early"},
            {"parent_asin": "new"},
            "{",
            {},
            " ",
        ],
    )
    newer_df = delivery(
        spark,
        2,
        [{"parent_asin": "changed", "store": store} for store in ("Zeroth", "Last")],
    )
    for lines_df in (older_df, newer_df, older_df):
        result = incremental.upsert_product_deliveries(
            lines_df, dimension_path, quarantine_path
        )
    expected = [
        ("changed", "Last", None, datetime(2023, 10, 2)),
        ("new", " ", None, datetime(2023, 10, 1)),
        ("listed", "Many", 9, None),
    ]
    assert_rows(
        result.table.select("parent_asin", "store", "rating_number", "updated_at"),
        expected,
    )
    rejected_df = (
        incremental.quarantine_table(spark, quarantine_path)
        .read()
        .select("line", "reason")
    )
    assert_rows(rejected_df, [("{", "malformed"), ("{}", "no parent_asin")])


def run_stream_with_restart(start_query, source_dir, batches) -> None:
    """Stream all but the last batch, fail between a write and its commit, then restart with the last batch added."""
    spark = batches[0].sparkSession

    def append_and_process(new_batches):
        for batch_df in new_batches:
            batch_df.coalesce(1).write.mode("append").parquet(str(source_dir))
        start_query(
            stream_parquet(spark, str(source_dir), max_batch_bytes=1)
        ).awaitTermination()

    with stopped(after_the_write=True):
        append_and_process(batches[:-1])
    append_and_process(batches[-1:])


def test_streaming_review_kpis_match_batch_kpis(spark, tmp_path):
    job_dir = str(tmp_path / "job")
    batches = [reviews(spark, batch) for batch in (HISTORY, FIRST_BATCH, SECOND_BATCH)]
    run_stream_with_restart(
        lambda stream: kpis.start_review_kpis(stream, job_dir), tmp_path / "in", batches
    )
    assert_rows(
        kpis.live_review_kpis(spark, job_dir).read(),
        review_kpis(reviews(spark, HISTORY + FIRST_BATCH + SECOND_BATCH)),
    )


def test_late_complaint_counts_in_event_month_when_keywords_exceed_inline_limit(
    spark, rules, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_INLINE_WORDS", 1)
    job_dir = str(tmp_path / "job")
    batches = [reviews(spark, batch) for batch in (HISTORY, FIRST_BATCH, SECOND_BATCH)]
    run_stream_with_restart(
        lambda stream: kpis.start_monthly_risk_drivers(stream, *rules, job_dir),
        tmp_path / "in",
        batches,
    )
    counts_df = (
        kpis.live_monthly_risk_drivers(spark, job_dir)
        .read()
        .drop("source_category", "helpful_defects")
    )
    february_rows = [
        (date(1970, 2, 1), *entry)
        for entry in (("Noise", 2), ("Leak", 1), ("General Risk", 2))
    ]
    assert_rows(counts_df, [(date(1970, 1, 1), "Leak", 1), *february_rows])


def test_ingest_keeps_latest_valid_version_and_quarantines_invalid_lines_once(
    spark, tmp_path
):
    job_dir = str(tmp_path / "job")
    key = {"user_id": "ann", "asin": "a", "timestamp": 1}
    batches = [
        delivery(
            spark, 2, [key | {"rating": 2}, key | {"rating": 3, "text": 7}, "{", ""]
        ),
        delivery(spark, 3, [key | {"rating": 6}, {"rating": 5}]),
        delivery(
            spark,
            1,
            [key | {"rating": 1}, key | {"timestamp": 0, "rating": 4, "text": "late"}],
        ),
    ]
    run_stream_with_restart(
        lambda stream: ingest.start_review_ingest(stream, job_dir),
        tmp_path / "in",
        batches,
    )
    ingested_df = (
        ingest.ingested_reviews(spark, job_dir)
        .read()
        .select("timestamp", "rating", "text")
    )
    assert_rows(ingested_df, [(1, 3.0, None), (0, 4.0, "late")])
    reasons_df = ingest.rejected_lines(spark, job_dir).read().select("reason")
    assert_rows(reasons_df, [("malformed",), ("rating out of range",), ("no user_id",)])


def test_topic_scoring_is_idempotent_on_batch_replay(spark, tmp_path):
    centroids = [(0, [1, 0, 0], "0_leak"), (1, [0, 1, 0], "1_loud")]
    centroids_df = table(
        spark, "topic_id bigint, vector array<double>, topic_name string", centroids
    )
    save_topic_model(
        TopicModel(centroids_df, centroids_df.select("topic_id")), f"{tmp_path}/model"
    )
    for day, batch in enumerate(
        ([*FIRST_BATCH, "{", {"rating": "1"}], [*SECOND_BATCH, SECOND_BATCH[1]]),
        start=1,
    ):
        delivery(spark, day, batch).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/in"
        )
        lines_df = stream_parquet(spark, f"{tmp_path}/in")
        job_dir = f"{tmp_path}/job"
        topics.start_topic_scoring(
            lines_df, f"{tmp_path}/model", job_dir, encoder=make_theme_encoder()
        ).awaitTermination()
        # Delete the checkpoint commit to mark the batch as incomplete, simulating a crash right after the write.
        for commit_file in (tmp_path / "job/progress/commits").glob(f"*{day - 1}*"):
            commit_file.unlink()
    leak = ("leak", 0, "0_leak", 1)
    loud = ("loud", 1, "1_loud", 1)
    expected = [
        (1000, *leak),
        (1001, *leak),
        (1003, "", -1, "General Risk", 1),
        (2000, *leak),
        (2001, *loud),
    ]
    expected += [(2002, "", -2, "Safe/No Risk", 0), (2003, *loud)]
    assert_rows(
        topics.live_tagged_reviews(spark, job_dir).drop(
            "parent_asin", "timestamp", "rating"
        ),
        expected,
    )
