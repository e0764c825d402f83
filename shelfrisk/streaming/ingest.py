"""Keep a clean review table up to date from a stream of raw lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, isnull, when
from pyspark.sql.streaming import StreamingQuery

from shelfrisk import schemas
from shelfrisk.functions.ratings import is_valid_rating
from shelfrisk.operators.duplicates import dedup_by_keys
from shelfrisk.operators.reviews import REVIEW_KEY
from shelfrisk.plans.incremental import quarantine_table
from shelfrisk.sources.json_lines import MALFORMED, parse_reviews
from shelfrisk.sources.keyed_table import KeyedTable
from shelfrisk.streaming.upserts import start_upserts

_ARRIVAL_COLUMNS = ("landed_at", "line_id")


def ingested_reviews(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the table holding the latest valid version of each ingested review."""
    return KeyedTable(
        spark, f"{base_dir}/reviews", REVIEW_KEY, newest_by=_ARRIVAL_COLUMNS
    )


def rejected_lines(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the quarantine table of invalid lines and their rejection reasons."""
    return quarantine_table(spark, f"{base_dir}/quarantine")


def _rejection_reason() -> Column:
    reason = when(col("status") == MALFORMED, MALFORMED)
    for name in (*REVIEW_KEY, "rating"):
        reason = reason.when(isnull(name), f"no {name}")
    return reason.when(~is_valid_rating(), "rating out of range")


def start_review_ingest(
    lines_df: DataFrame, base_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert valid reviews into `ingested_reviews` and other non-blank lines into `rejected_lines`.

    The target table resolves the latest version on upsert, so the stream is stateless, needs
    no watermark and accepts arbitrarily late reviews.
    """
    reviews = ingested_reviews(lines_df.sparkSession, base_dir)
    quarantine = rejected_lines(lines_df.sparkSession, base_dir)

    def upsert_batch(batch_df: DataFrame) -> None:
        batch_df.persist()
        try:
            quarantine.upsert(
                batch_df.filter(isnotnull("reason"))
                .select(*lines_df.columns, "reason")
                .distinct()
            )
            valid_df = batch_df.filter(isnull("reason")).select(
                *schemas.REVIEW_SCHEMA.names, *_ARRIVAL_COLUMNS
            )
            reviews.upsert(
                dedup_by_keys(
                    valid_df, REVIEW_KEY, [desc(name) for name in _ARRIVAL_COLUMNS]
                )
            )
        finally:
            batch_df.unpersist()

    return start_upserts(
        parse_reviews(lines_df).withColumn("reason", _rejection_reason()),
        upsert_batch,
        base_dir,
        interval,
    )
