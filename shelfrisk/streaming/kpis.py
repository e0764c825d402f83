"""Keep KPI tables up to date from a stream of reviews.

There is deliberately no watermark: late reviews must be counted, and the aggregation state grows with
the number of products and months, not reviews.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfrisk.operators.reviews import review_kpis
from shelfrisk.operators.scorecards import monthly_risk_drivers
from shelfrisk.operators.tagging import TopicAssigner, tag_negative_reviews
from shelfrisk.sources.keyed_table import KeyedTable
from shelfrisk.sources.workspace import materialize, release
from shelfrisk.streaming.upserts import start, start_upserts


def live_review_kpis(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the table of review KPIs per product, as of the last micro-batch."""
    return KeyedTable(spark, f"{base_dir}/kpis", ["parent_asin"])


def live_monthly_risk_drivers(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the table of negative review counts per category, month and risk category, as of the last micro-batch."""
    return KeyedTable(
        spark,
        f"{base_dir}/counts",
        ["source_category", "review_month", "risk_category"],
    )


def start_review_kpis(
    reviews_df: DataFrame, base_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the product KPIs changed by each micro-batch into `live_review_kpis`."""
    return start_upserts(
        review_kpis(reviews_df),
        live_review_kpis(reviews_df.sparkSession, base_dir).upsert,
        base_dir,
        interval,
    )


def start_monthly_risk_drivers(
    reviews_df: DataFrame,
    assigner: TopicAssigner,
    labels_df: DataFrame,
    base_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Tag negative reviews as they arrive and add them to the counts in `live_monthly_risk_drivers`.

    Each micro-batch is tagged as a static DataFrame, so there is no limit on the number of keywords. The batch ID
    is stored together with the new counts, so a batch replayed after a restart is detected and skipped.
    """
    target = live_monthly_risk_drivers(reviews_df.sparkSession, base_dir)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger_df = target.ledger()
        if ledger_df is not None and ledger_df.first()["id"] >= batch_id:
            return
        counts_df = materialize(
            monthly_risk_drivers(tag_negative_reviews(batch_df, assigner, labels_df))
        )
        combined_df = (
            counts_df
            if ledger_df is None
            else counts_df.unionByName(target.read(only=counts_df))
        )
        sums = (
            F.sum(name).alias(name)
            for name in counts_df.columns
            if name not in target.keys
        )
        target.upsert(
            combined_df.groupBy(*target.keys).agg(*sums),
            ledger=target.spark.range(batch_id, batch_id + 1, 1, 1),
        )
        release(counts_df)

    return start(reviews_df.writeStream.foreachBatch(merge_batch), base_dir, interval)
