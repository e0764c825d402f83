"""Incrementally apply new deliveries to stored tables without rescanning the history.

Deliveries may arrive out of order, in any batching, and more than once. A job that fails partway
leaves the stored table unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from shelfrisk.operators.columns import union_by_name
from shelfrisk.operators.duplicates import dedup_by_keys, descending_tiebreakers
from shelfrisk.operators.joins import anti_join_lookup
from shelfrisk.operators.products import product_dimension
from shelfrisk.operators.risk import (
    join_kpis_to_all_products,
    kpis_from_statistics,
    merge_statistics,
    compute_risk_statistics,
)
from shelfrisk.operators.tagging import TopicAssigner, tag_risk
from shelfrisk.plans.ingest import parse_delivered_reviews
from shelfrisk.plans.result import JobResult, finish_job
from shelfrisk.sources.json_lines import MALFORMED, parse_products
from shelfrisk.sources.keyed_table import KeyedTable
from shelfrisk.sources.workspace import materialize


def risk_kpi_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of per-product risk KPIs and underlying `statistics`. Its ledger tracks merged source files."""
    return KeyedTable(spark, path, ["parent_asin"])


def dimension_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each product's latest dimension row, with its source line's `updated_at` and `line_id`."""
    return KeyedTable(spark, path, ["parent_asin"], newest_by=["updated_at", "line_id"])


def quarantine_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of rejected lines and their `reason`, deduplicated across redeliveries."""
    return KeyedTable(spark, path, ["source_file", "line_id"])


def _kpis_with_statistics(reviews: DataFrame, statistics: DataFrame) -> DataFrame:
    stats_df = materialize(statistics)
    label_stats = struct(*(name for name in stats_df.columns if name != "parent_asin"))
    product_stats = stats_df.groupBy("parent_asin").agg(
        collect_list(label_stats).alias("statistics")
    )
    return join_kpis_to_all_products(
        reviews, kpis_from_statistics(stats_df).join(product_stats, "parent_asin")
    )


def initialize_risk_kpi_table(
    history: DataFrame, assigner: TopicAssigner, labels: DataFrame, path: str
) -> JobResult:
    """Initialize the risk KPI table from the review history."""
    table = risk_kpi_table(history.sparkSession, path)
    if table.exists():
        raise FileExistsError(f"{path} already holds risk KPIs")
    table.upsert(
        _kpis_with_statistics(
            history, compute_risk_statistics(tag_risk(history, assigner, labels))
        )
    )
    return finish_job("risk history", table.read().drop("statistics"), path=path)


def merge_review_deliveries(
    lines: DataFrame, assigner: TopicAssigner, labels: DataFrame, path: str
) -> JobResult:
    """Merge unprocessed source files into the stored risk KPIs, upserting only the affected products."""
    table = risk_kpi_table(lines.sparkSession, path)
    merged_files = table.ledger()
    new_lines = (
        lines
        if merged_files is None
        else anti_join_lookup(lines, merged_files, "source_file")
    )
    new_files = materialize(new_lines.select("source_file").distinct())
    file_count = new_files.count()
    if file_count:
        reviews = materialize(
            parse_delivered_reviews(new_lines).select(
                "parent_asin", "timestamp", "rating", "title", "text"
            )
        )
        existing_stats = table.read(only=reviews).select(
            "parent_asin", inline("statistics")
        )
        combined_stats = union_by_name(
            existing_stats, compute_risk_statistics(tag_risk(reviews, assigner, labels))
        )
        table.upsert(
            _kpis_with_statistics(reviews, merge_statistics(combined_stats)),
            ledger=(
                new_files
                if merged_files is None
                else union_by_name(merged_files, new_files)
            ),
        )
    return finish_job(
        "merge review deliveries",
        table.read().drop("statistics"),
        merged_files=file_count,
    )


def store_catalog_dimension(products: DataFrame, path: str) -> JobResult:
    """Upsert one dimension row per catalog product, deduplicating to the listing with the most ratings.

    Existing rows from deliveries are treated as newer and are not overwritten.
    """
    listings = product_dimension(products.filter(isnotnull("parent_asin")))
    order_by = [
        desc("rating_number"),
        *descending_tiebreakers(listings, ["parent_asin", "rating_number"]),
    ]
    null_version_cols = {
        "updated_at": lit(None).cast("timestamp"),
        "line_id": lit(None).cast("bigint"),
    }
    table = dimension_table(products.sparkSession, path)
    table.upsert(
        dedup_by_keys(listings, ["parent_asin"], order_by).withColumns(
            null_version_cols
        )
    )
    return finish_job("catalog dimension", table.read().drop("line_id"), path=path)


def upsert_product_deliveries(
    lines: DataFrame, path: str, quarantine_path: str
) -> JobResult:
    """Upsert each product's latest line as a full-row replacement; quarantine malformed and null-key lines."""
    spark = lines.sparkSession
    parsed = materialize(
        product_dimension(parse_products(lines), carry=[*lines.columns, "status"])
    )
    reason = when(col("status") == MALFORMED, MALFORMED).otherwise("no parent_asin")
    rejected = parsed.filter(isnull("parent_asin")).select(
        *lines.columns, reason.alias("reason")
    )
    quarantine_table(spark, quarantine_path).upsert(rejected.distinct())

    accepted = parsed.filter(isnotnull("parent_asin")).withColumnRenamed(
        "landed_at", "updated_at"
    )
    updates = accepted.drop("source_file", "line", "status")
    table = dimension_table(spark, path)
    table.upsert(
        dedup_by_keys(updates, ["parent_asin"], [desc("updated_at"), desc("line_id")])
    )
    return finish_job(
        "apply product deliveries",
        table.read().drop("line_id"),
        quarantined_lines=rejected.count(),
    )
