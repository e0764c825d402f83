"""Ingest raw deliveries: land and parse files, quarantine invalid lines and append reviews to the history."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, when
from pyspark.sql.types import StructType

from shelfrisk import schemas
from shelfrisk.functions.text import file_category
from shelfrisk.operators.columns import nans_to_nulls, reorder_columns, union_by_name
from shelfrisk.plans.result import JobResult, observe_counts, finish_job, validate_paths
from shelfrisk.sources.files import write_parquet
from shelfrisk.sources.folders import exists
from shelfrisk.sources.json_lines import (
    MALFORMED,
    MISTYPED,
    OK,
    parse_products,
    parse_reviews,
)
from shelfrisk.sources.landing import (
    write_landing_zone,
    read_landing_zone,
    read_source_files,
)


def ingest_categories(
    spark: SparkSession,
    root: str,
    review_files: Sequence[str],
    product_files: Sequence[str],
    review_target: str,
    product_target: str,
) -> JobResult:
    """Ingest the given files under `root` into the landing zones. If any file is missing, nothing is written."""
    validate_paths(root=root)
    review_lines = read_source_files(spark, root, review_files)
    product_lines = read_source_files(spark, root, product_files)
    return land_deliveries(review_lines, product_lines, review_target, product_target)


def land_deliveries(
    review_lines: DataFrame,
    product_lines: DataFrame,
    review_target: str,
    product_target: str,
    required_files: Sequence[str] = (),
) -> JobResult:
    """Write both datasets' raw lines to their landing zones and return line and byte counts for every file there.

    Re-ingesting a file overwrites its previous copy. If any of `required_files` has no lines, nothing is written.
    """
    validate_paths(review_target=review_target, product_target=product_target)
    if required_files:
        delivered_files = union_by_name(
            review_lines.select("source_file"), product_lines.select("source_file")
        )
        found = (
            delivered_files.filter(col("source_file").isin(*required_files))
            .distinct()
            .collect()
        )
        missing = set(required_files) - {row.source_file for row in found}
        if missing:
            raise FileNotFoundError(f"Not delivered: {', '.join(sorted(missing))}")

    manifests = []
    for dataset, lines, target in (
        ("review", review_lines, review_target),
        ("meta", product_lines, product_target),
    ):
        write_landing_zone(lines, target)
        manifests.append(
            read_landing_zone(lines.sparkSession, target)
            .groupBy(lit(dataset).alias("dataset"), "source_file", "category")
            .agg(
                count("*").alias("line_count"),
                F.sum(octet_length("line")).alias("byte_count"),
            )
        )
    return finish_job(
        "land deliveries",
        union_by_name(*manifests),
        reviews=review_target,
        products=product_target,
    )


def load_reviews(spark: SparkSession, landing_zone: str, target: str) -> JobResult:
    """Parse a landing zone and overwrite `target` with the typed review table used by downstream jobs and queries."""
    return _write_parsed_records(
        parse_reviews(_read_landing_zone(spark, landing_zone)),
        schemas.REVIEW_SCHEMA,
        target,
    )


def load_products(spark: SparkSession, landing_zone: str, target: str) -> JobResult:
    """Parse a landing zone and overwrite `target` with the typed catalog used by downstream jobs and queries."""
    return _write_parsed_records(
        parse_products(_read_landing_zone(spark, landing_zone)),
        schemas.PRODUCT_SCHEMA,
        target,
    )


def _read_landing_zone(spark: SparkSession, landing_zone: str) -> DataFrame:
    if not exists(spark, landing_zone):
        raise FileNotFoundError(f"Nothing has been landed at {landing_zone}")
    return read_landing_zone(spark, landing_zone)


def _observe_status_counts(
    parsed: DataFrame,
) -> tuple[DataFrame, Callable[[], dict[str, int]]]:
    return observe_counts(
        parsed,
        **{status: col("status") == status for status in (OK, MISTYPED, MALFORMED)},
    )


def _write_parsed_records(
    parsed: DataFrame, schema: StructType, target: str
) -> JobResult:
    """Write one row per well-formed JSON object and report line counts by parse status."""
    observed, get_counts = _observe_status_counts(parsed)
    well_formed = observed.filter(col("status") != MALFORMED).withColumnRenamed(
        "category", "source_category"
    )
    return finish_job(
        "typed table",
        write_parquet(well_formed.select(*schema.names, "source_category"), target),
        **get_counts(),
    )


def route_review_lines(lines: DataFrame, target: str) -> JobResult:
    """Parse review lines into `target/outcome=accepted`, and bad ones into `target/outcome=quarantined`.

    Quarantined rows keep their raw `line` for repair. Both are written in one pass without a shuffle.
    """
    parsed, get_counts = _observe_status_counts(parse_reviews(lines))
    is_ok = col("status") == OK
    routed = parsed.withColumns(
        {
            "line": when(~is_ok, col("line")),
            "outcome": when(is_ok, "accepted").otherwise("quarantined"),
        }
    )
    return finish_job(
        "sort review lines",
        write_parquet(routed, target, partition_by=["outcome"]),
        **get_counts(),
    )


def parse_delivered_reviews(lines: DataFrame) -> DataFrame:
    """Parse review lines, dropping malformed JSON and deriving `source_category` from the source file."""
    well_formed = parse_reviews(lines).filter(col("status") != MALFORMED)
    return well_formed.select(
        *schemas.REVIEW_SCHEMA.names,
        file_category("source_file").alias("source_category"),
    )


def append_deliveries(history: DataFrame, lines: DataFrame, target: str) -> JobResult:
    """Write the union of historical and delivered reviews with an `origin` column. Duplicates are kept."""
    combined = union_by_name(
        history.withColumn("origin", lit("history")),
        parse_delivered_reviews(lines).withColumn("origin", lit("delivery")),
        fill_missing=True,
    )
    output_df = write_parquet(
        reorder_columns(nans_to_nulls(combined), ["origin", "source_category"]), target
    )
    return finish_job("append deliveries", output_df, rows=output_df.count())
