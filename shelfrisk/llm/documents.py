"""Helpers for building document keys and joining per-document results back to a corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from shelfrisk.sources.workspace import unique_name


def text_or_empty(text: Column | str = "text") -> Column:
    """Coalesce null text to an empty string."""
    return coalesce(text, lit(""))


def id_and_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and a non-null `text`, so input columns cannot collide with intermediate columns."""
    return documents.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )


def document_key() -> Column:
    """Return a sortable composite key that identifies a document even if ids are null or duplicated.

    Rows with the same id and text share a key. Keys sort by id (nulls first), then by text hash.
    """
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def join_findings(documents: DataFrame, findings: DataFrame) -> tuple[DataFrame, str]:
    """Left join `findings`, which must have one row per `document_key` in its `document` column.

    Returns the joined DataFrame and the name of the added column, generated to avoid collisions with the caller's
    columns. That column is a struct of the remaining `findings` columns, or null for unmatched rows.
    """
    findings_col = unique_name("found")
    key_col = unique_name("document")
    value_cols = [column for column in findings.columns if column != "document"]
    packed = findings.select(
        col("document").alias(key_col), struct(*value_cols).alias(findings_col)
    )
    return (
        documents.join(packed, document_key() == col(key_col), "left").drop(key_col),
        findings_col,
    )
