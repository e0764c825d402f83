"""Predefined queries that apply the corpus operators to the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from shelfrisk.llm.archive import read_archive_records
from shelfrisk.llm.decontamination import flag_contamination
from shelfrisk.llm.jaccard import similarity_components
from shelfrisk.llm.language_id import identify_language, train_language_filters
from shelfrisk.llm.line_dedup import dedup_lines
from shelfrisk.llm.packing import pack_documents
from shelfrisk.llm.quality import QualityModel, score_quality, train_quality_model
from shelfrisk.llm.secret_scan import (
    MODEL_KIND,
    RULES,
    label_tokens,
    scan_secrets,
    train_secret_model,
)
from shelfrisk.llm.warc import (
    archive_pages,
    list_captures,
    read_warc_files,
    write_warc_files,
)
from shelfrisk.sources.tables import load_table
from shelfrisk.sources.workspace import create_temp_dir

MIN_QUALITY = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on a data directory, holding out the labels of 20% of the ids, selected by checksum."""
    train_labels = load_table(spark, data_dir, "labels").filter(~_is_in_fold(0, 5))
    return train_quality_model(load_table(spark, data_dir, "documents"), train_labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, whether it meets `MIN_QUALITY`, and whether its label was held out."""
    scored = score_quality(
        load_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_in_fold(0, 5).alias("held_out"), "score", predicted
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using filters trained with a third of the documents held out."""
    documents = load_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(1, 3)
    predictions = identify_language(
        documents, train_language_filters(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those whose three-word shingles reach a Jaccard similarity of 0.9."""
    return similarity_components(
        load_table(spark, data_dir, "documents"), words_per_shingle=3, threshold=0.9
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines that duplicate an earlier line, exactly or within one edit."""
    return dedup_lines(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, counts by kind, and a digest of the rule-based findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    documents = load_table(spark, data_dir, "documents")
    return scan_secrets(documents, train_secret_model(label_tokens(documents))).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in RULES
        ),
        sha2(format_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind(MODEL_KIND)).cast("bigint").alias(f"n_{MODEL_KIND}"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a content-addressed archive, rebuild WARC files from it, and list their captures."""
    temp_dir = create_temp_dir(spark, "pages")
    archive_pages(load_table(spark, data_dir, "pages"), f"{temp_dir.path}/archive")
    write_warc_files(
        read_archive_records(spark, f"{temp_dir.path}/archive"), f"{temp_dir.path}/warc"
    )
    captures = list_captures(read_warc_files(spark, f"{temp_dir.path}/warc"))
    temp_dir.remove()
    return captures.drop("url")


ARCHIVED_PAGES_SQL = """
WITH captures AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 1000 AND page_id < original, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', original, NULL) AS refers_to
FROM captures
"""


def training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents with the default tokenizer from `tokenizer_dir`, falling back to the `TOKENIZER_DIR` env var."""
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return pack_documents(
        documents, os.path.join(resolved_dir, TOKENIZER_FILE), END_OF_DOCUMENT
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 4,096-token sequences, with a checksum of its token ids."""
    pieces = training_pieces(load_table(spark, data_dir, "documents"))
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains benchmark items, verbatim or with different numbers, names or units."""
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contamination(documents, load_table(spark, data_dir, "benchmark")).drop(
        "text"
    )
