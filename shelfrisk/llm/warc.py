"""Build WARC records from web pages, read and write WARC files, and list their captures.

A records DataFrame has two binary columns. `head` holds the exact bytes preceding the payload: the WARC header
and, for an HTTP message, the HTTP header. A serialized record is its `head`, its `payload` and two CRLFs.
"""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    length,
    lit,
    md5,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha1,
    struct,
    substring_index,
    when,
)

from shelfrisk.llm.archive import payload_address, write_archive_parts
from shelfrisk.llm.documents import text_or_empty
from shelfrisk.operators.joins import left_join_lookup
from shelfrisk.sources.workspace import freeing_shuffles, materialize, release

_RECORD_END = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS_PER_FILE = 10_000
_BATCH_BYTES = 1 << 22


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    capture_time: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write a new content-addressed archive with a record for each row of `page_id`, `url` and `html`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes a
    `response`, and the others become `revisit` records that refer to it. Smaller payloads are always responses.

    Null html becomes an empty payload. A null url becomes `about:blank`, and line breaks in urls are percent-encoded.
    A null id sorts lowest. Rows with the same id and html each produce a record with the same type and record id.
    Other columns are ignored, and empty input produces an empty archive.
    """
    payload = text_or_empty("html").cast("binary").alias("payload")
    payloads = pages.select(
        col("page_id").cast("bigint").alias("page_id"), "url", payload
    )
    metadata_cols = {
        "address": payload_address(),
        "sha1": sha1("payload"),
        "size": length("payload"),
    }
    captures = materialize(payloads.withColumns(metadata_cols).drop("payload"))
    eligible_groups = captures.filter(col("size") >= min_revisit_bytes).groupBy(
        "address"
    )
    payload_counts = eligible_groups.agg(
        F.max("page_id").alias("original"), count("*").alias("copies")
    )
    originals = materialize(payload_counts.filter(col("copies") > 1).drop("copies"))
    is_revisit = col("original").isNotNull() & ~col("page_id").eqNullSafe(
        col("original")
    )
    headers = left_join_lookup(captures, originals, "address").select(
        _build_page_head(is_revisit, capture_time).alias("head"),
        when(~is_revisit, col("address")).alias("address"),
    )
    write_archive_parts(headers, payloads.select("payload"), path)
    release(captures, originals)


def write_warc_files(records: DataFrame, path: str, compress: bool = True) -> None:
    """Write records to a new directory of WARC files, with file-level gzip compression if `compress` is set.

    Spark's text writer passes bytes through unchanged and commits a task's files only once, on any file system.
    """
    serialized = records.select(concat("head", "payload").cast("string"))
    writer = serialized.write.option("maxRecordsPerFile", _RECORDS_PER_FILE).option(
        "zlib.compress.level", "BEST_SPEED"
    )
    with freeing_shuffles(records.sparkSession):
        writer.text(
            path,
            compression="gzip" if compress else "none",
            lineSep=_RECORD_END.decode(),
        )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files that are uncompressed, or gzipped per file or per record. Tasks load whole files into memory.

    A truncated or non-WARC file raises an error instead of silently dropping records.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                is_gzip = stream.peek(2).startswith(b"\x1f\x8b")
                yield from _read_record_batches(
                    gzip.GzipFile(fileobj=stream) if is_gzip else stream, file_path
                )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse_files, "head binary, payload binary")


def header_field(name: str) -> Column:
    """Extract a WARC header field from `head` by case-insensitive name; null if it is missing or empty."""
    warc_header = substring_index(col("head").cast("string"), _RECORD_END.decode(), 1)
    return get(
        regexp_extract_all(
            warc_header, lit(rf"\r\n(?i:{re.escape(name)}):[ \t]*+([^\r\n]+)"), 1
        ),
        0,
    )


def list_captures(records: DataFrame) -> DataFrame:
    """List each record's `page_id`, `url`, `record_type`, `payload_bytes` and SHA-1 `payload_digest`.

    Size and digest are computed from the stored bytes. A revisit inherits them from the referenced record, whose
    page id is given in `refers_to`; they are null if that record is missing.
    """
    metadata = struct(
        header_field("WARC-Page-ID").try_cast("bigint").alias("page_id"),
        length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    fields = {
        "url": "WARC-Target-URI",
        "record_type": "WARC-Type",
        "id": "WARC-Record-ID",
        "target": "WARC-Refers-To",
    }
    index = materialize(
        records.select(
            metadata.alias("own"),
            *(header_field(fields[name]).alias(name) for name in fields),
        )
    )
    referenced = index.join(
        index.select(col("target").alias("id")).dropna().distinct(), "id", "left_semi"
    )
    originals = materialize(
        referenced.groupBy(col("id").alias("target")).agg(
            F.max("own").alias("original")
        )
    )
    is_revisit = col("record_type") == "revisit"
    resolved_metadata = when(is_revisit, col("original")).otherwise(col("own"))
    return left_join_lookup(index, originals, "target").select(
        "own.page_id",
        "url",
        *(
            resolved_metadata[name].alias(name)
            for name in ("payload_bytes", "payload_digest")
        ),
        "record_type",
        when(is_revisit, col("original.page_id")).alias("refers_to"),
    )


def _build_record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from the page id and payload address, so record ids are stable across task retries."""
    digest = md5(concat_ws(":", page_id_col, "address"))
    return regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_header(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Format the non-null fields as a header block terminated by a blank line."""
    lines = (
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n"))


def _build_page_head(is_revisit: Column, capture_time: str) -> Column:
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("size")},
    )
    url = regexp_replace(regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id("page_id"),
        "WARC-Date": capture_time,
        "WARC-Target-URI": coalesce(url, lit("about:blank")),
        "WARC-Page-ID": col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _build_record_id("original")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    return concat(_format_header("WARC/1.1", fields), http_header).cast("binary")


def _read_record_batches(stream: BinaryIO, file_path: str) -> Iterator[pa.RecordBatch]:
    while stream.peek(1):
        records, batch_bytes = [], 0
        while batch_bytes < _BATCH_BYTES and stream.peek(1):
            records.append(_read_record(stream, file_path))
            batch_bytes += sum(map(len, records[-1]))
        yield pa.record_batch(
            [pa.array(column, pa.binary()) for column in zip(*records)],
            ["head", "payload"],
        )


def _read_record(stream: BinaryIO, file_path: str) -> tuple[bytes, bytes]:
    """Read the next record's headers and payload. Content-Length, not the content, determines where it ends."""
    lines = [stream.readline()]
    while lines[0].startswith(b"WARC/") and lines[-1] not in (b"\r\n", b""):
        lines.append(stream.readline())
    header = b"".join(lines)
    length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
    block = stream.read(int(length_match[1])) if length_match else b""
    if not length_match or stream.read(len(_RECORD_END)) != _RECORD_END:
        raise ValueError(
            f"{file_path} has a damaged WARC record that starts with {header[:80]!r}"
        )
    is_http = re.search(rb"(?i)\r\nContent-Type:[ \t]*application/http", header)
    http_header, blank_line, payload = (
        block.partition(_RECORD_END) if is_http else (b"", b"", block)
    )
    return header + http_header + blank_line, payload
