"""Test archive and WARC file round trips, using synthetic pages and simulated corruption."""

import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from shelfrisk.llm import archive, queries, warc
from tests.builders import table
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows, physical_plan, rows

PAGES = "page_id bigint, url string, html string"
RECORDS = "head binary, payload binary"


def make_warc_record(payload: bytes, extra_headers: bytes = b"") -> bytes:
    return b"WARC/1.0\r\n%bcontent-length:  %d\r\n\r\n%b\r\n\r\n" % (
        extra_headers,
        len(payload),
        payload,
    )


def round_trip_captures(spark, output_dir, pages):
    warc.archive_pages(
        with_conflicting_columns(table(spark, PAGES, pages)), f"{output_dir}/archive"
    )
    restored_df = archive.read_archive_records(spark, f"{output_dir}/archive")
    warc.write_warc_files(restored_df, f"{output_dir}/files")
    warc_df = warc.read_warc_files(spark, f"{output_dir}/files")
    assert_rows(warc_df, restored_df)
    return warc.list_captures(warc_df)


def test_external_files_round_trip_exactly_and_payloads_are_deduplicated(
    spark, tmp_path
):
    binary_payload = bytes(range(256)) * 4
    nested_record = make_warc_record(b"inner")
    originals = [
        make_warc_record(binary_payload),
        make_warc_record(binary_payload),
        make_warc_record(binary_payload, b"X-Odd:\t\xff \r\n"),
        make_warc_record(nested_record),
        make_warc_record(b""),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.warc").write_bytes(b"".join(originals[:2]))
    (tmp_path / "in/members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, originals[2:]))
    )
    archive.write_archive_records(
        warc.read_warc_files(spark, f"{tmp_path}/in"), f"{tmp_path}/archive"
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/archive/payloads").select("payload"),
        [(binary_payload,), (nested_record,)],
    )

    restored_df = (
        archive.read_archive_records(spark, f"{tmp_path}/archive")
        .repartition(1)
        .sortWithinPartitions("head")
    )
    warc.write_warc_files(restored_df, f"{tmp_path}/out", compress=False)
    assert next((tmp_path / "out").glob("part-*")).read_bytes() == b"".join(
        sorted(originals)
    )


def test_only_large_duplicates_become_revisit_records_referencing_last_page(
    spark, tmp_path
):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = "<p>\r\n\r\nWARC/1.1\r\n" * 300_000
    expected = {
        (1, large_html): ("revisit", 3),
        (None, large_html): ("revisit", 3),
        (3, large_html): ("response", None),
        (4, small_html): ("response", None),
        (5, small_html): ("response", None),
        (6, None): ("response", None),
        (7, ""): ("response", None),
        (8, huge_html): ("response", None),
    }
    pages = [*expected, (1, large_html), (3, large_html)]
    urls = {4: None, 5: "http://a.invalid/\r\nWARC-Type: forged"}
    captures_df = round_trip_captures(
        spark,
        tmp_path,
        [
            (page_id, urls.get(page_id, "http://é.invalid"), html)
            for page_id, html in pages
        ],
    )
    payloads = [(html or "").encode() for _, html in pages]
    assert_rows(
        captures_df.drop("url"),
        [
            (page[0], len(body), hashlib.sha1(body).hexdigest(), *expected[page])
            for page, body in zip(pages, payloads)
        ],
    )
    captured_urls = dict(rows(captures_df.select("page_id", "url")))
    assert (captured_urls[4], captured_urls[5]) == (
        "about:blank",
        "http://a.invalid/%0D%0AWARC-Type: forged",
    )


def test_restores_skewed_payload_with_salted_join(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "RECORDS_PER_SHARE", 10)
    originals = [
        (b"head %d" % i, b"page %d" % i if i % 3 else b"not found") for i in range(300)
    ]
    archive.write_archive_records(table(spark, RECORDS, originals), str(tmp_path))
    restored_df = archive.read_archive_records(spark, str(tmp_path))
    assert "_salt" in physical_plan(restored_df)
    assert_rows(restored_df, originals)


def test_empty_input_returns_no_captures(spark, tmp_path):
    assert round_trip_captures(spark, tmp_path, []).count() == 0


def test_detects_corrupt_payload_and_rejects_archive_overwrite(spark, tmp_path):
    records_df = table(spark, RECORDS, [(b"head", b"payload"), (None, None)])
    archive.write_archive_records(records_df, str(tmp_path))
    assert_rows(
        archive.read_archive_records(spark, str(tmp_path)),
        [(b"head", b"payload"), (b"", b"")],
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        archive.write_archive_records(records_df, str(tmp_path))
    corrupt_table = pa.table(
        {"address": [hashlib.sha256(b"payload").hexdigest()], "payload": [b"forged"]}
    )
    pq.write_table(corrupt_table, tmp_path / "payloads/forged.parquet")
    with pytest.raises(Exception, match="damaged payload"):
        archive.read_archive_records(spark, str(tmp_path)).collect()


def test_payload_hash_collision_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "payload_address", lambda: lit("same"))
    with pytest.raises(ValueError, match="Different payloads"):
        archive.write_archive_records(
            table(spark, RECORDS, [(b"", b"a"), (b"", b"b")]), str(tmp_path)
        )


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record(b"whole") + make_warc_record(b"cut off")[:-6]
    )
    with pytest.raises(Exception, match="damaged WARC record"):
        warc.read_warc_files(spark, str(tmp_path)).collect()


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.archived_pages(spark, data_dir), queries.ARCHIVED_PAGES_SQL, data_dir
    )
