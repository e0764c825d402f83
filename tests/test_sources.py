"""Tests for readers, writers and persisted tables. Malformed input lines are synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from shelfrisk import schemas
from shelfrisk.operators import joins
from shelfrisk.sources import catalog, files, json_lines, workspace
from shelfrisk.sources.keyed_table import KeyedTable
from shelfrisk.sources.mixed_parquet import read_parquet_unified
from tests.builders import delivery, table, write_raw_file
from tests.support import assert_rows, with_failing_tasks

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "null",
    "text",
    " a, b ",
    "#x",
    "é😀",
    "a\nb\r\nc\r",
    "a,\0b",
]
EDGE_CASE_TEXTS += ['say "hi"', '"', '""', '"""a', '","', "a\\", '\\"', "\\N"]


def test_parse_reviews_flags_malformed_lines_and_type_mismatches(spark):
    expected = {
        '{"rating": 5, "text": "a\\u00e9", "extra": [1], "title": null}': (
            "ok",
            5.0,
            "aé",
            None,
        ),
        ' {"rating": 1, "rating": 2.5, "images": [], "style": {}} ': (
            "ok",
            2.5,
            None,
            None,
        ),
        '{"rating": "NaN", "text": "kept", "timestamp": 7}': (
            "mistyped",
            None,
            "kept",
            7,
        ),
        '{"text": 12}': ("mistyped", None, None, None),
        '{"timestamp": 7.0}': ("mistyped", None, None, None),
        '{"timestamp": 9223372036854775808}': ("mistyped", None, None, None),
        '{"images": [{}, "x"], "rating": 1}': ("mistyped", 1.0, None, None),
        '{"verified_purchase": "true"}': ("mistyped", None, None, None),
    }
    malformed = [
        '{"rating": 5',
        '{"rating": 5} x',
        '{"rating": 5},{}',
        '[{"rating": 5}]',
        "{'rating': 5}",
        "null",
        "{}]",
    ]
    expected |= dict.fromkeys(malformed, ("malformed", None, None, None))
    parsed_df = json_lines.parse_reviews(delivery(spark, 1, [*expected, "", " \t"]))
    actual_df = parsed_df.select("line", "status", "rating", "text", "timestamp")
    assert_rows(actual_df, [(line, *fields) for line, fields in expected.items()])


def test_read_products_preserves_price_format_and_key_case(spark, tmp_path):
    lines = [
        '{"details": {"Brand": "A", "brand": "b", "price": 1}, "price": 9.90}',
        '{"price": "$5"}',
        '{"price": []}',
    ]
    actual = json_lines.read_products(
        spark, write_raw_file(tmp_path / "meta.jsonl", lines)
    ).collect()
    assert [row.price for row in actual] == ["9.90", "$5", None]
    assert actual[0].details == {"Brand": "A", "brand": "b", "price": "1"}


def test_extract_product_attributes_flattens_nested_objects_and_keeps_last_duplicate_key(
    spark,
):
    details = '{"Brand": "old", "Brand": " A ", "brand": null, "Rank": {"Tools": 7, "All": [1, {"b": 2}]}, "None": {}}'
    raw_df = delivery(
        spark,
        1,
        [
            f'{{"parent_asin": 5, "details": {details}}}',
            '{"details": "text"}',
            '{"details": {',
        ],
    )
    expected = [
        ("Brand", None, " A "),
        ("brand", None, None),
        ("Rank", "Tools", "7"),
        ("Rank", "All", '[1,{"b":2}]'),
    ]
    actual_df = json_lines.extract_product_attributes(raw_df)
    assert_rows(
        actual_df,
        [
            (1000, attribute, nested_key, None, value)
            for attribute, nested_key, value in expected
        ],
    )


def test_infer_field_types_distinguishes_integer_and_float_literals(spark):
    line = '{"a": 5, "b": 5.0, "c": 1e2, "d": "5", "e": null, "f": true, "g": [], "h": {}, "A": 1, "A": "x"}'
    expected_types = [
        "integer",
        "float",
        "float",
        "string",
        "null",
        "boolean",
        "array",
        "object",
        "string",
    ]
    actual_df = json_lines.infer_field_types(delivery(spark, 1, [line, "[1]"])).select(
        "field", "json_type"
    )
    assert_rows(actual_df, zip("abcdefghA", expected_types))


def test_permissive_reader_keeps_corrupt_records_and_strict_reader_raises(
    spark, tmp_path
):
    path = write_raw_file(tmp_path / "reviews.jsonl", [{"rating": 5}, "oops"])
    actual_df = files.read_jsonl_permissive(spark, path, schemas.REVIEW_SCHEMA).select(
        "rating", files.CORRUPT_RECORD
    )
    assert_rows(actual_df, [(5.0, None), (None, "oops")])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        files.read_jsonl(spark, path, schemas.REVIEW_SCHEMA).collect()


@pytest.mark.parametrize(
    "write", [files.write_csv, files.write_jsonl, files.write_parquet]
)
def test_writers_overwrite_and_round_trip_edge_case_texts(spark, tmp_path, write):
    df = table(
        spark, "first string, text string", [(text, text) for text in EDGE_CASE_TEXTS]
    )
    write(df.limit(1), str(tmp_path))
    assert_rows(write(df.repartition(3), str(tmp_path)), df)


def test_write_single_file_includes_all_rows(spark, tmp_path):
    assert (
        files.write_single_file(
            spark.range(20, numPartitions=4), str(tmp_path), "json"
        ).count()
        == 20
    )
    assert len(list(tmp_path.glob("part-*"))) == 1


def test_write_to_new_path_rejects_existing_path(spark, tmp_path):
    written_df = files.write_to_new_path(
        spark.range(3), str(tmp_path / "new"), "parquet"
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        files.write_to_new_path(spark.range(5), str(tmp_path / "new"), "parquet")
    assert written_df.count() == 3


def test_read_parquet_unified_casts_mixed_rating_types(spark, tmp_path):
    ratings_by_partition = {
        "a b": pa.array([5, None]),
        "[c]": pa.array([2.5]),
        "d": pa.array([1], pa.int32()),
    }
    for partition, ratings in ratings_by_partition.items():
        (tmp_path / f"shelf={partition}").mkdir()
        pq.write_table(
            pa.table({"rating": ratings}),
            tmp_path / f"shelf={partition}" / "part.parquet",
        )
    unified_df = read_parquet_unified(spark, str(tmp_path), {"rating": "double"})
    assert_rows(unified_df, [(5.0, "a b"), (None, "a b"), (2.5, "[c]"), (1.0, "d")])


def test_external_table_allows_column_subset_and_keeps_data_after_drop(spark, tmp_path):
    files.write_parquet(table(spark, "shown int, hidden int", [(1, 2)]), str(tmp_path))
    for _ in range(2):
        assert_rows(
            catalog.create_external_table(
                spark, "partly_shown", "shown int", str(tmp_path)
            ),
            [(1,)],
        )
    for _ in range(2):
        catalog.drop_table(spark, "partly_shown")
    assert not spark.catalog.tableExists("partly_shown")
    assert_rows(files.read_parquet(spark, str(tmp_path), ["hidden"]), [(2,)])


def test_create_table_as_leaves_complete_table_when_overwrite_fails(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "a table")
    catalog.create_table_as(spark.range(2), "replaced", path)
    assert (
        catalog.create_external_table(
            spark, "replaced", "id bigint", f"{path}/"
        ).count()
        == 2
    )
    write = files.write_parquet
    monkeypatch.setattr(
        catalog,
        "write_parquet",
        lambda df, dst: write(with_failing_tasks(df) if dst == path else df, dst),
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        catalog.create_table_as(spark.range(3), "replaced", path)
    assert spark.table("replaced").count() == 3


def test_temp_view_remains_registered_after_query(spark):
    assert_rows(
        catalog.query_temp_view(
            spark.range(3), "numbers", "SELECT sum(id) FROM numbers"
        ),
        [(3,)],
    )
    assert spark.sql("FROM numbers").count() == 3


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get(workspace.CHECKPOINT_SETTING)).as_uri()
    df = workspace.materialize(spark.range(3))
    assert df.count() == 3 and all(
        path.startswith(checkpoint_uri) for path in df.inputFiles()
    )


def test_release_deletes_only_intermediate_tables_and_preserves_session_config(
    spark, tmp_path
):
    original_conf = spark.conf.getAll
    temp_df = workspace.materialize(spark.range(3))
    external_df = files.write_parquet(spark.range(3), str(tmp_path))
    temp_dir = Path(temp_df.inputFiles()[0].removeprefix("file://")).parent
    workspace.release(temp_df.select("id"), external_df)
    assert temp_dir.exists() and external_df.count() == 3
    workspace.release(temp_df)
    assert not temp_dir.exists() and spark.conf.getAll.items() >= original_conf.items()


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda _, key, default=None: default)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_shared_dir(spark)


def make_versioned_df(spark, *records):
    return table(spark, "key string, day int, value string", records)


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_upsert_keeps_latest_record_per_key(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    target = KeyedTable(spark, str(tmp_path), ["key"], newest_by=["day"])
    assert not target.exists()
    target.upsert(
        make_versioned_df(
            spark, ("a", 2, "new"), (None, 1, "first"), ("b", 1, "untouched")
        )
    )
    target.upsert(make_versioned_df(spark, ("a", 1, "late"), (None, 1, "second")))
    assert_rows(
        target.read(), [("a", 2, "new"), (None, 1, "second"), ("b", 1, "untouched")]
    )
    assert_rows(
        target.read(only=make_versioned_df(spark, (None, 0, ""))), [(None, 1, "second")]
    )


def test_compaction_skips_base_folder_until_deltas_exceed_its_size(spark, tmp_path):
    target = KeyedTable(spark, str(tmp_path), ["key"], max_folders=2)
    expected = {}
    for day, (keys, rewrites_base) in enumerate(
        [("abcd", False), ("a", False), ("ae", False), ("fg", True)]
    ):
        target.upsert(
            make_versioned_df(spark, *((key, day, "") for key in keys)),
            ledger=spark.range(1) if day == 1 else None,
        )
        expected |= dict.fromkeys(keys, day)
        assert_rows(target.read().drop("value"), expected.items())
        assert (
            str(min(tmp_path.iterdir())) in target.superseded_folders()
        ) == rewrites_base
    assert target.ledger().count() == 1


def test_failed_upsert_leaves_rows_and_ledger_unchanged(spark, tmp_path):
    target = KeyedTable(spark, str(tmp_path), ["key"])
    target.upsert(make_versioned_df(spark, ("a", 1, "kept")), ledger=spark.range(1))
    with pytest.raises(Exception, match="stopped on purpose"):
        target.upsert(
            with_failing_tasks(make_versioned_df(spark, ("a", 2, "lost"))),
            ledger=spark.range(2),
        )
    assert_rows(target.read(), [("a", 1, "kept")])
    assert target.ledger().count() == 1
