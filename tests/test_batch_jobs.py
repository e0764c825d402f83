"""End-to-end tests for batch jobs. The malformed input lines are synthetic."""

from dataclasses import replace
from datetime import date
from math import nan
from os.path import relpath

import pytest
from pyspark.errors import AnalysisException

from shelfrisk.operators.products import product_dimension
from shelfrisk.operators.reviews import clean_reviews, review_kpis
from shelfrisk.operators.tagging import make_keyword_assigner
from shelfrisk.plans import ingest
from shelfrisk.plans import products as product_jobs
from shelfrisk.plans import reviews as review_jobs
from shelfrisk.plans.master import MasterPaths, rebuild_master
from shelfrisk.plans.risk import score_reviews
from shelfrisk.sources.files import write_parquet
from shelfrisk.sources.json_lines import read_reviews
from shelfrisk.sources.landing import read_landing_zone
from tests.builders import (
    DAY_MS,
    delivery,
    make_keywords,
    labels,
    products,
    reviews,
    table,
    write_raw_file,
)
from tests.support import assert_rows, with_failing_tasks


def test_ingest_preserves_raw_lines_and_overwrites_only_reingested_files(
    spark, tmp_path
):
    root = tmp_path / "raw files"
    targets = (str(tmp_path / "review"), str(tmp_path / "meta"))
    lines = ["{}", "{}", "", "é broken\r"]
    write_raw_file(root / "week 1/A+B.jsonl", ["outdated"])
    write_raw_file(root / "week 1/007.jsonl", ["{}"])
    write_raw_file(root / "meta_Tools.jsonl", ["{}"])
    ingest.ingest_categories(
        spark,
        str(root),
        ["week 1/A+B.jsonl", "week 1/007.jsonl"],
        ["meta_Tools.jsonl"],
        *targets,
    )
    write_raw_file(root / "week 1/A+B.jsonl", lines)
    result = ingest.ingest_categories(
        spark, str(root), ["week 1/A+B.jsonl"], ["meta_Tools.jsonl"], *targets
    )
    expected = [
        ("review", "week 1/A+B.jsonl", "A+B", 4, 14),
        ("review", "week 1/007.jsonl", "007", 1, 2),
        ("meta", "meta_Tools.jsonl", "Tools", 1, 2),
    ]
    assert_rows(result.table, expected)
    assert_rows(
        read_landing_zone(spark, targets[0]).filter("category = 'A+B'").select("line"),
        zip(lines),
    )


def test_bom_is_ingested_and_counted_but_ignored_when_parsing_json(spark, tmp_path):
    lines = ['\ufeff{"rating": 1}', '\ufeff{"rating": 2}', "{}"]
    targets = (f"{tmp_path}/review", f"{tmp_path}/meta")
    source = write_raw_file(tmp_path / "raw/Tools.jsonl", lines)
    result = ingest.ingest_categories(
        spark, f"{tmp_path}/raw", ["Tools.jsonl"], ["Tools.jsonl"], *targets
    )
    assert_rows(
        result.table.select("byte_count"), [(len("".join(lines).encode()),)] * 2
    )
    assert_rows(read_landing_zone(spark, targets[0]).select("line"), zip(lines))
    for path in (source, targets[0], f"{targets[0]}/category=Tools"):
        assert_rows(
            read_reviews(spark, path).select("rating"), [(1.0,), (2.0,), (None,)]
        )


def test_ingest_fails_before_writing_when_source_is_missing(spark, tmp_path):
    write_raw_file(tmp_path / "raw/Tools.jsonl", ["{}"])
    targets = (str(tmp_path / "review"), str(tmp_path / "meta"))
    lines_df = delivery(spark, 1, ["{}"])
    with pytest.raises(FileNotFoundError, match="meta_Tools.jsonl"):
        ingest.ingest_categories(
            spark,
            str(tmp_path / "raw"),
            ["Tools.jsonl"],
            ["meta_Tools.jsonl"],
            *targets,
        )
    with pytest.raises(FileNotFoundError, match="Toys.jsonl"):
        ingest.land_deliveries(
            lines_df, lines_df, *targets, required_files=["Toys.jsonl"]
        )
    assert [path.name for path in tmp_path.iterdir()] == ["raw"]


def test_invalid_lines_are_quarantined_with_raw_text_and_source_file(spark, tmp_path):
    result = ingest.route_review_lines(
        delivery(spark, 1, [{"rating": 5}, '{"rating": "x"}', "{", " "]), str(tmp_path)
    )
    assert result.report == {"ok": 1, "mistyped": 1, "malformed": 1}
    assert_rows(
        spark.read.parquet(str(tmp_path / "outcome=accepted")).select("rating"),
        [(5.0,)],
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "outcome=quarantined")).select(
        "line", "source_file"
    )
    assert_rows(
        quarantined_df,
        [(line, "2023-10-01/Tools.jsonl") for line in ('{"rating": "x"}', "{")],
    )


def test_append_deliveries_unions_by_name_and_keeps_duplicates(spark, tmp_path):
    history_df = table(spark, "source_category string, rating double", [("Toys", nan)])
    result = ingest.append_deliveries(
        history_df,
        delivery(spark, 1, [{"rating": 5}, {"rating": 5}, "{"]),
        str(tmp_path),
    )
    expected = [("history", "Toys", None), *[("delivery", "Tools", 5.0)] * 2]
    assert_rows(result.table.select("origin", "source_category", "rating"), expected)


@pytest.mark.parametrize(
    "job", [product_jobs.build_product_dimension, review_jobs.build_review_kpis]
)
def test_job_rejects_missing_or_identical_source_and_target(spark, tmp_path, job):
    with pytest.raises(ValueError, match="source"):
        job(spark, "", str(tmp_path))
    with pytest.raises(ValueError, match="target"):
        job(spark, str(tmp_path), None)
    with pytest.raises(ValueError, match="must differ"):
        job(spark, str(tmp_path), f"{tmp_path}/")


def test_product_dimension_fills_defaults_and_keeps_row_for_malformed_line(
    spark, tmp_path
):
    listing = {
        "parent_asin": "a",
        "categories": [],
        "store": "\t",
        "details": {"Brand": " ", "brand": "other"},
    }
    source = write_raw_file(
        tmp_path / "meta.jsonl", [listing | {"rating_number": "many"}, "{", ""]
    )
    result = product_jobs.build_product_dimension(
        spark, source, str(tmp_path / "dimension")
    )
    expected = [
        ("a", None, None, "Unbranded", " ", "\t", None, " ", None, None),
        (None, None, None, "Unbranded", " ", " ", None, " ", None, None),
    ]
    assert_rows(result.table, expected)


def test_export_flat_catalog_writes_optional_single_file_copy(spark, tmp_path):
    catalog_df = products(
        spark,
        [
            {"details": {"Item Weight": " 2 kg", "Item weight": "x"}},
            {"average_rating": nan},
        ],
    )
    result = product_jobs.export_flat_catalog(
        catalog_df.repartition(2), str(tmp_path / "all"), str(tmp_path / "one")
    )
    assert_rows(
        result.table.select("item_weight", "average_rating"),
        [(" 2 kg", None), (None, None)],
    )
    (single_file,) = (tmp_path / "one").glob("part-*")
    assert len(single_file.read_text().splitlines()) == 2


def test_enrichment_imputes_main_category_by_category_and_preserves_other_columns(
    spark, tmp_path
):
    listings = [
        "Taps,Home,Big Tap - new,a",
        "Taps,Bath,,b",
        "Taps,,Tap,c",
        ",Home,Fan,d",
        ",,Fan,e",
        "Fans,,Fan,f",
    ]
    source = write_raw_file(
        tmp_path / "catalog.csv",
        ["category,main_category,title,parent_asin", *listings],
    )
    lexicon_df = table(spark, "word string, word_class string", [])
    result = product_jobs.enrich_catalog_csv(
        spark, source, lexicon_df, str(tmp_path / "enriched"), single_file=True
    )
    expected = [
        ("a", "Big Tap", "Taps", "Home"),
        ("b", None, "Taps", "Bath"),
        ("c", "Tap", "Taps", "Bath"),
        ("d", "Fan", None, "Home"),
        ("e", "Fan", None, None),
        ("f", "Fan", "Fans", None),
    ]
    assert_rows(result.table, expected)
    assert result.report == {"rows": 6, "columns": 4}


def test_cleaning_deduplicates_before_validating_ratings(spark, tmp_path):
    versions = [
        ("ann", 1, 3.5),
        ("ann", 1, nan),
        ("ann", 0, 5),
        ("bo", 9, 6),
        ("bo", 0, 4),
    ]
    defaults = {"timestamp": DAY_MS, "text": "é!", "style": {"Size": "M"}}
    df = reviews(
        spark,
        [
            {"user_id": u, "helpful_vote": votes, "rating": r, **defaults}
            for u, votes, r in versions
        ],
    )
    result = review_jobs.export_clean_reviews(
        df, str(tmp_path / "clean"), single_file=True
    )
    actual = result.table.select(
        "user_id", "rating", "review_date", "review_length", "sentiment", "style.Size"
    )
    assert_rows(actual, [("ann", 3.5, date(1970, 1, 2), 2, "Negative", "M")])
    assert result.report == {"rows_before": 5, "rows_after": 1}
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        review_jobs.export_clean_reviews(df, str(tmp_path / "clean"))
    assert_rows(clean_reviews(result.table), result.table)


@pytest.mark.parametrize("single_file", [False, True])
def test_cleaning_reports_zero_rows_when_all_reviews_are_filtered_out(
    spark, tmp_path, single_file
):
    result = review_jobs.export_clean_reviews(
        reviews(spark, [{"rating": 0}]), str(tmp_path / "clean"), single_file
    )
    assert result.report == {"rows_before": 1, "rows_after": 0}


@pytest.mark.parametrize("single_file", [False, True])
def test_cleaning_counts_and_exports_reviews_in_single_pass(
    spark, tmp_path, single_file
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = reviews(
        spark,
        [
            {"rating": 4},
            {"rating": 4},
            {},
            {"user_id": "ann", "rating": 2},
            {"user_id": "bo"},
        ],
    )
    result = review_jobs.export_clean_reviews(
        df.mapInArrow(count_rows_read, df.schema), str(tmp_path / "clean"), single_file
    )
    assert result.report == {"rows_before": 5, "rows_after": 2} and rows_read.value == 5


@pytest.mark.parametrize("single_file", [False, True])
@pytest.mark.parametrize("size", [0, 3])
def test_cleaning_reports_row_counts_for_parquet_input_with_no_valid_reviews(
    spark, tmp_path, single_file, size
):
    reviews(spark, [{"rating": nan}] * size).write.parquet(
        source := str(tmp_path / "raw")
    )
    result = review_jobs.export_clean_reviews(
        spark.read.parquet(source), str(tmp_path / "clean"), single_file
    )
    assert (
        result.report == {"rows_before": size, "rows_after": 0}
        and result.table.isEmpty()
    )


def test_curated_reviews_are_partitioned_by_category(spark, tmp_path):
    review_jobs.store_curated_reviews(
        reviews(spark, [{"source_category": "Gone"}]), str(tmp_path)
    )
    df = reviews(spark, [{"title": "Too", "text": "LOUD!"}, {"source_category": "007"}])
    curated_df = review_jobs.store_curated_reviews(df, str(tmp_path)).table
    assert_rows(
        curated_df.select("source_category", "final_text"),
        [("Tools", "too loud"), ("007", "")],
    )
    assert spark.read.parquet(str(tmp_path / "source_category=Tools")).count() == 1


def test_corpus_keeps_only_low_integer_ratings_with_non_empty_text(spark, tmp_path):
    records = [
        ("\ta ", 1, "Won't FIT"),
        (None, 3, "x"),
        ("a", 2.5, "half"),
        ("a", 2, "<br>!"),
        ("a", 4, "fine"),
    ]
    df = table(spark, "parent_asin string, rating double, text string", records)
    result = review_jobs.export_low_rating_corpus(df, str(tmp_path))
    assert_rows(result.table, [(1.0, "won t fit", "a"), (3.0, "x", "")])
    assert result.report == {"rows": 2}


def test_rebuild_master_replaces_all_previous_rows_and_files(
    spark, tmp_path, monkeypatch
):
    # Relative paths must not be resolved against Spark's warehouse directory.
    paths = MasterPaths(
        *(
            relpath(tmp_path / name)
            for name in ("dimension", "volumes", "risk/kpis/parquet", "master")
        )
    )
    history_df = reviews(
        spark,
        [
            {"parent_asin": key, "rating": 1, "text": "leak"}
            for key in ("a", "unlisted", None)
        ],
    )
    write_parquet(review_kpis(history_df), paths.review_kpis)
    score_reviews(
        history_df,
        make_keyword_assigner(make_keywords(spark)),
        labels(spark),
        str(tmp_path / "risk"),
    )
    with pytest.raises(FileNotFoundError, match="product_dimension"):
        rebuild_master(spark, paths, "rebuilt_")

    def rebuild(*keys):
        write_parquet(
            product_dimension(products(spark, [{"parent_asin": key} for key in keys])),
            paths.dimension,
        )
        rebuild_master(spark, paths, "rebuilt_")
        return set((tmp_path / "master").glob("*.snappy.parquet"))

    old_files = rebuild("withdrawn")
    new_files = rebuild("a", "a", "unreviewed", None)
    assert new_files and new_files.isdisjoint(old_files)
    with pytest.raises(ValueError, match="is registered at"):
        rebuild_master(
            spark, replace(paths, dimension=str(tmp_path / "risk/tagged")), "rebuilt_"
        )
    monkeypatch.setattr(
        "shelfrisk.plans.master.master_table",
        lambda dim_df, *_: with_failing_tasks(dim_df),
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        rebuild_master(spark, paths, "rebuilt_")
    assert not list(tmp_path.glob("*draft*"))
    actual = spark.table("rebuilt_product_master").select(
        "parent_asin", "total_reviews", "dominant_risk_driver"
    )
    assert_rows(
        actual,
        [
            ("a", 1, "Leak"),
            ("a", 1, "Leak"),
            ("unreviewed", None, None),
            (None, None, None),
        ],
    )
    assert "avg_rating" not in spark.table("rebuilt_review_kpis").columns
