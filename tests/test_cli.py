"""Tests for CLI commands, run individually and chained into pipelines."""

import json

import pytest

from shelfrisk.cli import COMMANDS, main
from tests.builders import write_raw_file
from tests.support import assert_rows

RULE_ARGS = "--keywords @topic_keywords --labels @topic_labels"


@pytest.fixture
def run(spark, data_root, tmp_path, capsys):
    """Return a function that runs a CLI command and returns its parsed JSON report.

    `@` expands to the sample data directory, `@name` to a table in it and `/name` to a path under `tmp_path`.
    """

    def expand_arg(arg: str) -> str:
        if arg.startswith("@"):
            return (
                f"{data_root}/sf0.001"
                if arg == "@"
                else f"{data_root}/sf0.001/{arg[1:]}.parquet"
            )
        return f"{tmp_path}{arg}" if arg.startswith("/") else arg

    def run_command(line: str) -> dict:
        main([expand_arg(arg) for arg in line.split()])
        return json.loads(capsys.readouterr().out)

    return run_command


@pytest.mark.parametrize("name", COMMANDS)
def test_command_fails_without_required_options(name, capsys):
    with pytest.raises(SystemExit):
        main([name])
    assert "the following arguments are required" in capsys.readouterr().err


def test_pipeline_builds_master_table_from_raw_files(spark, run, tmp_path):
    write_raw_file(
        tmp_path / "raw/Tools.jsonl",
        [{"parent_asin": "a", "rating": rating} for rating in (1, 5)],
    )
    write_raw_file(tmp_path / "raw/meta_Tools.jsonl", [{"parent_asin": "a"}])
    file_args = "--review-files Tools.jsonl --product-files meta_Tools.jsonl"
    run(f"land --root /raw {file_args} --review-target /review --product-target /meta")
    run("product-dimension --source /meta --target /dimension")
    run("review-kpis --source /review --target /volumes")
    assert run("load-reviews --source /review --target /reviews") == {
        "ok": 2,
        "mistyped": 0,
        "malformed": 0,
    }
    run(f"score-by-keywords --source /reviews {RULE_ARGS} --target /risk")
    run(
        "rebuild-master --dimension /dimension --review-kpis /volumes --risk-kpis /risk/kpis/parquet --target /master"
    )
    actual = spark.table("product_master").select(
        "parent_asin", "total_reviews", "risk_probability"
    )
    assert_rows(actual, [("a", 2, 0.4)])
    run("load-products --source /meta --target /products")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/products").select(
            "parent_asin", "source_category"
        ),
        [("a", "Tools")],
    )


def test_pipeline_computes_risk_kpis_with_saved_topic_model(run):
    run("curate-reviews --source @reviews --target /curated")
    negative_count = run(
        "training-sample --source /curated --target /sample --size 20"
    )["negative_reviews"]
    assert run("train-topics --source /sample --stop-words @stop_words --model /model")[
        "topics"
    ]
    assert (
        run("score-by-model --source /curated --model /model --target /risk")[
            "negative_reviews"
        ]
        == negative_count
    )


def test_pipeline_enriches_catalog_from_csv_export(run):
    run("catalog-csv --source @products --target /csv")
    assert (
        run(
            "enrich-catalog --source /csv --word-classes @word_classes --target /out --single-file"
        )["columns"]
        == 8
    )


@pytest.mark.parametrize(
    "line",
    [
        "flat-catalog --source @products",
        "clean-reviews --source @reviews",
        "prepare-text --source @reviews --glossary @glossary --stop-words @stop_words",
        "low-rating-corpus --source @reviews",
        "discover-topics --source @reviews --stop-words @stop_words --model /model",
        "forecast-risk --catalog @products --source @reviews --cutoff 2022-06-01 --model /model",
        "apply-products --source @product_lines --catalog @products --quarantine /quarantine",
        f"merge-reviews --source @review_lines --history @reviews {RULE_ARGS}",
        "stream-reviews --source @review_lines",
        "stream-kpis --source @reviews",
        "query --name top_stores --data-dir @",
    ],
)
def test_command_writes_output(run, tmp_path, line):
    run(f"{line} --target /out")
    assert any((tmp_path / "out").rglob("part-*"))
