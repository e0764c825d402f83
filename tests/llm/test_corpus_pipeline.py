"""Test the pipeline on a synthetic corpus with injected low-quality documents, duplicates and benchmark leaks."""

import random

import pytest

import corpus_pipeline
from tests.builders import table
from tests.llm.corpus import random_text, vocabulary, with_conflicting_columns
from tests.support import assert_rows

WORDS = vocabulary(400)
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def text(seed: int, length: int = 80) -> str:
    return random_text(random.Random(seed), WORDS, length)


def corpus(spark, records):
    rows = [
        (doc_id, body, None, "web", None if body is None else len(body))
        for doc_id, body in records
    ]
    return with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    benchmark_item = text(-999, 20)
    clean_docs = [(doc_id, text(doc_id)) for doc_id in range(100)]
    low_quality_docs = [
        (doc_id, text(doc_id).replace(" ", "!! ")) for doc_id in range(100, 140)
    ]
    duplicates_and_leaks = [
        (200, text(1)),
        (201, f"{text(2)} {WORDS[0]}"),
        (202, f"{text(202, 60)} {benchmark_item}"),
    ]
    tables = {
        "documents": corpus(
            spark, [*clean_docs, *low_quality_docs, *duplicates_and_leaks]
        ),
        "labels": table(
            spark,
            "doc_id bigint, quality int",
            [(doc_id, int(doc_id < 100)) for doc_id in range(130)],
        ),
        "benchmark": table(spark, "item_id bigint, text string", [(0, benchmark_item)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_packs_only_clean_documents(spark, folder):
    assert {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()} == set(
        range(100)
    )


def test_every_stage_handles_empty_input(spark, folder):
    empty_df = corpus(spark, [])
    results = [stage(spark, empty_df, folder) for _, stage in corpus_pipeline.STAGES]
    assert all(result.dtypes == empty_df.dtypes for result in results[:-1])
    assert [result.count() for result in results] == [0] * 5


def test_line_dedup_drops_emptied_documents_and_updates_n_chars(spark, folder):
    unchanged_docs = [
        (1, "menu\nfirst"),
        (1, "menu\nfirst"),
        (4, None),
        (5, " "),
        (None, ""),
    ]
    docs_df = corpus(spark, [*unchanged_docs, (2, "menu\nown"), (3, "menu\n")])
    assert_rows(
        corpus_pipeline.remove_repeated_lines(spark, docs_df, folder),
        corpus(spark, [*unchanged_docs, (2, "own")]),
    )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark, folder):
    expected = [(1, text(1)), (3, None), (4, ""), (5, ""), (None, text(1))]
    docs_df = corpus(spark, [*expected, expected[0], (2, f"{text(1)} end")])
    assert_rows(
        corpus_pipeline.keep_one_of_each_group(spark, docs_df, folder),
        corpus(spark, expected),
    )
