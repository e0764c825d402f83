"""Test detection of verbatim and re-parameterised benchmark contamination. The questions are synthetic."""

import random

import pytest

from shelfrisk.llm import decontamination, queries
from shelfrisk.llm.decontamination import drop_contaminated, flag_contamination
from tests.builders import table
from tests.llm.corpus import (
    documents,
    random_text,
    vocabulary,
    with_conflicting_columns,
)
from tests.support import assert_rows, run_sql, table_rows

QUESTION_TEMPLATE = "{} walks {} {} to school with {}. On the way home {} stops after {} {}. How far has {} still to go?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Mira", 12, "km", "Tobias", "Mira", 3, "km", "Mira"
)
CLEAN = (False, 0, 0, None)
VERBATIM = (True, 1, 0, 7)
CHANGED = (True, 1, 1, 7)


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (7, BENCHMARK_ITEM),
        (7, BENCHMARK_ITEM),
        (None, "name the longest river of atlantis"),
        (8, "too short"),
        (9, None),
        (10, ""),
    ]
    numeric_item = (11, " ".join(map(str, range(20))))
    return with_conflicting_columns(
        table(spark, "item_id bigint, text string", [*items, numeric_item])
    )


def test_flags_contamination_without_false_positives(spark, benchmark):
    filler = random_text(random.Random(0), vocabulary(500), 30_000)
    expected = {
        BENCHMARK_ITEM: VERBATIM,
        f"{filler} {BENCHMARK_ITEM} {BENCHMARK_ITEM}": VERBATIM,
        BENCHMARK_ITEM.upper().replace(" ", "!!\n"): VERBATIM,
        BENCHMARK_ITEM.title(): VERBATIM,
        " ".join(BENCHMARK_ITEM.split()[4:17]): VERBATIM,
        QUESTION_TEMPLATE.format(
            "Ömer", "1,250.5", "miles", "Lena", "Ömer", "seven", "miles", "Ömer"
        ): CHANGED,
        QUESTION_TEMPLATE.format(
            "Ann", 5, "miles", "Lena", "Bob", 2, "miles", "Cleo"
        ): CLEAN,
        QUESTION_TEMPLATE.format(
            "Ann", 5, "miles", "Ann", "Ann", 2, "miles", "Ann"
        ): CLEAN,
        QUESTION_TEMPLATE.format(
            "Ann", 5, "miles", "Lena", "Ann", 2, "hours", "Ann"
        ): CLEAN,
        QUESTION_TEMPLATE.format(5, "Ann", "Lena", "km", 5, "Ann", "Lena", 5): CLEAN,
        "Ann walks 5 miles to school with Lena, slowly. On the way home Ann stops after 2 miles.": CHANGED,
        "Ann walks 5 miles to school with Lena, slowly. On the way home Bob stops after 2 miles.": CLEAN,
        " and ".join(
            BENCHMARK_ITEM.replace("Mira", name) for name in ("Ann", "Bob")
        ): CHANGED,
        " ".join(BENCHMARK_ITEM.split()[4:16]): CLEAN,
        "Please name the longest river of Atlantis.": (True, 1, 0, None),
        " ".join(map(str, range(20))): (True, 1, 0, 11),
        " ".join(map(str, range(50, 90))): CLEAN,
        "too short": CLEAN,
        filler: CLEAN,
        "": CLEAN,
        None: CLEAN,
    }
    records = [
        *enumerate(expected),
        (0, BENCHMARK_ITEM),
        (0, "same id, other text"),
        (None, BENCHMARK_ITEM),
        (None, ""),
    ]
    flagged_df = flag_contamination(documents(spark, records), benchmark)
    assert_rows(
        flagged_df.select(
            "doc_id",
            "contaminated",
            "leaked_items",
            "reparameterised_items",
            "first_item_id",
        ),
        [(doc_id, *expected.get(text, CLEAN)) for doc_id, text in records],
    )


def test_matches_names_and_numbers_with_different_word_counts(spark):
    def make_question(name, friend, total_km, partial_km, final_mention=None):
        return QUESTION_TEMPLATE.format(
            name, total_km, "km", friend, name, partial_km, "km", final_mention or name
        )

    multiword_item = make_question(
        "Mary Ann", "Li Wei Chen", "twenty-five", "one dozen"
    )
    common_cases = {
        make_question(
            "Ana Sofia Reyes", "Jo Park", "three hundred six", "forty two"
        ): CHANGED,
        make_question(
            "Ana Sofia Reyes",
            "Jo Park",
            "three hundred six",
            "forty two",
            final_mention="Ana Sofia Ruiz",
        ): CLEAN,
        make_question(
            "Ana Sofia Reyes", "Ana Sofia Reyes", "three hundred six", "forty two"
        ): CLEAN,
    }
    for item, variant in (
        (BENCHMARK_ITEM, multiword_item),
        (multiword_item, BENCHMARK_ITEM),
    ):
        expected = {**common_cases, item: VERBATIM, variant: CHANGED}
        # The heading is parsed as part of the first name, but token-by-token matching still detects the item.
        expected["Question: " + item.replace("Mira", "Eva").replace("Mary", "Eva")] = (
            CHANGED
        )
        benchmark_df = table(spark, "item_id bigint, text string", [(7, item)])
        flagged_df = flag_contamination(
            documents(spark, list(enumerate(expected))), benchmark_df
        )
        assert_rows(
            flagged_df.select(
                "doc_id",
                "contaminated",
                "leaked_items",
                "reparameterised_items",
                "first_item_id",
            ),
            [(doc_id, *result) for doc_id, result in enumerate(expected.values())],
        )


def test_drops_all_contaminated_documents_under_skew(spark, benchmark, monkeypatch):
    monkeypatch.setattr(decontamination, "WINDOWS_PER_SHARE", 10)
    records = [
        (doc_id, "nothing to see" if doc_id % 3 else BENCHMARK_ITEM)
        for doc_id in range(300)
    ]
    clean_df = drop_contaminated(documents(spark, records), benchmark)
    assert_rows(
        clean_df.select("doc_id"), [(doc_id,) for doc_id in range(300) if doc_id % 3]
    )


def test_empty_benchmark_drops_no_documents(spark, benchmark):
    df = documents(spark, [(1, BENCHMARK_ITEM), (2, None)])
    assert_rows(drop_contaminated(df, benchmark.limit(0)), df)


def test_contamination_query_matches_reference_sql(spark, data_dir):
    reference_sql = r"""
        WITH d AS (SELECT doc_id, lower(regexp_replace(text, '\PL+', ' ', 'g')) AS words FROM documents),
             b AS (SELECT trim(lower(regexp_replace(text, '\PL+', ' ', 'g'))) AS words FROM benchmark)
        SELECT DISTINCT doc_id FROM d JOIN b ON contains(d.words, b.words)
    """
    contaminated_df = (
        queries.benchmark_contamination(spark, data_dir)
        .filter("contaminated")
        .select("doc_id")
    )
    assert_rows(contaminated_df, table_rows(run_sql(reference_sql, data_dir)))
