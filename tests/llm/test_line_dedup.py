"""Test line deduplication against a brute-force comparison with all earlier lines, using synthetic typos."""

import random

import pytest

from shelfrisk.llm import queries
from shelfrisk.llm.line_dedup import dedup_lines
from shelfrisk.operators import joins
from tests.llm.corpus import documents, random_text, vocabulary
from tests.support import assert_rows, physical_plan, run_sql, table_rows


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if left == right or not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def brute_force_dedup(records, max_edits=1, min_chars=16):
    seen_lines, results = set(), []
    for doc_id, text in sorted(records):
        retained_lines, lines = [], text.split("\n")
        for line in lines:
            stripped = line.strip(" \t\r")
            candidates = (
                (other, max_edits * (min(len(stripped), len(other)) >= min_chars))
                for other in seen_lines
            )
            if not stripped or not any(
                is_within_edit_distance(stripped, *candidate)
                for candidate in candidates
            ):
                retained_lines.append(line)
            seen_lines |= {stripped} - {""}
        results.append(
            (doc_id, "\n".join(retained_lines), len(lines) - len(retained_lines))
        )
    return results


def mistyped(rng, line, num_edits):
    for _ in range(num_edits):
        pos = rng.choice(
            [0, len(line) // 2, len(line), 32, rng.randint(0, len(line))]
        ) - rng.randint(0, 1)
        line = (
            line[: max(pos, 0)]
            + rng.choice(["", "a", "b", "é", "😀"])
            + line[max(pos, 0) + rng.randint(0, 1) :]
        )
    return line


def make_noisy_corpus(lengths):
    rng = random.Random(0)
    base_lines = [
        "".join(rng.choices("abé😀", k=length)) for length in lengths for _ in range(6)
    ]
    lines = [
        mistyped(rng, base_line, rng.randint(0, 3))
        for base_line in base_lines
        for _ in range(8)
    ] + ["", " \t"] * 5
    rng.shuffle(lines)
    return [(doc_id, "\n".join(lines[doc_id::40])) for doc_id in range(40)]


def deduplicated(spark, records, **options):
    return dedup_lines(documents(spark, records), **options).select(
        "doc_id", "text", "lines_removed"
    )


def test_detects_single_edit_at_any_position_and_line_length(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    records = make_noisy_corpus(
        [1, 15, 16, 17, 31, 32, 33, 64, 65, 200, 1024, 1025, 1500]
    )
    assert_rows(deduplicated(spark, records), brute_force_dedup(records))


@pytest.mark.parametrize("max_edits", [0, 2])
def test_respects_custom_max_edits(spark, max_edits):
    records = make_noisy_corpus([3, 7, 12, 20])
    assert_rows(
        deduplicated(spark, records, max_edits=max_edits, min_chars=6),
        brute_force_dedup(records, max_edits, 6),
    )


def test_handles_null_empty_duplicate_and_large_rows(spark):
    long_text = random_text(random.Random(0), vocabulary(500), 40_000)
    expected = {
        (None, "no id comes first"): ("no id comes first", 0),
        (1, None): (None, 0),
        (2, ""): ("", 0),
        (3, "twice\n\n twice\r\n\nno id comes first"): ("twice\n\n", 2),
        (4, long_text): (long_text, 0),
        (5, f"{long_text[:99_999]}#{long_text[99_999:]}\nown"): ("own", 1),
        (6, "again\n" * 30_000): ("again\n", 29_999),
    }
    records = [*expected, *list(expected)[:4]]
    result_df = deduplicated(spark, records)
    assert_rows(result_df, [(record[0], *expected[record]) for record in records])
    assert "Python" not in physical_plan(result_df)


def test_query_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    records = table_rows(run_sql("SELECT doc_id, text FROM documents", data_dir))
    assert_rows(queries.deduplicated_texts(spark, data_dir), brute_force_dedup(records))
