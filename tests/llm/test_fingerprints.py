"""Test fingerprint multiset equality, exact incremental updates and similarity estimation."""

import random

import pytest
from pyspark.sql.functions import lit

from shelfrisk.llm import fingerprints
from tests.builders import table
from tests.llm.corpus import documents, random_text, vocabulary

WORDS = vocabulary(3000)
ZEROS = [0] * fingerprints.FINGERPRINT_LANES


def test_fingerprint_depends_only_on_paragraph_multiset(spark):
    long_text = "same\n" * 65_536
    equivalence_classes = [
        ["one two\nthree", "three\n\n \none two\n", "one two\nthree"],
        ["one two\nthree\nthree"],
        ["two one\nthree"],
        ["One two\nthree"],
        [None, "", "\n \n"],
        [long_text],
        [long_text + "."],
    ]
    records = [
        (class_id or None, text)
        for class_id, texts in enumerate(equivalence_classes)
        for text in texts
    ]
    rows = fingerprints.fingerprint_documents(documents(spark, records)).collect()
    pairs = {(row.doc_id, tuple(row.fingerprint)) for row in rows}
    assert len(rows) == len(records) and len(pairs) == len(
        {fp for _, fp in pairs}
    ) == len(equivalence_classes)
    assert (4, tuple(ZEROS)) in pairs


def test_incremental_update_matches_full_recompute(spark):
    edits = [
        ("a\nb\nb", "c d", "b\na", "c d\nb"),
        (None, "é", None, "é"),
        ("a", "", "a", None),
        ("a", None, None, "a"),
    ]
    df = table(spark, "old string, inserted string, deleted string, new string", edits)
    updated = fingerprints.update_fingerprint(
        fingerprints.fingerprint("old"), "inserted", "deleted"
    )
    assert all(
        actual == expected
        for actual, expected in df.select(
            updated, fingerprints.fingerprint("new")
        ).collect()
    )


def test_merged_paragraph_fingerprints_match_document_fingerprint(spark):
    paragraphs = [random_text(random.Random(seed), WORDS, 5) for seed in range(200)]
    records = [
        *((None, paragraph) for paragraph in paragraphs),
        (1, "\n".join(paragraphs)),
    ]
    df = fingerprints.fingerprint_documents(documents(spark, records))
    merged = dict(fingerprints.merge_fingerprints(df, ["doc_id"]).collect())
    assert merged[None] == merged[1] == df.filter("doc_id = 1").first().fingerprint
    assert fingerprints.merge_fingerprints(df.limit(0)).first().fingerprint == ZEROS


def test_similarity_estimates_overlap_within_single_paragraph(spark):
    words_a, words_b = (
        random_text(random.Random(seed), WORDS, 900).split() for seed in (1, 2)
    )
    pairs = [
        (" ".join(words_a), " ".join(words_a[:overlap] + words_b[overlap:]))
        for overlap in (900, 600, 300, 0)
    ]
    df = table(spark, "a string, b string", [*pairs, ("", None), ("a", "")])
    fingerprints_df = df.select(
        *(fingerprints.fingerprint(name).alias(name) for name in "ab")
    )
    scores = [
        value
        for (value,) in fingerprints_df.select(
            fingerprints.estimate_similarity("a", "b")
        ).collect()
    ]
    assert scores[1:4] == pytest.approx([2 / 3, 1 / 3, 0], abs=0.2) and [
        scores[0],
        *scores[4:],
    ] == [1, 1, 0]
    assert (
        fingerprints_df.select(
            fingerprints.estimate_similarity("a", lit(None))
        ).first()[0]
        is None
    )
