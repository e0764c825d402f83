"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from shelfrisk.learning.graphs import DisjointSets
from shelfrisk.llm import jaccard, queries, shingles
from shelfrisk.operators import joins
from tests.llm.corpus import documents, random_text, vocabulary
from tests.support import assert_rows, run_sql, table_rows

WORDS = vocabulary(2000)


def brute_force_clusters(records, width, threshold, count_links=False):
    shingle_sets = {}
    link_counts = Counter()
    components = DisjointSets()
    threshold = Fraction(str(threshold))
    for doc_id, text in records:
        words = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            b" ".join(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        if (overlap := len(left & right)) and overlap >= threshold * (
            len(left) + len(right) - overlap
        ):
            components.join(
                *sorted([components.find(a), components.find(b)], reverse=True)
            )
            link_counts.update([a, b])
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            components.find(doc_id),
            link_counts[doc_id],
        )[: 3 + count_links]
        for doc_id, _ in records
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 2)] = rng.choices(WORDS, k=rng.randint(0, 2))
    return " ".join(words)


def make_near_duplicate_corpus():
    """Build a corpus of direct and chained edits above and below the threshold, a large cluster, shared passages and short texts."""
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE\t",
        "one two",
        "É",
        "é",
        "a b c d e f " * 20_000,
    ]
    for size in (8, 20, 50, 120, 300):
        base_text = chained_text = random_text(rng, WORDS, size)
        for _ in range(12):
            chained_text = apply_random_edits(rng, chained_text, 1)
            texts += [
                apply_random_edits(rng, base_text, rng.randint(0, 4)),
                chained_text,
            ]
    cluster_text = random_text(rng, WORDS, 100)
    shared_passage = random_text(rng, WORDS, 60)
    texts += [
        apply_random_edits(rng, cluster_text, rng.randint(0, 3)) for _ in range(130)
    ]
    texts += [
        f"{shared_passage} {random_text(rng, WORDS, rng.randint(0, 25))}"
        for _ in range(60)
    ]
    texts += [random_text(rng, "abc", rng.randint(1, 60)) for _ in range(60)]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-5))


@pytest.mark.parametrize(
    "width, threshold, group_size, broadcast_rows",
    [(3, 0.9, 4, 0), (5, 0.8, 256, 10**6)],
)
def test_components_match_brute_force_for_any_group_size(
    spark, monkeypatch, width, threshold, group_size, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    records = make_near_duplicate_corpus()
    result_df = jaccard.similarity_components(
        documents(spark, records), width, threshold, group_size
    )
    assert_rows(result_df, brute_force_clusters(records, width, threshold))


def test_count_links_counts_each_link_once(spark):
    records = make_near_duplicate_corpus()
    result_df = jaccard.similarity_components(
        documents(spark, records), group_size=8, count_links=True
    )
    assert_rows(result_df, brute_force_clusters(records, 5, 0.8, count_links=True))


def test_threshold_is_inclusive_and_null_and_duplicate_ids_are_preserved(spark):
    ten_words, nine_words, eight_words = (" ".join(WORDS[:size]) for size in (10, 9, 8))
    records = [
        (1, ten_words),
        (2, nine_words),
        (2, nine_words),
        (3, eight_words),
        (None, nine_words),
        (None, "alone"),
        (4, "first"),
        (4, None),
    ]
    expected = [
        (1, 10, 1),
        (2, 9, 1),
        (2, 9, 1),
        (3, 8, 3),
        (None, 9, 1),
        (None, 1, None),
        (4, 1, 4),
        (4, 0, 4),
    ]
    assert_rows(
        jaccard.similarity_components(documents(spark, records), 1, 0.9), expected
    )


def test_skips_comparisons_between_groups_in_same_cluster(spark, monkeypatch):
    base_text = random_text(random.Random(1), WORDS, 200)
    original_open_groups = jaccard._open_groups
    counts = {}

    def spy_open_groups(groups, pairs, threshold):
        counts.update(groups=groups.count(), pairs=pairs.count())
        return original_open_groups(groups, pairs, threshold)

    monkeypatch.setattr(jaccard, "_open_groups", spy_open_groups)
    cluster_df = documents(
        spark, ((doc_id, f"{base_text} {WORDS[doc_id]}") for doc_id in range(600))
    )
    assert {
        row.component_id
        for row in jaccard.similarity_components(cluster_df, group_size=8).collect()
    } == {0}
    assert counts["groups"] > 50 and counts["pairs"] == 0


def test_prunes_group_when_overlap_with_shingle_union_is_too_small(monkeypatch):
    monkeypatch.delattr(shingles, "_bit_rows")
    query = shingles.ShingleSets(
        np.array([1]), np.array([1]), np.array([10]), np.arange(10)
    )
    members = shingles.ShingleSets(
        np.array([2]), np.array([1]), np.array([10]), np.arange(2, 12)
    )
    assert not len(
        shingles.link_to_group(query, members.shingles, members, Fraction(4, 5))
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard.similarity_components(documents(spark, []), threshold=0)


def test_query_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    records = table_rows(run_sql("SELECT doc_id, text FROM documents", data_dir))
    assert_rows(
        queries.near_duplicate_groups(spark, data_dir),
        brute_force_clusters(records, 3, 0.9),
    )
