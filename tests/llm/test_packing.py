"""Test sequence packing: lossless token ID round trips, BM25 scoring and grouping by topic."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfrisk.llm import bm25, queries, tokenizing
from shelfrisk.llm.packing import pack_documents
from shelfrisk.llm.tokenizing import TextEncoder
from tests.llm.corpus import documents, random_text, vocabulary
from tests.support import rows, run_sql, table_rows

FRAGMENTS = [
    *"aZéÀßÿİΣ.,!?*)-@'s 1\t\n\x1c\x85 ́̌😀",
    "The",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXTS = st.lists(
    st.text(max_size=20)
    | st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
    max_size=5,
)


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(path):
    return TextEncoder(Path(path).read_text("utf-8"))


def sequence_lengths(segments):
    lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == lengths[segment.sequence_id] and segment.length > 0
        lengths[segment.sequence_id] += segment.length
    return lengths


@settings(database=None, deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_per_word_encoding_matches_tokenizer(encoder, ids_of, texts):
    assert encoder.works_by_word
    batches = [pa.array(batch, pa.string()) for batch in (texts[:2], texts[2:])]
    assert [
        ids for batch in encoder.encode(batches) for ids in batch.to_pylist()
    ] == list(map(ids_of, texts))


def test_cache_eviction_does_not_change_token_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 300)
    rng, words = random.Random(3), vocabulary(100)
    for string_type in [pa.string(), pa.large_string()] * 10:
        text = random_text(rng, words, rng.randint(0, 60))
        assert next(encoder.encode([pa.array([text], string_type)])).to_pylist() == [
            ids_of(text)
        ]


def test_whitespace_preserving_tokenizer_encodes_full_texts(path):
    tokenizer_json = Path(path).with_name("byte_bpe_50k.json").read_text("utf-8")
    text = "Two  spaces,\nOne line"
    (ids,) = TextEncoder(tokenizer_json).encode([pa.array([text])])
    assert ids.to_pylist() == [Tokenizer.from_str(tokenizer_json).encode(text).ids]


def test_index_scores_match_bm25_formula():
    rng, words = random.Random(0), vocabulary(60)
    texts = [
        "",
        *(
            f"everywhere {random_text(rng, words, rng.randint(1, 40))}"
            for _ in range(30)
        ),
    ]
    terms = bm25.count_terms(pa.array(texts))
    term_counts = [Counter(text.split()) for text in texts]
    weights = bm25.inverse_document_frequencies(
        np.bincount(terms.buckets(), minlength=bm25.FREQUENCY_BUCKETS), len(texts)
    )
    index = bm25.InvertedIndex(terms, weights, 20)
    doc_freqs = Counter(word for counts in term_counts for word in counts)

    def term_score(word, counts):
        idf = max(
            0, np.log((len(texts) - doc_freqs[word] + 1) / (doc_freqs[word] + 0.5))
        )
        return (
            idf
            * counts[word]
            * 2.2
            / (counts[word] + 1.2 * (0.25 + 0.75 * counts.total() / 20))
        )

    for query_index, query in enumerate(term_counts):
        assert index.scores(query_index) == pytest.approx(
            [sum(term_score(word, counts) for word in query) for counts in term_counts],
            rel=1e-5,
        )


def test_packs_each_token_once_and_only_last_window_per_shard_is_partial(
    spark, path, ids_of
):
    rng, words = random.Random(1), vocabulary(300)
    records = [
        (doc_id, random_text(rng, words, rng.randint(1, 60))) for doc_id in range(80)
    ]
    records += [
        (doc_id, "one text in a third of the rows") for doc_id in range(100, 150)
    ]
    records += [
        (200, None),
        (201, ""),
        (202, random_text(rng, words, 5000)),
        (None, "no id"),
        records[0],
    ]
    df = documents(spark, records)
    packed_df = pack_documents(df, path, end_id=2, window=64, shard_bytes=4000)
    segments = packed_df.collect()
    packed_tokens = Counter()
    for segment in segments:
        ids = np.frombuffer(segment.token_ids, "<u4").tolist()
        assert len(ids) == segment.length
        packed_tokens.update(
            (segment.doc_id, segment.doc_tokens, *entry)
            for entry in enumerate(ids, segment.start)
        )
    tokenized_docs = [(doc_id, [*ids_of(text), 2]) for doc_id, text in records]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in tokenized_docs
        for entry in enumerate(ids)
    )

    lengths = sequence_lengths(segments)
    assert all(
        size == 64 or size < 64 and sequence_id + 1 not in lengths
        for sequence_id, size in lengths.items()
    )
    assert (
        len(
            {
                segment.sequence_id >> 32
                for segment in segments
                if segment.doc_id in range(100, 150)
            }
        )
        >= 3
    )
    assert rows(pack_documents(df.repartition(2), path, 2, 64, 4000)) == rows(
        map(tuple, segments)
    )


@pytest.mark.parametrize("doc_id", [7, None])
def test_distributes_duplicate_rows_across_shards(spark, path, ids_of, doc_id):
    text = "the same row again and again"
    segments = pack_documents(
        documents(spark, [(doc_id, text)] * 1000),
        path,
        2,
        window=64,
        shard_bytes=28_400,
    ).collect()
    rows_per_shard = Counter(
        segment.sequence_id >> 32 for segment in segments if segment.start == 0
    )
    assert len(rows_per_shard) == 10 and max(rows_per_shard.values()) < 150
    assert sequence_lengths(segments).total() == 1000 * (len(ids_of(text)) + 1)


def test_windows_group_documents_by_topic(spark, path):
    rng, words = random.Random(2), vocabulary(240)
    records = [
        (doc_id, random_text(rng, words[doc_id % 6 :: 6], 15)) for doc_id in range(360)
    ]
    topics_by_sequence = defaultdict(set)
    for segment in pack_documents(
        documents(spark, records), path, end_id=2, window=256
    ).collect():
        topics_by_sequence[segment.sequence_id].add(segment.doc_id % 6)
    assert (
        len(topics_by_sequence) > 40
        and sum(len(topics) - 1 for topics in topics_by_sequence.values()) <= 5
    )


def test_query_checksums_each_segment_and_minimizes_padding(spark, data_root, ids_of):
    data_dir = f"{data_root}/sf0.001"
    records = table_rows(run_sql("SELECT doc_id, text FROM documents", data_dir))
    tokenized_docs = {doc_id: [*ids_of(text), 2] for doc_id, text in records}
    segments = queries.packed_pieces(spark, data_dir).collect()
    for segment in segments:
        assert segment.ids_crc32 == zlib.crc32(
            np.array(
                tokenized_docs[segment.doc_id][segment.start :][: segment.length], "<u4"
            )
        )
    lengths = sequence_lengths(segments)
    assert (
        lengths.total()
        == sum(map(len, tokenized_docs.values()))
        > 4096 * (len(lengths) - 1)
    )
