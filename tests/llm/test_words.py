"""Test vectorized word hashing against Python's built-in splitting."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrisk.llm.words import (
    SPLIT_KEEP_PUNCTUATION,
    iter_chunks,
    split_words,
    to_utf8,
)

TEXTS = st.lists(
    st.none() | st.text("aAbé\0  \t\n\x0b\x1c,!😀", max_size=60), max_size=6
)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    expected = [(text or "").encode().lower().split() for text in texts]
    actual = split_words(to_utf8(pa.array(texts, pa.string())))
    assert actual.owners().tolist() == [
        row_index for row_index, words in enumerate(expected) for _ in words
    ]
    pairs = set(zip(sum(expected, []), actual.hashes.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_keep_punctuation_emits_separate_tokens():
    text = b"Wow!! wow, Wow!!"
    hashes = split_words(
        [text], SPLIT_KEEP_PUNCTUATION, fold_case=False
    ).hashes.tolist()
    words = re.findall(rb"\w+|[!,]+", text)
    assert [hashes.index(word_hash) for word_hash in hashes] == [
        words.index(word) for word in words
    ]


def test_chunks_cover_each_text_once_without_splitting():
    texts = pa.array(["a" * 50, None, "", "b" * 3, "c" * 9, "d"])
    assert [
        text for row_slice in iter_chunks(texts, 10) for text in texts[row_slice]
    ] == list(texts)
    assert not list(iter_chunks(texts[:0]))
