"""Encode texts as token ids within a Spark task, using a `tokenizers` vocabulary file."""

import os
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from shelfrisk.learning.matrices import to_lists
from shelfrisk.llm.words import iter_chunks

# ASCII punctuation, excluding characters that can start a contraction or a special token.
_MARK = r"[!-&(-/:;=?@]"
_LETTERS_THEN_MARKS = rf"^[A-Za-zÀ-ÖØ-öø-ÿ]+{_MARK}*$"
_LOWER_CASE_WORD = r"^[a-zß-öø-ÿ]+$"
_WORDS_PER_CALL = 256
# Number of text chunks whose words are deduplicated together. Higher values are faster but use more memory.
_RUNS_TOGETHER = 16
# Capacity of the LRU cache of token ids per word, measured in bytes of cached words.
_REMEMBERED_BYTES = 1 << 23
_PROBE = "Éclair's  ÜBER-groß naïve,\tcafé?! 12,50 € <|endoftext|> Don't\r\n\nstop... ΟΔΟΣ 東京 x́ the the. ÿ; a:"


class TextEncoder:
    """Batch encoder that returns the same ids as `Tokenizer.encode` without special tokens.

    Some vocabularies ignore case and whitespace and use an end-of-word suffix. For those, each distinct word in a
    batch is encoded only once, which is much faster. This fast path is used only if it matches on a probe text.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_tokenizer = Tokenizer(self._tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._word_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self.highest_id = max(vocabulary.values())
        self._word_ends = np.array(
            [
                vocabulary[token]
                for token in vocabulary
                if suffix and token.endswith(suffix)
            ]
        )
        self._recent_words = pa.array([], pa.string())
        self._recent_ids = pa.array([], pa.list_(pa.uint32()))
        probe = pa.array([_PROBE])
        self.works_by_word = bool(suffix) and next(self._by_word([probe])).equals(
            self._one_by_one(probe)
        )

    def encode(self, chunks: Sequence[pa.Array]) -> Iterator[pa.ListArray]:
        """Yield untruncated token ids for non-null texts, chunk by chunk because ids use more memory than text."""
        for batch in batched(chunks, _RUNS_TOGETHER):
            yield from (
                self._by_word(batch)
                if self.works_by_word
                else map(self._one_by_one, batch)
            )
            pa.default_memory_pool().release_unused()

    def _one_by_one(
        self, texts: pa.Array, tokenizer: Tokenizer | None = None
    ) -> pa.ListArray:
        encode = (tokenizer or self._tokenizer).encode_batch_fast
        id_chunks = [pa.array([], pa.list_(pa.uint32()))]
        for rows in iter_chunks(texts, 1 << 16):
            ids = [
                encoding.ids
                for encoding in encode(
                    texts[rows].to_pylist(), add_special_tokens=False
                )
            ]
            id_chunks.append(
                to_lists(
                    np.fromiter(chain.from_iterable(ids), np.uint32),
                    list(map(len, ids)),
                )
            )
        return pa.concat_arrays(id_chunks)

    def _by_word(self, chunks: Sequence[pa.Array]) -> Iterator[pa.ListArray]:
        return _encode_distinct_words(chunks, self._encode_spellings)

    def _encode_spellings(self, words: pa.Array) -> pa.ListArray:
        """Lowercase and split off trailing punctuation so that `Word`, `word` and `word,` reuse one encoding."""

        def normalize(chunk: pa.Array) -> pa.Array:
            normalized = pc.replace_substring_regex(
                pc.utf8_lower(chunk), f"{_MARK}+$", r" \0"
            )
            return pc.if_else(
                pc.match_substring_regex(chunk, _LETTERS_THEN_MARKS), normalized, chunk
            )

        chunks = [normalize(words[rows]) for rows in iter_chunks(words)] or [words]
        return pa.concat_arrays(_encode_distinct_words(chunks, self._recall_or_encode))

    def _recall_or_encode(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words, tokenizing only the cache misses and updating the LRU cache."""
        cached_words = self._recent_words.cast(words.type)
        cached_ids = self._recent_ids
        positions = pc.index_in(cached_words, value_set=words)
        hit_indices = positions.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[hit_indices] = False
        order = np.empty(len(words), np.int64)
        order[np.append(hit_indices, np.flatnonzero(is_miss))] = np.arange(len(words))
        all_ids = pa.concat_arrays(
            [
                cached_ids.filter(positions.is_valid()),
                self._encode_stems(words.filter(is_miss)),
            ]
        )
        ids = all_ids.take(order)

        words_by_recency = pa.concat_arrays(
            [words, cached_words.filter(positions.is_null())]
        )
        cache_slice = next(iter_chunks(words_by_recency, _REMEMBERED_BYTES), slice(0))
        self._recent_words = words_by_recency[cache_slice]
        self._recent_ids = pa.concat_arrays(
            [ids, cached_ids.filter(positions.is_null())]
        )[cache_slice]
        return ids

    def _encode_stems(self, words: pa.Array) -> pa.ListArray:
        """Encode lowercase words in joined batches, skipping normalization. Other words use the full tokenizer."""
        is_lowercase = pc.match_substring_regex(words, _LOWER_CASE_WORD).to_numpy(
            zero_copy_only=False
        )
        lowercase = words.filter(is_lowercase)
        batches = to_lists(
            lowercase,
            np.diff(
                np.arange(0, len(lowercase), _WORDS_PER_CALL), append=len(lowercase)
            ),
        )
        ids = self._one_by_one(
            pc.binary_join(batches, pa.scalar(" ", words.type)), self._word_tokenizer
        ).flatten()
        ends = np.flatnonzero(np.isin(ids.to_numpy(), self._word_ends)) + 1
        if len(ends) != len(lowercase):
            return self._one_by_one(words)
        all_ids = pa.concat_arrays(
            [
                self._one_by_one(words.filter(~is_lowercase)),
                to_lists(ids, np.diff(ends, prepend=0)),
            ]
        )
        return all_ids.take(
            np.argsort(np.argsort(is_lowercase, kind="stable"), kind="stable")
        )


@lru_cache(maxsize=1)
def worker_encoder(definition: bytes) -> TextEncoder:
    """Return the Python worker's cached encoder, so that its tasks share one vocabulary and word cache."""
    return TextEncoder(definition.decode())


def _encode_distinct_words(
    chunks: Sequence[pa.Array], encode: Callable[[pa.Array], pa.Array]
) -> Iterator[pa.ListArray]:
    """Encode each distinct word once across all chunks, then reassemble the token ids for each chunk's texts."""
    indexed = [
        (words.offsets, words.flatten().dictionary_encode())
        for words in map(pc.ascii_split_whitespace, chunks)
    ]
    all_words = pa.concat_arrays(
        words.dictionary for _, words in indexed
    ).dictionary_encode()
    # Arrow would otherwise retain its hash table memory while the tokenizer allocates its own.
    pa.default_memory_pool().release_unused()
    ids_by_word = encode(all_words.dictionary)
    start = 0
    for offsets, words in indexed:
        ids = ids_by_word.take(all_words.indices[start:].take(words.indices))
        start += len(words.dictionary)
        yield pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)
