"""Identify the language of documents with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are stored
with one bit per language in every slot, so one lookup returns all languages that contain an n-gram.
The predicted language is the one that matches the most n-grams, after correcting for false positives.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bit_or, col, desc

from shelfrisk.llm.words import iter_chunks, count_unique_values, odd_multipliers
from shelfrisk.operators.joins import broadcast_if_small
from shelfrisk.sources.workspace import materialize, release, unique_name

UNDETERMINED = "und"
MAX_FILTER_BYTES = 1 << 24

_NGRAM_LENGTHS = (3, 4)
_NUM_HASHES = 2
_MULTIPLIERS = odd_multipliers(max(_NGRAM_LENGTHS) + _NUM_HASHES).astype(np.uint32)
_SEPARATOR_BYTE = ord(" ")
_CHUNK_BYTES = 1 << 17
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: bit `i % 8` of `masks[i // 8, slot]` is that slot in the filter for `languages[i]`."""

    languages: tuple[str, ...]
    masks: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Return the false positive rate of each language's Bloom filter."""
        set_bits = np.concatenate(
            [np.bincount(plane, minlength=256) @ _BITS_OF_BYTE for plane in self.masks]
        )
        return (set_bits[: len(self.languages)] / self.masks.shape[1]) ** _NUM_HASHES


class _NgramHasher:
    """Hashes character n-grams after lowercasing the text and collapsing each run of non-letters to one separator."""

    def __init__(self) -> None:
        self._folded = np.zeros(sys.maxunicode + 1, np.uint32)

    def read(self, texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the n-gram hashes and the indices of their source texts."""
        code_points = self._fold(
            np.frombuffer(
                "".join(f" {text} " for text in texts).encode("utf-32-le"), np.uint32
            )
        )
        lengths = np.array([len(text) + 2 for text in texts])
        keep_mask = (code_points != _SEPARATOR_BYTE) | (
            np.roll(code_points, 1) != _SEPARATOR_BYTE
        )
        keep_mask[np.cumsum(lengths) - lengths] = True
        code_points = code_points[keep_mask]
        text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)[
            keep_mask
        ]
        hashes = code_points * _MULTIPLIERS[0]
        for offset in range(1, max(_NGRAM_LENGTHS)):
            hashes = hashes[:-1] + code_points[offset:] * _MULTIPLIERS[offset]
            if offset + 1 in _NGRAM_LENGTHS:
                is_same_text = text_indices[offset:] == text_indices[:-offset]
                yield hashes[is_same_text], text_indices[offset:][is_same_text]

    def _fold(self, code_points: np.ndarray) -> np.ndarray:
        folded = self._folded.take(code_points)
        uncached = np.unique(code_points[folded == 0])
        for code_point in uncached.tolist():
            is_letter = unicodedata.category(chr(code_point))[0] in "LM"
            self._folded[code_point] = (
                ord(chr(code_point).lower()[0]) if is_letter else _SEPARATOR_BYTE
            )
        return self._folded.take(code_points) if len(uncached) else folded


def _hash_to_slots(ngrams: np.ndarray, num_slots: int) -> list[np.ndarray]:
    """Map n-gram hashes to Bloom filter slots, one array per hash function. `num_slots` must be a power of two."""
    mixed_hashes = ngrams ^ (ngrams >> 15)
    return [
        mixed_hashes * multiplier >> (33 - num_slots.bit_length())
        for multiplier in _MULTIPLIERS[-_NUM_HASHES:]
    ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = _NgramHasher()
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts, chunk_counts = (
                batch["text"].filter(pc.equal(batch["lang"], lang)),
                [],
            )
            for chunk in iter_chunks(texts):
                ngrams, counts = count_unique_values(
                    np.concatenate(
                        [ngrams for ngrams, _ in hasher.read(texts[chunk].tolist())]
                    )
                )
                chunk_counts.append(
                    pa.table({"gram": ngrams.astype(np.int64), "uses": counts})
                )
            totals = (
                pa.concat_tables(chunk_counts)
                .group_by("gram", use_threads=False)
                .aggregate([("uses", "sum")])
            )
            columns = {
                "lang": pa.repeat(lang, len(totals)),
                "gram": totals["gram"],
                "uses": totals["uses_sum"],
            }
            yield from pa.table(columns).to_batches()


def train_language_filters(
    documents: DataFrame,
    slot_bits: int = 20,
    min_rate: float = 2e-6,
    min_relative_rate: float = 0.25,
) -> LanguageFilters:
    """Build a Bloom filter for each `lang` from n-gram counts over the full text of its documents.

    In a large corpus, every language includes quotes from other languages. An n-gram is therefore added only if its
    frequency in the language is at least `min_rate`, and at least `min_relative_rate` times its highest frequency in
    any language. The filters have `2 ** slot_bits` slots, or fewer if their total size would exceed `MAX_FILTER_BYTES`.

    Rows with a null `lang` or with no letters in their text are ignored. Duplicate rows count each time.
    Empty input gives filters with no languages.
    """
    labelled = documents.select(
        col("lang").cast("string").alias("lang"), "text"
    ).dropna()
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, gram bigint, uses bigint"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    )
    totals = (
        counts.groupBy("lang")
        .agg(F.sum("uses").alias("total"))
        .orderBy(desc("total"), "lang")
        .toArrow()
    )
    num_planes = max(1, -(-len(totals) // 8))
    num_slots = 1 << min(slot_bits, (MAX_FILTER_BYTES // num_planes).bit_length() - 1)

    indexed_totals = totals.append_column("number", pa.array(np.arange(len(totals))))
    rates = counts.join(
        broadcast_if_small(documents.sparkSession.createDataFrame(indexed_totals)),
        "lang",
    )
    rates = rates.withColumn("rate", col("uses") / col("total")).filter(
        col("rate") >= min_rate
    )
    with_top_rate = rates.join(
        rates.groupBy("gram").agg(F.max("rate").alias("top_rate")), "gram"
    )
    selected_ngrams = with_top_rate.filter(
        col("rate") >= min_relative_rate * col("top_rate")
    ).select("number", "gram")

    def build_bitmasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang_indices = batch["number"].to_numpy()
            for slots in _hash_to_slots(
                batch["gram"].to_numpy().astype(np.uint32), num_slots
            ):
                bit_offsets = (
                    lang_indices // 8 * num_slots + slots
                ) * 8 + lang_indices % 8
                yield pa.record_batch(
                    {"word": bit_offsets // 64, "bits": 1 << bit_offsets % 64}
                )

    bitmasks_by_word = selected_ngrams.mapInArrow(
        build_bitmasks, "word bigint, bits bigint"
    ).groupBy("word")
    bitset_words = bitmasks_by_word.agg(bit_or("bits").alias("bits")).toArrow()
    release(counts)
    masks = np.zeros(num_planes * num_slots // 8, "<i8")
    masks[bitset_words["word"].to_numpy()] = bitset_words["bits"].to_numpy()
    return LanguageFilters(
        tuple(totals["lang"].to_pylist()),
        masks.view(np.uint8).reshape(num_planes, num_slots),
    )


def _compute_hit_rates(
    texts: Sequence[str], masks: np.ndarray, hasher: _NgramHasher
) -> np.ndarray:
    """For each text and each mask bit, return the fraction of the text's n-grams that have that bit set."""
    hits = np.zeros((len(texts), len(masks), 8))
    totals = np.zeros((len(texts), 1))
    for ngrams, text_indices in hasher.read(texts):
        probes = _hash_to_slots(ngrams, masks.shape[1])
        for plane_index, plane in enumerate(masks):
            hit_masks = np.bitwise_and.reduce([plane.take(slots) for slots in probes])
            # Building a histogram of mask bytes first gives the popcounts of eight languages in one pass.
            mask_counts = np.bincount(
                text_indices << 8 | hit_masks, minlength=256 * len(texts)
            ).reshape(-1, 256)
            hits[:, plane_index] += mask_counts @ _BITS_OF_BYTE
        totals += mask_counts.sum(axis=1, keepdims=True)
    return hits.reshape(len(texts), -1) / np.maximum(totals, 1)


def identify_language(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred` and `score`, the estimated fraction of the full text's n-grams found in that language.

    A filter with false positive rate `f` reports `s + (1 - s) * f` for a true hit rate `s`. Solving for `s` removes
    the bias towards more saturated filters. Ties go to the language with the most training text.
    A text that is null or has no letters gets `und` and 0, as does every text if the filters have no languages.
    All rows are kept, including duplicates, and empty input gives empty output. Existing `lang_pred` and `score`
    columns are overwritten, and all others are preserved. No shuffle is required.
    """
    broadcast_masks = documents.sparkSession.sparkContext.broadcast(filters.masks)
    languages = filters.languages
    fp_rates = filters.false_positive_rates()

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        hasher = _NgramHasher()
        lang_indices = np.full(len(texts), len(languages))
        scores = np.zeros(len(texts))
        for chunk in iter_chunks(texts, _CHUNK_BYTES) if languages else ():
            chunk_texts = texts[chunk].fill_null("").tolist()
            hit_rates = _compute_hit_rates(chunk_texts, broadcast_masks.value, hasher)[
                :, : len(languages)
            ]
            corrected_rates = np.clip(
                (hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1
            )
            has_letter = np.array([any(map(str.isalpha, text)) for text in chunk_texts])
            lang_indices[chunk] = np.where(
                has_letter, corrected_rates.argmax(axis=1), len(languages)
            )
            scores[chunk] = corrected_rates.max(axis=1) * has_letter
        labels = pa.array([*languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    prediction_col = unique_name("language")
    predictions = documents.withColumn(prediction_col, predict_language("text"))
    return predictions.withColumns(
        {name: col(prediction_col)[name] for name in ("lang_pred", "score")}
    ).drop(prediction_col)
