"""Pack documents into training sequences so that related ones share a context window (based on Zhao et al., 2024).

Documents are partitioned into equal-sized shards by a MinHash of their words, and each shard has its own BM25 index.
Within a shard, a seed document queries the index for unused neighbours, which fill its window in descending score
order. A document that overflows is split and its remainder seeds the next window, so only a shard's last window needs
padding. If a seed runs out of neighbours, the next unused document becomes the seed.
"""

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from shelfrisk.learning.matrices import sum_over_batches
from shelfrisk.llm.bm25 import (
    FREQUENCY_BUCKETS,
    InvertedIndex,
    Terms,
    count_terms,
    inverse_document_frequencies,
)
from shelfrisk.llm.documents import id_and_text
from shelfrisk.llm.tokenizing import worker_encoder
from shelfrisk.llm.words import iter_chunks
from shelfrisk.operators.sampling import with_random_ids

_NUM_ROUTING_KEYS = 1 << 16
# Fixed overhead added to each document's text size, which bounds the number of tiny documents in a shard.
_DOCUMENT_BYTES = 256
_PIECE_NUMERIC_COLUMNS = ("start", "length", "doc_tokens", "sequence_id", "offset")


class _CorpusStatistics(NamedTuple):
    term_weights: np.ndarray
    mean_length: float
    route_bytes: np.ndarray


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 4096,
    shard_bytes: int = 1 << 22,
) -> DataFrame:
    """Tokenize documents, pack them into sequences of `window` tokens, and return one row per document piece.

    A document has `doc_tokens` token ids: those of its full text followed by `end_id`. A piece is a slice of `length`
    ids from index `start`, placed at `offset` in sequence `sequence_id`; `token_ids` holds them as little-endian
    uint32 values. Every token is in exactly one piece, and sequences have no gaps. Sequence ids are unique but not
    consecutive. Each shard holds about `shard_bytes` of text and is packed by a single task.

    A null or empty text encodes to just `end_id`, and a text longer than a window spans several. Every row is packed,
    including duplicates and rows with a null id; heavily duplicated rows are spread across shards. Score ties are
    broken by lowest id, so the result does not depend on partitioning. Other columns are ignored, and empty input
    gives empty output.
    """
    if window < 1:
        raise ValueError("A window must hold at least one token")
    texts = id_and_text(documents)
    sc = documents.sparkSession.sparkContext
    broadcast_tokenizer = sc.broadcast(Path(tokenizer_path).read_bytes())
    term_weights, mean_length, bytes_per_key = _corpus_statistics(texts)
    broadcast_weights = sc.broadcast(term_weights)
    key_offsets = np.cumsum(bytes_per_key) - bytes_per_key
    balanced_shard_bytes = (
        bytes_per_key.sum() // max(1, round(bytes_per_key.sum() / shard_bytes)) + 1
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoder = worker_encoder(broadcast_tokenizer.value)
            id_type = np.min_scalar_type(max(end_id, encoder.highest_id))
            chunks = [batch[row_slice] for row_slice in iter_chunks(batch["text"])]
            for chunk, ids in zip(
                chunks, encoder.encode([chunk["text"] for chunk in chunks]), strict=True
            ):
                terms = count_terms(chunk["text"])
                # Routing keys map to consecutive byte ranges. Salting within a range spreads a hot key across shards.
                routing_keys = _compute_routing_keys(terms)
                byte_offsets = (
                    key_offsets[routing_keys]
                    + chunk["draw"].to_numpy() % bytes_per_key[routing_keys]
                )
                tokens = _to_binary(
                    ids.flatten().to_numpy().astype(id_type),
                    ids.value_lengths().to_numpy(),
                )
                shard_ids = (byte_offsets // balanced_shard_bytes).astype(np.int32)
                id_types = pa.repeat(id_type.str, len(chunk))
                columns = [
                    shard_ids,
                    chunk["doc_id"],
                    id_types,
                    tokens,
                    _to_binary(*terms),
                ]
                yield pa.record_batch(
                    columns, ["shard", "doc_id", "id_type", "tokens", "terms"]
                )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [(name, "ascending") for name in ("doc_id", "tokens", "terms")]
        )
        terms = [
            np.frombuffer(packed, np.uint32) for packed in shard["terms"].to_pylist()
        ]
        index = InvertedIndex(
            Terms(np.concatenate(terms), _sizes(terms)),
            broadcast_weights.value,
            mean_length,
        )
        id_type = shard["id_type"][0].as_py()
        end_token_bytes = np.array([end_id], id_type).tobytes()
        ids = [
            np.frombuffer(tokens + end_token_bytes, id_type)
            for tokens in shard["tokens"].to_pylist()
        ]
        rows, starts, lengths = np.array(
            pieces := list(fill_windows(_sizes(ids), index, window))
        ).T
        window_ids, offsets = np.divmod(np.cumsum(lengths) - lengths, window)
        numeric_columns = (
            starts,
            lengths,
            _sizes(ids)[rows],
            (shard["shard"][0].as_py() << 32) + window_ids,
            offsets,
        )
        tokens = np.concatenate(
            [ids[row][start : start + length] for row, start, length in pieces],
            dtype="<u4",
        )
        columns = [
            shard["doc_id"].take(rows),
            *numeric_columns,
            _to_binary(tokens, lengths),
        ]
        return pa.table(columns, ["doc_id", *_PIECE_NUMERIC_COLUMNS, "token_ids"])

    salted = with_random_ids(texts, "draw", key="doc_id")
    encoded = salted.mapInArrow(
        encode_batches,
        "shard int, doc_id bigint, id_type string, tokens binary, terms binary",
    )
    schema = ", ".join(
        [
            *(f"{name} bigint" for name in ("doc_id", *_PIECE_NUMERIC_COLUMNS)),
            "token_ids binary",
        ]
    )
    # Shards are equal-sized, so round-robin assignment balances tasks better than hash partitioning would.
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        encoded.repartitionById(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )


def fill_windows(
    lengths: np.ndarray, index: InvertedIndex, window: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (document index, start, length) for each piece of a shard, in packing order."""
    is_unused = np.ones(len(lengths), bool)

    def rank_unused_neighbours(seed_index: int) -> Iterator[int]:
        scores = index.scores(seed_index)
        candidates = np.flatnonzero(is_unused & (scores > 0))
        return iter(candidates[np.argsort(-scores[candidates], kind="stable")])

    remaining_capacity, neighbours = window, iter(())
    for _ in range(len(lengths)):
        neighbour = next(neighbours, None)
        doc_index = int(is_unused.argmax() if neighbour is None else neighbour)
        is_unused[doc_index] = False
        start, end = 0, int(lengths[doc_index])
        if neighbour is None or end >= remaining_capacity:
            neighbours = rank_unused_neighbours(doc_index)
        while start < end:
            length = min(end - start, remaining_capacity)
            yield doc_index, start, length
            start = start + length
            remaining_capacity = remaining_capacity - length or window


def _corpus_statistics(texts: DataFrame) -> _CorpusStatistics:
    """Compute IDF weights, mean document length and bytes per routing key from a single fixed-size aggregate row."""

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        doc_freqs = np.zeros(FREQUENCY_BUCKETS, np.int32)
        bytes_per_key = np.zeros(_NUM_ROUTING_KEYS)
        num_words = 0
        for row_slice in iter_chunks(batch["text"]):
            terms = count_terms(batch["text"][row_slice])
            np.add.at(doc_freqs, terms.buckets(), np.int32(1))
            np.add.at(
                bytes_per_key,
                _compute_routing_keys(terms),
                batch["bytes"][row_slice].to_numpy(),
            )
            num_words += int(terms.counts().sum())
        return np.concatenate([doc_freqs, bytes_per_key, [batch.num_rows, num_words]])

    texts_with_size = texts.select(
        "text", (octet_length("text") + _DOCUMENT_BYTES).alias("bytes")
    )
    totals = sum_over_batches(
        texts_with_size, aggregate_batch, (1, FREQUENCY_BUCKETS + _NUM_ROUTING_KEYS + 2)
    )[0]
    doc_freqs, bytes_per_key, (num_docs, num_words) = np.split(
        totals, [FREQUENCY_BUCKETS, -2]
    )
    mean_length = max(num_words, 1) / max(num_docs, 1)
    return _CorpusStatistics(
        inverse_document_frequencies(doc_freqs, num_docs),
        mean_length,
        bytes_per_key.astype(np.int64),
    )


def _compute_routing_keys(terms: Terms) -> np.ndarray:
    """Return each document's MinHash routing key. Two documents share a key about as often as their words overlap."""
    min_hashes = np.append(terms.hashes(), 0)[np.cumsum(terms.sizes) - terms.sizes]
    return np.where(terms.sizes > 0, min_hashes % _NUM_ROUTING_KEYS, 0)


def _sizes(arrays: list[np.ndarray]) -> np.ndarray:
    return np.array([len(values) for values in arrays])


def _to_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split a flat numeric array into an Arrow binary array whose entry `i` holds `sizes[i]` values."""
    offsets = (np.append(0, np.cumsum(sizes)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )
