"""Deterministic random sampling that depends only on the seed and the data, not on row order or partitioning.

Each row's sample key (`_draw`) is a hash of the seed, its content and its index among identical rows.
Duplicates are therefore sampled independently, and a retried task produces exactly the same sample.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from shelfrisk.functions.nested import fingerprint
from shelfrisk.operators.duplicates import dedup_rows
from shelfrisk.operators.joins import (
    bloom_filter,
    fits_broadcast,
    join_bloom_filter,
    left_join_skewed,
)
from shelfrisk.operators.ranking import compute_bucket_offsets, with_running_total
from shelfrisk.schemas import DEFAULT_SEED
from shelfrisk.sources.workspace import materialize, release, row_count

COPIES_PER_TASK = 100_000

_DRAW_BITS = 62
_BUCKET_BITS = 16
_DRAW_ORDER = ("_draw", "_content", "_copy")


def _check_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be between 0 and 1, not {fraction}")


def _count_row_hashes(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the hash (`_content`) and count (`_copies`) of each distinct row, without shuffling full rows."""
    return df.groupBy(*by, fingerprint(df.schema.fields).alias("_content")).agg(
        count("*").alias("_copies")
    )


def _with_sample_key(indexed_rows: DataFrame, seed: int) -> DataFrame:
    return indexed_rows.withColumn(
        "_draw",
        shiftrightunsigned(xxhash64(lit(seed), "_content", "_copy"), 64 - _DRAW_BITS),
    )


def _explode_duplicates(distinct_rows: DataFrame) -> DataFrame:
    """Explode each row into `_copies` rows, indexed by `_copy`. Large groups are split across tasks."""
    copy_count = col("_copies")
    start_index = col("_first")
    small_groups = distinct_rows.filter(copy_count <= COPIES_PER_TASK).withColumn(
        "_first", lit(1)
    )
    large_groups = (
        distinct_rows.filter(copy_count > COPIES_PER_TASK)
        .withColumn(
            "_first", explode(sequence(lit(1), copy_count, lit(COPIES_PER_TASK)))
        )
        .repartition(
            distinct_rows.sparkSession.sparkContext.defaultParallelism,
            "_content",
            "_first",
        )
    )
    copy_indices = sequence(
        start_index, least(start_index + (COPIES_PER_TASK - 1), copy_count)
    )
    return (
        small_groups.unionByName(large_groups)
        .withColumn("_copy", explode(copy_indices))
        .drop("_copies", "_first")
    )


def _assign_sample_keys(
    df: DataFrame, counts: DataFrame, seed: int, key: str = "_content"
) -> DataFrame:
    """Add a sample key (`_draw`) to every row, given the row count (`_copies`) per `key`.

    Only rows that the Bloom filter flags as possible duplicates are shuffled to assign their indices.
    """
    rows = df.withColumn("_content", fingerprint(df.schema.fields))
    key_hash = xxhash64(key)
    dup_filter = materialize(bloom_filter(counts.filter(col("_copies") > 1), key_hash))
    if not row_count(dup_filter):
        return _with_sample_key(rows.withColumn("_copy", lit(1).cast("bigint")), seed)
    unique, possible_dups = (
        join_bloom_filter(rows, key_hash, dup_filter, how)
        for how in ("left_anti", "left_semi")
    )
    indexed_rows = _explode_duplicates(dedup_rows(possible_dups, "_copies"))
    return _with_sample_key(
        unique.withColumn("_copy", lit(1)).unionByName(indexed_rows), seed
    )


def _bucket_sample_keys(hash_counts: DataFrame, seed: int) -> DataFrame:
    """Generate sample keys from row hash counts and assign each to a `bucket` by its high-order bits."""
    sample_keys = _with_sample_key(_explode_duplicates(hash_counts), seed)
    return sample_keys.withColumn(
        "bucket", shiftright("_draw", _DRAW_BITS - _BUCKET_BITS)
    )


def with_random_ids(
    df: DataFrame, id_col: str, seed: int = DEFAULT_SEED, key: str | None = None
) -> DataFrame:
    """Add each row's sample key as a random 62-bit id. Duplicate rows get different ids.

    Pass a nearly unique column as `key` to scan only that column when detecting possible duplicates.
    The resulting ids are the same with or without `key`.
    """
    counts = (
        df.groupBy(key).agg(count("*").alias("_copies"))
        if key
        else _count_row_hashes(df)
    )
    return _assign_sample_keys(df, counts, seed, key or "_content").select(
        col("_draw").alias(id_col), *df.columns
    )


def sample_bernoulli(
    df: DataFrame, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Keep each row independently with probability `fraction`."""
    _check_fraction(fraction)
    return (
        with_random_ids(df, "_draw", seed)
        .filter(col("_draw") < int(fraction * 2**_DRAW_BITS))
        .drop("_draw")
    )


def sample_fraction(
    df: DataFrame, fraction: float = 0.5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly `fraction` of the rows, rounded down, without replacement.

    A histogram of the sample keys locates the bucket containing the cutoff, so only that bucket is sorted.
    """
    _check_fraction(fraction)
    hash_counts = materialize(_count_row_hashes(df))
    sample_keys = _bucket_sample_keys(hash_counts, seed)
    histogram = sample_keys.groupBy("bucket").count().toArrow().sort_by("bucket")
    offsets = np.append(0, np.cumsum(histogram["count"].to_numpy()))
    sample_size = int(offsets[-1].item() * Fraction(str(fraction)))
    if not sample_size:
        return df.limit(0)
    boundary_index = int(np.searchsorted(offsets, sample_size)) - 1
    boundary_keys = sample_keys.filter(
        col("bucket") == histogram["bucket"][boundary_index].as_py()
    )
    selected_keys = boundary_keys.orderBy(*_DRAW_ORDER).limit(
        sample_size - offsets[boundary_index].item()
    )
    cutoff_row = selected_keys.agg(F.max(struct(*_DRAW_ORDER))).first()[0]
    cutoff = struct(
        *(lit(value).alias(name) for name, value in cutoff_row.asDict().items())
    )
    keyed_rows = _assign_sample_keys(df, hash_counts, seed)
    release(hash_counts)
    return keyed_rows.filter(struct(*_DRAW_ORDER) <= cutoff).select(*df.columns)


def sample_n(
    df: DataFrame, n: int, by: Sequence[str] = (), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to `n` rows per group without replacement, numbered in random order by `draw_order`.

    Sampling runs on row hashes. If the sample is small enough to broadcast, only matching rows are shuffled in full.
    """
    sample_keys = _bucket_sample_keys(_count_row_hashes(df, by), seed)
    offsets = compute_bucket_offsets(sample_keys, by, lit(1)).filter(col("before") < n)
    ranked = with_running_total(sample_keys, offsets, by, _DRAW_ORDER, lit(1))
    sampled = materialize(
        ranked.filter(col("running") <= n).select(
            "_content", col("running").alias("draw_order")
        )
    )
    candidates = df.withColumn("_content", fingerprint(df.schema.fields))
    if fits_broadcast(sampled):
        candidates = candidates.join(broadcast(sampled), "_content", "left_semi")
    other_cols = [name for name in df.columns if name not in by]
    return left_join_skewed(sampled, dedup_rows(candidates), "_content").select(
        *by, "draw_order", *other_cols
    )
