"""Join helpers for null and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from shelfrisk.sources.workspace import materialize, release, row_count

HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_ROWS = 1_000_000

_FILTER_BLOCK_BITS = 21


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a narrow, materialized table is within the broadcast row limit."""
    return row_count(df) <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it `fits_broadcast`. Larger tables use a shuffle join."""
    return broadcast(df) if fits_broadcast(df) else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, so null keys match each other as they do in `groupBy`."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def left_join_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join to a narrow lookup table, broadcasting it if small and falling back to a skew-aware join."""
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), key, "left")
    return left_join_skewed(rows, lookup, key)


def anti_join_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return rows with no match in `lookup`, whose keys should be unique. Handles skew like `left_join_lookup`."""
    flagged = left_join_lookup(
        rows, lookup.select(key, lit(True).alias("_is_listed")), key
    )
    return flagged.filter(isnull("_is_listed")).select(*rows.columns)


def bloom_filter(df: DataFrame, hash_col: Column) -> DataFrame:
    """Build a Bloom filter of 64-bit hashes for `join_bloom_filter`, as a table of 64-bit blocks.

    It has at most `2 ** _FILTER_BLOCK_BITS` rows, so it can be broadcast regardless of input size. The false
    positive rate is about 1% at ten million hashes.
    """
    block, mask = _bloom_block_and_mask(hash_col)
    return df.groupBy(block.alias("_block")).agg(bit_or(mask).alias("_bits"))


def join_bloom_filter(
    rows: DataFrame, hash_col: Column, blocks: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose hash may be in a `bloom_filter` (with `left_anti`, is definitely absent), without a shuffle."""
    block, mask = _bloom_block_and_mask(hash_col)
    return rows.join(
        broadcast(blocks),
        (block == col("_block")) & (col("_bits").bitwiseAND(mask) == mask),
        how,
    )


def _bloom_block_and_mask(hash_col: Column) -> tuple[Column, Column]:
    """Derive the block index from a hash's high bits and a mask of three bit positions from its low bits."""
    one = lit(1).cast("bigint")
    bit_positions = (
        shiftright(hash_col, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    first, second, third = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    return shiftrightunsigned(hash_col, 64 - _FILTER_BLOCK_BITS), first.bitwiseOR(
        second
    ).bitwiseOR(third)


def left_join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    key_counts: DataFrame | None = None,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Left join to a narrow lookup table of any size when `rows` may be heavily skewed on `key`.

    Lookup rows for up to `MAX_HOT_KEYS` hot keys are broadcast, so the matching rows are never
    shuffled to a single task. Null keys are handled the same way. All other keys use a regular
    join. Falls back to a salted join if the hot keys have too many lookup rows to broadcast.
    Pass precomputed `key_counts` (`key`, `count`) to avoid recounting.
    """
    hot_key_salts = _find_hot_keys(
        rows.groupBy(key).count() if key_counts is None else key_counts, key, hot_rows
    )
    if hot_key_salts is None:
        return rows.join(lookup, key, "left")
    hot_keys = broadcast(hot_key_salts.select(key))
    hot_lookup = materialize(lookup.join(hot_keys, key, "left_semi"))
    if not fits_broadcast(hot_lookup):
        release(hot_lookup)
        return _salt_and_join(rows, lookup, key, "left", hot_key_salts, spread_by=())
    hot_joined = join_null_safe(rows, hot_keys, [key], "left_semi").join(
        broadcast(hot_lookup), key, "left"
    )
    return hot_joined.unionByName(
        join_null_safe(rows, hot_keys, [key], "left_anti").join(lookup, key, "left")
    )


def join_salted(
    rows: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    spread_by: Sequence[str],
    hot_rows: int,
) -> DataFrame:
    """Inner or left join a skewed, materialized table to a table too wide to broadcast, salting hot keys.

    Rows for up to `MAX_HOT_KEYS` hot keys are split into salt buckets of about `hot_rows` rows, based on their
    `spread_by` columns and partition ID. Matching rows in `right` are replicated once per bucket.
    """
    hot_key_salts = _find_hot_keys(rows.groupBy(key).count(), key, hot_rows)
    if hot_key_salts is None:
        return rows.join(right, key, how)
    return _salt_and_join(rows, right, key, how, hot_key_salts, spread_by)


def _find_hot_keys(counts: DataFrame, key: str, hot_rows: int) -> DataFrame | None:
    """Materialize the top keys with at least `hot_rows` rows and their `_salts` counts, or return None if none."""
    hot_keys = (
        counts.filter(col("count") >= hot_rows)
        .orderBy(desc("count"), key)
        .limit(MAX_HOT_KEYS)
    )
    hot_key_salts = hot_keys.groupBy(key).agg(
        ceil(F.sum("count") / hot_rows).alias("_salts")
    )
    return materialize(hot_key_salts) if hot_keys.select("count").collect() else None


def _salt_and_join(
    rows: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    hot_key_salts: DataFrame,
    spread_by: Sequence[str],
) -> DataFrame:
    hot_keys = broadcast(hot_key_salts)
    num_salts = coalesce("_salts", lit(1))
    # Use a deterministic salt so that task retries produce the same values.
    salt = pmod(
        spark_partition_id() + shiftright(xxhash64(key, *spread_by), 1), num_salts
    )
    salted = join_null_safe(rows, hot_keys, [key], "left").withColumn("_salt", salt)
    replicated = right.join(hot_keys, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts").hint("merge"), [key, "_salt"], how)
        .drop("_salt")
    )
