"""Find, count and remove duplicate rows and keys.

Rows are duplicates if all columns are equal: null equals null, NaN equals NaN, and order matters for
arrays but not for maps. Grouping combines duplicates map-side before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    count_if,
    explode,
    isnotnull,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from shelfrisk.functions.nested import (
    comparable_columns,
    fingerprint,
    from_comparable,
    to_comparable,
)
from shelfrisk.functions.numbers import sum_or_zero
from shelfrisk.operators.joins import MAX_HOT_KEYS


def distinct_values(df: DataFrame, col: str, drop_null: bool = True) -> DataFrame:
    """Return the distinct values of a column."""
    values = df.select(col)
    return (values.filter(isnotnull(col)) if drop_null else values).distinct()


def dedup_rows(df: DataFrame, count_col: str | None = None) -> DataFrame:
    """Deduplicate identical rows, optionally adding each row's occurrence count as `count_col`."""
    row_counts = df.groupBy(*comparable_columns(df.schema.fields)).agg(
        count("*").alias("_copies")
    )
    restored_cols = [
        from_comparable(F.col(field.name), field.dataType).alias(field.name)
        for field in df.schema
    ]
    return row_counts.select(
        *restored_cols, *([F.col("_copies").alias(count_col)] if count_col else [])
    )


def descending_tiebreakers(df: DataFrame, exclude: Sequence[str]) -> list[Column]:
    """Return descending sort expressions for all columns not in `exclude`, to break any remaining ties."""
    return [
        to_comparable(F.col(field.name), field.dataType).desc()
        for field in df.schema
        if field.name not in exclude
    ]


def dedup_by_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None
) -> DataFrame:
    """Keep the first row per key according to `order_by`, which defaults to the non-key columns descending."""
    sort_order = descending_tiebreakers(df, keys) if order_by is None else order_by
    if not sort_order:
        return df.dropDuplicates(list(keys))
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_order))
    return (
        df.withColumn("_position", row_number)
        .filter(F.col("_position") == 1)
        .drop("_position")
    )


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with duplicate `keys`, plus a few false positives. Shuffles once; intended for narrow rows.

    When most keys are unique, map-side aggregation barely reduces the data, so it is cheaper to drop them first.
    A scan of the keys finds up to `MAX_HOT_KEYS` hot keys that could cause skew. Their rows are salted
    across partitions and always kept.
    """
    key_hash = xxhash64(*keys)
    frequent_items = df.select(key_hash.alias("key")).freqItems(
        ["key"], support=1 / MAX_HOT_KEYS
    )
    hot_keys = frequent_items.select(explode("key_freqItems").alias("_hot"))
    is_hot = isnotnull("_hot")
    salt = when(
        is_hot, F.hash(spark_partition_id(), *comparable_columns(df.schema.fields))
    )
    return (
        df.join(broadcast(hot_keys), key_hash == F.col("_hot"), "left")
        .select(*df.columns, salt.alias("_salt"))
        .withColumn("_rows", count("*").over(Window.partitionBy(*keys, "_salt")))
        .filter((F.col("_rows") > 1) | isnotnull("_salt"))
        .select(*df.columns)
    )


def _count_copies(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the `copies` of each distinct row, keeping the `by` columns. Only a digest of the rest is shuffled."""
    content_digest = fingerprint([field for field in df.schema if field.name not in by])
    return df.groupBy(*by, content_digest.alias("_content")).agg(
        count("*").alias("copies")
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row.

    For each key, `row_count` counts all rows and `distinct_versions` counts distinct rows. `repeated_versions`
    counts distinct rows that occur more than once, and `max_copies` is the highest occurrence count of any row.
    """
    return (
        _count_copies(df, keys)
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_versions"),
            count_if(F.col("copies") > 1).alias("repeated_versions"),
            F.max("copies").alias("max_copies"),
        )
        .filter(F.col("row_count") > 1)
    )


def duplicate_stats(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize duplicate rows. Three identical rows count as two `surplus_rows` and three `duplicated_rows`."""
    copies = F.col("copies")
    total_rows = sum_or_zero(copies)
    distinct_rows = count("*")
    return (
        _count_copies(df, by)
        .groupBy(*by)
        .agg(
            total_rows.alias("total_rows"),
            distinct_rows.alias("distinct_rows"),
            (total_rows - distinct_rows).alias("surplus_rows"),
            try_divide(100 * (total_rows - distinct_rows), total_rows).alias(
                "surplus_percent"
            ),
            sum_or_zero(when(copies > 1, copies)).alias("duplicated_rows"),
        )
    )


def duplicated_row_count(df: DataFrame, keys: Sequence[str] | None = None) -> int:
    """Count the rows that match another row on `keys` (all columns by default)."""
    return duplicate_stats(df if keys is None else df.select(*keys)).first()[
        "duplicated_rows"
    ]
