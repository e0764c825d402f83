"""A content-addressed record archive with deduplicated payloads.

An archive is a directory of two Parquet tables. `payloads` stores each distinct `payload` by its SHA-256 `address`.
`heads` has one row per record: the raw bytes preceding its payload, and the payload's address (null if it has none).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    raise_error,
    sha2,
    when,
)

from shelfrisk.operators.joins import join_salted
from shelfrisk.sources.workspace import freeing_shuffles

# Approximate number of records per salt bucket when joining on a skewed payload address.
RECORDS_PER_SHARE = 10_000

_SCHEMAS = {
    "heads": "head binary, address string",
    "payloads": "address string, payload binary",
}


def payload_address(payload: Column | str = "payload") -> Column:
    """Return a payload's content address, its SHA-256 hex digest."""
    return sha2(payload, 256)


def write_archive_records(records: DataFrame, path: str) -> None:
    """Write (`head`, `payload`) rows to a new archive. Nulls become empty bytes, and duplicate rows are preserved."""
    filled = records.select(
        *(coalesce(name, lit(b"")).alias(name) for name in ("head", "payload"))
    )
    has_payload = length("payload") > 0
    heads = filled.select("head", when(has_payload, payload_address()).alias("address"))
    write_archive_parts(heads, filled.filter(has_payload).select("payload"), path)


def write_archive_parts(heads: DataFrame, payloads: DataFrame, path: str) -> None:
    """Write a new archive from (`head`, `address`) rows and the payloads they reference. Duplicates are allowed.

    Payloads are deduplicated by their exact bytes, first within each task. A hash collision between distinct
    payloads raises before any heads are written. An existing archive is never overwritten.
    """
    spark = heads.sparkSession
    with freeing_shuffles(spark):
        deduplicated = payloads.distinct().select(
            payload_address().alias("address"), "payload"
        )
        deduplicated.write.parquet(f"{path}/payloads", compression="zstd")
        collision = (
            _read_table(spark, path, "payloads")
            .groupBy("address")
            .count()
            .filter(col("count") > 1)
            .first()
        )
        if collision:
            raise ValueError(
                f"Different payloads have the address {collision['address']}"
            )
        heads.write.parquet(f"{path}/heads", compression="zstd")


def read_archive_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the `head` and `payload` of every record, exactly as stored.

    Each payload is verified against its address. A missing or corrupt payload raises when it is read.
    """
    heads = _read_table(spark, path, "heads")
    payloads = _read_table(spark, path, "payloads")
    checksum_matches = payload_address() == col("address")
    verified = payloads.withColumn("payload", when(checksum_matches, col("payload")))
    with_address = heads.filter(col("address").isNotNull())
    # Force a sort-merge join: payloads compress so well that Spark would underestimate their size and broadcast them.
    joined = join_salted(
        with_address,
        verified.hint("merge"),
        "address",
        "left",
        ["head"],
        RECORDS_PER_SHARE,
    )
    payload_error = raise_error(concat(lit("Missing or damaged payload "), "address"))
    without_payload = heads.filter(col("address").isNull()).select(
        "head", lit(b"").alias("payload")
    )
    return joined.select(
        "head", coalesce("payload", payload_error).alias("payload")
    ).union(without_payload)


def _read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(_SCHEMAS[name]).parquet(f"{path}/{name}")
