"""Read named tables from a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from shelfrisk.sources.files import read_parquet, stream_parquet


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table stored as a single file or a directory of files."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def load_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table for expensive per-row work, such as text cleaning.

    A table with too few partitions to use half the cores is repartitioned across all of them. Others are not shuffled.
    """
    df = load_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream of its existing files and any added later."""
    return stream_parquet(spark, f"{data_dir}/{name}.parquet")
