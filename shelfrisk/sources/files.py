"""Read and write Parquet, JSON Lines and CSV."""

import uuid
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from shelfrisk.sources.folders import is_file

FileFormat = Literal["parquet", "json", "csv"]

CORRUPT_RECORD = "_corrupt_record"
MAX_BATCH_BYTES = 256 * 2**30

# RFC 4180 quoting, with no trimming or rewriting, so that strings round-trip unchanged.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"parquet": {"compression": "snappy"}, "json": {}, "csv": _CSV_DIALECT}


def read_parquet(
    spark: SparkSession, path: str, cols: Sequence[str] | None = None
) -> DataFrame:
    """Read a Parquet file or directory, optionally selecting only `cols`."""
    df = spark.read.parquet(path)
    return df if cols is None else df.select(*cols)


def stream_parquet(
    spark: SparkSession, path: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read a Parquet file or directory as a stream, including files added later.

    A backlog is processed in micro-batches of about `max_batch_bytes`, so at most one is reprocessed after a failure.
    """
    reader = spark.readStream.schema(read_parquet(spark, path).schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    if not is_file(spark, path):
        return reader.parquet(path)
    # A streaming source path must be a directory or a glob pattern.
    parent_dir, separator, file_name = path.rpartition("/")
    return reader.parquet(f"{parent_dir}{separator}{{{file_name}}}")


def read_jsonl(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read JSON Lines, failing on any malformed line. If `schema` is omitted, it is inferred with an extra scan."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def read_jsonl_permissive(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read JSON Lines, setting unparseable fields to null and keeping their raw line in `_corrupt_record`."""
    read_schema = StructType(
        [*schema.fields, StructField(CORRUPT_RECORD, StringType())]
    )
    return spark.read.json(
        path,
        schema=read_schema,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=CORRUPT_RECORD,
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV with a header. If `schema` is omitted, all columns are strings.

    An empty field is null and a quoted empty field is the empty string.
    """
    # By default Spark reads both as null; a `nullValue` that never occurs in the data distinguishes them.
    return spark.read.options(
        **_CSV_DIALECT, multiLine=True, nullValue=uuid.uuid4().hex
    ).csv(path, schema=schema)


def _build_writer(
    df: DataFrame, file_format: FileFormat, single_file: bool
) -> DataFrameWriter:
    # Unlike `coalesce`, `repartition` adds a shuffle, which preserves upstream parallelism.
    output_df = df.repartition(1) if single_file else df
    writer = output_df.write.format(file_format).options(**_WRITE_OPTIONS[file_format])
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def _read_back(df: DataFrame, path: str, file_format: FileFormat) -> DataFrame:
    spark = df.sparkSession
    if file_format == "csv":
        return read_csv(spark, path, df.schema)
    if file_format == "json":
        return read_jsonl(spark, path, df.schema)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite `path` with Snappy Parquet and return the stored table."""
    _build_writer(df, "parquet", single_file=False).partitionBy(*partition_by).mode(
        "overwrite"
    ).save(path)
    return _read_back(df, path, "parquet")


def write_jsonl(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with JSON Lines and return the stored table."""
    _build_writer(df, "json", single_file=False).mode("overwrite").save(path)
    return _read_back(df, path, "json")


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with CSV, using a header and RFC 4180 quoting, and return the stored table."""
    _build_writer(df, "csv", single_file=False).mode("overwrite").save(path)
    return _read_back(df, path, "csv")


def write_single_file(df: DataFrame, path: str, file_format: FileFormat) -> DataFrame:
    """Overwrite `path` with a directory holding one data file. A single task writes it, so use it for small exports."""
    _build_writer(df, file_format, single_file=True).mode("overwrite").save(path)
    return _read_back(df, path, file_format)


def write_to_new_path(
    df: DataFrame, path: str, file_format: FileFormat, single_file: bool = False
) -> DataFrame:
    """Write to a new path and return the stored table. If `path` already exists, fail without modifying it."""
    _build_writer(df, file_format, single_file).mode("errorifexists").save(path)
    return _read_back(df, path, file_format)
