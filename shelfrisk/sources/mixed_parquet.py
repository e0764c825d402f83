"""Read a Parquet dataset whose files have conflicting column types."""

import re
from collections.abc import Mapping
from urllib.parse import unquote, urlsplit

import pandas as pd
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import pandas_udf, xxhash64
from pyspark.sql.types import DataType, StructType

from shelfrisk.operators.columns import cast_columns, union_by_name

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _read_schema_signature(uri: str) -> str:
    parts = urlsplit(uri)
    scheme = _ARROW_SCHEMES.get(parts.scheme, parts.scheme)
    file_system, path = pyarrow.fs.FileSystem.from_uri(
        parts._replace(scheme=scheme).geturl()
    )
    schema = pyarrow.parquet.read_schema(path, filesystem=file_system)
    return ", ".join(f"{field.name}: {field.type}" for field in schema)


def _uri_to_escaped_path(uri: str) -> str:
    """Decode a URI and escape glob characters, since Spark lists files as URIs but reads paths as unencoded globs."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))


def _build_reader(
    spark: SparkSession, sample_uri: str, casts: Mapping[str, str]
) -> DataFrameReader:
    """Build a reader from a sample file's schema. Partition types come from `casts`, so `007` is not read as 7."""
    schema = spark.read.parquet(_uri_to_escaped_path(sample_uri)).schema
    for name in casts.keys() - set(schema.names):
        schema.add(name, DataType.fromDDL(casts[name]))
    return spark.read.schema(schema)


def read_stored_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read reviews whose files may store `rating` as either an integer or a floating-point type."""
    return read_parquet_unified(
        spark, path, {"rating": "double", "source_category": "string"}
    )


def read_parquet_unified(
    spark: SparkSession, path: str, casts: Mapping[str, str]
) -> DataFrame:
    """Read the directory at `path` into one DataFrame, casting the columns in `casts` to the given types.

    Spark cannot scan files together if one stores a column as integer and another as double, so
    executors read the footers and each distinct schema gets its own scan, with pruning and pushdown.
    If all files share a schema, the directory is read in a single scan.
    """
    files = spark.read.schema(StructType()).parquet(path).inputFiles()
    if not files:
        raise FileNotFoundError(f"No Parquet files under {path}")

    @pandas_udf("string")
    def read_signatures(uris: pd.Series) -> pd.Series:
        return uris.map(_read_schema_signature)

    files_df = spark.createDataFrame(pd.DataFrame({"uri": files}))
    schema_hashes = files_df.select(
        "uri", xxhash64(read_signatures("uri")).alias("kind")
    ).toPandas()
    if schema_hashes["kind"].nunique() == 1:
        return cast_columns(
            _build_reader(spark, files[0], casts).parquet(path), casts, strict=True
        )
    scans = [
        _build_reader(spark, uris.iloc[0], casts)
        .option("basePath", path)
        .parquet(*uris.map(_uri_to_escaped_path))
        for _, uris in schema_hashes.groupby("kind")["uri"]
    ]
    return union_by_name(
        *(cast_columns(scan, casts, strict=True) for scan in scans), fill_missing=True
    )
