"""Landing zone for raw lines, stored unchanged and partitioned by category and source file.

Lines are stored as Parquet because reading text back would drop a byte order mark and split on embedded line feeds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
)

from shelfrisk.functions.text import file_category
from shelfrisk.operators.columns import union_by_name
from shelfrisk.sources.folders import (
    absolute_path,
    list_directory,
    exists,
    is_file,
    starts_with,
)

PRODUCT_FILE_PREFIX = "meta_"
BYTE_ORDER_MARK = "\ufeff"

# Split on line feeds only, so carriage returns are preserved in the data.
_TEXT_OPTIONS = {
    "lineSep": "\n",
    "ignoreCorruptFiles": False,
    "ignoreMissingFiles": False,
}
_LANDED_COLUMNS = "line string, category string, source_file string"


def _file_path() -> Column:
    """Return the decoded path of each row's input file, without the URI scheme and host."""
    uri_path = regexp_replace("_metadata.file_path", r"\A[^:/]+:(?://[^/]*)?", "")
    return url_decode(replace(uri_path, lit("+"), lit("%2B")))


def read_lines(spark: SparkSession, source_path: str) -> DataFrame:
    """Read a `line` column from a text file, a directory tree of text files, a landing zone or a category partition."""
    if any(
        name.startswith(("category=", "source_file="))
        for name in list_directory(spark, source_path)
    ):
        landing_df = read_landing_zone(spark, source_path)
        if all(path.endswith(".parquet") for path in landing_df.inputFiles()):
            return landing_df.select("line")
    return (
        spark.read.options(**_TEXT_OPTIONS, recursiveFileLookup=True)
        .text(source_path)
        .toDF("line")
    )


def write_lines(lines_df: DataFrame, target_path: str) -> None:
    """Write the `line` column as text files, overwriting `target_path`."""
    lines_df.select("line").write.mode("overwrite").text(target_path)


def read_source_files(
    spark: SparkSession, root: str, file_names: Sequence[str]
) -> DataFrame:
    """Read each `line` of the given files under `root`, with the file name as `source_file`.

    Raises `FileNotFoundError` if any file is missing. An unreadable file fails the job that scans it.
    """
    missing_files = [name for name in file_names if not exists(spark, f"{root}/{name}")]
    if missing_files:
        raise FileNotFoundError(f"Missing under {root}: {', '.join(missing_files)}")
    rel_path = substr(
        _file_path(), lit(len(absolute_path(spark, root).rstrip("/")) + 2)
    )

    def scan(paths: list[str], line: Column) -> DataFrame:
        return (
            spark.read.options(**_TEXT_OPTIONS)
            .text(paths)
            .select(rel_path.alias("source_file"), line.alias("line"))
        )

    # Hadoop's line reader strips a leading BOM. In a single-file scan, the file's first line is row 0 of its partition.
    is_first_line = (col("_metadata.file_block_start") == 0) & (
        monotonically_increasing_id() % 2**33 == 0
    )
    restored_line = concat(when(is_first_line, BYTE_ORDER_MARK).otherwise(""), "value")
    paths = {f"{root}/{name}" for name in file_names}
    bom_paths = {
        path
        for path in paths
        if is_file(spark, path) and starts_with(spark, path, BYTE_ORDER_MARK.encode())
    }
    return union_by_name(
        scan(sorted(paths - bom_paths), col("value")),
        *(scan([path], restored_line) for path in bom_paths),
    )


def write_landing_zone(lines_df: DataFrame, landing_path: str) -> None:
    """Write lines to the landing zone, overwriting only the `source_file` partitions present in `lines_df`.

    There is no shuffle, so a file of any size is copied with one task per input split.
    """
    output_df = lines_df.select(
        file_category("source_file", PRODUCT_FILE_PREFIX).alias("category"),
        "source_file",
        "line",
    )
    writer = output_df.write.partitionBy("category", "source_file").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(landing_path)


def read_landing_zone(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read `line`, `category` and `source_file` from a landing zone. The result is empty if it has no files."""
    if exists(spark, landing_path):
        landing_df = spark.read.schema(_LANDED_COLUMNS).parquet(landing_path)
        if landing_df.inputFiles():
            return landing_df
    return spark.createDataFrame([], _LANDED_COLUMNS)
