"""Store intermediate results on shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from shelfrisk.sources.folders import TemporaryDirectory

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_materialized_dirs: WeakKeyDictionary[DataFrame, TemporaryDirectory] = (
    WeakKeyDictionary()
)
_row_counts: WeakKeyDictionary[DataFrame, Observation] = WeakKeyDictionary()
_previous_settings: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_cleanup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="shelfrisk-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused path in the shared directory."""
    return f"{get_shared_dir(spark)}/{unique_name(prefix)}"


def create_temp_dir(spark: SparkSession, prefix: str) -> TemporaryDirectory:
    """Create a subdirectory of the shared directory that is deleted on application exit, or earlier on request."""
    return TemporaryDirectory(spark, f"{get_shared_dir(spark)}/{prefix}")


def unique_name(prefix: str) -> str:
    """Generate a directory, table or view name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each write in this block finishes, instead of waiting for garbage collection."""
    with _cleanup_lock:
        previous_values = _previous_settings.setdefault(spark, [])
        previous_values.append(spark.conf.get(_SHUFFLE_CLEANUP_SETTING))
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        # The last thread to exit restores the value saved by the first thread to enter.
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_values.pop())


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared directory and read it back. The files are kept until `release` or application exit.

    This truncates the lineage like `DataFrame.checkpoint`. It also enables column pruning and gives
    Spark accurate size statistics for deciding whether to broadcast the result.
    """
    spark = df.sparkSession
    temp_dir = create_temp_dir(spark, "intermediate")
    observation = Observation()
    with freeing_shuffles(spark):
        df.observe(observation, count("*").alias("rows")).write.mode("append").parquet(
            temp_dir.path
        )
    materialized_df = spark.read.schema(df.schema).parquet(temp_dir.path)
    _materialized_dirs[materialized_df], _row_counts[materialized_df] = (
        temp_dir,
        observation,
    )
    return materialized_df


def row_count(df: DataFrame) -> int:
    """Return the row count. Results of `materialize` reuse the count observed on write, so no job is triggered."""
    return _row_counts[df].get["rows"] if df in _row_counts else df.count()


def release(*dfs: DataFrame) -> None:
    """Delete the files behind results of `materialize`, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if df in _materialized_dirs:
            _materialized_dirs.pop(df).remove()
