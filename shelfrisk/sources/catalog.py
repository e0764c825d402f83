"""Register tables and views in the Spark catalog.

Paths are fully qualified first, because the catalog resolves relative paths against its warehouse directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfrisk.sources.files import write_parquet
from shelfrisk.sources.folders import TemporaryDirectory, qualified_path


def create_external_table(
    spark: SparkSession, name: str, schema: StructType | str, path: str
) -> DataFrame:
    """Register a Parquet directory as an external table, or refresh it if already registered, and return the table.

    `schema` may be a subset of the stored columns. Raises `ValueError` if `name` is registered at another location.
    """
    if spark.catalog.tableExists(name):
        location = _table_location(spark, name)
        if location is None or qualified_path(spark, location) != qualified_path(
            spark, path
        ):
            raise ValueError(
                f"The table {name} is registered at {location}, not at {path}"
            )
        spark.catalog.refreshTable(name)
    else:
        table_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        spark.catalog.createTable(
            name,
            path=qualified_path(spark, path),
            source="parquet",
            schema=table_schema,
        )
    return spark.table(name)


def _table_location(spark: SparkSession, name: str) -> str | None:
    metadata_rows = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", args={"name": name}
    ).collect()
    return {row.col_name: row.data_type for row in metadata_rows}.get("Location")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists. The data files of an external table are not deleted."""
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name})


def create_table_as(df: DataFrame, name: str, path: str) -> DataFrame:
    """Create or replace the table `name` from `df`, overwriting `path` with Snappy Parquet, and return the table.

    A failed write never leaves `name` pointing to incomplete data. Rows are written to a staging directory next to
    `path` before the old table is dropped. While `path` is overwritten, `name` points to the staging directory, which
    is retained if the overwrite fails.
    """
    spark = df.sparkSession
    staging_dir = TemporaryDirectory(
        spark, f"{qualified_path(spark, path)}_draft", outlive=True
    )
    try:
        staged_df = write_parquet(df, staging_dir.path)
    except Exception:
        staging_dir.remove()
        raise
    drop_table(spark, name)
    create_external_table(spark, name, df.schema, staging_dir.path)
    write_parquet(staged_df, path)
    drop_table(spark, name)
    table = create_external_table(spark, name, df.schema, path)
    staging_dir.remove()
    return table


def query_temp_view(df: DataFrame, name: str, query: str) -> DataFrame:
    """Register `df` as a temporary view and run `query`. The view remains available to later queries."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query)
