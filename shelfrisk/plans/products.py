"""Jobs that transform and export the product catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from shelfrisk.functions.nested import first_category
from shelfrisk.operators.columns import nans_to_nulls
from shelfrisk.operators.products import (
    enrich_catalog,
    flatten_details,
    product_dimension,
)
from shelfrisk.plans.result import JobResult, finish_job, validate_paths
from shelfrisk.sources.files import (
    read_csv,
    read_parquet,
    write_csv,
    write_jsonl,
    write_parquet,
    write_single_file,
)
from shelfrisk.sources.json_lines import read_products
from shelfrisk.sources.workspace import materialize, release

_FLAT_CATALOG_COLUMNS = (
    "parent_asin",
    "title",
    "store",
    "main_category",
    "categories",
    "price",
    "average_rating",
    "rating_number",
    "bought_together",
    "description",
    "features",
)


def build_product_dimension(spark: SparkSession, source: str, target: str) -> JobResult:
    """Overwrite `target` with the product dimension built from the raw JSON Lines at `source`."""
    validate_paths(source=source, target=target)
    output_df = write_parquet(product_dimension(read_products(spark, source)), target)
    return finish_job("product dimension", output_df, target=target)


def export_flat_catalog(
    products: DataFrame, target: str, single_file_target: str | None = None
) -> JobResult:
    """Overwrite `target` with JSON Lines, one column per main attribute. Optionally write a single-file copy."""
    output_df = write_jsonl(
        flatten_details(nans_to_nulls(products), _FLAT_CATALOG_COLUMNS), target
    )
    if single_file_target:
        write_single_file(output_df, single_file_target, "json")
    return finish_job("flat catalog", output_df, target=target)


def export_catalog_csv(products: DataFrame, target: str) -> JobResult:
    """Overwrite `target` with a CSV export of the catalog: string columns only, with newline-delimited features."""
    export_df = products.select(
        "parent_asin",
        "title",
        "main_category",
        first_category().alias("category"),
        "store",
        "price",
        col("rating_number").cast("string"),
        array_join("features", "\n").alias("features"),
    )
    return finish_job("catalog CSV", write_csv(export_df, target), target=target)


def enrich_catalog_csv(
    spark: SparkSession,
    source: str,
    lexicon: DataFrame,
    target: str,
    single_file: bool = False,
) -> JobResult:
    """Shorten titles and impute missing departments in the CSV catalog at `source`, then overwrite `target`."""
    validate_paths(source=source, target=target)
    # Multiline CSV is not splittable, so parse it once and rebalance the rows across partitions.
    catalog = materialize(read_csv(spark, source).hint("rebalance"))
    enriched = enrich_catalog(catalog, lexicon)
    if single_file:
        write_single_file(enriched, target, "parquet")
    else:
        write_parquet(enriched, target)
    release(catalog)
    output_df = read_parquet(spark, target)
    return finish_job(
        "enrich catalog",
        output_df,
        rows=output_df.count(),
        columns=len(output_df.columns),
    )
