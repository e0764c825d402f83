"""Queries that reshape and export the product catalog."""

from pyspark.sql import DataFrame, SparkSession

from shelfrisk.plans.products import (
    enrich_catalog_csv,
    export_catalog_csv,
    export_flat_catalog,
)
from shelfrisk.queries.shared_sql import PRODUCTS, WHITE_SPACE
from shelfrisk.schemas import MAIN_ATTRIBUTES
from shelfrisk.sources.tables import load_table
from shelfrisk.sources.workspace import new_scratch_path


def flatten_product_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog as JSON Lines with the ten main attributes as top-level columns, and read it back.

    Keys must match exactly, so `brand` does not populate the column for `Brand`. Blank values are preserved.
    """
    return export_flat_catalog(
        load_table(spark, data_dir, "products"), new_scratch_path(spark, "flat_catalog")
    ).table


FLATTEN_PRODUCT_DETAILS_SQL = f"""
    SELECT parent_asin, title, store, main_category, categories, price, average_rating, rating_number,
           bought_together, description, features,
           {", ".join(f"details['{key}'] AS {key.lower().replace(' ', '_')}" for key in MAIN_ATTRIBUTES)}
    FROM {PRODUCTS}
"""


def catalog_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog as CSV and read it back, preserving whitespace, quotes and line breaks.

    All columns are strings, and features are newline-delimited. Null, the empty string and a space remain distinct.
    """
    return export_catalog_csv(
        load_table(spark, data_dir, "products"), new_scratch_path(spark, "catalog_csv")
    ).table


CATALOG_CSV_ROUNDTRIP_SQL = """
    SELECT parent_asin, title, main_category, categories[1] AS category, store, price,
           rating_number::VARCHAR AS rating_number,
           CASE WHEN features IS NOT NULL THEN coalesce(array_to_string(features, chr(10)), '') END AS features
    FROM products
"""


def enrich_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog as CSV, then shorten its titles and impute missing departments.

    Sellers stuff titles with keywords, so reports show a name of at most three words instead. A missing
    department is imputed with the most frequent one in the listing's category.
    """
    scratch_dir = new_scratch_path(spark, "enriched_catalog")
    export_catalog_csv(load_table(spark, data_dir, "products"), f"{scratch_dir}/csv")
    lexicon = load_table(spark, data_dir, "word_classes")
    enriched = enrich_catalog_csv(
        spark, f"{scratch_dir}/csv", lexicon, f"{scratch_dir}/enriched"
    ).table
    return enriched.select("parent_asin", "title", "category", "main_category")


ENRICH_CATALOG_SQL = rf"""
    WITH listings AS (
        SELECT *, categories[1] AS category, regexp_replace(title, '\[.*?\]|\(.*?\)', '', 'g') AS plain FROM products
    ),
    heads AS (
        SELECT DISTINCT plain, regexp_extract_all(regexp_extract(plain, '^[^-,|:;/]*'), '[^{WHITE_SPACE}]+') AS parts
        FROM listings
    ),
    classed AS (
        SELECT plain, part, position, coalesce(word_class, if(regexp_matches(part, '\pL'), 'noun', 'other')) AS class
        FROM (SELECT plain, unnest(parts) AS part, generate_subscripts(parts, 1) AS position FROM heads)
        LEFT JOIN word_classes ON word = lower(part)
    ),
    kept AS (
        SELECT * FROM classed WHERE class IN ('noun', 'adjective')
        QUALIFY class = 'noun' OR position = min(position) OVER (PARTITION BY plain)
    ),
    names AS (SELECT plain, array_to_string(list(part ORDER BY position)[:3], ' ') AS name FROM kept GROUP BY ALL),
    departments AS (
        SELECT category, first(main_category ORDER BY n DESC, main_category) AS usual
        FROM (SELECT category, main_category, count(*) AS n FROM listings WHERE main_category IS NOT NULL GROUP BY ALL)
        GROUP BY ALL
    )
    SELECT parent_asin,
           CASE WHEN plain IS NOT NULL
                THEN coalesce(name, array_to_string(regexp_extract_all(plain, '[^{WHITE_SPACE}]+')[:2], ' '), '')
           END AS title,
           category, coalesce(main_category, usual) AS main_category
    FROM listings LEFT JOIN names USING (plain) LEFT JOIN departments USING (category)
"""
