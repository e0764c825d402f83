"""Profiling, distribution and chart queries for the product catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, when

from shelfrisk.functions.dates import year_in_text
from shelfrisk.functions.nested import get_product_detail
from shelfrisk.operators import (
    charts,
    distributions,
    duplicates,
    filters,
    products,
    profiling,
    ranking,
)
from shelfrisk.operators.columns import to_long, union_by_name
from shelfrisk.plans.result import finish_job
from shelfrisk.queries.shared_sql import NUMERIC_PRICE, PRODUCTS, VALID_STORE_PREDICATE
from shelfrisk.schemas import MAIN_ATTRIBUTES, PRODUCT_SCHEMA
from shelfrisk.sources.tables import load_table

# Upper bound for price charts; a few high-priced outliers would otherwise push all other products into one bin.
_MAX_CHART_PRICE = 1000


def _load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "products")


def _load_product_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.compute_product_measures(_load_products(spark, data_dir))


def product_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row and product counts, plus attribute, store and valid price coverage, per category."""
    catalog = _load_products(spark, data_dir)
    audit = products.audit_catalog(catalog, "source_category")
    return finish_job(
        "product profile",
        audit,
        column_count=len(catalog.columns),
        columns=dict(catalog.dtypes),
    ).table


PRODUCT_PROFILE_REPORT_SQL = f"""
    SELECT source_category, count(*) AS row_count, count(DISTINCT parent_asin) AS product_count,
           count(details) AS with_details, len(list_distinct(flatten(list(map_keys(details))))) AS detail_key_count,
           count(store) AS with_store, count({NUMERIC_PRICE}) AS with_price
    FROM products GROUP BY ALL
"""


def catalog_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's schema with its row and column counts."""
    return profiling.table_shape(_load_products(spark, data_dir))


def product_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in each catalog column and main attribute, per category."""
    attributes = [
        get_product_detail(key).alias(f"details.{key}") for key in MAIN_ATTRIBUTES
    ]
    profile = profiling.profile_missing_values(
        _load_products(spark, data_dir).select("*", *attributes), ["source_category"]
    )
    return profile.withColumnRenamed("column_name", "field").drop(
        "data_type", "non_null_count"
    )


PRODUCT_MISSING_VALUES_SQL = " UNION ALL ".join(
    f"""
    SELECT source_category, '{field}' AS field, count(*) AS row_count, count(*) - count({expr}) AS null_count,
           null_count + count(*) FILTER ('{field}' = 'average_rating' AND isnan(average_rating)) AS missing_count,
           100 * missing_count / count(*) AS missing_percent
    FROM products GROUP BY source_category
    """
    for field, expr in [
        *((name, name) for name in PRODUCT_SCHEMA.names),
        *((f"details.{key}", f"details['{key}']") for key in MAIN_ATTRIBUTES),
    ]
)


def detail_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each attribute key to help decide which to promote to columns."""
    return products.detail_key_census(_load_products(spark, data_dir))


DETAIL_KEY_CENSUS_SQL = """
    SELECT key AS detail_key, count(*) AS row_count, count(DISTINCT value) AS distinct_values,
           count(*) OVER (PARTITION BY lower(key)) AS case_variants, count(*) OVER () AS total_keys
    FROM (SELECT unnest(map_entries(details), recursive := true) FROM products) GROUP BY key
"""


def product_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for prices, ratings, title lengths and array sizes."""
    measures = _load_product_measures(spark, data_dir)
    return profiling.summarize_columns(measures, measures.columns)


PRODUCT_NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"""
    SELECT '{measure}' AS measure, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS stddev,
           min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM (SELECT CAST({expr} AS DOUBLE) AS x FROM {PRODUCTS})
    """
    for measure, expr in {
        "price": NUMERIC_PRICE,
        "average_rating": "average_rating",
        "rating_number": "rating_number",
        "positive_rating_number": "CASE WHEN rating_number > 0 THEN rating_number END",
        "title_length": "length(title)",
        "description_length": "len(description)",
        "num_categories": "len(categories)",
        "num_features": "len(features)",
    }.items()
)


def approx_product_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of prices, ratings, title lengths and array sizes."""
    measures = _load_product_measures(spark, data_dir)
    return profiling.column_quartiles(measures, measures.columns, exact=False)


def duplicate_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate product keys and count the distinct versions of each.

    Each extra listing adds a row to the master table. A single version means the rows are exact duplicates.
    """
    duplicate_keys = duplicates.duplicate_keys(
        _load_products(spark, data_dir), ["parent_asin"]
    )
    return duplicate_keys.select("parent_asin", "row_count", "distinct_versions")


DUPLICATE_PRODUCT_KEYS_SQL = """
    WITH comparable AS (
        SELECT * REPLACE (list_sort(map_entries(details)) AS details,
                          [list_sort(map_entries(video)) FOR video IN videos] AS videos)
        FROM products
    )
    SELECT parent_asin, count(*) AS row_count, count(DISTINCT comparable) AS distinct_versions
    FROM comparable GROUP BY ALL HAVING count(*) > 1
"""


def price_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product count and mean price for each average rating."""
    return distributions.price_by_rating(_load_products(spark, data_dir))


PRICE_BY_RATING_SQL = f"""
    SELECT average_rating, count(*) AS product_count, count({NUMERIC_PRICE}) AS priced_count,
           avg({NUMERIC_PRICE}) AS avg_price
    FROM {PRODUCTS} GROUP BY ALL
"""


def category_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by mean product rating."""
    return distributions.category_rating_stats(_load_products(spark, data_dir))


CATEGORY_RATING_STATS_SQL = f"""
    SELECT row_number() OVER (ORDER BY round(avg(average_rating), 9) DESC, category)::INTEGER AS rank, category,
           avg(average_rating) AS mean_rating, sum(rating_number)::BIGINT AS total_ratings
    FROM (SELECT *, unnest(categories) AS category FROM {PRODUCTS}) GROUP BY category QUALIFY rank <= 10
"""


def products_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products by category and the year they first became available."""
    first_year = year_in_text(get_product_detail("Date First Available")).alias(
        "first_year"
    )
    return distributions.yearly_counts(
        _load_products(spark, data_dir),
        first_year,
        ["source_category"],
        "product_count",
    )


PRODUCTS_PER_YEAR_SQL = """
    SELECT source_category,
           [run FOR run IN regexp_extract_all(details['Date First Available'], '[0-9]+') IF len(run) = 4][1]::INTEGER
               AS first_year,
           count(*) AS product_count
    FROM products GROUP BY ALL
"""


def product_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of price, average rating and feature count."""
    price = col("price")
    histogram_specs = {
        "price_under_1000": (when(price < _MAX_CHART_PRICE, price), 30),
        "positive_price": (when(price > 0, price), 50),
        "average_rating": (col("average_rating"), 10),
        "num_features": (col("num_features"), 30),
    }
    bins = charts.histograms(_load_product_measures(spark, data_dir), histogram_specs)
    return bins.select("chart", "bin", "bin_start", col("count").alias("product_count"))


PRODUCT_HISTOGRAMS_SQL = f"""
    WITH priced AS (SELECT *, {NUMERIC_PRICE} AS amount FROM {PRODUCTS}),
    charted AS (
        SELECT 'price_under_1000' AS chart, 30 AS bins, amount AS x FROM priced WHERE amount < 1000
        UNION ALL SELECT 'positive_price', 50, amount FROM priced WHERE amount > 0
        UNION ALL SELECT 'average_rating', 10, average_rating FROM priced WHERE average_rating IS NOT NULL
        UNION ALL SELECT 'num_features', 30, len(features) FROM priced WHERE features IS NOT NULL
    ),
    bounds AS (SELECT chart, bins, min(x) AS lo, max(x) - min(x) AS span FROM charted GROUP BY ALL),
    filled AS (
        SELECT chart, CASE WHEN span = 0 THEN 0 ELSE least(floor(bins * (x - lo) / span + 1e-9), bins - 1) END AS bin,
               count(*) AS n
        FROM charted JOIN bounds USING (chart, bins) GROUP BY ALL
    )
    SELECT chart, bin::INTEGER AS bin, lo + bin * span / bins AS bin_start, coalesce(n, 0) AS product_count
    FROM (SELECT *, unnest(range(bins)) AS bin FROM bounds) LEFT JOIN filled USING (chart, bin)
"""


def product_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scatter plot points of average rating against floored price and log-binned rating count."""
    measures = _load_product_measures(spark, data_dir)
    by_price = measures.filter(col("price") < _MAX_CHART_PRICE).withColumn(
        "x", floor("price")
    )
    by_rating_count = measures.withColumnRenamed("rating_number", "x")
    points = union_by_name(
        charts.scatter_points(by_price, "x", "average_rating").withColumn(
            "chart", lit("price")
        ),
        charts.scatter_points(by_rating_count, "x", "average_rating", True).withColumn(
            "chart", lit("rating_number")
        ),
    )
    return points.select(
        "chart", "x", "average_rating", col("count").alias("product_count")
    )


PRODUCT_SCATTER_POINTS_SQL = f"""
    WITH rated AS (SELECT *, {NUMERIC_PRICE} AS amount FROM {PRODUCTS} WHERE average_rating IS NOT NULL)
    SELECT 'price' AS chart, floor(amount)::BIGINT AS x, average_rating, count(*) AS product_count
    FROM rated WHERE amount < 1000 GROUP BY ALL
    UNION ALL
    SELECT 'rating_number', pow(10, floor(log10(rating_number)))::BIGINT, average_rating, count(*)
    FROM rated WHERE rating_number > 0 GROUP BY ALL
"""


def top_catalog_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent brands, main categories and stores, including nulls."""
    fields = {
        "brand": get_product_detail("Brand"),
        "main_category": col("main_category"),
        "store": col("store"),
    }
    unpivoted = to_long(_load_products(spark, data_dir), fields, "field", "field_value")
    return ranking.top_values(
        unpivoted, "field_value", by=["field"], count_col="product_count"
    )


TOP_CATALOG_VALUES_SQL = """
    SELECT field, row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, field_value)::INTEGER AS rank,
           field_value, count(*) AS product_count
    FROM (
        SELECT unnest(['brand', 'main_category', 'store']) AS field,
               unnest([details['Brand'], main_category, store]) AS field_value
        FROM products
    )
    GROUP BY field, field_value QUALIFY rank <= 10
"""


def top_categories_and_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent category entries and feature bullet points."""
    fields = {name: col(name) for name in ("categories", "features")}
    unpivoted = to_long(_load_products(spark, data_dir), fields, "field", "entry")
    return ranking.top_array_elements(
        unpivoted, "entry", by=["field"], count_col="occurrences"
    )


TOP_CATEGORIES_AND_FEATURES_SQL = """
    SELECT field, row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, entry)::INTEGER AS rank,
           entry, count(*) AS occurrences
    FROM (
        SELECT 'categories' AS field, unnest(categories) AS entry FROM products
        UNION ALL SELECT 'features', unnest(features) FROM products
    )
    GROUP BY field, entry QUALIFY rank <= 10
"""


def top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stores by product count, excluding placeholder names."""
    return ranking.top_stores(_load_products(spark, data_dir))


TOP_STORES_SQL = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, store)::INTEGER AS rank, store, count(*) AS product_count
    FROM products WHERE {VALID_STORE_PREDICATE} GROUP BY store QUALIFY rank <= 10
"""


def distinct_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-null store names."""
    return duplicates.distinct_values(_load_products(spark, data_dir), "store")


DISTINCT_STORES_SQL = "SELECT DISTINCT store FROM products WHERE store IS NOT NULL"


def unpriced_high_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with an average rating of at least four stars and a null price.

    Blank or unparseable prices are not treated as null.
    """
    unpriced = filters.unpriced_high_rated(_load_products(spark, data_dir))
    return unpriced.select(
        "parent_asin",
        "title",
        "store",
        "main_category",
        "average_rating",
        "rating_number",
    )


UNPRICED_HIGH_RATED_SQL = f"""
    SELECT parent_asin, title, store, main_category, average_rating, rating_number
    FROM {PRODUCTS} WHERE price IS NULL AND average_rating >= 4
"""
