"""Flatten, audit and enrich the product catalog, and join it with the KPIs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    count,
    count_distinct,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    lower,
    map_keys,
    nullif,
    regexp_extract,
    struct,
    transform,
    when,
    zip_with,
)

from shelfrisk.functions.nested import array_length, get_product_detail, first_category
from shelfrisk.functions.numbers import parse_price
from shelfrisk.functions.text import split_on_white_space, strip_brackets, text_length
from shelfrisk.operators.columns import (
    fill_blank,
    nans_to_nulls,
    reorder_columns,
    replace_column,
    union_by_name,
)
from shelfrisk.operators.joins import join_null_safe, left_join_skewed
from shelfrisk.operators.lookups import look_up_words
from shelfrisk.operators.ranking import group_mode
from shelfrisk.schemas import MAIN_ATTRIBUTES
from shelfrisk.sources.workspace import materialize

DIMENSION_COLUMNS = (
    "parent_asin",
    "main_category",
    "category",
    "brand",
    "manufacturer",
    "store",
    "date_first_available",
    "price",
    "average_rating",
    "rating_number",
)

MASTER_COLUMNS = (
    "parent_asin",
    "main_category",
    "category",
    "brand",
    "manufacturer",
    "date_first_available",
    "store",
    "price",
    "product_avg_rating",
    "rating_number",
    "total_reviews",
    "rating_volatility",
    "verified_reviews",
    "unverified_reviews",
    "reviews_with_helpful_votes",
    "risk_probability",
    "dominant_risk_driver",
    "defect_count",
    "sentiment_velocity",
)

# Placeholders shown in reports for blank values.
BLANK_FILLS = {"brand": "Unbranded", "price": " ", "manufacturer": " ", "store": " "}

# A product's name ends at the first of these characters; what follows is usually a list of keywords.
_NAME_DELIMITERS = "-,|:;/"
_MAX_NAME_WORDS = 3
_FALLBACK_WORD_COUNT = 2


def flatten_details(
    products: DataFrame, cols: Sequence[str], fields: Sequence[str] = MAIN_ATTRIBUTES
) -> DataFrame:
    """Select `cols` plus a snake_case column for each `details` key in `fields`. Keys must match exactly."""
    return products.select(
        *cols,
        *(
            get_product_detail(key).alias(key.lower().replace(" ", "_"))
            for key in fields
        ),
    )


def product_dimension(products: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Flatten listings to `DIMENSION_COLUMNS` plus the `carry` columns and fill blanks. Duplicates are kept."""
    flattened = flatten_details(
        products, products.columns, ["Brand", "Manufacturer", "Date First Available"]
    )
    dimension = flattened.withColumn("category", first_category()).select(
        *DIMENSION_COLUMNS, *carry
    )
    return fill_blank(nans_to_nulls(dimension), BLANK_FILLS)


def compute_product_measures(products: DataFrame) -> DataFrame:
    """Compute the numeric measures used to profile listings: price, ratings, title length and array sizes."""
    rating_number = F.col("rating_number")
    return products.select(
        parse_price("price").alias("price"),
        "average_rating",
        rating_number,
        when(rating_number > 0, rating_number).alias("positive_rating_number"),
        text_length("title").alias("title_length"),
        array_length("description").alias("description_length"),
        array_length("categories").alias("num_categories"),
        array_length("features").alias("num_features"),
    )


def detail_key_count(products: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the distinct keys in `details`."""
    keys = products.select(*by, explode_outer(map_keys("details")).alias("key"))
    return keys.groupBy(*by).agg(count_distinct("key").alias("detail_key_count"))


def detail_key_census(products: DataFrame) -> DataFrame:
    """Count the listings, distinct values and case variants of each key in `details`."""
    key_stats = materialize(
        products.select(explode("details").alias("detail_key", "value"))
        .groupBy("detail_key")
        .agg(
            count("*").alias("row_count"),
            count_distinct("value").alias("distinct_values"),
        )
    )
    return key_stats.withColumns(
        {
            "case_variants": count("*").over(Window.partitionBy(lower("detail_key"))),
            "total_keys": lit(key_stats.count()).cast("bigint"),
        }
    )


def audit_catalog(products: DataFrame, by: str) -> DataFrame:
    """Report listing and distinct product counts per group, with coverage of attributes, stores and valid prices."""
    counts = products.groupBy(by).agg(
        count("*").alias("row_count"),
        count_distinct("parent_asin").alias("product_count"),
        count("details").alias("with_details"),
        count("store").alias("with_store"),
        count(parse_price("price")).alias("with_price"),
    )
    return join_null_safe(counts, detail_key_count(products, [by]), [by]).select(
        by,
        "row_count",
        "product_count",
        "with_details",
        "detail_key_count",
        "with_store",
        "with_price",
    )


def extract_core_product_name(
    df: DataFrame, col: str, lexicon: DataFrame, output: str = "product_title"
) -> DataFrame:
    """Add a product name of at most three words, extracted from the start of a long title.

    Ignores bracketed text and keeps nouns plus a leading adjective. `lexicon` maps each `word` to its
    `word_class` (part of speech). Unknown words, such as brands, count as nouns if they contain a letter.
    Falls back to the title's first two words if none qualify. A null title yields null.
    """
    title = strip_brackets(col)
    tokenized = df.withColumn(
        "_words",
        split_on_white_space(regexp_extract(title, rf"\A[^{_NAME_DELIMITERS}]*", 0)),
    )
    lowercased = transform("_words", lambda word: lower(word))
    tagged = look_up_words(
        tokenized,
        lowercased,
        lexicon.withColumnRenamed("word_class", "entry"),
        "_classes",
    )

    def tag_word(word: Column, lexicon_class: Column) -> Column:
        word_class = coalesce(lexicon_class, when(word.rlike(r"\p{L}"), "noun"))
        return struct(word.alias("word"), word_class.alias("class"))

    candidates = F.filter(
        zip_with("_words", "_classes", tag_word),
        lambda w: w["class"].isin("noun", "adjective"),
    )
    name_words = F.filter(
        candidates, lambda w, position: (position == 0) | (w["class"] == "noun")
    )["word"]
    name = nullif(array_join(F.slice(name_words, 1, _MAX_NAME_WORDS), " "), lit(""))
    fallback = array_join(
        F.slice(split_on_white_space(title), 1, _FALLBACK_WORD_COUNT), " "
    )
    return tagged.withColumn(output, coalesce(name, fallback)).drop(
        "_words", "_classes"
    )


def impute_by_group_mode(df: DataFrame, target: str, by: str) -> DataFrame:
    """Fill nulls in `target` with the mode of the row's `by` group. Rows with a null `by` are unchanged.

    Only rows that need imputation are joined.
    """
    is_fillable = isnull(target) & isnotnull(by)
    counts = materialize(df.groupBy(by, target).count())
    modes = group_mode(counts, target, [by], weight=F.col("count"))
    imputed = left_join_skewed(
        df.filter(is_fillable).drop(target),
        modes,
        by,
        key_counts=counts.filter(is_fillable),
    )
    return union_by_name(df.filter(~is_fillable), imputed)


def enrich_catalog(catalog: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Shorten `title`, impute `main_category` by `category`, and move the key and title columns first."""
    enriched = extract_core_product_name(
        impute_by_group_mode(catalog, "main_category", "category"), "title", lexicon
    )
    return reorder_columns(
        replace_column(enriched, "title", "product_title"), ["parent_asin", "title"]
    )


def master_table(
    dimension: DataFrame, review_kpis: DataFrame, risk_kpis: DataFrame
) -> DataFrame:
    """Left join the product dimension to its KPIs, which are null for products without reviews.

    The KPI tables have one row per key and are joined first. The dimension may have any number of rows per key.
    """
    kpis = review_kpis.join(risk_kpis, "parent_asin", "full")
    joined = left_join_skewed(dimension, kpis, "parent_asin")
    return joined.withColumnRenamed("average_rating", "product_avg_rating").select(
        *MASTER_COLUMNS
    )
