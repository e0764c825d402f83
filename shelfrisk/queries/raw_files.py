"""Queries over the raw JSON Lines deliveries in `review_lines` and `product_lines`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull, lit

from shelfrisk.functions.nested import array_length
from shelfrisk.operators.columns import union_by_name
from shelfrisk.plans.ingest import (
    append_deliveries,
    land_deliveries,
    route_review_lines,
)
from shelfrisk.plans.products import build_product_dimension
from shelfrisk.plans.reviews import build_review_kpis
from shelfrisk.queries import shared_sql
from shelfrisk.schemas import REVIEW_SCHEMA
from shelfrisk.sources.files import CORRUPT_RECORD, read_jsonl_permissive
from shelfrisk.sources.json_lines import infer_field_types, extract_product_attributes
from shelfrisk.sources.landing import write_lines
from shelfrisk.sources.tables import load_repartitioned, load_table
from shelfrisk.sources.workspace import new_scratch_path

_DATASETS = {"review": "review_lines", "meta": "product_lines"}
_REVIEW_SCALAR_COLUMNS = (
    "parent_asin",
    "asin",
    "user_id",
    "timestamp",
    "rating",
    "title",
    "text",
    "helpful_vote",
    "verified_purchase",
)


def land_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all raw lines unchanged to one landing directory per dataset and return a file manifest.

    Blank, malformed and duplicate lines are preserved so that parsing can be rerun later. Line and byte counts
    come from reading the output back, so the manifest can be used to verify the copy.
    """
    landing_dir = new_scratch_path(spark, "landing")
    reviews, products = (
        load_table(spark, data_dir, name) for name in _DATASETS.values()
    )
    return land_deliveries(
        reviews, products, f"{landing_dir}/review", f"{landing_dir}/meta"
    ).table


LAND_RAW_FILES_SQL = r"""
    SELECT dataset, source_file, regexp_replace(split_part(source_file, '/', -1), '^meta_|\.jsonl$', '', 'g') category,
           count(*) AS line_count, sum(strlen(line))::BIGINT AS byte_count
    FROM (SELECT 'review' AS dataset, * FROM review_lines UNION ALL SELECT 'meta', * FROM product_lines)
    GROUP BY ALL
"""


def product_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw product lines as JSON Lines files and run the product dimension job.

    Each non-blank line yields a row of ten flat columns. A blank brand defaults to `Unbranded`, and a blank
    price, manufacturer or store to a single space. Malformed lines are retained as rows with no parsed values.
    """
    scratch_dir = new_scratch_path(spark, "product_dimension")
    write_lines(load_table(spark, data_dir, "product_lines"), f"{scratch_dir}/raw")
    return build_product_dimension(
        spark, f"{scratch_dir}/raw", f"{scratch_dir}/dimension"
    ).table


PRODUCT_DIMENSION_JOB_SQL = (
    f"SELECT * EXCLUDE (landed_at, line_id) FROM {shared_sql.DELIVERED_DIMENSION}"
)


def review_kpi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw review lines as JSON Lines files and run the review KPI job.

    KPIs are computed on uncleaned data: duplicates and out-of-range ratings are included, and malformed lines
    are grouped under the null key. Mean and volatility are rounded to two decimal places.
    """
    scratch_dir = new_scratch_path(spark, "review_kpis")
    write_lines(
        load_repartitioned(spark, data_dir, "review_lines"), f"{scratch_dir}/raw"
    )
    return build_review_kpis(spark, f"{scratch_dir}/raw", f"{scratch_dir}/kpis").table


REVIEW_KPI_JOB_SQL = shared_sql.review_kpis(shared_sql.PARSED_REVIEWS)


def parse_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and parsed fields of every non-blank review line, quarantining invalid lines.

    A line is `malformed` unless it is one complete JSON object, and `mistyped` if a field has the wrong type.
    Both are quarantined with their raw text and source file so that they can be fixed and redelivered.
    """
    lines = load_repartitioned(spark, data_dir, "review_lines")
    parsed = route_review_lines(lines, new_scratch_path(spark, "review_lines")).table
    return parsed.select(
        "line_id",
        "status",
        *_REVIEW_SCALAR_COLUMNS,
        array_length("images").alias("image_count"),
    )


PARSE_REVIEW_LINES_SQL = f"""
    SELECT line_id, status, {", ".join(_REVIEW_SCALAR_COLUMNS)}, len(images)::INTEGER AS image_count
    FROM {shared_sql.PARSED_REVIEWS}
"""


def read_review_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read review lines with Spark's permissive JSON reader, flagging corrupt records with `is_corrupt`.

    This is the quickest way to explore raw files. The jobs use the stricter parser instead.
    """
    scratch_dir = new_scratch_path(spark, "review_files")
    write_lines(load_table(spark, data_dir, "review_lines"), scratch_dir)
    reviews = read_jsonl_permissive(spark, scratch_dir, REVIEW_SCHEMA)
    return reviews.select(
        *_REVIEW_SCALAR_COLUMNS, isnotnull(CORRUPT_RECORD).alias("is_corrupt")
    )


READ_REVIEW_JSONL_SQL = f"""
    SELECT {", ".join(_REVIEW_SCALAR_COLUMNS)}, status <> 'ok' AS is_corrupt FROM {shared_sql.PARSED_REVIEWS}
"""


def parse_product_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the schemaless `details` field of the product lines into a long-format attribute table.

    Keys are case-sensitive. Nested objects, such as sales ranks, are exploded into one row
    per nested key.
    """
    return extract_product_attributes(load_table(spark, data_dir, "product_lines"))


PARSE_PRODUCT_ATTRIBUTES_SQL = f"""
    WITH attributes AS (
        SELECT line_id, e.key AS attribute, e.value,
               CASE WHEN json_type(doc, 'parent_asin') = 'VARCHAR' THEN doc ->> 'parent_asin' END AS parent_asin
        FROM {shared_sql.documents("product_lines")}, json_each(doc, '$.details') e
        WHERE json_type(doc, 'details') = 'OBJECT'
    )
    SELECT line_id, attribute, NULL AS sub_attribute, parent_asin, value ->> '$' AS attribute_value
    FROM attributes WHERE json_type(value) <> 'OBJECT'
    UNION ALL
    SELECT line_id, attribute, e.key, parent_asin, e.value ->> '$'
    FROM attributes a, json_each(a.value) e WHERE json_type(a.value) = 'OBJECT'
"""


def raw_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw lines by dataset, top-level field and JSON type.

    This exposes upstream schema drift, such as new fields or changed types, before the typed readers produce nulls.
    """
    line_dfs = [
        load_repartitioned(spark, data_dir, name).select(
            lit(dataset).alias("dataset"), "line"
        )
        for dataset, name in _DATASETS.items()
    ]
    fields = infer_field_types(union_by_name(*line_dfs))
    return fields.groupBy("dataset", "field", "json_type").agg(
        count("*").alias("line_count")
    )


RAW_SCHEMA_CENSUS_SQL = f"""
    SELECT dataset, e.key AS field,
           CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'float' WHEN 'BIGINT' THEN 'integer'
                       WHEN 'UBIGINT' THEN 'integer' ELSE lower(e.type) END AS json_type,
           count(*) AS line_count
    FROM (
        SELECT 'review' AS dataset, doc FROM {shared_sql.documents("review_lines")}
        UNION ALL SELECT 'meta', doc FROM {shared_sql.documents("product_lines")}
    ), json_each(doc) e
    GROUP BY ALL
"""


def append_review_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the union of the review history and the delivered reviews as one dataset.

    Rows are not deduplicated, and `origin` identifies their source. Lines that are not JSON objects are dropped.
    """
    history = load_table(spark, data_dir, "reviews")
    lines = load_table(spark, data_dir, "review_lines")
    combined = append_deliveries(
        history, lines, new_scratch_path(spark, "combined_reviews")
    ).table
    return combined.select("origin", "source_category", *_REVIEW_SCALAR_COLUMNS)


APPEND_REVIEW_DELIVERIES_SQL = rf"""
    SELECT 'history' AS origin, source_category, {", ".join(_REVIEW_SCALAR_COLUMNS)} FROM {shared_sql.REVIEWS}
    UNION ALL
    SELECT 'delivery', regexp_replace(split_part(source_file, '/', -1), '\.jsonl$', ''), {", ".join(_REVIEW_SCALAR_COLUMNS)}
    FROM {shared_sql.PARSED_REVIEWS} WHERE status <> 'malformed'
"""
