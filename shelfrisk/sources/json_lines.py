"""Parse raw JSON Lines with strict validation, without failing on malformed lines.

Spark's JSON reader is lenient in ways that hide corrupt input: it accepts trailing text after the
object, coerces any value into a string column and reads the string "NaN" as a number. Here each line
is parsed once into a variant, which preserves the JSON types, and each field's type is validated.
"""

import operator
import re
from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    map_entries,
    regexp_extract_all,
    reverse,
    schema_of_variant,
    substr,
    substring_index,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructType,
)

from shelfrisk import schemas
from shelfrisk.operators.columns import compute_once
from shelfrisk.sources.landing import BYTE_ORDER_MARK, read_lines

OK = "ok"
MISTYPED = "mistyped"
MALFORMED = "malformed"

_END_OF_LINE_SENTINEL = "shelfrisk: end of line"

# The `schema_of_variant` prefixes of the JSON values compatible with each column type.
_NUMERIC_TYPES = ("BIGINT", "DECIMAL", "DOUBLE")
_VARIANT_TYPES = {
    StringType: ("STRING",),
    LongType: ("BIGINT",),
    DoubleType: _NUMERIC_TYPES,
    BooleanType: ("BOOLEAN",),
    MapType: ("OBJECT",),
    StructType: ("OBJECT",),
}


def _line_without_bom() -> Column:
    """Strip a leading byte order mark from `line`. Hadoop's line reader only does so at the start of a file."""
    return when(
        col("line").startswith(BYTE_ORDER_MARK), substr("line", lit(2))
    ).otherwise(col("line"))


def _with_parsed_document(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add `_document` for `_extract_field`. It is null unless the line is a single JSON object."""
    # Without this setting an object with duplicate keys is rejected; with it, the last value is used.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    line = _line_without_bom()
    # Nearly every line starts with a brace, so checking that first short-circuits both regexes.
    has_content, starts_object = (
        line.startswith("{") | line.rlike(pattern)
        for pattern in (r"(?U)\S", r"\A\s*\{")
    )
    # The parser stops after one value. Wrapping the line in an array with a sentinel forces it to read trailing text.
    wrapped = concat(lit("["), line, lit(f',"{_END_OF_LINE_SENTINEL}"]'))
    parsed = compute_once(
        lines.filter(has_content),
        "_document",
        when(starts_object, try_parse_json(wrapped)),
    )
    is_complete = (
        try_variant_get("_document", "$[1]", "string") == _END_OF_LINE_SENTINEL
    )
    return parsed.withColumn("_document", when(is_complete, col("_document")))


def _extract_field(name: str, data_type: str) -> Column:
    return try_variant_get("_document", f"$[0]['{name}']", data_type)


def _accepted_type_prefixes(data_type: DataType) -> tuple[str, ...]:
    """Return the variant type prefixes compatible with `data_type`. JSON null is compatible with every type."""
    if isinstance(data_type, ArrayType):
        return (
            *(
                f"ARRAY<{prefix}"
                for prefix in _accepted_type_prefixes(data_type.elementType)
            ),
            "VOID",
        )
    return (*_VARIANT_TYPES[type(data_type)], "VOID")


def _matches_type_prefix(variant_type: Column, prefixes: Iterable[str]) -> Column:
    return reduce(operator.or_, map(variant_type.startswith, prefixes))


def _extract_number_literal(name: str) -> Column:
    """Extract a numeric field's original literal, such as `9.90`, which parsing would normalize to `9.9`."""
    literals = regexp_extract_all(
        "line", lit(rf'"{re.escape(name)}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), 1
    )
    matches = F.filter(
        literals,
        lambda literal: literal.try_cast("double") == _extract_field(name, "double"),
    )
    return coalesce(try_element_at(matches, lit(-1)), _extract_field(name, "string"))


def parse_lines(
    lines: DataFrame, schema: StructType, text_or_number: Collection[str] = ()
) -> DataFrame:
    """Parse each non-blank `line`, adding the fields of `schema` and a `status` column.

    A line that is not a single complete JSON object is `malformed` and all its fields are null. A field of
    the wrong type is null and marks its line as `mistyped`. Missing and unknown fields are allowed.
    String fields listed in `text_or_number` also accept a number, preserving its original literal.
    """
    type_cols = {
        f"_type_of_{name}": schema_of_variant(_extract_field(name, "variant"))
        for name in schema.names
    }
    fields, type_mismatches = {}, []
    for field, actual_type in zip(schema, map(col, type_cols)):
        is_valid = _matches_type_prefix(
            actual_type, _accepted_type_prefixes(field.dataType)
        )
        value = when(
            is_valid, _extract_field(field.name, field.dataType.simpleString())
        )
        if field.name in text_or_number:
            is_number = _matches_type_prefix(actual_type, _NUMERIC_TYPES)
            value = value.when(is_number, _extract_number_literal(field.name))
            is_valid = is_valid | is_number
        fields[field.name] = value
        type_mismatches.append(~is_valid)
    # Nest the conditions so the optimizer can drop the type checks from a filter on `malformed`.
    type_status = when(reduce(operator.or_, type_mismatches), MISTYPED).otherwise(OK)
    status = when(isnull("_document"), MALFORMED).otherwise(type_status)
    return (
        _with_parsed_document(lines)
        .withColumns(type_cols)
        .withColumns({"status": status, **fields})
        .drop("_document", *type_cols)
    )


def parse_reviews(lines: DataFrame) -> DataFrame:
    """Apply `parse_lines` with the review schema."""
    return parse_lines(lines, schemas.REVIEW_SCHEMA)


def parse_products(lines: DataFrame) -> DataFrame:
    """Apply `parse_lines` with the product schema. A price may be a string or a number."""
    return parse_lines(lines, schemas.PRODUCT_SCHEMA, text_or_number=["price"])


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read one review per non-blank line of the raw files at `path`. Unparseable fields are null."""
    return parse_reviews(read_lines(spark, path)).select(*schemas.REVIEW_SCHEMA.names)


def read_products(spark: SparkSession, path: str) -> DataFrame:
    """Read one product per non-blank line of the raw files at `path`, preserving the case of `details` keys."""
    return parse_products(read_lines(spark, path)).select(*schemas.PRODUCT_SCHEMA.names)


def _infer_json_type(value: Column, text: Column) -> Column:
    variant_type = schema_of_variant(value)
    return (
        when(text.isNull(), "null")
        .when(
            ~_matches_type_prefix(variant_type, _NUMERIC_TYPES),
            lower(substring_index(variant_type, "<", 1)),
        )
        .when(text.rlike(r"\A-?[0-9]+\z"), "integer")
        .otherwise("float")
    )


def _explode_members(
    df: DataFrame, value: Column, text: Column, keep_other_rows: bool = False
) -> DataFrame:
    """Explode a JSON object, passed as both a variant and text, into one row per member.

    Adds the member's `key`, its variant `value` and its `text`: the content for strings, otherwise compact
    JSON. The variant alone is insufficient because it reorders keys and normalizes `5.0` to `5`.
    """
    # Reverse the entries so that a lookup finds the last occurrence of a duplicate key.
    with_entries = compute_once(
        df, "_written", reverse(map_entries(from_json(text, "map<string,string>")))
    )
    explode = explode_outer if keep_other_rows else F.explode
    members = with_entries.select(
        "*", explode(value.try_cast("map<string,variant>")).alias("key", "value")
    )
    position = array_position("_written.key", col("key")).cast("int") - 1
    return members.withColumn("text", get("_written.value", position)).drop("_written")


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Return one row per top-level `field` of each well-formed line, with its `json_type` and the input columns."""
    root_object = try_variant_get("_document", "$[0]", "variant")
    members = _explode_members(
        _with_parsed_document(lines), root_object, _line_without_bom()
    )
    json_type = _infer_json_type(col("value"), col("text"))
    return members.select(
        *lines.columns, col("key").alias("field"), json_type.alias("json_type")
    )


def extract_product_attributes(lines: DataFrame) -> DataFrame:
    """Flatten the `details` of raw product lines to long format, with one row per nested key for object values."""
    parent_asin = when(
        schema_of_variant(_extract_field("parent_asin", "variant")) == "STRING",
        _extract_field("parent_asin", "string"),
    )
    products = _with_parsed_document(lines).withColumn("parent_asin", parent_asin)
    details_text = from_json(_line_without_bom(), "details string")["details"]
    attributes = _explode_members(
        products, _extract_field("details", "variant"), details_text
    ).select(
        "line_id",
        "parent_asin",
        col("key").alias("attribute"),
        when(schema_of_variant("value").startswith("OBJECT"), col("value")).alias(
            "inner_object"
        ),
        col("text").alias("outer_text"),
    )
    is_nested = isnotnull("inner_object")
    inner_text = when(is_nested, col("outer_text"))
    return (
        _explode_members(
            attributes, col("inner_object"), inner_text, keep_other_rows=True
        )
        .filter(~is_nested | isnotnull("key"))
        .select(
            "line_id",
            "attribute",
            col("key").alias("sub_attribute"),
            "parent_asin",
            when(is_nested, col("text"))
            .otherwise(col("outer_text"))
            .alias("attribute_value"),
        )
    )
