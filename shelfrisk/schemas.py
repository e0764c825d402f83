"""Schemas of the raw files and constants used in the output tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_STRING = StringType()
_STRING_ARRAY = ArrayType(_STRING)
_STRING_MAP = MapType(_STRING, _STRING)


def _array_of_structs(*field_names: str) -> ArrayType:
    return ArrayType(StructType([StructField(name, _STRING) for name in field_names]))


REVIEW_SCHEMA = (
    StructType()
    .add("parent_asin", _STRING)
    .add("asin", _STRING)
    .add("user_id", _STRING)
    .add("timestamp", LongType())
    .add("rating", DoubleType())
    .add("title", _STRING)
    .add("text", _STRING)
    .add("images", _array_of_structs("small_image_url"))
    .add("helpful_vote", LongType())
    .add("verified_purchase", BooleanType())
    .add("style", _STRING_MAP)
)

# `details` is a map rather than a struct: its keys are not fixed, and some differ only in case.
PRODUCT_SCHEMA = (
    StructType()
    .add("parent_asin", _STRING)
    .add("main_category", _STRING)
    .add("title", _STRING)
    .add("average_rating", DoubleType())
    .add("rating_number", LongType())
    .add("features", _STRING_ARRAY)
    .add("description", _STRING_ARRAY)
    .add("price", _STRING)
    .add("images", _array_of_structs("thumb", "large", "variant", "hi_res"))
    .add("videos", ArrayType(_STRING_MAP))
    .add("store", _STRING)
    .add("categories", _STRING_ARRAY)
    .add("details", _STRING_MAP)
    .add("bought_together", _STRING)
)

# The keys of `details` that are common enough to become columns.
MAIN_ATTRIBUTES = (
    "Brand",
    "Color",
    "Date First Available",
    "Item Form",
    "Item Weight",
    "Manufacturer",
    "Material",
    "Package Dimensions",
    "Product Dimensions",
    "Unit Count",
)

# A review rated at or below this threshold is negative and counts as a product defect.
MAX_NEGATIVE_RATING = 3.0

# Fallback topic ids and labels for reviews with no specific complaint and for unlabelled products.
NOISE_TOPIC = -1
SAFE_TOPIC = -2
GENERAL_RISK = "General Risk"
UNSPECIFIED_RISK = "General/Unspecified Risk"
SAFE_LABEL = "Safe/No Risk"
NO_DEFECTS = "Low Risk / No Defects"

DEFAULT_SEED = 42
