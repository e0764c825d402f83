"""Safe array and map access, and helpers for comparing rows that contain maps."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    col,
    concat,
    element_at,
    explode,
    flatten,
    floor,
    get,
    greatest,
    isnull,
    lit,
    lpad,
    map_entries,
    map_from_entries,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    transform_values,
    try_element_at,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

_FULL_PRECISION_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def array_length(values: Column | str) -> Column:
    """Return the number of elements, including nulls, or null for a null array."""
    return array_size(values)


def first_category(categories: Column | str = "categories") -> Column:
    """Return the top-level category of a category path, or null if the path is empty."""
    return get(categories, 0)


def last_category(categories: Column | str = "categories") -> Column:
    """Return the leaf category of a category path, or null if the path is empty."""
    return try_element_at(categories, lit(-1))


def explode_values(values: Column | str) -> Column:
    """Explode an array into one row per element. Null and empty arrays produce no rows."""
    return explode(values)


def get_product_detail(key: str, details: Column | str = "details") -> Column:
    """Look up a product attribute by exact key, returning null if it is missing."""
    return try_element_at(details, lit(key))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise recompute it at each use in a lambda."""
    return get(transform(array(value), lambda bound: body(bound)), 0)


def running_totals(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array."""

    def prefix_sums(offset: Column, values: Column) -> Column:
        return aggregate(
            values, array(offset), lambda acc, x: array_append(acc, last(acc) + x)
        )

    def last(values: Column) -> Column:
        return element_at(values, -1)

    # Each append copies the array, so sum in blocks of about sqrt(n) elements.
    def split_into_blocks(values: Column) -> Column:
        block_size = floor(sqrt(size(values))).cast("int") + 1
        starts = sequence(lit(1), greatest(size(values), lit(1)), block_size)
        return transform(starts, lambda start: F.slice(values, start, block_size))

    def accumulate_blocks(blocks: Column) -> Column:
        zero = lit(0).cast("bigint")
        offsets = prefix_sums(
            zero,
            transform(
                blocks, lambda block: aggregate(block, zero, lambda acc, x: acc + x)
            ),
        )
        sums = zip_with(
            blocks,
            F.slice(offsets, 1, size(blocks)),
            lambda block, offset: F.slice(prefix_sums(offset, block), 2, size(block)),
        )
        return flatten(sums)

    return let(let(numbers, split_into_blocks), accumulate_blocks)


def _contains_map(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _contains_map(data_type.elementType)
    if isinstance(data_type, StructType):
        return any(_contains_map(field.dataType) for field in data_type)
    return isinstance(data_type, MapType)


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Recursively replace maps with sorted arrays of their entries, which Spark can group and order by."""
    if not _contains_map(data_type):
        return value
    if isinstance(data_type, MapType):
        converted_map = transform_values(
            value, lambda _, item: to_comparable(item, data_type.valueType)
        )
        return sort_array(
            map_entries(converted_map if _contains_map(data_type.valueType) else value)
        )
    if isinstance(data_type, ArrayType):
        return transform(value, lambda item: to_comparable(item, data_type.elementType))
    fields = [
        to_comparable(value[field.name], field.dataType).alias(field.name)
        for field in data_type
    ]
    return when(value.isNotNull(), struct(*fields))


def from_comparable(value: Column, data_type: DataType) -> Column:
    """Convert the output of `to_comparable` back to its original `data_type`."""
    if not _contains_map(data_type):
        return value
    if isinstance(data_type, MapType):
        outer_map = map_from_entries(value)
        restored_map = transform_values(
            outer_map, lambda _, item: from_comparable(item, data_type.valueType)
        )
        return restored_map if _contains_map(data_type.valueType) else outer_map
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda item: from_comparable(item, data_type.elementType)
        )
    fields = [
        from_comparable(value[field.name], field.dataType).alias(field.name)
        for field in data_type
    ]
    return when(value.isNotNull(), struct(*fields))


def comparable_columns(fields: Sequence[StructField]) -> list[Column]:
    """Apply `to_comparable` to the given columns, preserving their names."""
    return [
        to_comparable(col(field.name), field.dataType).alias(field.name)
        for field in fields
    ]


def fingerprint(fields: Sequence[StructField]) -> Column:
    """Return a 128-bit row hash of the given columns that is independent of map entry order."""
    # Spark's hash skips nulls, so add null flags and serialize nested types as JSON.
    hash_inputs = [isnull(field.name) for field in fields]
    for field, value in zip(fields, comparable_columns(fields)):
        is_nested = isinstance(field.dataType, ArrayType | MapType | StructType)
        hash_inputs.append(
            to_json(struct(value), _FULL_PRECISION_TIMESTAMP_OPTIONS)
            if is_nested
            else value
        )
    return digest(*hash_inputs)


def digest(*values: Column | str) -> Column:
    """Return a 128-bit hash. With 64 bits, collisions become likely at a few billion distinct values."""
    hashes = (lpad(F.hex(xxhash64(lit(salt), *values)), 16, "0") for salt in range(2))
    return unhex(concat(*hashes))
