"""Select, cast, fill and reorder columns, and union DataFrames."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, inline, lit, struct, when
from pyspark.sql.types import DoubleType, FloatType, StructType

from shelfrisk.functions.numbers import nan_to_null
from shelfrisk.functions.text import is_blank


def select_existing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Select `cols` in the given order, skipping any that do not exist."""
    return df.select(*(name for name in cols if name in df.columns))


def replace_column(df: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Drop `old_col` and rename `new_col` to `old_col`."""
    return df.drop(old_col).withColumnRenamed(new_col, old_col)


def reorder_columns(df: DataFrame, leading_cols: Sequence[str]) -> DataFrame:
    """Move `leading_cols` to the front, preserving the order of the remaining columns."""
    return df.select(
        *leading_cols, *(f"`{name}`" for name in df.columns if name not in leading_cols)
    )


def cast_columns(
    df: DataFrame, types: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Cast columns. Invalid values become null, unless `strict` is set, which lets Spark raise an error."""
    cast = (
        (lambda name, dtype: col(name).cast(dtype))
        if strict
        else (lambda name, dtype: col(name).try_cast(dtype))
    )
    return df.withColumns({name: cast(name, dtype) for name, dtype in types.items()})


def fill_blank(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Replace null, empty and space-only strings with a per-column default; other values are not trimmed."""
    filled = {
        name: when(is_blank(name), default).otherwise(col(name))
        for name, default in defaults.items()
    }
    return df.withColumns(filled)


def fill_nulls(
    df: DataFrame, defaults: Mapping[str, str | int | float | bool]
) -> DataFrame:
    """Replace nulls with a per-column default."""
    return df.fillna(dict(defaults))


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    return df.withColumns(
        {
            field.name: nan_to_null(field.name).cast(field.dataType)
            for field in float_fields
        }
    )


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column without letting downstream filters re-evaluate it.

    Predicate pushdown inlines a projected expression into the filter, once per reference. Spark does not
    push these filters below a generator, so the expression is wrapped in a single-element array and exploded.
    """
    return df.withColumn(name, explode(array(expr)))


def to_long(
    df: DataFrame, exprs: Mapping[str, Column], name_col: str, value_col: str
) -> DataFrame:
    """Unpivot to one row per input row and named expression, so that one scan can serve several reports."""
    pairs = [
        struct(lit(name).alias(name_col), expr.alias(value_col))
        for name, expr in exprs.items()
    ]
    return df.select(inline(array(*pairs)))


def union_by_name(
    first: DataFrame, *others: DataFrame, fill_missing: bool = False
) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=fill_missing),
        others,
        first,
    )


def concat_frames(
    spark: SparkSession, dfs: Sequence[DataFrame], schema: StructType
) -> DataFrame:
    """Union DataFrames on the columns of `schema`, returning an empty DataFrame if none are given."""
    if not dfs:
        return spark.createDataFrame([], schema)
    return union_by_name(*(df.select(*schema.names) for df in dfs))
