"""Row filters for ratings, text and chart inputs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from shelfrisk.functions.ratings import is_negative, is_rated, is_valid_rating
from shelfrisk.functions.text import is_blank, is_placeholder
from shelfrisk.schemas import MAX_NEGATIVE_RATING


def filter_valid_ratings(
    df: DataFrame, min_rating: float = 1, max_rating: float = 5
) -> DataFrame:
    """Keep rows whose rating is within the inclusive range. Null and NaN ratings are dropped."""
    return df.filter(is_valid_rating("rating", min_rating, max_rating))


def filter_rating_in(df: DataFrame, values: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Keep rows whose rating exactly matches one of `values`, so 2.5 is dropped by default."""
    return df.filter(F.col("rating").isin(*values))


def split_by_rating(
    df: DataFrame, threshold: float = MAX_NEGATIVE_RATING
) -> tuple[DataFrame, DataFrame]:
    """Split reviews into (negative, positive) DataFrames. Unrated reviews are excluded from both."""
    negative_condition = is_negative("rating", threshold)
    return df.filter(negative_condition), df.filter(~negative_condition & is_rated())


def filter_nonblank(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose text is null, empty or only spaces."""
    return df.filter(~is_blank(col))


def filter_placeholders(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose text is blank or the literal string `null`."""
    return df.filter(~is_placeholder(col))


def filter_complete(
    df: DataFrame,
    cols: Sequence[str],
    bounds: Mapping[str, tuple[float | None, float | None]] | None = None,
) -> DataFrame:
    """Drop rows with null or NaN in `cols`, and rows outside a column's exclusive (lower, upper) `bounds`."""
    filtered = df.dropna(subset=list(cols))
    for name, (lower, upper) in (bounds or {}).items():
        if lower is not None:
            filtered = filtered.filter(F.col(name) > lower)
        if upper is not None:
            filtered = filtered.filter(F.col(name) < upper)
    return filtered


def unpriced_high_rated(products: DataFrame, min_rating: float = 4) -> DataFrame:
    """Return highly rated products with a null price. Blank or unparseable prices do not count as null."""
    return products.filter(
        isnull("price")
        & is_rated("average_rating")
        & (F.col("average_rating") >= min_rating)
    )
