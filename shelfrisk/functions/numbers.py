"""Parse prices and compute ratios and correlations that never raise on degenerate input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    length,
    lit,
    nanvl,
    regexp_substr,
    regr_sxx,
    regr_sxy,
    regr_syy,
    repeat,
    signum,
    sqrt,
    translate,
    trim,
    try_divide,
    when,
)


def nan_to_null(value: Column | str) -> Column:
    """Return the value as a double, replacing NaN with null."""
    return nanvl(value, lit(None).cast("double"))


def parse_price(price: Column | str) -> Column:
    """Parse a price such as `$1,299.50` as a double. Return null for other formats, such as `from 9.99`."""
    cleaned = trim(translate(price, "$,", ""))
    return regexp_substr(cleaned, lit(r"\A[0-9]+(?:\.[0-9]+)?\z")).cast("double")


def power_of_ten_floor(value: Column) -> Column:
    """Round down to a power of ten, or to 0 for values below 1."""
    exponent = length(floor(value).cast("string")) - 1
    return when(value < 1, 0).otherwise(
        concat(lit("1"), repeat(lit("0"), exponent)).cast("bigint")
    )


def smoothed_rate(
    hits: Column, trials: Column, prior_hits: float = 1.0, prior_trials: float = 3.0
) -> Column:
    """Compute a rate with additive smoothing towards a prior, so small samples cannot produce extreme scores."""
    return (hits + float(prior_hits)) / (trials + float(prior_trials))


def correlation_from_moments(
    co_moment: Column, x_moment: Column, y_moment: Column
) -> Column:
    """Compute Pearson correlation from centred sums of products, clamped to [-1, 1] to absorb rounding error."""
    correlation = try_divide(co_moment, sqrt(x_moment * y_moment))
    return when(F.abs(correlation) > 1, signum(correlation)).otherwise(correlation)


def safe_correlation(x: Column, y: Column) -> Column:
    """Aggregate: return the Pearson correlation over non-null pairs, or null if either column is constant.

    Spark's built-in `corr` raises on a constant column in ANSI mode.
    """
    paired_x = when(y.isNotNull(), x)
    paired_y = when(x.isNotNull(), y)
    both_vary = (F.min(paired_x) < F.max(paired_x)) & (
        F.min(paired_y) < F.max(paired_y)
    )
    return when(
        both_vary,
        correlation_from_moments(regr_sxy(y, x), regr_sxx(y, x), regr_syy(y, x)),
    )


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))
