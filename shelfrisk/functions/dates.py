"""Convert epoch values and free-text dates to calendar values in UTC, regardless of the session time zone."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    col,
    date_from_unix_date,
    floor,
    lit,
    regexp_substr,
    timestamp_diff,
    timestamp_millis,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
    year,
)
from pyspark.sql.types import DataType, TimestampNTZType

EpochUnit = Literal["ms", "s"]

_TO_TIMESTAMP = {"ms": timestamp_millis, "s": timestamp_seconds}
_PER_SECOND = {"ms": 1000, "s": 1}
# Epoch seconds at the start of year 1 and the end of year 9999.
_CALENDAR_START = -62_135_596_800
_CALENDAR_END = 253_402_300_800
_SECONDS_PER_DAY = 86_400


def epoch_to_timestamp(
    epoch: Column | str = "timestamp", unit: EpochUnit = "ms"
) -> Column:
    """Convert an epoch value to a timestamp, or null outside years 1 to 9999 (e.g. when the unit is wrong)."""
    epoch_col = col(epoch) if isinstance(epoch, str) else epoch
    scale = _PER_SECOND[unit]
    return _TO_TIMESTAMP[unit](
        when(
            epoch_col.between(_CALENDAR_START * scale, _CALENDAR_END * scale - 1),
            epoch_col,
        )
    )


def review_date(epoch: Column | str = "timestamp", unit: EpochUnit = "ms") -> Column:
    """Return the UTC date of an epoch value."""
    days = floor(unix_seconds(epoch_to_timestamp(epoch, unit)) / _SECONDS_PER_DAY)
    return date_from_unix_date(days.cast("int"))


def review_month(epoch: Column | str = "timestamp", unit: EpochUnit = "ms") -> Column:
    """Return the first day of the UTC month of an epoch value."""
    return trunc(review_date(epoch, unit), "month")


def review_year(epoch: Column | str = "timestamp", unit: EpochUnit = "ms") -> Column:
    """Return the UTC year of an epoch value."""
    return year(review_date(epoch, unit))


def ceil_to_epoch_ms(timestamp_col: str, data_type: DataType) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding up. TIMESTAMP_NTZ values are interpreted as UTC."""
    if isinstance(data_type, TimestampNTZType):
        microseconds = timestamp_diff(
            "MICROSECOND", lit("1970-01-01").cast(data_type), timestamp_col
        )
    else:
        microseconds = unix_micros(timestamp_col)
    return ceil(microseconds.cast("decimal(19)") / 1000).cast("bigint")


def year_in_text(text: Column | str) -> Column:
    """Extract the first run of exactly four digits, e.g. 2016 from `June 9, 2016` or `2016-06-09`."""
    return regexp_substr(text, lit(r"(?<![0-9])[0-9]{4}(?![0-9])")).cast("int")
