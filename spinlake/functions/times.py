"""Column expressions for event timestamps and calendar fields.

None of them depend on the session time zone, so a job gives the same result on any cluster.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from spinlake.functions.values import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799

# Decimal or scientific notation. A cast alone would also accept `12f`, `0x1p40` and `NaN`.
_NUMBER_PATTERN = r"^\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*$"


def epoch_seconds(millis: ColumnOrName) -> Column:
    """Convert an epoch milliseconds string to fractional seconds, or null if it is not numeric."""
    millis_col = as_column(millis)
    return (
        F.when(millis_col.rlike(_NUMBER_PATTERN), millis_col).try_cast("double") / 1000
    )


def event_time(millis: ColumnOrName) -> Column:
    """Convert an epoch milliseconds string to a timestamp, truncated toward zero to the second.

    Returns null for unparseable values and those outside the years 1 to 9999.
    """
    seconds = epoch_seconds(millis).try_cast("bigint")
    return F.timestamp_seconds(
        _null_if_out_of_range(seconds, _MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    )


def time_bucket(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width time bucket, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def time_bucket_start(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the start of the timestamp's fixed-width time bucket."""
    return F.timestamp_seconds(time_bucket(timestamp, bucket_seconds) * bucket_seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's hour in UTC, from 0 to 23."""
    return F.pmod(time_bucket(timestamp, SECONDS_PER_HOUR), F.lit(24)).cast("int")


def utc_weekday(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's weekday in UTC (1 = Sunday, 7 = Saturday)."""
    return F.dayofweek(utc_date(timestamp))


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    return F.trunc(utc_date(timestamp), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(utc_date(timestamp), "month")


def epoch_day(day: date) -> int:
    """Return the number of days from the epoch to a date."""
    return (day - date(1970, 1, 1)).days


def utc_midnight(day: date) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return F.timestamp_seconds(F.lit(epoch_day(day) * SECONDS_PER_DAY))


def calendar_fields(
    timestamp: ColumnOrName, time_zone: str = "UTC"
) -> dict[str, Column]:
    """Return the local hour, day of month, ISO week, month, calendar year and weekday (1 = Sunday)."""
    local_time = _shift_to_zone(timestamp, time_zone)
    local_date = utc_date(local_time)
    return {
        "hour": utc_hour(local_time),
        "day": F.dayofmonth(local_date),
        "week": F.weekofyear(local_date),
        "month": F.month(local_date),
        "year": F.year(local_date),
        "weekday": F.dayofweek(local_date),
    }


def format_time(timestamp: ColumnOrName, time_zone: str = "UTC") -> Column:
    """Format a timestamp as wall-clock time in `time_zone`, e.g. `2021-01-31 18:05:09`."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add(
        "SECOND", F.unix_seconds(_shift_to_zone(timestamp, time_zone)), epoch
    ).cast("string")


def parse_time(text: ColumnOrName) -> Column:
    """Parse a UTC string produced by `format_time`, returning null for any other format."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))


def _shift_to_zone(timestamp: ColumnOrName, time_zone: str) -> Column:
    """Shift a timestamp so that reading it in UTC gives the wall-clock time in `time_zone`."""
    return (
        as_column(timestamp)
        if time_zone == "UTC"
        else F.from_utc_timestamp(timestamp, time_zone)
    )


def _null_if_out_of_range(value: Column, min_value: int, max_value: int) -> Column:
    """Null out values outside a range that spans zero, using 64-bit overflow as the bounds check.

    Comparing against each bound would reference the expression three times, so a filter on the
    result would parse the source string three times.
    """
    upper_offset = (2**63 - 1) - max_value
    lower_offset = 2**63 + min_value
    upper_checked = F.try_add(value, F.lit(upper_offset)) - upper_offset
    return F.try_subtract(upper_checked, F.lit(lower_offset)) + lower_offset
