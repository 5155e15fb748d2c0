"""Parse and truncate timestamps independently of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Inclusive bounds of the years 1 to 9999, in epoch microseconds.
MIN_EPOCH_MICROS = -62_135_596_800 * SECOND
MAX_EPOCH_MICROS = 253_402_300_800 * SECOND - 1

_CSV_TIME_PATTERN = r"\A[A-Za-z]+ \d\d?, (?!0000)\d{4}, \d\d?:\d\d? [AaPp][Mm]\z"
_ISO_SECONDS_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"


def to_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds, treating naive datetimes as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)


def timestamp_literal(micros: int) -> Column:
    """Create a timestamp literal from epoch microseconds."""
    return F.timestamp_micros(F.lit(micros))


def floor_div(dividend: Column, divisor: int | Column) -> Column:
    """Perform floor division that is exact over the full 64-bit range."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_index(timestamp: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods of ``period_micros`` from the epoch to a timestamp."""
    return floor_div(F.unix_micros(timestamp), period_micros)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), SECOND)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def event_time(event_datetime: Column, in_seconds: Column) -> Column:
    """Convert epoch seconds or microseconds to a timestamp; null outside the years 1 to 9999."""
    micros = F.try_multiply(event_datetime, F.when(in_seconds, SECOND).otherwise(1))
    return F.when(
        micros.between(MIN_EPOCH_MICROS, MAX_EPOCH_MICROS), F.timestamp_micros(micros)
    )


def csv_seconds(text: Column, zone: str = "UTC", short_month: bool = False) -> Column:
    """Epoch seconds of a time like ``March 5, 2024, 3:07 PM`` on the clocks of ``zone``.

    Case is ignored and any run of white space stands for a space. All else gives null.
    """
    normalized_text = F.regexp_replace(text, r"\p{IsWhite_Space}+", " ")
    timestamp_format = f"{'MMM' if short_month else 'MMMM'} d, yyyy, h:m a VV"
    matched_text = F.regexp_substr(normalized_text, F.lit(_CSV_TIME_PATTERN))
    return F.unix_seconds(
        F.try_to_timestamp(
            F.concat(matched_text, F.lit(f" {zone}")), F.lit(timestamp_format)
        )
    )


def parse_iso_seconds(text: Column, allow_fraction: bool = False) -> Column:
    """Whole epoch seconds of a time like ``2024-03-05T15:07:00Z``, else null."""
    pattern = _ISO_SECONDS_PATTERN + (r"(\.\d+)?Z\z" if allow_fraction else r"Z\z")
    truncated_text = F.concat(F.substring(text, 1, 19), F.lit("Z"))
    timestamp = F.try_to_timestamp(truncated_text, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    return F.when(text.rlike(pattern), F.unix_seconds(timestamp))


def lenient_seconds(text: Column, zone: str = "UTC") -> Column:
    """Like ``csv_seconds``, but also accept surrounding spaces, abbreviated months and ISO times."""
    trimmed_text = F.trim(text)
    return F.coalesce(
        csv_seconds(trimmed_text, zone),
        csv_seconds(trimmed_text, zone, short_month=True),
        parse_iso_seconds(trimmed_text),
    )
