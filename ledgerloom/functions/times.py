"""Timestamp and date parsing and time zone conversion.

Spark's casts between timestamps and dates use the session time zone. These functions use epoch
arithmetic instead, so the same input gives the same result on any cluster.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EXCHANGE_ZONE = "Asia/Jakarta"
SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000

_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?\z"
)
_EPOCH_NTZ_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY))


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp of 00:00 UTC on the given date."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * SECONDS_PER_DAY)


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(instant) / 3600) * 3600)


def local_date(instant: Column | str, time_zone: str = EXCHANGE_ZONE) -> Column:
    """Return the calendar date of a timestamp in the given time zone."""
    return utc_date(F.from_utc_timestamp(instant, time_zone))


def to_local_ntz(instant: Column | str, time_zone: str = EXCHANGE_ZONE) -> Column:
    """Convert a timestamp to local time in the given time zone, as a ``TIMESTAMP_NTZ``."""
    micros = F.unix_micros(F.from_utc_timestamp(instant, time_zone))
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ_SQL))


def from_utc_ntz(utc_ntz: Column | str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to a timestamp, interpreting it as UTC."""
    return F.timestamp_micros(
        F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ_SQL), utc_ntz)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def parse_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DD[ T]HH:MM:SS[.ffffff][Z|+HH:MM]``, assuming UTC if there is no offset.

    Returns null for other formats and invalid timestamps.
    """
    has_offset = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    text_with_offset = F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), text_with_offset.try_cast("timestamp")
    )


def parse_date(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date, returning null for other formats and invalid dates."""
    return F.when(text.rlike(_DATE_PATTERN + r"\z"), text.try_cast("date"))
