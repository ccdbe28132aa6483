"""UTC timestamp arithmetic and parsing, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    get,
    lit,
    pmod,
    regexp_replace,
    rpad,
    split,
    substring,
    timestamp_micros,
    timestamp_millis,
    unix_date,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# CSV and JSON options for reading and writing ISO-8601 timestamps with microsecond precision.
TEXT_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}

_STANDARD_ISO_PATTERN = (
    r"\A[12]\d{3}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]0\d:[0-5]\d)?\z"
)
_COMPACT_ISO_PATTERN = r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)"
_EXTENDED_ISO_PATTERN = (
    r"\A(?!0000)(\d{4}-\d\d-\d\d)"
    r"(?:[T ]([01]\d|2[0-3])(?::([0-5]\d)(?::([0-5]\d)(?:[.,](\d+))?)?)?"
    r"(?:Z|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?)?)?\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // MICROSECOND


def shift_time(timestamp: Column | str, delta: timedelta) -> Column:
    """Add ``delta`` to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(delta))


def in_time_range(time_col: str, start: datetime, end: datetime) -> Column:
    """Check whether ``time_col`` is between ``start`` (inclusive) and ``end`` (exclusive)."""
    return (col(time_col) >= start) & (col(time_col) < end)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` as a fractional number of ``unit``."""
    return micros_between(start, end) / to_micros(unit)


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval`` since the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def truncate_to_millis(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to milliseconds, the precision used by the stores."""
    return timestamp_millis(unix_millis(timestamp))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / (DAY // SECOND)).cast("int")
    )


def parse_standard_timestamp(text: Column) -> Column:
    """Parse the common full ISO-8601 format with Spark's cast. Return null for other formats.

    This fast path is several times faster than ``split_iso_timestamp``, which is only needed as a
    fallback for the remaining formats.
    """
    has_zone = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    text_with_zone = when(has_zone, text).otherwise(concat(text, lit("Z")))
    return when(text.rlike(_STANDARD_ISO_PATTERN), text_with_zone.try_cast("timestamp"))


def split_iso_timestamp(text: Column | str) -> Column:
    """Split an ISO-8601 string into the array expected by ``timestamp_from_iso_parts``.

    All parts are empty for any other input. Spark's cast cannot validate device timestamps: it
    accepts ``2026`` or a time without a date, and rejects compact formats and decimal commas.
    """
    extended = regexp_replace(text, _COMPACT_ISO_PATTERN, "$1-$2-$3T$4:$5:$6")
    parts = regexp_replace(
        extended, _EXTENDED_ISO_PATTERN + r"|(?s:\A.*)", "$1;$2;$3;$4;$5;$6;$7;$8"
    )
    return split(parts, ";")


def timestamp_from_iso_parts(parts: Column) -> Column:
    """Build a timestamp from the output of ``split_iso_timestamp``, or null for an invalid date.

    Missing parts default to zero, no offset means UTC, and fractions are truncated to microseconds.
    """
    date, hour, minute, second, fraction, sign, offset_hour, offset_minute = (
        get(parts, index) for index in range(8)
    )

    def parse_digits(digits: Column, width: int = 2) -> Column:
        return rpad(digits, width, "0").cast("long")

    offset_sign = when(sign == "-", -1).otherwise(1)
    utc_offset_minutes = offset_sign * (
        parse_digits(offset_hour) * 60 + parse_digits(offset_minute)
    )
    local_hours = unix_date(date.try_cast("date")).cast("long") * 24 + parse_digits(
        hour
    )
    epoch_seconds = (
        local_hours * 60 + parse_digits(minute) - utc_offset_minutes
    ) * 60 + parse_digits(second)
    return timestamp_micros(
        epoch_seconds * to_micros(SECOND) + parse_digits(fraction, 6)
    )
