"""UTC time arithmetic. All results are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# An ISO-8601 timestamp with at least second precision and a zone, then an optional extra "Z".
_ZONED_TIMESTAMP_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d))Z?\z"
)


def as_utc(dt: datetime | None) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be UTC, and ``None`` means now."""
    if dt is None:
        return datetime.now(UTC)
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def floor_datetime(dt: datetime, width: timedelta) -> datetime:
    """Round ``dt`` down to the start of its epoch-aligned interval of length ``width``."""
    dt = as_utc(dt)
    return dt - (dt - EPOCH) % width


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def instant(dt: datetime | None) -> Column:
    """Return a timestamp literal. ``None`` means the start of the current query or micro-batch."""
    if dt is None:
        return F.current_timestamp()
    return F.timestamp_micros(F.lit(to_micros(as_utc(dt) - EPOCH)))


def floor_to_multiple(value: Column, step: Column | int) -> Column:
    """Round the integer ``value`` down to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def floor_timestamp(timestamp: Column | str, width: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned interval of length ``width``."""
    return F.timestamp_micros(
        floor_to_multiple(F.unix_micros(timestamp), to_micros(width))
    )


def interval_index(timestamp: Column | str, width: timedelta) -> Column:
    """Return the epoch-based index of the interval of length ``width`` containing ``timestamp``."""
    step = to_micros(width)
    return F.call_function(
        "div", floor_to_multiple(F.unix_micros(timestamp), step), F.lit(step)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    return F.date_from_unix_date(interval_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour (0 to 23) of ``timestamp`` as a bigint."""
    return F.pmod(interval_index(timestamp, HOUR), F.lit(24))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the number of whole ``unit``s from ``start`` to ``end``, truncated toward zero."""
    return F.call_function("div", elapsed_micros(start, end), F.lit(to_micros(unit)))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no zone. Invalid input returns null.

    A plain cast would also accept a bare year or a time of day, so the format is validated first.
    The appended "Z" supplies the zone when the input has none.
    """
    return F.regexp_extract(
        F.concat(text, F.lit("Z")), _ZONED_TIMESTAMP_PATTERN, 1
    ).try_cast("timestamp")
