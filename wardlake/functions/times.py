"""Arithmetic on timezone-naive UTC timestamps (TIMESTAMP_NTZ).

``date_trunc``, ``date_format`` and ``unix_seconds`` first convert to the session time zone, which shifts
timestamps that fall into a daylight-saving gap. These expressions use only interval arithmetic, so their
results do not depend on the session time zone.
"""

from datetime import UTC, datetime

MINUTE = 60
HOUR = 60 * MINUTE

# The dashboard shows times at UTC-8 all year.
LOCAL_OFFSET_HOURS = -8

# All timestamps are after this origin, so truncation always rounds down.
_ORIGIN = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"
_UNIX_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def utc_now() -> datetime:
    """Return the current time in naive UTC, as stored in the tables."""
    return to_naive_utc(datetime.now(UTC))


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_literal(timestamp: datetime) -> str:
    """Format a datetime as a TIMESTAMP_NTZ literal in UTC."""
    return f"TIMESTAMP_NTZ'{to_naive_utc(timestamp).isoformat(' ')}'"


def whole_seconds(column: str) -> str:
    """Convert a timestamp to seconds since `_ORIGIN`, truncating fractional seconds."""
    return f"CAST({column} - {_ORIGIN} AS BIGINT)"


def microseconds(column: str) -> str:
    """Convert a timestamp to the exact number of microseconds since `_ORIGIN`."""
    return f"CAST(CAST({column} - {_ORIGIN} AS DECIMAL(18,6)) * 1000000 AS BIGINT)"


def floor_time(column: str, seconds: int) -> str:
    """Round a timestamp down to a multiple of `seconds`, aligned to midnight."""
    return f"({_ORIGIN} + CAST({whole_seconds(column)} DIV {seconds} * {seconds} AS INTERVAL SECOND))"


def seconds_between(start: str, end: str) -> str:
    """Count the second boundaries crossed between two timestamps, e.g. 2 from 0.9 s to 2.1 s."""
    return f"({whole_seconds(end)} - {whole_seconds(start)})"


def local_minute(column: str) -> str:
    """Format a timestamp as ``YYYY-MM-DD HH:MM`` in the dashboard's local time."""
    return f"left(CAST({column} + INTERVAL {LOCAL_OFFSET_HOURS} HOURS AS STRING), 16)"


def to_instant(column: str) -> str:
    """Convert a UTC TIMESTAMP_NTZ to TIMESTAMP, the only type that a watermark accepts."""
    return f"timestamp_micros({microseconds(column)} - {microseconds(_UNIX_EPOCH)})"


def from_instant(column: str) -> str:
    """Convert a TIMESTAMP to a UTC TIMESTAMP_NTZ."""
    return f"({_UNIX_EPOCH} + unix_micros({column}) * INTERVAL '0.000001' SECOND)"
