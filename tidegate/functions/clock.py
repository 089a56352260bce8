"""SQL expressions for UTC arithmetic on TIMESTAMP_NTZ, independent of the session time zone."""

from datetime import UTC, datetime

from tidegate.functions.sql_text import Sql

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def format_duration(millis: int) -> str:
    """Format milliseconds as a duration string for Spark windows and watermarks."""
    return f"{millis} milliseconds"


def interval(millis: int) -> Sql:
    """Return an INTERVAL literal to add to or subtract from a timestamp."""
    return f"INTERVAL {format_duration(millis)}"


def timestamp_literal(timestamp: datetime | None) -> Sql:
    """Return a TIMESTAMP_NTZ literal, or NULL for None. Naive datetimes are treated as UTC."""
    if timestamp is None:
        return "cast(NULL AS timestamp_ntz)"
    naive_utc = (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
    return f"TIMESTAMP_NTZ '{naive_utc.isoformat()}'"


def floor_to(value: Sql, step: int) -> Sql:
    """Round `value` down to a multiple of `step`. The result is null on 64-bit overflow."""
    return f"try_subtract({value}, pmod({value}, {step}))"


def micros_between(start: Sql, end: Sql) -> Sql:
    """Return the number of microseconds from `start` to `end`."""
    return f"((({end}) - ({start})) div INTERVAL 1 MICROSECOND)"


def millis_between(start: Sql, end: Sql) -> Sql:
    """Return the number of milliseconds from `start` to `end`, rounded down."""
    return f"({floor_to(micros_between(start, end), 1000)} div 1000)"


def elapsed(start: Sql, end: Sql, unit_ms: int) -> Sql:
    """Return the elapsed time from `start` to `end` in units of `unit_ms`, as a double."""
    return f"({micros_between(start, end)} / {unit_ms * 1000})"


def epoch_micros(timestamp: Sql) -> Sql:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(_EPOCH, timestamp)


def epoch_millis(timestamp: Sql) -> Sql:
    """Convert a timestamp to milliseconds since the Unix epoch, rounded down."""
    return millis_between(_EPOCH, timestamp)


def from_epoch_millis(millis: Sql) -> Sql:
    """Convert epoch milliseconds to a UTC timestamp."""
    return f"({_EPOCH} + {interval(1)} * ({millis}))"


def from_instant(instant: Sql) -> Sql:
    """Convert a time-zone-aware timestamp to TIMESTAMP_NTZ in UTC."""
    return f"({_EPOCH} + INTERVAL 1 MICROSECOND * unix_micros({instant}))"


def utc_now() -> Sql:
    """Return the UTC start time of the current query or micro-batch."""
    return from_instant("current_timestamp()")


def period_start(timestamp: Sql, period_ms: int) -> Sql:
    """Return the start of the epoch-aligned tumbling window containing `timestamp`.

    Spark allows only one time window per projection and drops rows with a null timestamp.
    """
    return f"window({timestamp}, '{format_duration(period_ms)}').start"


def period_number(timestamp: Sql, period_ms: int) -> Sql:
    """Return a monotonically non-decreasing index for the period containing `timestamp`."""
    return f"({epoch_micros(timestamp)} div {period_ms * 1000})"


def is_aligned(timestamp: Sql, period_ms: int) -> Sql:
    """Check whether `timestamp` falls exactly on an epoch-aligned period boundary."""
    return f"({epoch_micros(timestamp)} % {period_ms * 1000} = 0)"
