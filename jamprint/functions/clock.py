"""SQL expressions for parsing capture timestamps and converting time zones.

Timestamps are ``TIMESTAMP_NTZ``. Spark's ``to_timestamp``, ``date_format`` and ``date_trunc``
convert through the session time zone and shift times that fall in its daylight-saving gap, so
these expressions use date and time fields or epoch seconds instead.
"""

from jamprint.functions.text import literal

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def capture_seconds(timestamp_str: str) -> str:
    """Parse a ``yyyyMMddHHmmss`` string to epoch seconds, or null if the date or time is invalid.

    Compute this as a separate column: in a filter or branch, Spark repeats the cast for each field.
    """
    digits = f"try_cast(concat('0', {timestamp_str}) AS BIGINT)"
    year = f"{digits} DIV {10**10}"
    month, day, hour, minute, second = (
        f"{digits} DIV {100**i} % 100" for i in range(4, -1, -1)
    )
    days_in_month = f"day(last_day(make_date({year}, {month}, 1)))"
    in_range = (
        f"octet_length({timestamp_str}) = 14 AND {year} >= 1 AND {month} >= 1 AND {month} <= 12 "
        f"AND {day} >= 1 AND {hour} < 24 AND {minute} < 60 AND {second} < 60"
    )
    midnight = f"unix_date(make_date({year}, {month}, {day})) * 86400L"
    return f"""
        CASE WHEN NOT coalesce({in_range}, false) THEN NULL
             WHEN {day} <= 28 OR {day} <= {days_in_month}
                 THEN {midnight} + {hour} * 3600 + {minute} * 60 + {second} END"""


def capture_time(timestamp_str: str) -> str:
    """Like :func:`capture_seconds`, but return a timestamp."""
    return from_epoch_seconds(capture_seconds(timestamp_str))


def to_iso_string(timestamp_str: str) -> str:
    """Reformat a valid ``yyyyMMddHHmmss`` string as ISO 8601 without an offset."""
    month, day, hour, minute, second = (
        f"substring({timestamp_str}, {pos}, 2)" for pos in range(5, 14, 2)
    )
    date = f"substring({timestamp_str}, 1, 4), '-', {month}, '-', {day}"
    return f"concat({date}, 'T', {hour}, ':', {minute}, ':', {second})"


def epoch_seconds(timestamp: str) -> str:
    """Convert ``timestamp`` to whole seconds since the Unix epoch."""
    return f"CAST({timestamp} - {_EPOCH} AS BIGINT)"


def from_epoch_seconds(seconds: str) -> str:
    """Convert epoch seconds to a timestamp; the inverse of :func:`epoch_seconds`."""
    return f"({_EPOCH} + CAST({seconds} AS INTERVAL SECOND))"


def epoch_hour(seconds: str) -> str:
    """Convert epoch seconds to hours since the epoch, rounded down."""
    return f"floor({seconds} / 3600)"


def hour_start(hour_index: str) -> str:
    """Return the start timestamp of an :func:`epoch_hour`."""
    return from_epoch_seconds(f"({hour_index}) * 3600")


def seconds_between(start: str, end: str) -> str:
    """Return ``end`` minus ``start`` in seconds, rounded down."""
    return f"CAST(floor(CAST({end} - {start} AS DECIMAL(18, 6))) AS BIGINT)"


def local_seconds(seconds: str, zone: str, source_zone: str = "UTC") -> str:
    """Convert a wall-clock time from ``source_zone`` to ``zone``, both in epoch seconds.

    Equivalent to ``convert_timezone`` at a quarter of the cost, because the time zones are
    resolved once per task instead of once per row.
    """
    instant = f"timestamp_seconds({seconds})"
    if source_zone != "UTC":
        instant = f"to_utc_timestamp({instant}, {literal(source_zone)})"
    return f"unix_seconds(from_utc_timestamp({instant}, {literal(zone)}))"


def hour_of_day(seconds: str) -> str:
    """Extract the hour of day (0-23) from epoch seconds."""
    return f"CAST(pmod({seconds}, 86400) DIV 3600 AS INT)"


def calendar_date(seconds: str) -> str:
    """Convert epoch seconds to a date."""
    return f"date_from_unix_date(CAST(floor({seconds} / 86400) AS INT))"
