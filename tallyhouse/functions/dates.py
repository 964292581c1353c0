"""Date and time helpers that use UTC regardless of the session or system time zone."""

from datetime import UTC, date, datetime, timedelta

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp. A plain cast would use the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"


def utc_month(timestamp: str) -> str:
    """Return the first day of a timestamp's UTC month."""
    return f"trunc({utc_date(timestamp)}, 'month')"


def date_literal(day: date) -> str:
    return f"date '{day.isoformat()}'"


def timestamp_literal(timestamp: datetime | None) -> str:
    """Return a SQL timestamp literal for a timezone-aware datetime, or a null timestamp for None."""
    return f"timestamp_micros({'bigint(null)' if timestamp is None else micros(timestamp - EPOCH)})"


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of `unix_micros`."""
    return duration // timedelta(microseconds=1)


def datetime_from_micros(unix_micros: int | None) -> datetime | None:
    """Convert a `unix_micros` value to a UTC datetime. Collecting a timestamp directly would return local time."""
    return None if unix_micros is None else EPOCH + timedelta(microseconds=unix_micros)
