"""Timestamp arithmetic that is independent of the session and system time zones."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    regexp_replace,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    transform,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

DASHBOARD_ZONE = "Asia/Shanghai"
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_COMMON_TIMESTAMP_PATTERN = r"^2\d{3}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)(?<year>\d{4})(?<dash>-?)(?<month>\d\d)\k<dash>(?<day>\d\d)"
    r"[T ](?<hour>\d\d)(?:(?<colon>:?)(?<minute>\d\d)(?:\k<colon>(?<second>\d\d)(?:[.,](?<fraction>\d+))?)?)?"
    r"(?<zone>Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def resolve_now(clock: datetime | None) -> datetime:
    """Return the current UTC time, or the ``clock`` override used for reruns and tests."""
    return as_utc(clock) if clock else datetime.now(UTC)


def timestamp_or_now(dt: datetime | None) -> Column:
    """Return ``dt`` as a timestamp literal, or the query execution time if it is ``None``."""
    return lit(as_utc(dt)) if dt else current_timestamp()


def _to_micros(interval: timedelta) -> int:
    return interval // timedelta(microseconds=1)


def add_interval(
    time: Column | str, interval: timedelta, multiplier: Column | int = 1
) -> Column:
    """Add ``interval * multiplier`` to ``time`` as elapsed time, unaffected by daylight saving."""
    return timestamp_micros(
        unix_micros(time) + lit(_to_micros(interval)).cast("bigint") * multiplier
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in signed, fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def truncate_timestamp(time: Column | str, interval: timedelta) -> Column:
    """Truncate ``time`` to the start of its epoch-aligned window of length ``interval``."""
    micros = unix_micros(time)
    return timestamp_micros(micros - pmod(micros, lit(_to_micros(interval))))


def utc_hour(time: Column | str = "created_at") -> Column:
    return truncate_timestamp(time, HOUR)


def hour_of_day(time: Column | str = "created_at") -> Column:
    """Return the UTC hour as a number from 0 to 23."""
    return floor(pmod(unix_seconds(time), lit(86400)) / 3600)


def utc_day(time: Column | str = "created_at") -> Column:
    return date_from_unix_date(floor(unix_seconds(time) / 86400))


def local_day(time: Column | str = "created_at", zone: str = DASHBOARD_ZONE) -> Column:
    """Return the local date of ``time`` in ``zone``."""
    return utc_day(from_utc_timestamp(time, zone))


def day_start(time: Column | str, zone: str = DASHBOARD_ZONE) -> Column:
    """Return the latest midnight in ``zone`` at or before ``time``."""
    local_midnight = timestamp_seconds(
        unix_date(local_day(time, zone)).cast("bigint") * 86400
    )
    return to_utc_timestamp(local_midnight, zone)


def hour_sequence(start: Column, count: int) -> Column:
    """Return an array of ``count`` consecutive hours beginning at ``start``."""
    return transform(
        sequence(lit(0), lit(count - 1)),
        lambda offset: add_interval(start, HOUR, offset),
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null for invalid input.

    A plain cast would accept a bare year and reject the basic format and times without seconds,
    so all but the most common format are first normalized to the full extended format.
    """
    expanded = regexp_replace(
        text,
        _ISO_TIMESTAMP_PATTERN,
        "${year}-${month}-${day}T${hour}:${minute}:${second}.${fraction}0${zone}",
    )
    with_seconds = regexp_replace(expanded, r":(?=[:.])", ":00")
    with_zone = regexp_replace(with_seconds, r"(\.\d+)$", "$1Z")
    normalized = when(text.rlike(_COMMON_TIMESTAMP_PATTERN), text).when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), with_zone
    )
    return normalized.try_cast("timestamp")
