"""Timestamp, hour and date expressions.

All calculations are based on the Unix epoch, so results do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_add,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    overlay,
    pmod,
    substring,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    trunc,
    try_add,
    try_multiply,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
    year,
)

LOCAL_ZONE = "Europe/Oslo"
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
DAY_SLOTS = 48

# An ISO 8601 date and time with optional seconds, followed by Z or an offset.
ISO_INSTANT = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, returning null if it is invalid or has no UTC offset."""
    with_seconds = when(substring(text, 17, 1) == ":", text).otherwise(
        overlay(text, lit(":00"), 17, 0)
    )
    return when(text.rlike(ISO_INSTANT), with_seconds.try_cast("timestamp"))


def add_minutes(instant: Column, minutes: Column | int) -> Column:
    """Add elapsed minutes to a timestamp, regardless of DST transitions. Return null on overflow."""
    micros = try_multiply(lit(minutes).cast("bigint"), lit(MICROS_PER_MINUTE))
    return timestamp_micros(try_add(unix_micros(instant), micros))


def add_hours(instant: Column, hours: Column | int) -> Column:
    """Add elapsed hours to a timestamp."""
    return add_minutes(instant, hours * 60)


def to_epoch_hour(instant: Column | str) -> Column:
    """Return whole hours since the epoch, which is the timestamp's index in an hourly series."""
    return floor(unix_seconds(instant) / SECONDS_PER_HOUR)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Return the start timestamp of an epoch hour."""
    return timestamp_seconds(epoch_hour * SECONDS_PER_HOUR)


def floor_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return from_epoch_hour(to_epoch_hour(instant))


def utc_day_start(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC on a date."""
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column | str) -> Column:
    """Return the first day of the UTC month."""
    return trunc(utc_date(instant), "month")


def utc_year(instant: Column | str) -> Column:
    """Return the UTC calendar year."""
    return year(utc_date(instant))


def local_date(instant: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the date in the given time zone."""
    return utc_date(from_utc_timestamp(instant, zone))


def local_month(instant: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the first day of the month in the given time zone."""
    return trunc(local_date(instant, zone), "month")


def local_hour(instant: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the hour of day (0 to 23) in the given time zone."""
    return pmod(to_epoch_hour(from_utc_timestamp(instant, zone)), lit(24)).cast("int")


def hours_in_local_day(day: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the number of hours in a local day: 24, or 23 or 25 on DST transition days."""
    start, end = (
        unix_seconds(to_utc_timestamp(utc_day_start(date_add(day, days)), zone))
        for days in (0, 1)
    )
    return (end - start) / SECONDS_PER_HOUR


def is_weekend(day: Column | str) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return weekday(day) >= 5


def day_slot(instant: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Map a timestamp to one of ``DAY_SLOTS`` buckets: the local hour of day, plus 24 on weekends."""
    return local_hour(instant, zone) + 24 * is_weekend(local_date(instant, zone)).cast(
        "int"
    )


def format_hour_at_offset(instant: Column, offset_hours: int) -> Column:
    """Format a timestamp at a fixed UTC offset, truncated to the hour, e.g. ``2024-01-31T07:00:00+01:00``."""
    shifted = add_hours(instant, offset_hours)
    hour = lpad(pmod(to_epoch_hour(shifted), lit(24)).cast("string"), 2, "0")
    return concat(
        utc_date(shifted).cast("string"),
        lit("T"),
        hour,
        lit(f":00:00{offset_hours:+03d}:00"),
    )


def format_local_timestamp(instant: Column, zone: str = LOCAL_ZONE) -> Column:
    """The instant to the second on the local clock, with its offset, such as ``2023-10-29T02:00:00+01:00``."""
    local_seconds = unix_seconds(from_utc_timestamp(instant, zone))
    offset = local_seconds - unix_seconds(instant)

    def format_time(seconds: Column, num_fields: int) -> Column:
        fields = [
            floor(seconds / unit) % 60
            for unit in (SECONDS_PER_HOUR, 60, 1)[:num_fields]
        ]
        return concat_ws(":", *(lpad(field.cast("string"), 2, "0") for field in fields))

    day = local_date(instant, zone).cast("string")
    sign = when(offset < 0, "-").otherwise("+")
    time = format_time(pmod(local_seconds, lit(SECONDS_PER_DAY)), 3)
    return concat(day, lit("T"), time, sign, format_time(F.abs(offset), 2))
