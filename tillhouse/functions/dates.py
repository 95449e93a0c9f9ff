"""Date and timestamp expressions in UTC.

They operate on epoch time, so results are independent of the session time zone.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
YOY_WEEKDAY_LAG_DAYS = 364


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing `timestamp`, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(time_bucket(timestamp, SECONDS_PER_HOUR), F.lit(24)).cast("int")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        time_bucket(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def month_key(day: Column | str) -> Column:
    """Return a date's month as a yyyyMM integer."""
    return F.year(day) * 100 + F.month(day)


def months_apart(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration. An interval would follow the session's DST changes."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + offset // timedelta(microseconds=1)
    )


def midnight(day: date | Column) -> Column:
    """Return the start of `day` in UTC. A literal date allows predicate pushdown."""
    return F.timestamp_seconds(F.unix_date(F.lit(day)).cast("bigint") * SECONDS_PER_DAY)
