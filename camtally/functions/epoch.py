"""UTC calendar fields derived from epoch milliseconds.

These functions use only arithmetic, so they are independent of the session time zone and handle
pre-1970 timestamps from misconfigured clocks.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, date_from_unix_date, date_sub, lit, pmod, weekday

from camtally.functions.arithmetic import integer_divide

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

PARTS_OF_DAY = 4


def time_bucket_start(time_col: str, bucket_ms: int) -> Column:
    """Round the timestamp down to the start of its bucket of width `bucket_ms`."""
    return col(time_col) - pmod(time_col, lit(bucket_ms))


def time_bucket_index(time_col: str, bucket_ms: int) -> Column:
    """Return the index of the timestamp's `bucket_ms` bucket; bucket 0 starts at the epoch."""
    return integer_divide(time_bucket_start(time_col, bucket_ms), bucket_ms)


def utc_date(time_col: str) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(time_bucket_index(time_col, DAY_MS).cast("int"))


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing `day`."""
    return date_sub(day, weekday(day))


def day_of_week(time_col: str) -> Column:
    """Return the UTC day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(utc_date(time_col)) + 1


def hour_of_day(time_col: str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return pmod(time_bucket_index(time_col, HOUR_MS), lit(24)).cast("int")


def part_of_day(time_col: str) -> Column:
    """Return the six-hour bucket of the UTC day, from 0 (night) to 3 (evening)."""
    return pmod(
        time_bucket_index(time_col, DAY_MS // PARTS_OF_DAY), lit(PARTS_OF_DAY)
    ).cast("int")


def midnight_ms(day: date) -> int:
    """Return the start of a UTC date in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS
