"""Date and time arithmetic on UTC `timestamp_ntz` values, independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    datediff,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    trunc,
)

from traitmill.functions import as_column

MICROSECOND = timedelta(microseconds=1)
EPOCH = date(1970, 1, 1)

# Bucket size for window functions over a key's history. A session usually fits in one bucket,
# and even a continuously active account has only about 17,500 buckets per year.
TIME_BUCKET_SIZE = timedelta(minutes=30)


def midnight(day: date) -> Column:
    """Return the start of `day` as a `timestamp_ntz`."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def day_of(timestamp: str | Column) -> Column:
    return as_column(timestamp).cast("date")


def start_of_week(timestamp: str | Column) -> Column:
    """Return the Monday of the week containing `timestamp`."""
    return trunc(day_of(timestamp), "week")


def days_before(day: date, timestamp: str | Column) -> Column:
    """Return the number of calendar days from `timestamp` to `day` (1 for the previous day)."""
    return datediff(lit(day), day_of(timestamp))


def explode_date_range(start: date, end: date) -> Column:
    """Generate one row per date from `start` to `end`, both inclusive."""
    return explode(sequence(lit(start), lit(end), lit(timedelta(days=1))))


def in_date_range(timestamp: str | Column, start: date, end: date) -> Column:
    """Check whether `timestamp` is between `start` (inclusive) and `end` (exclusive)."""
    return (as_column(timestamp) >= midnight(start)) & (
        as_column(timestamp) < midnight(end)
    )


def in_dates(column: str, dates: Iterable[date]) -> Column:
    """Check whether a date column's value is in `dates`."""
    # Build a single SQL expression to avoid one JVM call per date.
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return expr(f"{column} IN ({date_literals})" if date_literals else "false")


def shift_time(timestamp: str | Column, offset: timedelta) -> Column:
    return as_column(timestamp) + lit(offset)


def epoch_micros(timestamp: str | Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return call_function(
        "div", as_column(timestamp) - midnight(EPOCH), lit(MICROSECOND)
    )


def time_bucket(
    micros: str | Column, bucket_size: timedelta = TIME_BUCKET_SIZE
) -> Column:
    """Return the time bucket index for a timestamp given in epoch microseconds."""
    micros = as_column(micros)
    bucket_micros = lit(bucket_size // MICROSECOND)
    return call_function("div", micros - pmod(micros, bucket_micros), bucket_micros)


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of `day`'s month, shifted by `month_offset` months (may be negative)."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)
