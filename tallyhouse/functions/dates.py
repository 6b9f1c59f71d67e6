"""UTC date and time helpers. Jobs take their business time as an argument."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, lit, month, to_date, trunc

# Default business time for jobs called without ``as_of``.
DEFAULT_AS_OF = datetime(2024, 6, 30, 23, 59, 59, tzinfo=timezone.utc)


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    if timestamp.tzinfo is None:
        return timestamp.replace(tzinfo=timezone.utc)
    return timestamp.astimezone(timezone.utc)


def timestamp_lit(timestamp: datetime) -> Column:
    return lit(to_utc(timestamp))


def to_business_date(timestamp: datetime) -> date:
    return to_utc(timestamp).date()


def daily_run_id(job_name: str, as_of: datetime) -> str:
    """Build a run ID from the job name and business date, for work that must run once a day."""
    return f"{job_name}/{to_business_date(as_of)}"


def start_of_day(day: date) -> Column:
    return timestamp_lit(datetime.combine(day, time.min))


def is_on_day(timestamp_col: str, day: date) -> Column:
    """Check whether a timestamp falls on ``day``, using a range for Parquet predicate pushdown."""
    column = col(timestamp_col)
    return (column >= start_of_day(day)) & (
        column < start_of_day(day + timedelta(days=1))
    )


def is_in_year(date_col: str, year: int) -> Column:
    """Check whether a date falls in ``year``, using a range for Parquet predicate pushdown."""
    return col(date_col).between(date(year, 1, 1), date(year, 12, 31))


def start_of_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(timestamp), "month")


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def full_years_between(start: Column, end: Column) -> Column:
    """Return the number of full years between two dates, negative if ``end`` precedes ``start``.

    Unlike ``months_between``, this does not count 29 February to 28 February as a year.
    """

    def to_yyyymmdd(day: Column) -> Column:
        return F.year(day).cast("bigint") * 10_000 + month(day) * 100 + dayofmonth(day)

    return ((to_yyyymmdd(end) - to_yyyymmdd(start)) / 10_000).cast("int")
