"""Time-zone independent calendar buckets.

Buckets are computed from epoch seconds, so they are UTC whatever the Spark
session's time zone is.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole seconds; NULL when either is NULL."""
    return F.unix_seconds(end) - F.unix_seconds(start)


# Rows without a time sort before all others.
NO_TIME = -(2**63)


def time_key(time_col: str = "eventTime") -> Column:
    """Microseconds since the epoch, with NULL times first."""
    return F.coalesce(F.unix_micros(F.col(time_col)), F.lit(NO_TIME))


def week_key(time_col: str = "eventTime") -> Column:
    """Number of the week since the epoch, with NULL times in a week before all others."""
    return F.floor(F.coalesce(F.unix_seconds(F.col(time_col)) / (7 * 86400), F.lit(NO_TIME)))


def hour_key(time_col: str = "eventTime") -> Column:
    """Number of the UTC hour, with NULL times in an hour before all others."""
    return F.floor(F.coalesce(F.unix_seconds(F.col(time_col)) / 3600, F.lit(NO_TIME)))
