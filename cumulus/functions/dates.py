"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_NAME = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\.csv$"
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def is_report_file(file_name: Column) -> Column:
    """Report files are the names ending in '.csv' (case-sensitive)."""
    return file_name.endswith(".csv")


def report_date(file_name: Column) -> Column:
    """The date named by 'MM-DD-YYYY.csv'; NULL for other names or impossible dates."""
    return F.when(
        file_name.rlike(REPORT_NAME),
        F.try_to_date(F.substring(file_name, 1, 10), "MM-dd-yyyy"),
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Instant truncated to the whole UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def utc_midnight_micros(d: Column) -> Column:
    """Microseconds since the epoch of a date's 00:00 UTC."""
    return F.unix_date(d).cast("bigint") * MICROS_PER_DAY


def week_start(d: Column) -> Column:
    """Monday on or before the date."""
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)
