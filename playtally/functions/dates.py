"""UTC date and time expressions. All are epoch-based, so the session time zone has no effect."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal. The datetime must be timezone-aware, or the value would vary by machine."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone")
    return F.lit(timestamp)


def time_bucket(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the timestamp's time bucket. ``bucket_size`` must be a whole number of seconds."""
    return F.floor(F.unix_seconds(timestamp) / bucket_size.total_seconds())


def is_within_interval(
    first: Column | str, second: Column | str, interval: timedelta
) -> Column:
    """Return whether two timestamps are at most ``interval`` apart, in any order; null if either is null."""
    return F.abs(F.unix_micros(second) - F.unix_micros(first)) <= interval // timedelta(
        microseconds=1
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def clean_date(text: Column | str) -> Column:
    """Parse a YYYY-MM-DD or DD/MM/YYYY string as a date. Return null for invalid dates and other formats."""
    iso_text = F.regexp_replace(text, r"\A(\d\d)/(\d\d)/(\d{4})\z", "$3-$2-$1")
    return F.regexp_substr(iso_text, F.lit(r"\A[1-9]\d{3}-\d\d-\d\d\z")).try_cast(
        "date"
    )
