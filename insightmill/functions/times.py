"""Truncation of timezone-naive timestamps.

`date_trunc` converts through the session time zone, which shifts timestamps that fall in a daylight
saving gap. These expressions avoid that conversion by staying in `timestamp_ntz`.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, make_dt_interval, minute, unix_date


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def hours_interval(hours: int) -> Column:
    """Return an interval of the given number of hours."""
    return expr(f"INTERVAL {hours:d} HOURS")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def epoch_minutes(timestamp: Column) -> Column:
    """Return the number of whole minutes since the Unix epoch."""
    return (
        unix_date(timestamp.cast("date")).cast("long") * 1440
        + hour(timestamp) * 60
        + minute(timestamp)
    )
