"""Date arithmetic on timezone-naive timestamps.

Many of Spark's time functions first convert a TIMESTAMP_NTZ to the session time zone, which shifts
times that fall into a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = date(1970, 1, 1)


def local_time(moment: date | datetime | None) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is interpreted as midnight on that day."""
    return F.lit(moment and moment.isoformat()).cast("timestamp_ntz")


def month_start(moment: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(moment), "month")


def week_start(moment: Column | str) -> Column:
    """Return the Monday on or before the given day."""
    return F.trunc(F.to_date(moment), "week")


def epoch_seconds(moment: Column) -> Column:
    """Return seconds since 1970-01-01 as an exact decimal with microsecond precision."""
    return (moment - local_time(_EPOCH)).cast("decimal(20,6)")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC."""
    return local_time(_EPOCH) + F.lit(timedelta(microseconds=1)) * F.unix_micros(
        timestamp
    )
