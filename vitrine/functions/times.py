"""UTC date and time functions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(instant) / 3600) * 3600)


def utc_day(instant: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))
