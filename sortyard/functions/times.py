"""Date and time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS


def period_number(instant: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and ``instant``."""
    return F.floor(F.unix_seconds(instant) / period_seconds)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of ``instant``."""
    return F.date_from_unix_date(period_number(instant, DAY_SECONDS).cast("int"))
