"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOCAL_ISO_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"


def parse_local_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.ffffff]`` as ``timestamp_ntz``; return null for other formats and invalid dates."""
    return F.when(text.rlike(_LOCAL_ISO_TIME), text.try_cast("timestamp_ntz"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(F.floor(F.unix_seconds(timestamp) / 3_600), F.lit(24)).cast("int")


def utc_hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3_600) * 3_600)
