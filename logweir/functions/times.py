"""Column expressions for dates and timestamps.

Timestamps are represented as integer Unix epoch seconds, which keeps arithmetic cheap and results
independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.functions import ColumnOrName
from logweir.functions.text import empty_as_null, is_full_match

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Date and timestamp formats used by the combined log format.
DATE_TOKEN_PATTERN = r"\[(\d{2}/[A-Z][a-z]{2}/\d{4})"
DATE_FORMAT = "dd/MMM/yyyy"
TIMESTAMP_PATTERN = r"\d{2}/[A-Z][a-z]{2}/(?!0000)\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}"
TIMESTAMP_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def extract_date_token(line: ColumnOrName) -> Column:
    """Extract the first `dd/Mon/yyyy` that follows a `[` anywhere in a line, or null if absent."""
    return empty_as_null(F.regexp_extract(line, DATE_TOKEN_PATTERN, 1))


def written_day(line: ColumnOrName) -> Column:
    """Parse a line's first date token, ignoring the time and UTC offset. Return null for invalid dates."""
    # Spark accepts year 0 but the civil calendar has none, so strip that year to make parsing fail.
    return F.try_to_date(
        F.replace(extract_date_token(line), F.lit("/0000")), DATE_FORMAT
    )


def epoch_second(timestamp: ColumnOrName) -> Column:
    """The instant of a log timestamp such as `05/Mar/2024:01:00:00 +0330`, or null if it is not valid."""
    parsed = F.try_to_timestamp(timestamp, F.lit(TIMESTAMP_FORMAT))
    return F.when(is_full_match(timestamp, TIMESTAMP_PATTERN), F.unix_seconds(parsed))


def to_time_slot(epoch_seconds: Column, slot_seconds: int) -> Column:
    """Return the index of the UTC-aligned time slot of length `slot_seconds` that contains `epoch_seconds`."""
    return F.floor(epoch_seconds / slot_seconds)


def slot_start(slot: Column, slot_seconds: int) -> Column:
    """Return the start timestamp of a time slot."""
    return F.timestamp_seconds(slot * slot_seconds)


def utc_date(epoch_seconds: Column) -> Column:
    return F.date_from_unix_date(to_time_slot(epoch_seconds, DAY))


def partition_day(epoch_seconds: Column) -> Column:
    """Return `utc_date` clamped to years 1 to 9999, as a UTC offset can push an outlier out of Python's date range."""
    return F.least(
        F.greatest(utc_date(epoch_seconds), F.expr("DATE'0001-01-01'")),
        F.expr("DATE'9999-12-31'"),
    )


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before `day`."""
    return F.trunc(day, "week")
