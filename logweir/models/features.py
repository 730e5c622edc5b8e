"""Aggregations for client behaviour features. All combine map-side, so hot keys do not cause skew."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.functions import ColumnOrName


def share_where(condition: Column) -> Column:
    """Return the fraction of a group's rows that satisfy `condition`."""
    return F.count_if(condition) / F.count("*")


def approx_distinct_count(column: ColumnOrName) -> Column:
    """Estimate the distinct count with about 10% relative error, using about 100 bytes of state per group."""
    return F.approx_count_distinct(column, 0.1)


def timestamp_minute_prefix() -> Column:
    """Truncate the raw timestamp string to the minute. Distinguishes minutes far more cheaply than parsing."""
    return F.substring_index("timestamp", ":", 3)


def timestamp_hour_prefix() -> Column:
    return F.substring_index("timestamp", ":", 2)
