"""Data-skipping filters that prune stored files outside the time ranges of a small batch of new rows."""

import math
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_RANGES = 64


def build_range_filter(
    df: DataFrame, column: str, period: Column, margin: int = 0
) -> Column:
    """Build a predicate from a few ranges that cover every value of `column` in `df`, padded by `margin`.

    Each `period`, such as a minute, yields one range; adjacent ranges are merged if there are more than `_MAX_RANGES`.
    Spark checks the predicate against Parquet file and page statistics before reading the data.
    """
    value = F.col(column)
    low, high = (value - margin, value + margin) if margin else (value, value)
    period_bounds = (
        df.filter(value.isNotNull()).groupBy(period).agg(F.min(low), F.max(high))
    )
    ranges = sorted(row[1:] for row in period_bounds.collect())
    conditions = [value.isNull()]
    for batch in batched(ranges, math.ceil(len(ranges) / _MAX_RANGES) or 1):
        conditions.append(value.between(batch[0][0], max(end for _, end in batch)))
    while len(conditions) > 1:
        conditions = [*conditions[2:], conditions[0] | conditions[1]]
    return conditions[0]
