"""Exact order statistics for groups of any size."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Position = Callable[[Column], Column]

# Values below 2^40 fall into at most 2^20 bands of at most 2^20 distinct values each.
_BAND_BITS = 20


def nearest_rank(percent: int) -> Position:
    """Return a function mapping group size `n` to the nearest-rank position, `ceil(n * percent / 100)`."""
    return lambda n: F.ceil(n * percent / 100)


def get_values_at_ranks(
    histogram: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    **positions: Position
) -> DataFrame:
    """Return each group's values at the given 1-based positions in ascending order.

    `histogram` has one row per group and integer `value`, with its frequency in `weight`; null values
    are ignored. Each position is a function of the group size, and its keyword names the output column.

    Spark's `percentile` collects a group's values in one task. To avoid that, this counts values per
    band (value range) to locate each position, then sorts only the bands that contain one.
    """
    banded = histogram.filter(F.col(value).isNotNull()).withColumn(
        "_band", F.shiftright(value, _BAND_BITS)
    )
    group_window = Window.partitionBy(*keys)
    band_counts = (
        banded.groupBy(*keys, "_band")
        .agg(F.sum(weight).alias("_in_band"))
        .withColumn(
            "_below",
            F.sum("_in_band").over(group_window.orderBy("_band")) - F.col("_in_band"),
        )
        .withColumn("_size", F.sum("_in_band").over(group_window))
    )
    offsets = {
        name: position(F.col("_size")) - F.col("_below")
        for name, position in positions.items()
    }
    target_bands = band_counts.filter(
        reduce(
            or_, [offset.between(1, F.col("_in_band")) for offset in offsets.values()]
        )
    )

    cumulative_weight = F.sum(weight).over(
        Window.partitionBy(*keys, "_band").orderBy(value)
    )
    cumulative_histogram = banded.join(target_bands, [*keys, "_band"]).withColumn(
        "_reached", cumulative_weight
    )
    return cumulative_histogram.groupBy(*keys).agg(
        *[
            F.min(F.when(F.col("_reached") >= offset, F.col(value))).alias(name)
            for name, offset in offsets.items()
        ]
    )
