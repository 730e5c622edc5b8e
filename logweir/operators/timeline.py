"""Skew-resistant window operations that never put all of a key's rows in one task.

A plain window processes each key in a single task, even a crawler with a third of the traffic. These operators
split each key's history into slices, compute within each slice, and exchange only boundary rows between slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logweir.functions import ColumnOrName
from logweir.functions.keys import sortable_key
from logweir.functions.times import epoch_second, to_time_slot
from logweir.operators.reuse import with_column_no_pushdown

# Bits of the 64-bit position handled by each level of `running_max`. The top level takes the
# remaining 23, so no window partition exceeds 2^23 rows regardless of how positions are distributed.
_LEVEL_BITS = (18, 23)


def with_epoch_second(requests: DataFrame) -> DataFrame:
    """Add `second`, the timestamp in epoch seconds, and drop requests with an invalid timestamp."""
    return with_column_no_pushdown(
        requests, "second", epoch_second("timestamp")
    ).filter(F.col("second").isNotNull())


def count_by_timestamp(requests: DataFrame, *keys: Column) -> DataFrame:
    """Return the `count` of requests per valid timestamp (with its epoch `second`) and `keys`.

    A busy site logs many requests per second, so aggregating the raw strings first avoids most of the parsing.
    """
    return with_epoch_second(requests.groupBy("timestamp", *keys).count())


def calendar_window(period: ColumnOrName) -> WindowSpec:
    """Return an unpartitioned, ordered window for a series with one row per calendar period.

    Use only for series whose length depends on the date range and not on traffic volume. The finest
    granularity used here, five-minute slots, has 105,120 rows per year.
    """
    return Window.orderBy(period)


def with_adjacent_events(
    events: DataFrame,
    keys: Sequence[str],
    detail_cols: Sequence[str],
    slice_seconds: int,
) -> DataFrame:
    """Add `previous` and `next`: the adjacent events of the same key, as structs of `second` and `detail_cols`.

    Events are ordered by `second`, then `detail_cols`, and must be unique on those columns within a key. Lag and
    lead are computed within time slices; only each slice's first and last events are resolved across slices.
    """
    order_by = ["second", *detail_cols]
    event = F.struct(*order_by)
    slice_window = Window.partitionBy(
        *sortable_key(*keys, to_time_slot(F.col("second"), slice_seconds))
    ).orderBy(*order_by)
    linked = events.withColumns(
        {
            "previous": F.lag(event).over(slice_window),
            "next": F.lead(event).over(slice_window),
        }
    )

    is_boundary = F.col("previous").isNull() | F.col("next").isNull()
    key_window = Window.partitionBy(*sortable_key(*keys)).orderBy(*order_by)
    boundary_events = linked.filter(is_boundary).withColumns(
        {
            "previous": F.coalesce("previous", F.lag(event).over(key_window)),
            "next": F.coalesce("next", F.lead(event).over(key_window)),
        }
    )
    return linked.filter(~is_boundary).unionByName(boundary_events)


def explode_overlapping_slices(
    events: DataFrame, slice_seconds: int, look_back: int, look_ahead: int = 0
) -> DataFrame:
    """Add `slice`, replicating each event into the adjacent slices whose window frames may include it.

    A window partitioned by key and `slice` can then range from `look_back` seconds before each row
    to `look_ahead` seconds after it. Filter on `own_slice` afterwards to drop the replicas.
    """
    first_slice, own_slice, last_slice = (
        to_time_slot(F.col("second") + offset, slice_seconds)
        for offset in (-look_ahead, 0, look_back)
    )
    sliced = events.withColumn("slice", F.explode(F.sequence(first_slice, last_slice)))
    return sliced.withColumn("own_slice", F.col("slice") == own_slice)


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`: the running maximum of `value_col` per key, ordered by the unique integer `position_col`.

    `df` is read three times, so it should be materialized or cheap to compute.
    """
    with_max = _with_preceding_max(df, keys, position_col, value_col, _LEVEL_BITS)
    return with_max.select(
        *df.columns, F.greatest("_max_before", value_col).alias(output_col)
    )


def _with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    level_bits: Sequence[int],
) -> DataFrame:
    """Add `_max_before`: the maximum over the preceding rows in the same block of positions and all earlier blocks."""
    preceding_window = Window.orderBy(position_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    if not level_bits:
        return df.withColumn(
            "_max_before", F.max(value_col).over(preceding_window.partitionBy(*keys))
        )

    block_col = f"_block{len(level_bits)}"
    with_block = df.withColumn(block_col, F.shiftright(position_col, level_bits[0]))
    block_maxima = with_block.groupBy(*keys, block_col).agg(
        F.max(value_col).alias(value_col)
    )
    preceding_maxima = _with_preceding_max(
        block_maxima, keys, block_col, value_col, level_bits[1:]
    ).select(*keys, block_col, "_max_before")
    max_in_block = F.max(value_col).over(preceding_window.partitionBy(*keys, block_col))
    return with_block.join(preceding_maxima, [*keys, block_col]).withColumn(
        "_max_before", F.greatest("_max_before", max_in_block)
    )
