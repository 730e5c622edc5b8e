"""Sessionization: a visitor's session ends when they are inactive for longer than the session gap.

A visitor's requests within one gap-length time slot always share a session, so they are aggregated
map-side into one partial session per visitor and slot. Only partial sessions are sorted: with the
default gap, at most 48 per day even for the busiest crawler.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.keys import sortable_key
from logweir.functions.times import MINUTE, to_time_slot
from logweir.operators.timeline import with_epoch_second

VISITOR_KEY = ("ip", "user_agent")
SESSION_GAP = 30 * MINUTE


def build_partial_sessions(
    requests: DataFrame, *extra: Column, gap: int = SESSION_GAP
) -> DataFrame:
    """Compute `started_at`, `ended_at`, `requests` and any `extra` aggregates per visitor and time slot."""
    slotted = with_epoch_second(requests).withColumn(
        "slot", to_time_slot(F.col("second"), gap)
    )
    group_key = sortable_key(*VISITOR_KEY, "slot")
    partial_sessions = slotted.groupBy(*group_key).agg(
        F.timestamp_seconds(F.min("second")).alias("started_at"),
        F.timestamp_seconds(F.max("second")).alias("ended_at"),
        F.count("*").alias("requests"),
        *extra,
    )
    return partial_sessions.select(
        *VISITOR_KEY, *partial_sessions.columns[len(group_key) :]
    )


def join_fragments(
    fragments: DataFrame, *extra: Column, gap: int = SESSION_GAP
) -> DataFrame:
    """Merge partial sessions that overlap or are at most `gap` seconds apart. Complete sessions are also valid input."""
    visitor_window = Window.partitionBy(*VISITOR_KEY).orderBy("started_at")
    max_previous_end = F.max(F.unix_seconds("ended_at")).over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = fragments.withColumn(
        "after_silence", F.unix_seconds("started_at") - max_previous_end > gap
    )
    numbered = flagged.withColumn(
        "session", F.count_if("after_silence").over(visitor_window)
    )
    sessions = numbered.groupBy(*VISITOR_KEY, "session").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("requests").alias("requests"),
        *extra,
    )
    return sessions.drop("session")
