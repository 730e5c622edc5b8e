"""Per-day completion status of each stage, derived from its ledger entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_day_states(entries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return `last_attempt_at`, `finished` and any `extra_aggs` per `stage` and `log_date`.

    A day is finished if it has a `done` entry and no later entry.
    """
    last_attempt_at = F.max("recorded_at")
    last_done_at = F.max(F.when(F.col("outcome") == "done", F.col("recorded_at")))
    return entries.groupBy("stage", "log_date").agg(
        last_attempt_at.alias("last_attempt_at"),
        last_done_at.eqNullSafe(last_attempt_at).alias("finished"),
        *extra_aggs
    )


def pending_days(input_days: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the distinct unfinished `stage` and `log_date` pairs, with `last_attempt_at` (null if never attempted)."""
    days = input_days.select("stage", "log_date").distinct()
    states = days.join(get_day_states(entries), ["stage", "log_date"], "left")
    return states.filter(~F.col("finished").eqNullSafe(True)).drop("finished")
