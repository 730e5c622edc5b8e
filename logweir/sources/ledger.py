"""Persistent run ledger that tracks which days a job has finished.

A partition directory does not indicate success: a failed write can leave one behind, and an empty day has
none. Each job therefore appends `started`, then `done` or `failed`, to a small table alongside its output.
A `done` entry also records the input version; if the input changes, the day becomes stale.
Expiry is permanent: an expired day is never pending or stale, even if its input changes.
"""

import logging
import time
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from datetime import date
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from logweir.operators.progress import get_day_states
from logweir.schemas import LEDGER_SCHEMA
from logweir.sources import files
from logweir.sources.table import get_metadata_path

log = logging.getLogger(__name__)


class DaySelection(NamedTuple):
    """The days a job processes: unfinished, stale or listed in `force`, limited by the optional `before` cutoff.

    Set `before` to today to skip a log that is still being written. The parse job rechecks a
    finished day's log for late-arriving data only if `late_lines` is set.
    """

    force: Collection[date] = ()
    before: date | None = None
    late_lines: bool = False


PENDING_DAYS = DaySelection()


class _DayState(NamedTuple):
    finished: bool
    last_microsecond: int
    row_count: int | None
    made_from: str | None


class Ledger:
    """The run ledger for one stage. State is cached on first read, so create a new instance for each run."""

    def __init__(self, spark: SparkSession, output: str, stage: str):
        self.spark = spark
        self.path = get_metadata_path(output, "ledger")
        self.stage = stage
        self._expiry_notes = get_metadata_path(output, "expired")

    def entries(self) -> DataFrame:
        paths = [self.path] if files.exists(self.spark, self.path) else []
        return (
            self.spark.read.schema(LEDGER_SCHEMA)
            .parquet(*paths)
            .where(F.col("stage") == self.stage)
        )

    def attempted_days(self) -> set[date]:
        return set(self._states)

    def finished_days(self) -> set[date]:
        return {day for day, state in self._states.items() if state.finished}

    def expired_days(self) -> set[date]:
        return set(
            map(date.fromisoformat, files.list_names(self.spark, self._expiry_notes))
        )

    def expire(self, days: Collection[date]) -> None:
        """Expire days for all readers and writers of this output. Each day's marker file takes effect immediately."""
        for day in sorted(set(days) - self.expired_days()):
            files.write_note(self.spark, f"{self._expiry_notes}/{day}")

    def row_counts(self) -> dict[date, int]:
        """Return the row count of each finished day, where recorded."""
        return {
            day: state.row_count
            for day, state in self._states.items()
            if state.row_count is not None
        }

    def last_microsecond(self, day: date) -> int | None:
        return self._states[day].last_microsecond if day in self._states else None

    def made_from(self) -> dict[date, str]:
        """Return the input version of each finished day, where recorded."""
        return {
            day: state.made_from
            for day, state in self._states.items()
            if state.made_from
        }

    def stale_days(self, versions: Mapping[date, str]) -> set[date]:
        """Return the unexpired days whose recorded input version differs from the one in `versions`."""
        recorded_versions = self.made_from()
        changed_days = {
            day
            for day, version in versions.items()
            if recorded_versions.get(day, version) != version
        }
        return changed_days - self.expired_days()

    def pending(
        self,
        available_days: Iterable[date],
        selection: DaySelection = PENDING_DAYS,
        versions: Mapping[date, str] | None = None,
    ) -> list[date]:
        """Return the available days that need processing, including stale days if input `versions` are given."""
        skipped_days = (
            self.finished_days().difference(
                selection.force, self.stale_days(versions or {})
            )
            | self.expired_days()
        )
        return sorted(
            day
            for day in set(available_days) - skipped_days
            if selection.before is None or day < selection.before
        )

    def announce_change(self, days: Collection[date]) -> None:
        """Invalidate the downstream outputs of these complete days. Call before modifying the days in place."""
        self.record("done", days, made_from=self.made_from())

    def attempt(
        self,
        days: Collection[date],
        write_fn: Callable[[], dict[date, int]],
        made_from: Mapping[date, str] | None = None,
    ) -> dict[date, int]:
        """Run `write_fn`, which writes the days and returns their row counts, and record the outcome."""
        if not days:
            return {}
        self.record("started", days)
        try:
            row_counts = write_fn()
        except Exception:
            self.record("failed", days)
            raise
        self.record("done", days, row_counts, made_from)
        log.info(
            "%s: finished %d days with %d rows",
            self.stage,
            len(days),
            sum(row_counts.values()),
        )
        return row_counts

    def record(
        self,
        outcome: str,
        days: Collection[date],
        row_counts: Mapping[date, int] | None = None,
        made_from: Mapping[date, str] | None = None,
    ) -> None:
        """Append one entry per day. Each day's timestamps strictly increase, even if the clock moves backwards.

        The file is written from the driver, so a failure can be recorded even after all executors are lost.
        """
        if not days:
            return
        now, states = time.time_ns() // 1000, {}
        for day in days:
            timestamp = max(now, (self.last_microsecond(day) or 0) + 1)
            states[day] = _DayState(
                outcome == "done",
                timestamp,
                (row_counts or {}).get(day),
                (made_from or {}).get(day),
            )
        entries = [
            dict(zip(LEDGER_SCHEMA.names, (self.stage, day, outcome, *state[1:])))
            for day, state in states.items()
        ]
        buffer = pa.BufferOutputStream()
        pq.write_table(
            pa.Table.from_pylist(entries, to_arrow_schema(LEDGER_SCHEMA)), buffer
        )
        files.write_note(
            self.spark,
            f"{self.path}/{now}-{uuid.uuid4().hex}.parquet",
            buffer.getvalue().to_pybytes(),
        )
        self._states.update(states)

    @cached_property
    def _states(self) -> dict[date, _DayState]:
        if not files.exists(self.spark, self.path):
            return {}
        # There are only a few entries per day, so coalesce to one partition to avoid a shuffle.
        details = F.max_by(F.struct("row_count", "made_from"), "recorded_at").alias(
            "details"
        )
        states_df = get_day_states(self.entries().coalesce(1), details)
        states_df = states_df.select(
            "log_date", "finished", F.unix_micros("last_attempt_at"), "details.*"
        )
        return {day: _DayState(*state) for day, *state in states_df.collect()}
