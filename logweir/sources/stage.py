"""The parsed, enriched and cleaned stages. Each pairs a date-partitioned table with its job's ledger."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from logweir import schemas
from logweir.sources import files
from logweir.sources.days import collect_distinct_dates
from logweir.sources.ledger import Ledger
from logweir.sources.table import PartitionedTable


@dataclass(frozen=True)
class Stage:
    """A job's output table and ledger. Ledger state is cached, so create a new instance for each run."""

    table: PartitionedTable
    ledger: Ledger

    def complete_days(self, days: Collection[date] | None = None) -> list[date]:
        """Return the days that downstream jobs and queries can safely read, optionally limited to `days`.

        Includes finished days, even if empty, and days written without a ledger entry, such as
        streaming output. Excludes expired days and days whose last attempt or rewrite
        did not finish.
        """
        self._require()
        return [
            day
            for day in self._complete_among(self.table.partitions())
            if days is None or day in days
        ]

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the partitions returned by `complete_days`."""
        return self.table.read(self.complete_days(days))

    def row_counts(self) -> dict[date, int]:
        """Return the row count of each complete day, computing only the counts missing from the ledger."""
        self._require()
        recorded_counts = self.ledger.row_counts()
        days_to_count = (
            None
            if self.table.is_flat
            else set(self.complete_days()) - recorded_counts.keys()
        )
        counts = recorded_counts | self.table.row_counts(days_to_count)
        return {day: counts.get(day, 0) for day in self._complete_among(counts)}

    def versions(self, row_counts: Mapping[date, int] | None = None) -> dict[date, str]:
        """Return a version string per complete day that changes on overwrite or append, but not on compaction."""
        row_counts = self.row_counts() if row_counts is None else row_counts
        return {
            day: f"{count} rows, written at {self.ledger.last_microsecond(day)}"
            for day, count in row_counts.items()
        }

    def write_days(
        self,
        df: DataFrame,
        days: Collection[date],
        regroup: bool = True,
        made_from: Mapping[date, str] | None = None,
    ) -> dict[date, int]:
        """Overwrite the partitions for `days` with `df`, mark the days finished, and return their row counts.

        `made_from` holds each day's input version, which later runs use to detect stale days.
        """

        def overwrite_partitions() -> dict[date, int]:
            self.table.replace(df, days, regroup)
            return self.table.row_counts(days)

        self.table.create()
        self.table.require_replaceable(days)
        return self.ledger.attempt(days, overwrite_partitions, made_from)

    def expect_growth(self, df: DataFrame) -> None:
        """Invalidate the recorded row counts of any finished days in `df`. Call before a stream appends it."""
        if counted_days := self.ledger.row_counts().keys():
            self.ledger.announce_change(counted_days & set(collect_distinct_dates(df)))

    def _require(self) -> None:
        files.require_exists(
            self.table.spark, self.table.path, f"output of the {self.ledger.stage} job"
        )

    def _complete_among(self, stored_days: Collection[date]) -> list[date]:
        unrecorded_days = set(stored_days) - self.ledger.attempted_days()
        excluded_days = self.table.unsettled_partitions() | self.ledger.expired_days()
        return sorted((self.ledger.finished_days() | unrecorded_days) - excluded_days)


def parsed_stage(spark: SparkSession, path: str) -> Stage:
    return Stage(
        PartitionedTable(spark, path, schemas.PARSED_SCHEMA),
        Ledger(spark, path, "parse"),
    )


def open_timed_stage(spark: SparkSession, path: str) -> Stage:
    """Open the parsed stage with a `response_ms` column, which is null for files written without it."""
    return Stage(
        PartitionedTable(spark, path, schemas.TIMED_SCHEMA),
        Ledger(spark, path, "parse"),
    )


def enriched_stage(spark: SparkSession, path: str) -> Stage:
    return Stage(
        PartitionedTable(spark, path, schemas.ENRICHED_SCHEMA),
        Ledger(spark, path, "enrich"),
    )


def cleaned_stage(spark: SparkSession, path: str) -> Stage:
    return Stage(
        PartitionedTable(spark, path, schemas.CLEANED_SCHEMA),
        Ledger(spark, path, "clean"),
    )
