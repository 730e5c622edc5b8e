"""Restore archive tables to their source file formats as input for batch and streaming jobs.

Every row is restored exactly once and unchanged.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.keys import hash_bucket
from logweir.functions.text import escape_bom, is_full_match
from logweir.sources import files
from logweir.sources.archive import TABLES, read_table
from logweir.sources.landing import LandingZone
from logweir.sources.lookup import write_csv
from logweir.sources.scratch import temporary_folder
from logweir.sources.table import PartitionedTable

NUM_BATCHES = 3


@dataclass(frozen=True)
class StagedBatches:
    """Files or directories staged for `inbox`. Each batch in `waiting` maps target names to source paths."""

    spark: SparkSession
    inbox: str
    waiting: list[dict[str, str]]

    def deliver(self, batch_id: int) -> None:
        """Move one batch into `inbox`. If a target directory already exists, add the new part files to it."""
        files.make_folder(self.spark, self.inbox)
        for name, source in self.waiting[batch_id].items():
            target = f"{self.inbox}/{name}"
            if files.exists(self.spark, target):
                for part in files.list_names(self.spark, source):
                    files.move(
                        self.spark,
                        f"{source}/{part}",
                        f"{target}/part-{batch_id}-{part}",
                    )
            else:
                files.move(self.spark, source, target)

    def feed(self, start_stream: Callable[[], StreamingQuery]) -> None:
        """Deliver the batches in order, running a self-terminating streaming query to completion after each."""
        for batch_id in range(len(self.waiting)):
            self.deliver(batch_id)
            start_stream().awaitTermination()


@dataclass(frozen=True)
class Replay:
    """Restores archive tables under `folder`, using the layout of `Warehouse.under(folder)`."""

    spark: SparkSession
    archive: str
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.archive, name)

    def raw_log(self) -> str:
        """Write the raw log as text files, preserving the original bytes even if they are invalid UTF-8."""
        path = f"{self.folder}/raw"
        self.table("raw_log").select(
            escape_bom(F.col("value").cast("string"))
        ).write.text(path)
        return path

    def lookup(self) -> str:
        path = f"{self.folder}/lookup"
        write_csv(self.table("host_lookup"), path)
        return path

    def stage(self, name: str) -> str:
        """Write the `parsed` or `enriched` stage, partitioned by day, and return its path."""
        table = self._stage_table(name)
        table.append(self.table(f"{name}_requests"))
        return table.path

    def appended_stage(self, name: str) -> PartitionedTable:
        """Write the same rows as `stage` in several appends, each adding to every date partition."""
        table = self._stage_table(name)
        df = self.table(f"{name}_requests")
        for batch_id in range(NUM_BATCHES):
            table.append(
                df.filter(hash_bucket("timestamp", NUM_BATCHES) == batch_id),
                regroup=False,
            )
        return table

    def landing(self) -> str:
        batches = self.landing_deliveries(F.lit(0), count=1)
        batches.deliver(0)
        return batches.inbox

    def timed_landing(self) -> str:
        """Write the logs with response times to a second landing zone and return its path."""
        zone = LandingZone(self.spark, f"{self.folder}/timed_landing")
        zone.write(self.table("timed_lines"))
        return zone.path

    def landing_deliveries(
        self, batch_id_col: Column, count: int = NUM_BATCHES
    ) -> StagedBatches:
        """Stage the landing zone in batches, with `batch_id_col` giving each line's batch from 0 to `count - 1`.

        Each log is written as a directory of part files under its original name to avoid a single-task write.
        Logs whose names are not path-safe, and so cannot be daily logs, are grouped under `misnamed`.
        """
        staging_dir = f"{self.folder}/outbox/landing"
        is_safe_name = is_full_match("file_name", r"[A-Za-z0-9][\w.-]{0,99}")
        log_name = F.when(is_safe_name, F.col("file_name")).otherwise("misnamed")
        line = escape_bom(F.col("value")).alias("value")
        lines = self.table("landing_lines").select(
            line, batch_id_col.alias("delivery"), log_name.alias("log")
        )
        lines.write.partitionBy("delivery", "log").text(staging_dir)
        batches = [
            {
                entry.removeprefix("log="): f"{batch_dir}/{entry}"
                for entry in files.list_names(self.spark, batch_dir)
            }
            for batch_dir in (
                f"{staging_dir}/delivery={batch_id}" for batch_id in range(count)
            )
        ]
        return StagedBatches(self.spark, f"{self.folder}/landing", batches)

    def stage_deliveries(self, name: str) -> StagedBatches:
        """Split the `parsed` or `enriched` stage into out-of-order batches of unpartitioned Parquet files."""
        staging_dir = f"{self.folder}/outbox/{name}"
        df = self.table(f"{name}_requests")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / NUM_BATCHES)
        ).parquet(staging_dir)
        parts = files.list_names(self.spark, staging_dir)[::-1]
        batches = [
            {part: f"{staging_dir}/{part}" for part in parts[i::NUM_BATCHES]}
            for i in range(NUM_BATCHES)
        ]
        return StagedBatches(self.spark, f"{self.folder}/{name}", batches)

    def _stage_table(self, name: str) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.folder}/{name}", TABLES[f"{name}_requests"]
        )


@contextmanager
def replay(spark: SparkSession, archive: str) -> Iterator[Replay]:
    """Yield a `Replay` backed by a temporary directory that is deleted on exit."""
    with temporary_folder(spark) as temp_dir:
        yield Replay(spark, archive, temp_dir)
