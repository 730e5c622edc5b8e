"""Compact the small files that frequent appends leave in a table."""

import logging
import math
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from logweir.sources.days import create_dates_df, dealt_by_day
from logweir.sources.sizes import list_data_files
from logweir.sources.table import PartitionedTable

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20


def run_compaction(
    table: PartitionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact files smaller than half the target size in each partition that has more than one.

    Row contents and all other files are unchanged. Compacted files can compress well enough for a partition
    to qualify again, so compaction repeats until none does and a rerun is a no-op. Tables used as a
    streaming source are rejected.

    Returns `total_records`, `files_before` and `files_after` for every day.
    """
    table.recover()
    stats_before = stats_after = _get_file_stats_by_day(table, target_bytes)
    fragmented = [stats for stats in stats_before.values() if len(stats.small) > 1]
    while fragmented:
        target_counts = {
            stats.log_date: math.ceil(stats.small_bytes / target_bytes)
            for stats in fragmented
        }
        small_files = {stats.log_date: stats.small for stats in fragmented}
        log.info(
            "compact: merging %d files into %d",
            sum(map(len, small_files.values())),
            sum(target_counts.values()),
        )
        layout = partial(
            dealt_by_day, tasks=target_counts, by=F.monotonically_increasing_id()
        )
        table.with_stored_columns(target_counts).rewrite(
            target_counts, lambda df: df, layout=layout, only_files=small_files
        )
        stats_after = _get_file_stats_by_day(table, target_bytes)
        compacted = [
            stats_after[stats.log_date]
            for stats in fragmented
            if stats_after[stats.log_date].files < stats.files
        ]
        fragmented = [stats for stats in compacted if len(stats.small) > 1]
    files_before, files_after = (
        {day: stats.files for day, stats in by_day.items()}
        for by_day in (stats_before, stats_after)
    )
    row_counts = table.row_counts(stats_after)
    return create_dates_df(
        table.spark,
        stats_after,
        total_records=row_counts,
        files_before=files_before,
        files_after=files_after,
    )


def _get_file_stats_by_day(
    table: PartitionedTable, target_bytes: int
) -> dict[date, Row]:
    """Return each day's file count (`files`), small file names (`small`) and their total size (`small_bytes`)."""
    is_small = F.col("bytes") < target_bytes / 2
    stats_df = (
        list_data_files(table.spark, table.path)
        .groupBy("log_date")
        .agg(
            F.count("*").alias("files"),
            F.collect_list(F.when(is_small, F.col("name"))).alias("small"),
            F.sum(F.when(is_small, F.col("bytes"))).alias("small_bytes"),
        )
    )
    return {stats.log_date: stats for stats in stats_df.collect()}
