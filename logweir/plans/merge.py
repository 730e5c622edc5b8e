"""Merge late-arriving or redelivered lines into a cleaned table without reprocessing their partitions."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.times import epoch_second
from logweir.operators.clean import REQUEST_KEY, dedup_requests, is_valid_request
from logweir.operators.enrich import join_cleaned_hostname
from logweir.operators.joins import null_safe_anti_join, prefilter_by_keys
from logweir.operators.parse import parse_requests
from logweir.operators.spans import build_range_filter
from logweir.schemas import MERGED_SCHEMA
from logweir.sources.days import collect_distinct_dates
from logweir.sources.lookup import Lookup
from logweir.sources.scratch import stored, temporary_folder
from logweir.sources.table import PartitionedTable

_MINUTE_PREFIX_LENGTH = len("dd/Mon/yyyy:HH:mm")


def build_cleaned_requests(lines: DataFrame, lookup: Lookup) -> DataFrame:
    """Parse, clean and enrich log lines (`value`, `log_date`)."""
    requests = dedup_requests(
        parse_requests(lines.select("value", "log_date")).filter(is_valid_request())
    )
    return join_cleaned_hostname(requests, lookup.rows, lookup.size)


def find_duplicate_candidates(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return existing requests that may share a timestamp with an incoming one, skipping files for other minutes."""
    minute_start = epoch_second(
        F.concat(F.substring("timestamp", 1, _MINUTE_PREFIX_LENGTH), F.lit(":00 +0000"))
    )
    timestamps = incoming.select("timestamp").distinct()
    return prefilter_by_keys(
        existing.filter(build_range_filter(timestamps, "timestamp", minute_start)),
        timestamps,
        ["timestamp"],
    )


def insert_new_requests(
    table: PartitionedTable, cleaned: DataFrame, days: Collection[date]
) -> None:
    """Append the cleaned requests whose key is not yet in the table. All requests must fall within `days`.

    Existing files are unchanged, and a retry after a partial write inserts only the missing rows. Files are
    sorted by timestamp, so a small load reads and shuffles little data regardless of partition size.
    Keys are unique on both sides, so the join cannot be skewed.
    """
    table.recover()
    with temporary_folder(table.spark) as temp_dir:
        cleaned = stored(cleaned, f"{temp_dir}/new")
        duplicate_candidates = find_duplicate_candidates(table.read(days), cleaned)
        table.append(
            null_safe_anti_join(cleaned, duplicate_candidates, REQUEST_KEY),
            ordered_by="timestamp",
        )


def get_merged_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of cleaned requests, where `load_no` identifies the load that inserted each row."""
    return PartitionedTable(spark, path, MERGED_SCHEMA)


def merge_load(
    table: PartitionedTable, lines: DataFrame, lookup: Lookup, load_no: int
) -> None:
    """Parse, enrich and clean one load of lines (`value`, `log_date`), and insert its new requests."""
    insert_new_requests(
        table,
        build_cleaned_requests(lines, lookup).withColumn("load_no", F.lit(load_no)),
        collect_distinct_dates(lines),
    )
