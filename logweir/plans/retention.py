"""Retention policy: roll up a stage's old partitions into totals per path and status, with no client identifiers."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.numbers import total
from logweir.functions.responses import response_bytes
from logweir.functions.urls import url_path
from logweir.schemas import PATH_TOTALS_SCHEMA
from logweir.sources.files import get_metadata_path
from logweir.sources.stage import Stage
from logweir.sources.table import PartitionedTable

log = logging.getLogger(__name__)


class ExpiryRun(NamedTuple):
    """The days expired by this run, and all expired partition folders still awaiting deletion."""

    days: list[date]
    folders_to_delete: list[str]


def run_expiry(stage: Stage, as_of: date, keep_days: int) -> ExpiryRun:
    """Expire completed days that are more than `keep_days` before `as_of`. No other partitions are read.

    Rollups are written first and become visible only once the ledger marks the day expired, so every day is in
    exactly one tier even after a failure. No job reads or rebuilds an expired day in this stage, and its downstream
    outputs are unchanged. Requests that arrive after expiry are not counted.

    The detail rows are not deleted. Every run returns their folders until the owner deletes them.
    """
    if keep_days < 0:
        raise ValueError("the days to keep cannot be negative")
    stage.table.recover()
    days = [day for day in stage.complete_days() if (as_of - day).days > keep_days]
    if days:
        _get_rollup_table(stage).replace(
            compute_path_totals(stage.table.read(days)), days
        )
        stage.ledger.expire(days)
    folders = stage.table.folders(stage.ledger.expired_days())
    log.info(
        "expire: %d days expired; %d folders wait to be deleted",
        len(days),
        len(folders),
    )
    return ExpiryRun(days, folders)


def get_traffic_history(stage: Stage) -> DataFrame:
    """Return `compute_path_totals` output for every day. `tier` is `rollup` for expired days, otherwise `detail`."""
    expired = (
        _get_rollup_table(stage)
        .read(stage.ledger.expired_days())
        .withColumn("tier", F.lit("rollup"))
    )
    current = compute_path_totals(stage.read()).withColumn("tier", F.lit("detail"))
    return expired.unionByName(current).select(
        "log_date", "path", "status_code", "tier", "requests", "bytes"
    )


def compute_path_totals(requests: DataFrame) -> DataFrame:
    """Aggregate `requests` (duplicates included) and `bytes` by day, `path` and status. Non-numeric sizes count as 0."""
    grouped = requests.groupBy("log_date", url_path("url").alias("path"), "status_code")
    return grouped.agg(
        F.count("*").alias("requests"), total(response_bytes()).alias("bytes")
    )


def _get_rollup_table(stage: Stage) -> PartitionedTable:
    return PartitionedTable(
        stage.table.spark,
        get_metadata_path(stage.table.path, "rollup"),
        PATH_TOTALS_SCHEMA,
    )
