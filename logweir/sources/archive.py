"""Read from an archive: a directory of logs, stages and auxiliary tables stored as `<name>.parquet`.

A `Warehouse` root is also a valid archive. If `<name>.parquet` is missing, reads fall back to the warehouse's
logs, lookup, stages and ledgers, so queries can also run directly on job inputs and outputs.
"""

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir import schemas
from logweir.sources import files
from logweir.sources.days import is_in_dates
from logweir.sources.landing import (
    DAILY_FILE_TEMPLATE,
    LandingZone,
    scan_numbered_lines,
)
from logweir.sources.layout import Warehouse
from logweir.sources.lookup import load_lookup
from logweir.sources.stage import Stage, cleaned_stage, enriched_stage, parsed_stage

TABLES = {
    "raw_log": schemas.RAW_LOG_SCHEMA,
    "landing_lines": schemas.LANDING_LINES_SCHEMA,
    "timed_lines": schemas.TIMED_LINES,
    "parsed_requests": schemas.PARSED_SCHEMA,
    "enriched_requests": schemas.ENRICHED_SCHEMA,
    "host_lookup": schemas.HOSTNAME_LOOKUP,
    "host_updates": schemas.HOSTNAME_UPDATES,
    "bot_labels": schemas.BOT_LABELS,
    "ip_blocks": schemas.IP_BLOCKS,
    "erasure_requests": schemas.ERASURE_REQUESTS,
    "run_ledger": schemas.LEDGER_SCHEMA,
}


def get_table_path(spark: SparkSession, archive: str, name: str) -> str:
    """Return the path of a table's Parquet data."""
    warehouse = Warehouse.under(archive)
    stage_paths = {
        "parsed_requests": warehouse.parsed,
        "enriched_requests": warehouse.enriched,
    }
    for path in (f"{archive}/{name}.parquet", stage_paths.get(name)):
        if path and files.exists(spark, path):
            return path
    raise FileNotFoundError(f"table {name} not found in {archive}")


def read_table(
    spark: SparkSession, archive: str, name: str, days: Collection[date] | None = None
) -> DataFrame:
    """Read one of `TABLES` or its fallback source. Tables with a `log_date` can be filtered to `days`."""
    if name in _FALLBACK_READERS and not files.exists(
        spark, f"{archive}/{name}.parquet"
    ):
        return _FALLBACK_READERS[name](spark, Warehouse.under(archive), days)
    df = spark.read.schema(TABLES[name]).parquet(get_table_path(spark, archive, name))
    return df if days is None else df.filter(is_in_dates("log_date", days))


def find_cleaned_stage(spark: SparkSession, archive: str) -> Stage | None:
    """Return the archive's cleaned stage, or None if it does not exist."""
    path = Warehouse.under(archive).cleaned
    return cleaned_stage(spark, path) if files.exists(spark, path) else None


def read_ledger_entries(spark: SparkSession, paths: Warehouse) -> DataFrame:
    """Return the union of all jobs' ledger entries."""
    return reduce(
        DataFrame.unionByName, [ledger.entries() for ledger in paths.ledgers(spark)]
    )


def _read_landing_lines(
    spark: SparkSession, paths: Warehouse, days: Collection[date] | None
) -> DataFrame:
    """Read the landing zone as `landing_lines`. Files do not identify their loads, so `load_no` is always 1."""
    file_name = F.format_string(
        DAILY_FILE_TEMPLATE.format("%s"), F.col("log_date").cast("string")
    ).alias("file_name")
    return (
        LandingZone(spark, paths.landing)
        .read(days)
        .select(file_name, F.lit(1).alias("load_no"), "value")
    )


def _read_timed_lines(
    spark: SparkSession, paths: Warehouse, days: Collection[date] | None
) -> DataFrame:
    """Read the landing zone as `timed_lines`, since any line may have a response time. The server is unknown."""
    return (
        LandingZone(spark, paths.landing)
        .read(days)
        .select("log_date", F.lit("").alias("server"), "value")
    )


_FALLBACK_READERS = {
    "raw_log": lambda spark, paths, _: scan_numbered_lines(spark, paths.raw),
    "landing_lines": _read_landing_lines,
    "timed_lines": _read_timed_lines,
    "parsed_requests": lambda spark, paths, days: parsed_stage(
        spark, paths.parsed
    ).read(days),
    "enriched_requests": lambda spark, paths, days: enriched_stage(
        spark, paths.enriched
    ).read(days),
    "host_lookup": lambda spark, paths, _: load_lookup(spark, paths.lookup).rows,
    "run_ledger": lambda spark, paths, _: read_ledger_entries(spark, paths),
}
