"""CLI commands. Each function's parameters become its command-line arguments, and its docstring the help text."""

import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from logweir.models.bots import score_clients
from logweir.plans import stages, warehouse
from logweir.plans.adopt import run_import
from logweir.plans.compact import run_compaction
from logweir.plans.end_to_end import run_end_to_end
from logweir.plans.erase import run_erasure
from logweir.plans.footprint import compute_storage_footprint
from logweir.plans.lookup_store import LookupStore
from logweir.plans.merge import merge_load, get_merged_table
from logweir.plans.refresh import run_refresh
from logweir.plans.retention import run_expiry, get_traffic_history
from logweir.queries.catalog import QUERIES
from logweir.schemas import ERASURE_REQUESTS, HOSTNAME_UPDATES
from logweir.sources.landing import LandingZone
from logweir.sources.layout import Warehouse
from logweir.sources.ledger import DaySelection
from logweir.sources.lookup import load_lookup
from logweir.sources.stage import cleaned_stage, enriched_stage, parsed_stage
from logweir.streaming.errors import stream_error_windows, stream_failure_recovery
from logweir.streaming.reports import stream_reports
from logweir.streaming.running import StreamOptions
from logweir.streaming.stages import stream_clean, stream_enrich, stream_parse
from logweir.streaming.summaries import stream_daily_summary
from logweir.streaming.visitors import stream_client_registry, stream_sessions

STAGES = {"parsed": parsed_stage, "enriched": enriched_stage, "cleaned": cleaned_stage}
STREAMS = {
    "parse": stream_parse,
    "enrich": stream_enrich,
    "clean": stream_clean,
    "reports": stream_reports,
    "daily-summary": stream_daily_summary,
    "error-windows": stream_error_windows,
    "failure-recovery": stream_failure_recovery,
    "sessions": stream_sessions,
    "client-registry": stream_client_registry,
}

Days = Sequence[date]


def split(
    spark: SparkSession,
    source: str,
    landing: str,
    label: str | None = None,
    retry: bool = False,
    overwrite: bool = False,
) -> None:
    """Split a raw log by day and write it to the landing zone."""
    stages.run_split(
        spark, {label: source} if label else source, landing, overwrite, retry
    )


def parse(
    spark: SparkSession,
    landing: str,
    parsed: str,
    force: Days = (),
    before: date | None = None,
) -> None:
    """Parse the daily logs in the landing zone."""
    stages.run_parse(spark, landing, parsed, DaySelection(force, before))


def parse_timed(spark: SparkSession, landing: str, parsed: str) -> None:
    """Parse logs with response times from a separate landing zone into the parsed stage."""
    stages.run_parse_timed(spark, landing, parsed)


def enrich(
    spark: SparkSession,
    parsed: str,
    lookup: str,
    enriched: str,
    force: Days = (),
    before: date | None = None,
) -> None:
    """Enrich the parsed logs with hostnames."""
    stages.run_enrich(spark, parsed, lookup, enriched, DaySelection(force, before))


def clean(
    spark: SparkSession,
    enriched: str,
    cleaned: str,
    force: Days = (),
    before: date | None = None,
) -> DataFrame:
    """Validate and deduplicate the enriched logs, and show a daily audit of dropped rows."""
    return stages.run_clean(spark, enriched, cleaned, DaySelection(force, before)).audit


def report(
    spark: SparkSession,
    cleaned: str,
    reports: str,
    force: Days = (),
    before: date | None = None,
) -> None:
    """Write a JSON summary and the top hostnames for each day in the cleaned stage."""
    stages.run_report(spark, cleaned, reports, DaySelection(force, before))


def run(
    spark: SparkSession,
    root: str,
    lookup: str | None = None,
    before: date | None = None,
) -> None:
    """Parse, enrich, clean and report on every day that is incomplete or whose input has changed."""
    warehouse.run_pending(spark, Warehouse.under(root, lookup), before)


def end_to_end(spark: SparkSession, source: str, lookup: str, reports: str) -> None:
    """Build JSON summaries from a raw log without persisting the intermediate stages."""
    run_end_to_end(spark, source, lookup, reports)


def status(spark: SparkSession, root: str) -> DataFrame:
    """Show the processing status of each day, latest day first."""
    status_df = warehouse.get_day_status(spark, Warehouse.under(root))
    return status_df.orderBy("log_date", "recorded_at", ascending=[False, True])


def backfill(
    spark: SparkSession,
    root: str,
    force: Days = (),
    lookup: str | None = None,
    before: date | None = None,
) -> None:
    """Reprocess the forced days in every stage, or all stale days if none are given."""
    if force:
        warehouse.run_backfill(spark, Warehouse.under(root, lookup), force, before)
    else:
        run(spark, root, lookup, before)


def merge(
    spark: SparkSession, landing: str, lookup: str, table: str, load_no: int
) -> None:
    """Merge one load of daily logs into a cleaned table, inserting only new requests."""
    merge_load(
        get_merged_table(spark, table),
        LandingZone(spark, landing).read(),
        load_lookup(spark, lookup),
        load_no,
    )


def update_lookup(
    spark: SparkSession,
    store: str,
    publish: str,
    lookup: str | None = None,
    updates: str | None = None,
) -> None:
    """Merge a CSV lookup, resolver updates or both into the lookup store, and publish the current hostnames."""
    lookup_store = LookupStore(spark, store)
    if lookup:
        lookup_store.load(load_lookup(spark, lookup).rows)
    if updates:
        lookup_store.merge(spark.read.schema(HOSTNAME_UPDATES).parquet(updates))
    lookup_store.publish(publish)


def refresh(spark: SparkSession, enriched: str, lookup: str) -> None:
    """Refresh the hostnames of previously enriched days."""
    run_refresh(spark, enriched, lookup)


def erase(spark: SparkSession, root: str, requests: str) -> None:
    """Apply client data erasure requests to the landing zone, every stage and the reports."""
    run_erasure(
        spark,
        Warehouse.under(root),
        spark.read.schema(ERASURE_REQUESTS).parquet(requests),
    )


def expire(
    spark: SparkSession, stage: str, table: str, as_of: date, keep_days: int
) -> None:
    """Expire a stage's old days, retaining their aggregates, and print the directories that can now be deleted."""
    for folder in run_expiry(
        STAGES[stage](spark, table), as_of, keep_days
    ).folders_to_delete:
        print(folder)


def history(spark: SparkSession, stage: str, table: str) -> DataFrame:
    """Show a stage's request and byte totals by day, path and status, including expired days."""
    return get_traffic_history(STAGES[stage](spark, table))


def compact(spark: SparkSession, stage: str, table: str) -> DataFrame:
    """Compact a stage's small files."""
    return run_compaction(STAGES[stage](spark, table).table)


def adopt(spark: SparkSession, stage: str, datasets: str, table: str) -> None:
    """Import a stage stored as one dataset per day into a partitioned table."""
    run_import(datasets, STAGES[stage](spark, table))


def footprint(spark: SparkSession, root: str) -> DataFrame:
    """Show storage usage by day and stage, latest day first."""
    return compute_storage_footprint(spark, Warehouse.under(root)).orderBy(
        "log_date", "stored_bytes", ascending=False
    )


def stream(
    spark: SparkSession,
    job: str,
    watched: str,
    table: str,
    lookup: str | None = None,
    drain: bool = False,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Run a streaming job that watches a directory and keeps a table up to date."""
    if (job in ("enrich", "reports")) != (lookup is not None):
        raise ValueError(
            "the enrich and reports streams, and only those, need --lookup"
        )
    inputs = [watched, lookup] if lookup else [watched]
    STREAMS[job](
        spark, *inputs, table, StreamOptions(drain, interval, files_per_batch)
    ).awaitTermination()


def score_bots(spark: SparkSession, parsed: str, model: str) -> DataFrame:
    """Score the clients in a parsed stage with a saved bot classifier."""
    return score_clients(parsed_stage(spark, parsed).read(), model)


def query(spark: SparkSession, name: str, archive: str, days: Days = ()) -> DataFrame:
    """Run one of the predefined queries."""
    if not days:
        return QUERIES[name](spark, archive)
    if "days" not in inspect.signature(QUERIES[name]).parameters:
        raise ValueError(f"{name} cannot be limited to days")
    return QUERIES[name](spark, archive, days=days)


COMMANDS = (
    split,
    parse,
    parse_timed,
    enrich,
    clean,
    report,
    run,
    end_to_end,
    status,
    backfill,
    merge,
    update_lookup,
    refresh,
    erase,
    expire,
    history,
    compact,
    adopt,
    footprint,
    stream,
    score_bots,
    query,
)
