"""The five pipeline jobs that turn raw logs into reports: split, parse, enrich, clean and report.

Every job except split skips completed days unless they are stale or forced by its `DaySelection`.
Each job runs one Spark plan and a fixed number of actions, regardless of how many days are pending.
"""

import logging
import uuid
from collections.abc import Collection, Mapping
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logweir.operators.clean import (
    REQUEST_KEY,
    dedup_requests,
    fill_unknown_hostname,
    is_valid_request,
    with_removed_share,
)
from logweir.operators.enrich import join_hostname
from logweir.operators.parse import parse_requests, parse_timed_requests
from logweir.operators.report import build_daily_report
from logweir.operators.split import (
    extract_log_date,
    filter_dated_lines,
    scrub_invalid_utf8,
)
from logweir.sources import files
from logweir.sources.days import create_dates_df, dealt_by_day
from logweir.sources.landing import LandingZone, scan_log_text, source_label
from logweir.sources.ledger import PENDING_DAYS, DaySelection, Ledger
from logweir.sources.lookup import load_lookup
from logweir.sources.reports import ReportFolder
from logweir.sources.stage import (
    cleaned_stage,
    enriched_stage,
    parsed_stage,
    open_timed_stage,
)

log = logging.getLogger(__name__)

# After a shuffle, every task writes one file per day. Above this many days, a second shuffle to
# repartition by day is cheaper than writing that many small files.
_FEW_DAYS = 7

ROWS_PER_CLEANING_TASK = 2_000_000

# Expected rows in the skew-detection sample for a key with enough duplicates to fill a task.
_SAMPLED_ROWS_PER_TASK = 50


class SplitRun(NamedTuple):
    """Counts of raw lines read and of lines dropped for having no date."""

    lines_read: int
    lines_dropped: int


class ParseRun(NamedTuple):
    """Row counts written per day in this run, and log files that are never read because they are misnamed."""

    rows: dict[date, int]
    misnamed_files: list[str]


class EnrichRun(NamedTuple):
    """Row counts written per day in this run, and the lookup table's row count."""

    rows: dict[date, int]
    lookup_rows: int


class CleanRun(NamedTuple):
    """Row counts written per day in this run, the retried days, and the audit metrics."""

    rows: dict[date, int]
    retried_days: set[date]
    audit: DataFrame


class ReportRun(NamedTuple):
    """Total request count for each day reported in this run."""

    rows: dict[date, int]


def run_split(
    spark: SparkSession,
    source: str | Mapping[str, str],
    landing: str,
    overwrite: bool = False,
    retry: bool = False,
) -> SplitRun:
    """Partition raw log lines by day into the landing zone, dropping lines with no date.

    `source` maps source names to paths, or is a single path that also serves as its name. By default, a rerun
    appends the lines again. `retry` replaces only the data previously ingested from these sources. `overwrite`
    replaces the data from all sources for the days that the logs cover.
    """
    paths = (
        {files.qualify_path(spark, source): source}
        if isinstance(source, str)
        else source
    )
    if not paths or overwrite and retry:
        raise ValueError(
            "a split needs a source, and either retries it or overwrites its days"
        )
    logs = [
        scan_log_text(spark, path).withColumn("source", F.lit(source_label(name)))
        for name, path in paths.items()
    ]
    lines = (
        reduce(DataFrame.unionByName, logs)
        .transform(scrub_invalid_utf8)
        .transform(extract_log_date)
    )
    observation = Observation()
    observed_lines = lines.observe(
        observation,
        F.count("*").alias("lines_read"),
        F.count_if(F.col("log_date").isNull()).alias("lines_dropped"),
    )
    if retry:
        LandingZone(spark, landing).replace_sources(
            filter_dated_lines(observed_lines), list(map(source_label, paths))
        )
    else:
        LandingZone(spark, landing).write(filter_dated_lines(observed_lines), overwrite)
    run = SplitRun(**observation.get)
    log.info("split: %d lines read, %d dropped", *run)
    return run


def run_parse(
    spark: SparkSession, landing: str, parsed: str, choice: DaySelection = PENDING_DAYS
) -> ParseRun:
    """Parse the selected days from the landing zone into the parsed stage, dropping malformed lines."""
    zone = LandingZone(spark, landing)
    output = parsed_stage(spark, parsed)
    skipped_days = (
        ()
        if choice.late_lines
        else output.ledger.finished_days().difference(choice.force)
    )
    landed_days = zone.days(ignoring=skipped_days)
    versions = zone.versions()
    days = output.ledger.pending(landed_days, choice, versions)
    misnamed_files = zone.misnamed_files()
    for name in misnamed_files:
        log.warning("parse: %s is not read, because its label is no date", name)
    requests = parse_requests(zone.read(days))
    return ParseRun(
        output.write_days(requests, days, regroup=False, made_from=versions),
        misnamed_files,
    )


def run_parse_timed(spark: SparkSession, landing: str, parsed: str) -> list[date]:
    """Append logs with response times from a second landing zone to the parsed stage, and return the days added.

    Existing files are unchanged, even for days present in both zones. Each day is appended once, and again only
    after the parse job has overwritten it.
    """
    zone = LandingZone(spark, landing)
    output = open_timed_stage(spark, parsed)
    ledger = Ledger(spark, parsed, "parse_timed")
    output.table.create()
    output.table.recover()
    start_entries = output.ledger.entries().filter(F.col("outcome") == "started")
    replaced_at = dict(
        start_entries.groupBy("log_date")
        .agg(F.unix_micros(F.max("recorded_at")))
        .collect()
    )
    # Each ledger entry records the change ID of its day's append and is valid only once that append has committed.
    change_ids = ledger.made_from()
    applied_ids = set(filter(output.table.has_applied, set(change_ids.values())))
    current_days = [
        day
        for day in change_ids
        if ledger.last_microsecond(day) > replaced_at.get(day, 0)
    ]
    appended_days = {day for day in current_days if change_ids[day] in applied_ids}
    days = zone.days(ignoring=appended_days | ledger.expired_days())
    change_id = f"timed-{uuid.uuid4().hex}"
    if days:
        ledger.record("done", days, made_from=dict.fromkeys(days, change_id))
        output.ledger.announce_change(output.ledger.finished_days().intersection(days))
        output.table.append(
            parse_timed_requests(zone.read(days)), regroup=False, change=change_id
        )
    return days


def run_enrich(
    spark: SparkSession,
    parsed: str,
    lookup: str,
    enriched: str,
    choice: DaySelection = PENDING_DAYS,
) -> EnrichRun:
    """Add hostnames to parsed requests. The lookup is reloaded each run, but completed days keep their hostnames."""
    source = parsed_stage(spark, parsed)
    output = enriched_stage(spark, enriched)
    versions = source.versions()
    days = output.ledger.pending(versions, choice, versions)
    hostnames, lookup_size = load_lookup(spark, lookup)
    enriched_df = join_hostname(source.table.read(days), hostnames, lookup_size)
    needs_repartition = not lookup_size.fits_broadcast and len(days) > _FEW_DAYS
    return EnrichRun(
        output.write_days(enriched_df, days, needs_repartition, made_from=versions),
        lookup_size.rows,
    )


def run_clean(
    spark: SparkSession,
    enriched: str,
    cleaned: str,
    choice: DaySelection = PENDING_DAYS,
) -> CleanRun:
    """Validate and deduplicate enriched requests. The audit has input, output and removed row counts per day."""
    source = enriched_stage(spark, enriched)
    output = cleaned_stage(spark, cleaned)
    input_counts = source.row_counts()
    versions = source.versions(input_counts)
    days = output.ledger.pending(versions, choice, versions)
    retried_days = output.ledger.attempted_days().intersection(days)
    cleaned_df = clean_and_partition_by_day(
        source.table.read(days), {day: input_counts[day] for day in days}
    )
    output_counts = output.write_days(
        cleaned_df, days, regroup=False, made_from=versions
    )
    audit = with_removed_share(
        create_dates_df(
            spark, days, initial_count=input_counts, final_count=output_counts
        )
    )
    for row in audit.collect():
        log.info("clean: %s had %d rows and keeps %d; %d removed (%s%%)", *row)
    return CleanRun(output_counts, retried_days, audit)


def run_report(
    spark: SparkSession, cleaned: str, reports: str, choice: DaySelection = PENDING_DAYS
) -> ReportRun:
    """Write a JSON summary for each cleaned day, with a table of top hostnames alongside the summaries."""
    source = cleaned_stage(spark, cleaned)
    output = ReportFolder(spark, reports)
    ledger = Ledger(spark, reports, "report")
    versions = source.versions()
    days = ledger.pending(versions, choice, versions)
    report = build_daily_report(
        source.table.read(days), days=create_dates_df(spark, days)
    )
    return ReportRun(
        ledger.attempt(days, lambda: output.write(report), made_from=versions)
    )


def report_days(
    spark: SparkSession, cleaned: str, days: Collection[date] | None = None
) -> DataFrame:
    """Build daily reports from the cleaned stage for `days` (all by default), excluding incomplete days."""
    stage = cleaned_stage(spark, cleaned)
    days = stage.complete_days(days)
    return build_daily_report(stage.table.read(days), days=create_dates_df(spark, days))


def clean_and_partition_by_day(
    enriched: DataFrame, row_counts: Mapping[date, int]
) -> DataFrame:
    """Apply the `clean_requests` logic in one shuffle, so that each task holds one day and writes one file.

    If sampling finds a hot key with enough duplicates to overload a task, the rows are first deduplicated with
    map-side aggregation, at the cost of a second shuffle.
    """
    valid_df = fill_unknown_hostname(enriched.filter(is_valid_request()))
    tasks_per_day = {
        day: row_count // ROWS_PER_CLEANING_TASK + 1
        for day, row_count in row_counts.items()
    }
    if len(tasks_per_day) <= _FEW_DAYS:
        return dedup_requests(valid_df)
    if max(tasks_per_day.values()) > 1:
        sample_fraction = min(_SAMPLED_ROWS_PER_TASK / ROWS_PER_CLEANING_TASK, 1.0)
        key_counts = (
            enriched.sample(sample_fraction, seed=0).groupBy(*REQUEST_KEY).count()
        )
        if not key_counts.filter(
            F.col("count") > sample_fraction * ROWS_PER_CLEANING_TASK
        ).isEmpty():
            valid_df = dedup_requests(valid_df)
    repartitioned_df = dealt_by_day(
        valid_df, tasks_per_day, by=F.xxhash64(*REQUEST_KEY)
    )
    return dedup_requests(repartitioned_df, ["task", *REQUEST_KEY]).drop("task")
