"""Run the pipeline stages in order and report each day's processing status."""

from collections.abc import Iterable
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.plans.stages import ReportRun, run_clean, run_enrich, run_parse, run_report
from logweir.sources import files
from logweir.sources.archive import read_ledger_entries
from logweir.sources.days import is_in_dates
from logweir.sources.landing import LandingZone
from logweir.sources.layout import Warehouse
from logweir.sources.ledger import DaySelection
from logweir.sources.stage import cleaned_stage, enriched_stage, parsed_stage


def run_stages(
    spark: SparkSession, paths: Warehouse, selection: DaySelection
) -> dict[str, dict[date, int]]:
    """Parse the selected days, build missing or stale downstream stages, and return each job's row counts by day.

    Staleness is derived only from the ledgers and files, so the next run resumes wherever this one is interrupted.
    """
    downstream_selection = DaySelection(before=selection.before)
    return {
        "parse": run_parse(spark, paths.landing, paths.parsed, selection).rows,
        "enrich": run_enrich(
            spark, paths.parsed, paths.lookup, paths.enriched, downstream_selection
        ).rows,
        "clean": run_clean(
            spark, paths.enriched, paths.cleaned, downstream_selection
        ).rows,
        "report": run_report(
            spark, paths.cleaned, paths.reports, downstream_selection
        ).rows,
    }


def run_pending(
    spark: SparkSession, paths: Warehouse, before: date | None = None
) -> ReportRun:
    """Process new days and days whose input changed at any stage, optionally only those earlier than `before`."""
    return ReportRun(
        run_stages(spark, paths, DaySelection(before=before, late_lines=True))["report"]
    )


def run_backfill(
    spark: SparkSession,
    paths: Warehouse,
    days: Iterable[date],
    before: date | None = None,
) -> ReportRun:
    """Reprocess `days` in every stage from their full landed logs. Late data for other completed days stays pending."""
    return ReportRun(
        run_stages(spark, paths, DaySelection(set(days), before))["report"]
    )


def stale_days(spark: SparkSession, paths: Warehouse) -> dict[str, list[date]]:
    """Return, for each job, the completed days whose input has since changed."""
    inputs = {
        paths.landing: LandingZone,
        paths.parsed: parsed_stage,
        paths.enriched: enriched_stage,
        paths.cleaned: cleaned_stage,
    }
    return {
        ledger.stage: (
            sorted(ledger.stale_days(open_source(spark, path).versions()))
            if files.exists(spark, path)
            else []
        )
        for ledger, (path, open_source) in zip(paths.ledgers(spark), inputs.items())
    }


def get_day_status(spark: SparkSession, paths: Warehouse) -> DataFrame:
    """Return the latest `outcome`, its timestamp, the row count and a `stale` flag per day and job in the ledgers."""
    latest = F.max(F.struct("recorded_at", "outcome", "row_count")).alias("latest")
    stale_conditions = [
        (F.col("stage") == job) & is_in_dates("log_date", days)
        for job, days in stale_days(spark, paths).items()
    ]
    latest_entries = (
        read_ledger_entries(spark, paths).groupBy("log_date", "stage").agg(latest)
    )
    return latest_entries.select(
        "log_date", "stage", "latest.*", reduce(or_, stale_conditions).alias("stale")
    )
