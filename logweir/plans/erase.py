"""Apply client erasure requests to the landing zone, every stage and the reports."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.times import utc_date
from logweir.operators.joins import lookup_join
from logweir.plans.stages import run_report
from logweir.sources import files
from logweir.sources.landing import LandingZone
from logweir.sources.layout import Warehouse
from logweir.sources.ledger import DaySelection
from logweir.sources.scratch import stored_with_size, temporary_folder
from logweir.sources.stage import Stage, cleaned_stage, enriched_stage, parsed_stage

log = logging.getLogger(__name__)

# Adds a boolean `erased` column to a DataFrame with `ip` and `log_date` columns.
ErasureMarker = Callable[[DataFrame], DataFrame]


def run_erasure(
    spark: SparkSession, paths: Warehouse, erasure_requests: DataFrame
) -> None:
    """Delete the data covered by `erasure_requests` (`ip`, `requested_at`).

    A request covers exact matches on its IP address, up to and including its UTC date. Only files with matching
    rows are rewritten. Each step determines its own remaining work, so the job is safe to rerun after a failure.
    """
    cutoff_date = utc_date(F.unix_seconds(F.max("requested_at"))).alias("until")
    with temporary_folder(spark) as temp_dir:
        clients, size = stored_with_size(
            erasure_requests.filter(F.col("ip") != "").groupBy("ip").agg(cutoff_date),
            f"{temp_dir}/clients",
        )

        def mark_erased(df: DataFrame) -> DataFrame:
            is_erased = (F.coalesce("log_date", "until") <= F.col("until")).eqNullSafe(
                True
            )
            return lookup_join(df, clients, ["ip"], size).withColumn(
                "erased", is_erased
            )

        _erase_lines(LandingZone(spark, paths.landing), mark_erased)
        for stage in (
            parsed_stage(spark, paths.parsed),
            enriched_stage(spark, paths.enriched),
        ):
            _erase_rows(stage, mark_erased)
        changed_days = _erase_rows(cleaned_stage(spark, paths.cleaned), mark_erased)
    if files.exists(spark, paths.reports):
        run_report(
            spark, paths.cleaned, paths.reports, DaySelection(force=changed_days)
        )


def _erase_lines(zone: LandingZone, mark_erased: ErasureMarker) -> None:
    """Delete raw lines by their leading IP address, including malformed lines and lines in undated files."""

    def with_client_ip(lines: DataFrame) -> DataFrame:
        return lines.withColumn("ip", F.substring_index(F.ltrim("value"), " ", 1))

    clients = (
        with_client_ip(zone.read_every_file())
        .select("ip", "log_date", "file")
        .distinct()
    )
    affected_files = [
        row.file
        for row in mark_erased(clients)
        .filter("erased")
        .select("file")
        .distinct()
        .collect()
    ]
    zone.filter_files(
        affected_files,
        lambda lines: mark_erased(with_client_ip(lines)).filter(~F.col("erased")),
    )


def _erase_rows(stage: Stage, mark_erased: ErasureMarker) -> list[date]:
    """Delete the rows marked for erasure from a stage and return the days that changed."""
    table = stage.table
    table.recover()
    clients = (
        table.read(table.partitions(), with_file_name=True)
        .select("ip", "log_date", "file_name")
        .distinct()
    )
    files_by_day = dict(
        mark_erased(clients)
        .filter("erased")
        .groupBy("log_date")
        .agg(F.collect_set("file_name"))
        .collect()
    )
    if files_by_day:
        table.require_replaceable(files_by_day)
        stage.ledger.announce_change(stage.complete_days(files_by_day))
        table = table.with_stored_columns(files_by_day)
        table.rewrite(
            files_by_day,
            lambda df: mark_erased(df).filter(~F.col("erased")),
            only_files=files_by_day,
        )
    for folder in table.leftovers():
        log.warning(
            "erase: %s was left by a stopped job and may hold erased rows; please delete it",
            folder,
        )
    return list(files_by_day)
