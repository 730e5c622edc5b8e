"""Queries that round-trip the archive's rows through each file format the jobs read and write."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from logweir.operators.split import scrub_invalid_utf8, split_lines
from logweir.plans.footprint import compute_storage_footprint
from logweir.plans.stages import run_clean, run_enrich, run_parse, run_split
from logweir.queries import reports, sql
from logweir.queries.replay import Replay, replay
from logweir.sources import landing, lookup
from logweir.sources.archive import read_table
from logweir.sources.layout import Warehouse
from logweir.sources.reports import ReportFolder
from logweir.sources.scratch import new_scratch_path, stored
from logweir.sources.stage import enriched_stage, parsed_stage

_CHOSEN_DAYS = (
    date(2024, 2, 28),
    date(2024, 2, 29),
    date(2024, 3, 1),
    date(2024, 12, 31),
)


def scan_log_text(spark: SparkSession, archive: str) -> DataFrame:
    """Read all raw log lines from text files and scrub invalid UTF-8."""
    return scrub_invalid_utf8(
        landing.scan_log_text(
            spark, _create_persistent_replay(spark, archive).raw_log()
        )
    )


LOG_LINES_SQL = f"SELECT value FROM {sql.REPAIRED_LINES}"


def scan_daily_files(spark: SparkSession, archive: str) -> DataFrame:
    """Read all lines of the landing zone's daily logs, taking the log date from the file name."""
    return landing.LandingZone(
        spark, _create_persistent_replay(spark, archive).landing()
    ).read()


DAILY_LINES_SQL = f"SELECT value, log_date FROM {sql.DAILY_LINES}"


def scan_lookup_csv(spark: SparkSession, archive: str) -> DataFrame:
    """Read clients and hostnames from the lookup CSV, resolving columns by header name."""
    return lookup.load_lookup(
        spark, _create_persistent_replay(spark, archive).lookup()
    ).rows


LOOKUP_ROWS_SQL = "SELECT nullif(client, '') AS client, nullif(hostname, '') AS hostname FROM host_lookup"


def scan_stage_parquet(spark: SparkSession, archive: str) -> DataFrame:
    """Read all complete date partitions of the parsed stage."""
    stage = parsed_stage(
        spark, _create_persistent_replay(spark, archive).stage("parsed")
    )
    return stage.table.read(stage.complete_days())


PARSED_STAGE_SQL = "SELECT * FROM parsed_requests"


def scan_stage_days(
    spark: SparkSession, archive: str, days: tuple[date, ...] = _CHOSEN_DAYS
) -> DataFrame:
    """Read the given date partitions of the parsed stage. Missing partitions are ignored."""
    return parsed_stage(
        spark, _create_persistent_replay(spark, archive).stage("parsed")
    ).table.read(days)


CHOSEN_DAYS_SQL = (
    f"SELECT * FROM parsed_requests WHERE log_date IN {tuple(map(str, _CHOSEN_DAYS))}"
)


def sink_text_by_date(spark: SparkSession, archive: str) -> DataFrame:
    """Write the raw log's dated lines to daily text files and read them back."""
    landing_zone = landing.LandingZone(spark, new_scratch_path(spark, "landing"))
    landing_zone.write(split_lines(read_table(spark, archive, "raw_log")))
    return landing_zone.read()


SPLIT_LINES_SQL = f"SELECT * FROM {sql.SPLIT_LINES}"


def sink_stage_parquet(spark: SparkSession, archive: str) -> DataFrame:
    """Write the enriched requests to a Parquet stage, overwriting their date partitions, and read them back."""
    table = enriched_stage(spark, new_scratch_path(spark, "enriched")).table
    table.replace(read_table(spark, archive, "enriched_requests"))
    return table.read()


ENRICHED_STAGE_SQL = "SELECT * FROM enriched_requests"


def sink_summary_json(spark: SparkSession, archive: str) -> DataFrame:
    """Write the daily summaries as one JSON document each and read them back."""
    report_folder = ReportFolder(spark, new_scratch_path(spark, "reports"))
    report_folder.write_summaries(reports.daily_summary(spark, archive))
    return report_folder.read_summaries()


def stage_storage_footprint(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the storage size per day and stage, and the savings relative to the raw log text."""
    with replay(spark, archive) as inputs:
        paths = Warehouse.under(inputs.folder)
        run_split(spark, inputs.raw_log(), paths.landing)
        run_parse(spark, paths.landing, paths.parsed)
        run_enrich(spark, paths.parsed, inputs.lookup(), paths.enriched)
        run_clean(spark, paths.enriched, paths.cleaned)
        return stored(compute_storage_footprint(spark, paths))


def _create_persistent_replay(spark: SparkSession, archive: str) -> Replay:
    """Create a replay whose files are retained, because the result DataFrame reads them lazily."""
    return Replay(spark, archive, new_scratch_path(spark, "restored"))
