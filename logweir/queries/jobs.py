"""Queries that run each batch job once on the archive's files and return its stored output."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.plans.end_to_end import run_end_to_end
from logweir.plans.stages import (
    report_days,
    run_clean,
    run_enrich,
    run_parse,
    run_parse_timed,
    run_report,
    run_split,
)
from logweir.queries import reports, sql
from logweir.queries.replay import replay
from logweir.sources.archive import find_cleaned_stage, get_table_path
from logweir.sources.days import is_in_dates
from logweir.sources.landing import LandingZone
from logweir.sources.ledger import DaySelection
from logweir.sources.reports import ReportFolder
from logweir.sources.scratch import new_scratch_path, temporary_folder
from logweir.sources.stage import (
    cleaned_stage,
    enriched_stage,
    parsed_stage,
    open_timed_stage,
)

_CHOSEN_DAYS = (
    date(2024, 1, 26),
    date(2024, 2, 3),
    date(2024, 2, 4),
    date(2024, 2, 9),
    date(2024, 12, 31),
)
_FIRST_LATE_REPORT = date(2024, 2, 5)
_REDONE_REPORT = date(2024, 2, 1)


def job_split(spark: SparkSession, archive: str) -> DataFrame:
    """Split the raw log into a landing zone by day."""
    landing_path = new_scratch_path(spark, "landing")
    with replay(spark, archive) as inputs:
        run_split(spark, inputs.raw_log(), landing_path)
    return LandingZone(spark, landing_path).read()


def job_parse(spark: SparkSession, archive: str) -> DataFrame:
    """Parse the landing zone's daily logs into the parsed stage."""
    parsed_path = new_scratch_path(spark, "parsed")
    with replay(spark, archive) as inputs:
        run_parse(spark, inputs.landing(), parsed_path)
    return parsed_stage(spark, parsed_path).table.read()


PARSED_DAILY_LINES_SQL = (
    f"SELECT {sql.REQUEST_COLUMNS}, log_date FROM {sql.parsed(sql.DAILY_LINES)}"
)


def job_enrich(spark: SparkSession, archive: str) -> DataFrame:
    """Enrich the parsed stage with hostnames from the CSV lookup."""
    enriched_path = new_scratch_path(spark, "enriched")
    with replay(spark, archive) as inputs:
        run_enrich(
            spark,
            get_table_path(spark, archive, "parsed_requests"),
            inputs.lookup(),
            enriched_path,
        )
    return enriched_stage(spark, enriched_path).table.read()


def job_clean(spark: SparkSession, archive: str) -> DataFrame:
    """Validate and deduplicate the enriched stage."""
    cleaned_path = new_scratch_path(spark, "cleaned")
    run_clean(spark, get_table_path(spark, archive, "enriched_requests"), cleaned_path)
    return cleaned_stage(spark, cleaned_path).table.read()


CLEANED_REQUESTS_SQL = f"SELECT * FROM {sql.cleaned('enriched_requests')}"


def job_report(spark: SparkSession, archive: str) -> DataFrame:
    """Clean the enriched stage and write a JSON summary for each day."""
    output_path = new_scratch_path(spark, "reports")
    with temporary_folder(spark) as cleaned_path:
        run_clean(
            spark, get_table_path(spark, archive, "enriched_requests"), cleaned_path
        )
        run_report(spark, cleaned_path, output_path)
    return ReportFolder(spark, output_path).read_summaries()


def job_end_to_end(spark: SparkSession, archive: str) -> DataFrame:
    """Build JSON summaries from the raw log and the CSV lookup in a single job."""
    with replay(spark, archive) as inputs:
        return run_end_to_end(
            spark, inputs.raw_log(), inputs.lookup(), new_scratch_path(spark, "reports")
        )


def report_chosen_days(
    spark: SparkSession, archive: str, days: Collection[date] = _CHOSEN_DAYS
) -> DataFrame:
    """Build reports for `days` from the cleaned stage, materializing it first if the archive has none."""
    if stage := find_cleaned_stage(spark, archive):
        return report_days(spark, stage.table.path, days)
    cleaned_path = new_scratch_path(spark, "cleaned")
    run_clean(spark, get_table_path(spark, archive, "enriched_requests"), cleaned_path)
    return report_days(spark, cleaned_path, days)


CHOSEN_REPORTS_SQL = f"""
SELECT * FROM {sql.daily_reports(sql.cleaned("enriched_requests"), "enriched_requests")}
WHERE date IN {tuple(map(str, _CHOSEN_DAYS))}
"""


def publish_report_files(spark: SparkSession, archive: str) -> DataFrame:
    """Publish summaries in two incremental runs, reprocessing one day; return each file with the run that wrote it."""
    output_path = new_scratch_path(spark, "reports")
    with temporary_folder(spark) as cleaned_path:
        run_clean(
            spark, get_table_path(spark, archive, "enriched_requests"), cleaned_path
        )
        run_report(
            spark, cleaned_path, output_path, DaySelection(before=_FIRST_LATE_REPORT)
        )
        second_run = run_report(
            spark, cleaned_path, output_path, DaySelection(force=[_REDONE_REPORT])
        )
    written_by = (
        F.when(is_in_dates("date", second_run.rows), 2).otherwise(1).alias("written_by")
    )
    return (
        ReportFolder(spark, output_path)
        .read_summaries()
        .select("_metadata.file_name", written_by, "*")
    )


PUBLISHED_FILES_SQL = f"""
SELECT 'daily_summary_' || date || '.json' AS file_name,
       if(date < '{_FIRST_LATE_REPORT}' AND date <> '{_REDONE_REPORT}', 1, 2) AS written_by, *
FROM ({reports.DAILY_SUMMARY_SQL})
"""


def evolve_parsed_stage(spark: SparkSession, archive: str) -> DataFrame:
    """Parse the daily logs, add the later logs with response times, and read all days with the evolved schema."""
    parsed_path = new_scratch_path(spark, "parsed")
    with replay(spark, archive) as inputs:
        run_parse(spark, inputs.landing(), parsed_path)
        run_parse_timed(spark, inputs.timed_landing(), parsed_path)
    return open_timed_stage(spark, parsed_path).read()


EVOLVED_STAGE_SQL = f"""
SELECT {sql.REQUEST_COLUMNS}, response_ms, log_date FROM {sql.RESPONSE_TIMES}
UNION ALL BY NAME {PARSED_DAILY_LINES_SQL}
"""
