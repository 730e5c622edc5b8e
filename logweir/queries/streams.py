"""Streaming queries that replay the archive in batches, restart for each batch and return the final output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.keys import hash_bucket
from logweir.queries import sql
from logweir.queries.replay import NUM_BATCHES, replay
from logweir.sources.layout import Warehouse
from logweir.sources.reports import ReportFolder
from logweir.sources.scratch import new_scratch_path
from logweir.sources.stage import cleaned_stage, enriched_stage, parsed_stage
from logweir.streaming import errors, reports, stages, summaries, visitors
from logweir.streaming.running import DRAIN, StreamOptions

Stream = Callable[[SparkSession, str, str, StreamOptions], StreamingQuery]


def stream_parse(spark: SparkSession, archive: str) -> DataFrame:
    """Parse the daily logs as they arrive in the landing zone."""
    parsed_path = new_scratch_path(spark, "parsed")
    with replay(spark, archive) as inputs:
        batches = inputs.landing_deliveries(hash_bucket("file_name", NUM_BATCHES))
        batches.feed(
            lambda: stages.stream_parse(spark, batches.inbox, parsed_path, DRAIN)
        )
    return parsed_stage(spark, parsed_path).table.read()


def stream_enrich(spark: SparkSession, archive: str) -> DataFrame:
    """Add hostnames to the parsed requests as they arrive."""
    enriched_path = new_scratch_path(spark, "enriched")
    with replay(spark, archive) as inputs:
        batches = inputs.stage_deliveries("parsed")
        lookup_path = inputs.lookup()
        batches.feed(
            lambda: stages.stream_enrich(
                spark, batches.inbox, lookup_path, enriched_path, DRAIN
            )
        )
    return enriched_stage(spark, enriched_path).table.read()


def stream_clean(spark: SparkSession, archive: str) -> DataFrame:
    """Validate and deduplicate the enriched requests as they arrive."""
    return cleaned_stage(
        spark, _run_stream_on_stage(stages.stream_clean, spark, archive, "enriched")
    ).table.read()


def stream_end_to_end(spark: SparkSession, archive: str) -> DataFrame:
    """Process each load from the landing zone to the daily reports, updating previously reported days."""
    output_path = new_scratch_path(spark, "reported")
    with replay(spark, archive) as inputs:
        batches = inputs.landing_deliveries(F.pmod(F.col("load_no") - 1, NUM_BATCHES))
        lookup_path = inputs.lookup()
        batches.feed(
            lambda: reports.stream_reports(
                spark, batches.inbox, lookup_path, output_path, DRAIN
            )
        )
    return ReportFolder(spark, Warehouse.under(output_path).reports).read()


LANDED_REPORTS_SQL = f"""
SELECT * FROM {sql.daily_reports(sql.cleaned(sql.enriched(sql.parsed(sql.DAILY_LINES))), sql.DAILY_LINES)}
"""


def stream_daily_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Incrementally update each day's request total, top clients, top URLs and status counts."""
    lists_df = summaries.open_daily_lists_table(
        spark, _run_stream_on_stage(summaries.stream_daily_summary, spark, archive)
    ).read()
    return lists_df.select(
        "log_date", "list_name", "rank", "item", "requests", "total_records"
    )


DAILY_LISTS_SQL = """
WITH counts AS (
    SELECT log_date, list_name, item, count(*) AS requests
    FROM parsed_requests UNPIVOT (item FOR list_name IN (ip, url, status_code)) GROUP BY ALL)
SELECT log_date, list_name, row_number() OVER (list ORDER BY requests DESC, item)::INT AS rank, item, requests,
       sum(requests) OVER list::BIGINT AS total_records
FROM counts WINDOW list AS (PARTITION BY log_date, list_name) QUALIFY rank <= 10 OR list_name = 'status_code'
"""


def stream_error_windows(spark: SparkSession, archive: str) -> DataFrame:
    """Track the server-error rate in sliding ten-minute windows, and flag those that meet the alert threshold."""
    output_path = _run_stream_on_stage(errors.stream_error_windows, spark, archive)
    return errors.open_error_windows_table(spark, output_path).read().drop("month")


ERROR_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, instant) - to_minutes(earlier) AS window_start, count(*) AS requests,
       count(*) FILTER (status_code LIKE '5%') AS errors, errors / requests AS error_rate,
       errors >= 3 AND errors * 5 >= requests AS alert
FROM (SELECT *, unnest([0, 5]) AS earlier FROM {sql.TIMED_REQUESTS}) GROUP BY window_start
"""


def stream_failure_recovery(spark: SparkSession, archive: str) -> DataFrame:
    """Match failed requests with their successful retries as both arrive."""
    output_path = _run_stream_on_stage(errors.stream_failure_recovery, spark, archive)
    return errors.open_failures_table(spark, output_path).read()


FAILURE_RECOVERIES_SQL = f"""
WITH timed AS {sql.TIMED_REQUESTS}
SELECT f.ip, f.url, f.instant AS failed_at, min(s.instant) AS recovered_at
FROM timed f LEFT JOIN (FROM timed WHERE status_code[1] IN ('2', '3')) s
    ON s.ip = f.ip AND s.url = f.url AND s.t BETWEEN f.t + 1 AND f.t + 60
WHERE f.status_code LIKE '5%' GROUP BY ALL
"""


def stream_sessions(spark: SparkSession, archive: str) -> DataFrame:
    """Incrementally sessionize requests, merging sessions when a late request closes the gap between them."""
    return visitors.open_sessions_table(
        spark, _run_stream_on_stage(visitors.stream_sessions, spark, archive)
    ).read()


SESSION_SPANS_SQL = f"""
SELECT ip, user_agent, min(instant) AS started_at, max(instant) AS ended_at, count(*) AS requests
FROM {sql.SESSIONIZED_REQUESTS} GROUP BY ip, user_agent, session
"""


def stream_client_registry(spark: SparkSession, archive: str) -> DataFrame:
    """Incrementally update each client's request count, first-seen and last-seen times, and latest user agent."""
    output_path = _run_stream_on_stage(visitors.stream_client_registry, spark, archive)
    return visitors.open_registry_table(spark, output_path).read()


CLIENT_REGISTRY_SQL = f"""
SELECT ip, count(*) AS requests, min(instant) AS first_seen, max(instant) AS last_seen,
       first(user_agent ORDER BY instant DESC, user_agent DESC) FILTER (instant IS NOT NULL) AS last_user_agent
FROM (SELECT *, {sql.EVENT_TIME} AS instant FROM parsed_requests) GROUP BY ip
"""


def _run_stream_on_stage(
    stream: Stream, spark: SparkSession, archive: str, stage: str = "parsed"
) -> str:
    """Replay one of the archive's stages through a stream and return the output path."""
    output_path = new_scratch_path(spark, stream.__name__)
    with replay(spark, archive) as inputs:
        batches = inputs.stage_deliveries(stage)
        batches.feed(lambda: stream(spark, batches.inbox, output_path, DRAIN))
    return output_path
