"""Daily counts, top-N rankings and summaries computed directly from archive tables.

Queries can be filtered by `days`. Queries on cleaned requests read the cleaned stage if the archive has one.
"""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from logweir.operators import report
from logweir.operators.clean import clean_requests, surviving_statuses
from logweir.plans.end_to_end import report_raw_log
from logweir.queries import sql
from logweir.sources.archive import read_table, find_cleaned_stage
from logweir.sources.days import create_dates_df

Days = Collection[date] | None

_COUNTED_COLUMNS = ("ip", "method", "user_agent", "hostname")


def count_records(spark: SparkSession, archive: str, days: Days = None) -> DataFrame:
    """Count parsed requests per day."""
    return report.count_records(read_table(spark, archive, "parsed_requests", days))


DAILY_RECORDS_SQL = (
    "SELECT log_date, count(*) AS total_records FROM parsed_requests GROUP BY log_date"
)


def count_by_key(spark: SparkSession, archive: str, days: Days = None) -> DataFrame:
    """Count enriched requests per day, separately by IP, method, user agent and hostname."""
    return report.count_by_keys(
        read_table(spark, archive, "enriched_requests", days), _COUNTED_COLUMNS
    )


COUNTS_BY_KEY_SQL = " UNION ALL ".join(
    f"""SELECT log_date, '{name}' AS key_name, {name} AS key_value, count(*) AS requests
        FROM enriched_requests GROUP BY log_date, {name}""" for name in _COUNTED_COLUMNS
)


def top_ips(spark: SparkSession, archive: str, days: Days = None) -> DataFrame:
    """Return the daily top ten IPs by request count before cleaning, so invalid IPs are included."""
    return report.top_ips(read_table(spark, archive, "parsed_requests", days))


TOP_IPS_SQL = f"SELECT * FROM {sql.daily_top_ten('parsed_requests', 'ip', 'visits')}"


def top_urls(spark: SparkSession, archive: str, days: Days = None) -> DataFrame:
    """Return the daily top ten URLs by request count before cleaning."""
    return report.top_urls(read_table(spark, archive, "parsed_requests", days))


TOP_URLS_SQL = f"SELECT * FROM {sql.daily_top_ten('parsed_requests', 'url', 'hits')}"


def top_hostnames(spark: SparkSession, archive: str, days: Days = None) -> DataFrame:
    """Return the daily top ten hostnames by request count after cleaning. `Unknown` counts as one host."""
    return report.top_hostnames(
        _load_cleaned_requests(spark, archive, days, clean_requests)
    )


TOP_HOSTNAMES_SQL = f"SELECT * FROM {sql.daily_top_ten(sql.cleaned('enriched_requests'), 'hostname', 'visits')}"


def status_distribution(
    spark: SparkSession, archive: str, days: Days = None
) -> DataFrame:
    """Count cleaned requests, grouped and sorted by day and status code."""
    return report.status_distribution(
        _load_cleaned_requests(spark, archive, days, surviving_statuses)
    )


STATUS_DISTRIBUTION_SQL = f"""
SELECT log_date, status_code, count(*) AS count FROM {sql.cleaned("enriched_requests")} GROUP BY ALL ORDER BY ALL
"""


def status_share(spark: SparkSession, archive: str, days: Days = None) -> DataFrame:
    """Compute each status code's share of daily requests before cleaning, so invalid codes are included."""
    return report.status_share(read_table(spark, archive, "parsed_requests", days))


STATUS_SHARE_SQL = f"SELECT * FROM {sql.status_shares('parsed_requests')}"


def daily_summary(spark: SparkSession, archive: str, days: Days = None) -> DataFrame:
    """Build a nested summary of cleaned requests for each day in the enriched stage, even if no rows remain."""
    if stage := find_cleaned_stage(spark, archive):
        dates_df = create_dates_df(spark, stage.complete_days(days))
    else:
        dates_df = (
            read_table(spark, archive, "enriched_requests", days)
            .select("log_date")
            .distinct()
        )
    return report.daily_summary(
        _load_cleaned_requests(spark, archive, days, surviving_statuses), days=dates_df
    )


DAILY_SUMMARY_SQL = f"""
SELECT * EXCLUDE (top_hostnames) FROM {sql.daily_reports(sql.cleaned("enriched_requests"), "enriched_requests")}
"""


def raw_log_report(spark: SparkSession, archive: str) -> DataFrame:
    """Compute daily summaries and top hostnames from the raw log in a single query with no writes."""
    return report_raw_log(
        read_table(spark, archive, "raw_log"), read_table(spark, archive, "host_lookup")
    )


RAW_LOG_REPORT_SQL = f"""
SELECT * FROM {sql.daily_reports(sql.cleaned(sql.enriched(sql.parsed(sql.SPLIT_LINES))), sql.SPLIT_LINES)}
"""


def _load_cleaned_requests(
    spark: SparkSession,
    archive: str,
    days: Days,
    clean: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read the cleaned stage if it exists; otherwise apply `clean` to the enriched requests."""
    stage = find_cleaned_stage(spark, archive)
    return (
        stage.read(days)
        if stage
        else clean(read_table(spark, archive, "enriched_requests", days))
    )
