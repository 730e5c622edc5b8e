"""Build daily reports from a raw log in a single scan, without intermediate stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.operators.clean import is_valid_request
from logweir.operators.enrich import join_cleaned_hostname
from logweir.operators.joins import TableSize
from logweir.operators.parse import parse_access_log
from logweir.operators.report import (
    SUMMARY_KEYS,
    count_by_keys,
    build_report_from_counts,
)
from logweir.operators.reuse import shared
from logweir.operators.split import split_lines
from logweir.sources.landing import scan_log_text
from logweir.sources.lookup import load_lookup
from logweir.sources.reports import ReportFolder
from logweir.sources.scratch import stored


def report_raw_log(
    lines: DataFrame, lookup: DataFrame, lookup_size: TableSize | None = None
) -> DataFrame:
    """Return the same `build_daily_report` output as the five-job pipeline, for every day in the log.

    The report needs only two values from a deduplicated request: its status (the minimum across
    duplicates) and its hostname (the minimum for the client). User agents are therefore never
    shuffled, and the lookup is joined to daily per-client counts instead of individual requests.
    """
    fields = ("ip", "timestamp", "url", "status_code")
    parsed = parse_access_log(split_lines(lines.select("value")), fields).withColumn(
        "valid", is_valid_request()
    )
    # Null out invalid rows instead of dropping them. They aggregate to one row per day, keeping the day in the report.
    nullified = parsed.withColumns(
        {name: F.when(F.col("valid"), F.col(name)) for name in fields}
    )
    requests = nullified.groupBy("log_date", "ip", "timestamp", "url").agg(
        F.min(F.col("status_code").cast("int")).cast("string").alias("status_code")
    )

    counts = count_by_keys(requests, SUMMARY_KEYS)
    counts = shared(
        counts.withColumn(
            "requests", F.when(F.col("key_value").isNotNull(), F.col("requests"))
        )
    )
    client_counts = (
        counts.filter(F.col("key_name") == "ip")
        .withColumnRenamed("key_value", "ip")
        .dropna()
    )
    hostname_counts = (
        join_cleaned_hostname(client_counts, lookup, lookup_size)
        .groupBy(
            "log_date",
            F.lit("hostname").alias("key_name"),
            F.col("hostname").alias("key_value"),
        )
        .agg(F.sum("requests").alias("requests"))
    )
    return build_report_from_counts(counts.unionByName(hostname_counts))


def run_end_to_end(
    spark: SparkSession, source: str, lookup_path: str, reports_path: str
) -> DataFrame:
    """Write a JSON summary for each day of a raw log, and return the summaries with their top hostnames.

    Each run overwrites the summaries for the days it covers, so it is safe to rerun after a failure.
    """
    report = stored(
        report_raw_log(scan_log_text(spark, source), *load_lookup(spark, lookup_path))
    )
    ReportFolder(spark, reports_path).write_summaries(report)
    return report
