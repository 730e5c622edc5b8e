"""Queries that run each split, parse, enrich and clean transformation in isolation to inspect its effect."""

from pyspark.sql import DataFrame, SparkSession

from logweir.operators import clean, enrich, parse, split
from logweir.queries import sql
from logweir.sources.archive import read_table


def scrub_invalid_utf8(spark: SparkSession, archive: str) -> DataFrame:
    """Decode the raw lines as UTF-8, dropping invalid bytes."""
    return split.scrub_invalid_utf8(read_table(spark, archive, "raw_log"))


REPAIRED_LINES_SQL = f"SELECT line_id, server, value FROM {sql.REPAIRED_LINES}"


def extract_log_date(spark: SparkSession, archive: str) -> DataFrame:
    """Extract `log_date` from each decoded line, or null if the date is missing or invalid."""
    return split.extract_log_date(scrub_invalid_utf8(spark, archive))


LINES_WITH_DAY_SQL = (
    f"SELECT line_id, server, value, log_date FROM {sql.LINES_WITH_DAY}"
)


def filter_dated_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Return the decoded lines that contain a valid date."""
    return split.filter_dated_lines(extract_log_date(spark, archive))


DATED_LINES_SQL = f"{LINES_WITH_DAY_SQL} WHERE log_date IS NOT NULL"


def parse_access_log(spark: SparkSession, archive: str) -> DataFrame:
    """Parse each landing zone line into the seven request fields. All are empty for a malformed line."""
    return parse.parse_access_log(read_table(spark, archive, "landing_lines"))


LINE_FIELDS_SQL = f"SELECT {sql.REQUEST_COLUMNS}, file_name, load_no FROM {sql.line_fields('landing_lines')}"


def filter_parsed_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Parse landing zone lines into the seven request fields, dropping malformed lines."""
    return parse.filter_parsed_lines(parse_access_log(spark, archive))


PARSED_LINES_SQL = f"SELECT {sql.REQUEST_COLUMNS}, file_name, load_no FROM {sql.parsed('landing_lines')}"


def join_hostname(spark: SparkSession, archive: str) -> DataFrame:
    """Left-join parsed requests to the hostname lookup. Requests with multiple matches produce one row per match."""
    requests = read_table(spark, archive, "parsed_requests")
    lookup = read_table(spark, archive, "host_lookup")
    return enrich.join_hostname(requests, lookup)


ENRICHED_REQUESTS_SQL = f"SELECT {sql.REQUEST_COLUMNS}, hostname, log_date FROM {sql.enriched('parsed_requests')}"


def filter_required_fields(spark: SparkSession, archive: str) -> DataFrame:
    """Return the enriched requests with a non-empty IP and status code."""
    return clean.filter_required_fields(read_table(spark, archive, "enriched_requests"))


COMPLETE_REQUESTS_SQL = (
    "SELECT * FROM enriched_requests WHERE ip <> '' AND status_code <> ''"
)


def filter_ipv4_shape(spark: SparkSession, archive: str) -> DataFrame:
    """Return the enriched requests whose IP matches the IPv4 dotted-quad pattern."""
    return clean.filter_ipv4_shape(read_table(spark, archive, "enriched_requests"))


IPV4_REQUESTS_SQL = f"SELECT * FROM enriched_requests WHERE {sql.HAS_IPV4_SHAPE}"


def filter_status_range(spark: SparkSession, archive: str) -> DataFrame:
    """Return the enriched requests with a status code from 200 to 599, using string comparison."""
    return clean.filter_status_range(read_table(spark, archive, "enriched_requests"))


STATUS_IN_RANGE_SQL = (
    "SELECT * FROM enriched_requests WHERE status_code >= '200' AND status_code < '600'"
)


def fill_unknown_hostname(spark: SparkSession, archive: str) -> DataFrame:
    """Fill null hostnames in the enriched requests with `Unknown`."""
    return clean.fill_unknown_hostname(read_table(spark, archive, "enriched_requests"))


FILLED_HOSTNAMES_SQL = "SELECT * REPLACE (coalesce(hostname, 'Unknown') AS hostname) FROM enriched_requests"


def dedup_requests(spark: SparkSession, archive: str) -> DataFrame:
    """Deduplicate the enriched requests by log date, IP, timestamp and URL, without validating them."""
    return clean.dedup_requests(read_table(spark, archive, "enriched_requests"))


DISTINCT_REQUESTS_SQL = """
SELECT DISTINCT ON (log_date, ip, timestamp, url) * FROM enriched_requests
ORDER BY status_code, method, size, user_agent, hostname
"""
