"""Data quality queries: dropped and quarantined rows, log completeness and lookup coverage."""

from pyspark.sql import DataFrame, SparkSession

from logweir.analytics import hostnames, quality
from logweir.operators import clean
from logweir.operators.parse import parse_requests
from logweir.operators.report import count_by_key
from logweir.plans import exports
from logweir.queries import sql
from logweir.sources.archive import read_table
from logweir.sources.landing import filter_daily_file_lines
from logweir.sources.scratch import new_scratch_path


def stage_record_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Count rows per day after each of the split, parse, enrich and clean stages."""
    raw_lines = read_table(spark, archive, "raw_log")
    lookup = read_table(spark, archive, "host_lookup")
    return quality.stage_record_counts(raw_lines, lookup).per_day


STAGE_RECORD_COUNTS_SQL = f"""
WITH split AS {sql.SPLIT_LINES}, parsed AS {sql.parsed("split")},
     enriched AS {sql.enriched("parsed")}, cleaned AS {sql.cleaned("enriched")}
SELECT log_date, count(*) AS split_lines,
       (SELECT count(*) FROM parsed WHERE log_date = split.log_date) AS parsed_rows,
       (SELECT count(*) FROM enriched WHERE log_date = split.log_date) AS enriched_rows,
       (SELECT count(*) FROM cleaned WHERE log_date = split.log_date) AS cleaned_rows
FROM split GROUP BY log_date
"""


def cleaning_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Count the enriched rows removed by cleaning, per day."""
    return clean.cleaning_audit(read_table(spark, archive, "enriched_requests"))


CLEANING_AUDIT_SQL = f"""
SELECT *, initial_count - final_count AS removed, removed * 100 // initial_count AS removed_pct FROM (
    SELECT log_date, count(*) AS initial_count,
           (SELECT count(*) FROM {sql.cleaned("enriched_requests")} WHERE log_date = e.log_date) AS final_count
    FROM enriched_requests e GROUP BY log_date)
"""


def quarantine_bad_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Quarantine every raw line that splitting or parsing would drop, with its rejection reason."""
    lines = exports.quarantine_bad_lines(
        read_table(spark, archive, "raw_log"), new_scratch_path(spark, "bad-lines")
    )
    return lines.select("line_id", "server", "reason", "had_bad_bytes", "line")


BAD_LINES_SQL = f"""
SELECT line_id, server,
       CASE WHEN {sql.DATE_TOKEN} = '' THEN 'no_date' WHEN log_date IS NULL THEN 'bad_date'
            WHEN NOT regexp_matches(value, {sql.LINE_PATTERN}) THEN 'malformed' END AS reason,
       encode(value) <> written AS had_bad_bytes, value AS line
FROM {sql.LINES_WITH_DAY} WHERE reason IS NOT NULL
"""


def cleaning_rejects(spark: SparkSession, archive: str) -> DataFrame:
    """Quarantine the rows removed by cleaning and count them by day and rejection reason."""
    enriched_df = read_table(spark, archive, "enriched_requests")
    rejected_df = exports.quarantine_rejects(
        enriched_df, new_scratch_path(spark, "rejects")
    )
    return count_by_key(rejected_df, "reason", "rejected_rows")


REJECT_COUNTS_SQL = f"""
SELECT log_date, reason, count(*) - if(reason = 'duplicate', count(DISTINCT (ip, timestamp, url)), 0) AS rejected_rows
FROM (SELECT *, CASE WHEN coalesce(ip, '') = '' OR coalesce(status_code, '') = '' THEN 'missing_field'
                     WHEN NOT {sql.HAS_IPV4_SHAPE} THEN 'bad_ip'
                     WHEN NOT {sql.IS_VALID} THEN 'bad_status' ELSE 'duplicate' END AS reason
      FROM enriched_requests)
GROUP BY log_date, reason HAVING rejected_rows > 0
"""


def duplicate_conflicts(spark: SparkSession, archive: str) -> DataFrame:
    """Find duplicate enriched requests with conflicting values and list the columns that differ."""
    return quality.duplicate_conflicts(read_table(spark, archive, "enriched_requests"))


DUPLICATE_CONFLICTS_SQL = """
SELECT log_date, ip, timestamp, url, count(*) AS copies,
       count(DISTINCT (method, status_code, size, user_agent, hostname)) AS variants,
       concat_ws(',', if(count(DISTINCT [method]) > 1, 'method', NULL),
                      if(count(DISTINCT [status_code]) > 1, 'status_code', NULL),
                      if(count(DISTINCT [size]) > 1, 'size', NULL),
                      if(count(DISTINCT [user_agent]) > 1, 'user_agent', NULL),
                      if(count(DISTINCT [hostname]) > 1, 'hostname', NULL)) AS differing_columns
FROM enriched_requests GROUP BY log_date, ip, timestamp, url HAVING variants > 1
"""


def cross_day_duplicates(spark: SparkSession, archive: str) -> DataFrame:
    """Count requests duplicated across daily logs, which per-day deduplication does not remove."""
    lines = filter_daily_file_lines(read_table(spark, archive, "landing_lines"))
    return quality.cross_day_duplicates(
        parse_requests(lines, ["ip", "timestamp", "url", "status_code"])
    )


CROSS_DAY_DUPLICATES_SQL = f"""
SELECT log_date, first_date, count(*) AS repeated_requests
FROM (SELECT DISTINCT log_date, ip, timestamp, url, min(log_date) OVER (PARTITION BY ip, timestamp, url) AS first_date
      FROM {sql.parsed(sql.DAILY_LINES)} WHERE {sql.IS_VALID})
WHERE first_date < log_date GROUP BY ALL
"""


def misfiled_requests(spark: SparkSession, archive: str) -> DataFrame:
    """Count parsed requests per day whose timestamp does not match their partition date."""
    return quality.misfiled_requests(read_table(spark, archive, "parsed_requests"))


MISFILED_REQUESTS_SQL = r"""
SELECT log_date, written_date, count(*) AS requests,
       count(*) / sum(count(*)) OVER (PARTITION BY log_date) * 100 AS day_pct
FROM (SELECT log_date, regexp_extract(timestamp, '^(\d\d/[A-Z][a-z]{2}/\d{4})(:|$)', 1) AS text,
             if(text LIKE '%/0000', NULL, try_strptime(text, '%d/%b/%Y')::DATE) AS written_date
      FROM parsed_requests)
GROUP BY log_date, written_date QUALIFY written_date IS DISTINCT FROM log_date
"""


def column_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Profile each column of the enriched stage by day: null, empty and padded counts, and maximum length."""
    return quality.column_profile(read_table(spark, archive, "enriched_requests"))


COLUMN_PROFILE_SQL = f"""
SELECT log_date, column_name, count(*) AS total_records, count(*) - count(value) AS null_values,
       count(*) FILTER (value = '') AS empty_values, count(*) FILTER (value <> trim(value, ' ')) AS padded_values,
       max(strlen(value))::INT AS longest_bytes
FROM enriched_requests UNPIVOT INCLUDE NULLS (value FOR column_name IN ({sql.REQUEST_COLUMNS}, hostname)) GROUP BY ALL
"""


def redacted_requests(spark: SparkSession, archive: str) -> DataFrame:
    """Write a shareable copy of the parsed requests, with IPs truncated to network prefixes and tokens redacted."""
    requests = read_table(spark, archive, "parsed_requests")
    return exports.write_redacted_requests(
        requests, new_scratch_path(spark, "redacted")
    )


REDACTED_REQUESTS_SQL = rf"""
SELECT * REPLACE (
    CASE WHEN {sql.HAS_IPV4_SHAPE} THEN regexp_replace(ip, '\d+$', '0')
         ELSE coalesce(nullif(regexp_extract(ip, '^(([[:xdigit:]]{{1,4}}:){{1,3}})[[:xdigit:].]*:[[:xdigit:]:.]*$', 1),
                              '') || ':', 'REDACTED') END AS ip,
    regexp_replace({sql.PATH}, '(?s)(;)[^/#]*|(#).*', '\1\2REDACTED', 'g')
    || if('?' IN url, '?', '') || array_to_string(
        [if(regexp_full_match(one, '|(page|sort|order|lang|v)=[\w.-]{{0,20}}'), one,
            regexp_extract(one, '^[\w.-]{{1,30}}=') || 'REDACTED') FOR one IN split(url[length({sql.PATH}) + 2:], '&')],
        '&') AS url)
FROM parsed_requests
"""


def typed_request_table(spark: SparkSession, archive: str) -> DataFrame:
    """Write landing zone lines as typed requests partitioned by UTC date, including protocol and referrer."""
    return exports.write_typed_requests(
        read_table(spark, archive, "landing_lines"), new_scratch_path(spark, "typed")
    )


TYPED_REQUESTS_SQL = f"""
SELECT ip, {sql.EVENT_TIME} AS requested_at, method, {sql.PATH} AS path,
       if(contains(url, '?'), substr(url, instr(url, '?') + 1), NULL) AS query, protocol, status_code::INT AS status,
       {sql.BYTES} AS bytes, nullif(nullif(referrer, '-'), '') AS referrer, user_agent, requested_at::DATE AS utc_date
FROM {sql.parsed("landing_lines")}
"""


def late_line_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Profile the lateness of out-of-order log lines for each server."""
    return quality.late_line_profile(read_table(spark, archive, "raw_log"))


LATE_LINE_PROFILE_SQL = f"""
WITH timed AS (SELECT server, line_id, epoch({sql.EVENT_TIME})::BIGINT AS t FROM {sql.parsed(sql.REPAIRED_LINES)})
SELECT server, CASE WHEN late = 0 THEN 'on_time' WHEN late <= 60 THEN 'minute' WHEN late <= 3600 THEN 'hour'
                    WHEN late <= 86400 THEN 'day' ELSE 'longer' END AS band,
       count(*) AS lines, max(late) AS max_late_seconds
FROM (SELECT server, max(t) OVER (PARTITION BY server ORDER BY line_id) - t AS late FROM timed WHERE t IS NOT NULL)
GROUP BY ALL
"""


def logging_gaps(spark: SparkSession, archive: str) -> DataFrame:
    """Find gaps of more than 30 minutes between consecutive requests."""
    return quality.logging_gaps(read_table(spark, archive, "parsed_requests"))


LOGGING_GAPS_SQL = f"""
SELECT lag(instant) OVER (ORDER BY t) AS gap_start, instant AS gap_end, t - lag(t) OVER (ORDER BY t) AS gap_seconds
FROM {sql.TIMED_REQUESTS} QUALIFY gap_seconds > 1800
"""


def lookup_coverage(spark: SparkSession, archive: str) -> DataFrame:
    """Measure daily hostname lookup coverage and the join fan-out that duplicate lookup keys would cause."""
    requests = read_table(spark, archive, "parsed_requests")
    lookup = read_table(spark, archive, "host_lookup")
    return hostnames.lookup_coverage(requests, lookup)


LOOKUP_COVERAGE_SQL = """
SELECT log_date, count(*) AS requests, count(*) FILTER (names > 0) AS named,
       count(*) FILTER (matches > 0 AND names = 0) AS nameless, count(*) FILTER (matches = 0) AS unlisted,
       sum(greatest(matches - 1, 0))::BIGINT AS extra_rows
FROM (SELECT log_date, (SELECT count(*) FROM host_lookup WHERE client = ip AND client <> '') AS matches,
             (SELECT count(*) FROM host_lookup WHERE client = ip AND client <> '' AND hostname <> '') AS names
      FROM parsed_requests)
GROUP BY log_date
"""


def unresolved_clients(spark: SparkSession, archive: str) -> DataFrame:
    """Export the IPs that still need a reverse DNS lookup, with their request counts."""
    requests = read_table(spark, archive, "parsed_requests")
    lookup = read_table(spark, archive, "host_lookup")
    return exports.export_unresolved_clients(
        requests, lookup, new_scratch_path(spark, "unresolved")
    )


UNRESOLVED_CLIENTS_SQL = """
SELECT ip, count(*) AS requests, min(log_date) AS first_day, max(log_date) AS last_day,
       ip IN (SELECT client FROM host_lookup WHERE client <> '') AS listed
FROM parsed_requests
WHERE ip NOT IN (SELECT client FROM host_lookup WHERE client <> '' AND hostname NOT IN ('', client)) GROUP BY ip
"""


def hostname_at_request_time(spark: SparkSession, archive: str) -> DataFrame:
    """Join each parsed request to its client's hostname as of the request time."""
    tables = (
        read_table(spark, archive, name)
        for name in ("parsed_requests", "host_lookup", "host_updates")
    )
    return hostnames.hostname_at_request_time(*tables)


HOSTNAME_AT_REQUEST_TIME_SQL = f"""
SELECT {sql.REQUEST_COLUMNS},
       nullif(coalesce((SELECT coalesce(u.hostname, '') FROM host_updates u
                        WHERE u.client = r.ip AND u.client <> '' AND timezone('UTC', resolved_at) <= r.instant
                        ORDER BY resolved_at DESC, update_id DESC LIMIT 1), name), '') AS hostname,
       log_date
FROM (SELECT *, {sql.EVENT_TIME} AS instant FROM parsed_requests) r LEFT JOIN {sql.CURRENT_HOSTNAMES} ON ip = client
"""


def hostname_history(spark: SparkSession, archive: str) -> DataFrame:
    """Build each client's hostname history with validity intervals (SCD Type 2)."""
    lookup = read_table(spark, archive, "host_lookup")
    updates = read_table(spark, archive, "host_updates")
    return hostnames.hostname_history(lookup, updates)


HOSTNAME_HISTORY_SQL = f"""
WITH changes AS (
    SELECT client, timezone('UTC', resolved_at) AS valid_from,
           last(nullif(hostname, '') ORDER BY resolved_at, update_id) AS hostname
    FROM host_updates WHERE client <> '' GROUP BY ALL
    UNION ALL SELECT client, NULL, name FROM {sql.CURRENT_HOSTNAMES}),
turns AS (
    FROM changes
    QUALIFY hostname IS DISTINCT FROM lag(hostname) OVER (PARTITION BY client ORDER BY valid_from NULLS FIRST))
SELECT client, hostname, valid_from,
       lead(valid_from) OVER (PARTITION BY client ORDER BY valid_from NULLS FIRST) AS valid_to
FROM turns QUALIFY hostname IS NOT NULL
"""
