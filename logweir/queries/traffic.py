"""Queries for traffic volume, composition and service health."""

from pyspark.sql import DataFrame, SparkSession

from logweir.analytics import capacity, latency, reliability, traffic
from logweir.queries import sql
from logweir.sources.archive import read_table


def weekly_top_lists(spark: SparkSession, archive: str) -> DataFrame:
    """Return each week's top ten clients and URLs by request count."""
    return traffic.weekly_top_lists(read_table(spark, archive, "parsed_requests"))


WEEKLY_TOP_LISTS_SQL = """
SELECT week_start, list_name,
       row_number() OVER (PARTITION BY week_start, list_name ORDER BY count(*) DESC, item)::INT AS rank,
       item, count(*) AS requests, count(DISTINCT log_date) AS active_days
FROM (SELECT *, date_trunc('week', log_date)::DATE AS week_start FROM parsed_requests)
    UNPIVOT (item FOR list_name IN (ip, url))
GROUP BY week_start, list_name, item QUALIFY rank <= 10
"""


def traffic_cube(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate requests, clients and bytes by day, method and status class, with all subtotals."""
    return traffic.traffic_cube(read_table(spark, archive, "parsed_requests"))


TRAFFIC_CUBE_SQL = f"""
SELECT log_date, method, status_class, count(*) AS requests, count(DISTINCT ip) AS client_count,
       {sql.TOTAL_BYTES} AS bytes
FROM (SELECT *, left(status_code, 1) || 'xx' AS status_class FROM parsed_requests)
GROUP BY CUBE (log_date, method, status_class) HAVING requests > 0
"""


def hourly_traffic(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate requests, clients, server errors and bytes per UTC hour, including hours with no traffic."""
    return traffic.hourly_traffic(read_table(spark, archive, "parsed_requests"))


HOURLY_TRAFFIC_SQL = f"""
WITH timed AS {sql.TIMED_REQUESTS},
hours AS (SELECT day + to_hours(unnest(range(24))) AS hour_start FROM (SELECT DISTINCT instant::DATE AS day FROM timed))
SELECT hour_start, count(ip) AS requests, count(DISTINCT ip) AS client_count,
       count(*) FILTER (status_code LIKE '5%') AS server_errors, {sql.TOTAL_BYTES} AS bytes
FROM hours LEFT JOIN timed ON date_trunc('hour', instant) = hour_start GROUP BY hour_start
"""


def traffic_anomalies(spark: SparkSession, archive: str) -> DataFrame:
    """Find hours whose request count is an outlier relative to the median for that hour of day."""
    return traffic.traffic_anomalies(read_table(spark, archive, "parsed_requests"))


TRAFFIC_ANOMALIES_SQL = f"""
WITH usual AS (
    SELECT hour_start, requests, median(requests) OVER (PARTITION BY hour(hour_start)) AS usual
    FROM ({HOURLY_TRAFFIC_SQL})),
spread AS (SELECT *, median(abs(requests - usual)) OVER (PARTITION BY hour(hour_start)) AS spread FROM usual)
SELECT *, (requests - usual) / greatest(spread, 1) AS score
FROM spread WHERE abs(requests - usual) > 5 * greatest(spread, 1)
"""


def traffic_drift(spark: SparkSession, archive: str) -> DataFrame:
    """Measure daily distribution drift in status class, URL kind and bot share against the previous seven days."""
    return traffic.traffic_drift(read_table(spark, archive, "parsed_requests"))


TRAFFIC_DRIFT_SQL = f"""
WITH facts AS (
    FROM (SELECT log_date AS day, left(status_code, 1) || 'xx' AS status_class, {sql.URL_KIND} AS url_kind,
                 if({sql.IS_BOT}, 'bot', 'person') AS sender FROM parsed_requests)
    UNPIVOT (value FOR dimension IN (status_class, url_kind, sender))),
shifts AS (
    SELECT log_date, dimension, value,
           count(*) FILTER (day = log_date) / sum(count(*) FILTER (day = log_date)) OVER mix * 100
           - count(*) FILTER (day < log_date) / nullif(sum(count(*) FILTER (day < log_date)) OVER mix, 0) * 100 AS shift
    FROM (SELECT DISTINCT log_date FROM parsed_requests) JOIN facts ON day BETWEEN log_date - 7 AND log_date
    GROUP BY log_date, dimension, value WINDOW mix AS (PARTITION BY log_date, dimension))
SELECT log_date, dimension, sum(abs(shift)) / 2 AS drift_pct, last(value ORDER BY shift, value) AS top_gainer
FROM shifts WHERE shift IS NOT NULL GROUP BY ALL
"""


def bot_share(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the daily share of traffic from self-identified bots."""
    return traffic.bot_share(read_table(spark, archive, "parsed_requests"))


BOT_SHARE_SQL = f"""
SELECT log_date, count(*) AS requests, count(*) FILTER (bot) AS bot_requests,
       count(DISTINCT ip) FILTER (bot) AS bot_clients, coalesce(sum({sql.BYTES}) FILTER (bot), 0)::BIGINT AS bot_bytes,
       bot_requests / requests * 100 AS bot_pct
FROM (SELECT *, {sql.IS_BOT} AS bot FROM parsed_requests) GROUP BY log_date
"""


def url_kind_share(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the daily share of requests and bytes for assets, API calls and pages."""
    return traffic.url_kind_share(read_table(spark, archive, "parsed_requests"))


URL_KIND_SHARE_SQL = f"""
SELECT *, requests / sum(requests) OVER (PARTITION BY log_date) * 100 AS request_pct,
       bytes / nullif(sum(bytes) OVER (PARTITION BY log_date), 0) * 100 AS byte_pct
FROM (SELECT log_date, {sql.URL_KIND} AS kind, count(*) AS requests, count(*) FILTER (status_code = '304') AS not_modified,
             {sql.TOTAL_BYTES} AS bytes
      FROM parsed_requests GROUP BY ALL)
"""


def endpoint_health(spark: SparkSession, archive: str) -> DataFrame:
    """Compute request counts, error counts and exact response-size percentiles per endpoint."""
    return reliability.endpoint_health(read_table(spark, archive, "parsed_requests"))


ENDPOINT_HEALTH_SQL = f"""
SELECT method, endpoint, count(*) AS requests, count(*) FILTER (status_code LIKE '4%') AS client_errors,
       count(*) FILTER (status_code LIKE '5%') AS server_errors,
       list(bytes ORDER BY bytes)[(count(bytes) * 50 + 99) // 100] AS p50_bytes,
       list(bytes ORDER BY bytes)[(count(bytes) * 95 + 99) // 100] AS p95_bytes
FROM (SELECT *, {sql.BYTES} AS bytes FROM {sql.ENDPOINT_REQUESTS}) GROUP BY method, endpoint
"""


def error_incidents(spark: SparkSession, archive: str) -> DataFrame:
    """Find periods with a high server-error rate and count the affected clients."""
    return reliability.error_incidents(read_table(spark, archive, "parsed_requests"))


ERROR_INCIDENTS_SQL = f"""
WITH slotted AS (
    SELECT ip, time_bucket(INTERVAL 5 MINUTE, instant) AS slot, status_code LIKE '5%' AS failed
    FROM {sql.TIMED_REQUESTS}),
bad AS (SELECT slot FROM slotted GROUP BY slot HAVING count_if(failed) >= 3 AND count_if(failed) * 5 >= count(*)),
starts AS (SELECT slot AS started_at FROM bad WHERE slot - INTERVAL 5 MINUTE NOT IN (FROM bad))
SELECT started_at, max(slot) + INTERVAL 5 MINUTE AS ended_at, count(*) AS requests, count(*) FILTER (failed) AS errors,
       count(DISTINCT ip) FILTER (failed) AS affected_clients
FROM slotted JOIN bad USING (slot) ASOF JOIN starts ON slot >= started_at GROUP BY started_at
"""


def error_budget(spark: SparkSession, archive: str) -> DataFrame:
    """Compute daily availability and the daily and trailing seven-day error budget burn rates for a 99.5% SLO."""
    return reliability.error_budget(read_table(spark, archive, "parsed_requests"))


ERROR_BUDGET_SQL = """
SELECT log_date, count(*) AS requests, count(*) FILTER (status_code LIKE '5%') AS server_errors,
       (1 - server_errors / requests) * 100 AS availability_pct, server_errors / requests / 0.005 AS burn_rate,
       (SELECT count(*) FILTER (status_code LIKE '5%') / count(*) / 0.005 FROM parsed_requests
        WHERE log_date BETWEEN today.log_date - 6 AND today.log_date) AS trailing_burn_rate
FROM parsed_requests today GROUP BY log_date
"""


def peak_concurrent_sessions(spark: SparkSession, archive: str) -> DataFrame:
    """Compute peak concurrent sessions per UTC day for capacity planning."""
    return capacity.peak_concurrent_sessions(
        read_table(spark, archive, "parsed_requests")
    )


PEAK_CONCURRENT_SESSIONS_SQL = f"""
WITH spans AS (
    SELECT min(instant) AS started_at, max(instant) AS ended_at
    FROM {sql.SESSIONIZED_REQUESTS} GROUP BY ip, user_agent, session),
openings AS (
    SELECT greatest(started_at, unnest(generate_series(started_at::DATE, ended_at::DATE, INTERVAL 1 DAY))) AS moment
    FROM spans)
SELECT moment::DATE AS utc_date, count(*) AS sessions, max(open) AS peak_sessions,
       first(moment ORDER BY open DESC, moment) AS peak_at
FROM (SELECT moment, (SELECT count(*) FROM spans WHERE moment BETWEEN started_at AND ended_at) AS open FROM openings)
GROUP BY ALL
"""


def cache_potential(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the origin requests and bytes that a shared cache, flushed hourly, would have saved."""
    return capacity.cache_potential(read_table(spark, archive, "parsed_requests"))


CACHE_POTENTIAL_SQL = f"""
SELECT instant::DATE AS utc_date, {sql.URL_KIND} AS kind, count(*) AS cacheable, count(*) FILTER (hit) AS hits,
       coalesce(sum({sql.BYTES}) FILTER (hit), 0)::BIGINT AS saved_bytes, hits / cacheable * 100 AS hit_pct
FROM (SELECT *, row_number() OVER (PARTITION BY url, date_trunc('hour', instant) ORDER BY {sql.BYTES} DESC) > 1 AS hit
      FROM {sql.TIMED_REQUESTS} WHERE method = 'GET' AND status_code = '200'
      AND NOT regexp_matches(url, '{capacity.PRIVATE_URL_PATTERN}'))
GROUP BY utc_date, kind
"""


def endpoint_latency(spark: SparkSession, archive: str) -> DataFrame:
    """Compute daily latency percentiles and share of total response time, per endpoint and site-wide."""
    return latency.endpoint_latency(read_table(spark, archive, "timed_lines"))


ENDPOINT_LATENCY_SQL = f"""
SELECT log_date, endpoint, requests, n AS timed_requests, times[(n * 50 + 99) // 100] AS p50_ms,
       times[(n * 95 + 99) // 100] AS p95_ms, times[(n * 99 + 99) // 100] AS p99_ms, times[n] AS max_ms, total_ms,
       total_ms / nullif(max(total_ms) OVER (PARTITION BY log_date), 0) AS time_share
FROM (SELECT log_date, endpoint, count(*) AS requests, count(response_ms) AS n,
             list(response_ms ORDER BY response_ms) AS times, coalesce(sum(response_ms), 0)::BIGINT AS total_ms
      FROM {sql.RESPONSE_TIMES} GROUP BY log_date, ROLLUP (endpoint))
"""


def latency_regressions(spark: SparkSession, archive: str) -> DataFrame:
    """Find endpoints whose median latency regressed against the previous seven days, and count affected clients."""
    return latency.latency_regressions(read_table(spark, archive, "timed_lines"))


LATENCY_REGRESSIONS_SQL = f"""
WITH timed AS MATERIALIZED (
    SELECT log_date, endpoint, ip, response_ms FROM {sql.RESPONSE_TIMES} WHERE response_ms IS NOT NULL),
baselines AS (
    SELECT d.log_date, d.endpoint, count(*) AS baseline_requests,
           list(response_ms ORDER BY response_ms)[(count(*) + 1) // 2] AS baseline_ms
    FROM (SELECT DISTINCT log_date, endpoint FROM timed) d
    JOIN timed t ON t.endpoint = d.endpoint AND d.log_date - t.log_date BETWEEN 1 AND 7 GROUP BY 1, 2)
SELECT log_date, endpoint, count(*) AS requests, baseline_requests,
       list(response_ms ORDER BY response_ms)[(count(*) + 1) // 2] AS median_ms, baseline_ms,
       count(DISTINCT ip) FILTER (response_ms > greatest(1.5 * baseline_ms, baseline_ms + 50)) AS affected_clients
FROM timed JOIN baselines USING (log_date, endpoint) GROUP BY log_date, endpoint, baseline_requests, baseline_ms
HAVING least(requests, baseline_requests) >= 20 AND median_ms > greatest(1.5 * baseline_ms, baseline_ms + 50)
"""
