"""Queries on client activity, networks, crawlers and abuse detection."""

from pyspark.sql import DataFrame, SparkSession

from logweir.analytics import abuse, clients, crawlers
from logweir.queries import sql
from logweir.sources.archive import read_table


def active_clients(spark: SparkSession, archive: str) -> DataFrame:
    """Return active, new, trailing 7-day and cumulative client counts for each day."""
    return clients.active_clients(read_table(spark, archive, "parsed_requests"))


ACTIVE_CLIENTS_SQL = """
WITH seen AS (SELECT DISTINCT ip, log_date AS day, min(log_date) OVER (PARTITION BY ip) AS since FROM parsed_requests)
SELECT day AS log_date, count(*) AS daily_clients, count(*) FILTER (day = since) AS new_clients,
       (SELECT count(DISTINCT ip) FROM seen WHERE day BETWEEN today.day - 6 AND today.day) AS weekly_clients,
       (SELECT count(DISTINCT ip) FROM seen WHERE day <= today.day) AS total_clients
FROM seen today GROUP BY day
"""


def client_retention(spark: SparkSession, archive: str) -> DataFrame:
    """Return daily retention for client cohorts defined by first-seen date."""
    return clients.client_retention(read_table(spark, archive, "parsed_requests"))


CLIENT_RETENTION_SQL = """
WITH members AS (SELECT ip, min(log_date) AS cohort_date FROM parsed_requests GROUP BY ip),
cohorts AS (SELECT cohort_date, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT cohort_date, (log_date - cohort_date)::INT AS days_later, cohort_size, count(DISTINCT ip) AS returned,
       returned / cohort_size AS retention
FROM parsed_requests JOIN members USING (ip) JOIN cohorts USING (cohort_date)
GROUP BY cohort_date, days_later, cohort_size
"""


def network_traffic(spark: SparkSession, archive: str) -> DataFrame:
    """Return daily traffic by network, using the longest prefix match among CIDR blocks."""
    requests = read_table(spark, archive, "parsed_requests")
    blocks = read_table(spark, archive, "ip_blocks")
    return clients.network_traffic(requests, blocks)


def _address_bits(text: str) -> str:
    """Build a SQL expression that converts an IPv4 address to 32 binary digits, or null if it is invalid."""
    octets = f"split({text}, '.')::INT[]"
    return rf"""CASE WHEN NOT regexp_full_match({text}, '\d{{1,3}}(\.\d{{1,3}}){{3}}') THEN NULL
                     WHEN list_max({octets}) <= 255
                     THEN array_to_string([lpad(bin(octet), 8, '0') FOR octet IN {octets}], '') END"""


NETWORK_TRAFFIC_SQL = rf"""
WITH blocks AS (
    SELECT *, {_address_bits("split_part(cidr, '/', 1)")} AS bits, try_cast(split_part(cidr, '/', 2) AS INT) AS length
    FROM ip_blocks WHERE regexp_full_match(cidr, '[^/]*/\d\d?')),
clients AS (SELECT DISTINCT ip, {_address_bits("ip")} AS bits FROM parsed_requests),
placed AS (
    SELECT DISTINCT ON (ip) ip, block_id, network_name
    FROM clients JOIN blocks ON length <= 32 AND starts_with(clients.bits, left(blocks.bits, length))
    ORDER BY length DESC, block_id)
SELECT log_date, block_id, network_name, count(*) AS requests, count(DISTINCT ip) AS client_count,
       {sql.TOTAL_BYTES} AS bytes
FROM parsed_requests LEFT JOIN placed USING (ip) GROUP BY ALL
"""


def crawler_verification(spark: SparkSession, archive: str) -> DataFrame:
    """Detect spoofed crawlers by checking the domain in each user agent against the client's hostname."""
    requests = read_table(spark, archive, "parsed_requests")
    lookup = read_table(spark, archive, "host_lookup")
    return crawlers.crawler_verification(requests, lookup)


CRAWLER_VERIFICATION_SQL = rf"""
WITH claims AS (
    SELECT ip, regexp_extract({sql.ascii_lower("user_agent")}, '\+https?://([a-z0-9.-]*)', 1) AS claimed_domain,
           count(*) AS requests
    FROM parsed_requests WHERE claimed_domain <> '' GROUP BY ALL),
names AS (
    SELECT client AS ip, regexp_replace({sql.ascii_lower("hostname")}, '\.$', '') AS name
    FROM host_lookup WHERE client <> '' AND hostname <> '')
SELECT claims.*, CASE WHEN count(name) = 0 THEN 'unresolved'
                      WHEN bool_or(name = claimed_domain OR ends_with(name, '.' || claimed_domain)) THEN 'verified'
                      ELSE 'mismatch' END AS verdict
FROM claims LEFT JOIN names USING (ip) GROUP BY ALL
"""


def crawl_revisits(spark: SparkSession, archive: str) -> DataFrame:
    """Return each crawler's fetch counts and the time between its visits to the same path."""
    return crawlers.crawl_revisits(read_table(spark, archive, "parsed_requests"))


CRAWL_REVISITS_SQL = f"""
SELECT user_agent, count(*) AS fetches, count(DISTINCT path) AS paths,
       count(*) FILTER (wait <= 3600) AS revisits_within_hour, median(wait) AS median_wait_seconds
FROM (SELECT *, t - lag(t) OVER (PARTITION BY user_agent, path ORDER BY t) AS wait
      FROM (SELECT DISTINCT user_agent, path, t FROM {sql.TIMED_REQUESTS} WHERE {sql.IS_BOT}))
GROUP BY user_agent
"""


def crawl_coverage(spark: SparkSession, archive: str) -> DataFrame:
    """Count, per endpoint, the pages fetched only by crawlers and those viewed by humans but never crawled."""
    return crawlers.crawl_coverage(read_table(spark, archive, "parsed_requests"))


CRAWL_COVERAGE_SQL = f"""
SELECT endpoint, count(DISTINCT path) AS pages, count(DISTINCT path) FILTER (NOT viewed) AS only_crawled,
       count(DISTINCT path) FILTER (NOT crawled) AS never_crawled, count(*) FILTER (NOT viewed) AS wasted_fetches
FROM (SELECT *, bool_or({sql.IS_BOT}) OVER page AS crawled, bool_or(NOT {sql.IS_BOT}) OVER page AS viewed
      FROM {sql.ENDPOINT_REQUESTS} WHERE status_code = '200' AND {sql.URL_KIND} = 'page' WINDOW page AS (PARTITION BY path))
GROUP BY endpoint
"""


def client_peak_rates(spark: SparkSession, archive: str) -> DataFrame:
    """Return each client's peak request count in a sliding 60-second window, to help choose a rate limit."""
    return abuse.client_peak_rates(read_table(spark, archive, "parsed_requests"))


CLIENT_PEAK_RATES_SQL = f"""
SELECT ip, count(*) AS requests, max(rate) AS peak_requests, first(instant ORDER BY rate DESC, instant) AS peak_at
FROM (SELECT *, count(*) OVER (PARTITION BY ip ORDER BY t RANGE 59 PRECEDING) AS rate FROM {sql.TIMED_REQUESTS})
GROUP BY ip
"""


def rate_limit_impact(spark: SparkSession, archive: str) -> DataFrame:
    """Count the requests, clients and non-bot clients that each of five rate limits would have throttled."""
    return abuse.rate_limit_impact(read_table(spark, archive, "parsed_requests"))


RATE_LIMIT_IMPACT_SQL = f"""
SELECT per_minute, count(*) FILTER (number > per_minute) AS throttled_requests,
       count(DISTINCT ip) FILTER (number > per_minute) AS throttled_clients,
       count(DISTINCT ip) FILTER (number > per_minute AND NOT is_bot) AS throttled_people
FROM (SELECT ip, row_number() OVER (PARTITION BY ip, date_trunc('minute', instant)) AS number,
             bool_or({sql.IS_BOT}) OVER (PARTITION BY ip) AS is_bot, unnest([10, 30, 60, 120, 300]) AS per_minute
      FROM {sql.TIMED_REQUESTS})
GROUP BY per_minute
"""


def probing_clients(spark: SparkSession, archive: str) -> DataFrame:
    """Find clients that scan the site for hidden or forbidden paths."""
    return abuse.probing_clients(read_table(spark, archive, "parsed_requests"))


PROBING_CLIENTS_SQL = f"""
WITH judged AS (
    SELECT *, {sql.PATH} AS path, status_code IN ('403', '404') AS refused,
           bool_or(status_code = '200') OVER (PARTITION BY path) AS served
    FROM parsed_requests)
SELECT log_date, ip, count(*) AS requests, count(*) FILTER (refused) AS refusals,
       count(DISTINCT path) FILTER (refused) AS refused_paths,
       count(DISTINCT path) FILTER (refused AND NOT served) AS never_served_paths
FROM judged GROUP BY log_date, ip HAVING refused_paths >= 10 AND refusals * 2 >= requests
"""


def login_guessing(spark: SparkSession, archive: str) -> DataFrame:
    """Find possible brute-force logins: successes that follow a burst of failures from the same IP address."""
    return abuse.login_guessing(read_table(spark, archive, "parsed_requests"))


LOGIN_GUESSING_SQL = f"""
WITH logins AS (FROM {sql.TIMED_REQUESTS} WHERE method = 'POST' AND path = '/account/login')
SELECT s.ip, s.instant AS succeeded_at, count(*) AS failures, min(f.instant) AS first_failure_at
FROM (SELECT DISTINCT ip, instant, t FROM logins WHERE status_code = '302') s
JOIN logins f ON f.status_code = '401' AND f.ip = s.ip AND f.t >= s.t - 600 AND f.t < s.t
GROUP BY ALL HAVING failures >= 5
"""


def similar_clients(spark: SparkSession, archive: str) -> DataFrame:
    """Find pairs of clients that fetch nearly the same paths, a sign of one scraper using many IP addresses."""
    return abuse.similar_clients(read_table(spark, archive, "parsed_requests"))


def linked_clients(spark: SparkSession, archive: str) -> DataFrame:
    """Group IP addresses that share session tokens, directly or transitively, into actors."""
    return abuse.linked_clients(read_table(spark, archive, "parsed_requests"))


def browser_device_share(spark: SparkSession, archive: str) -> DataFrame:
    """Return daily non-bot traffic by device type, browser and major version."""
    return clients.browser_device_share(read_table(spark, archive, "parsed_requests"))


BROWSER_SHARES_SQL = rf"""
SELECT log_date, device, if(product.name = 'Version', 'Safari', product.name) AS browser,
       product.major AS major_version, count(*) AS requests, count(DISTINCT ip) AS client_count,
       count(*) / sum(count(*)) OVER (PARTITION BY log_date) * 100 AS request_pct
FROM (SELECT *, {sql.ascii_lower("user_agent")} AS agent,
             CASE WHEN regexp_matches(agent, 'tablet|ipad') THEN 'tablet' WHEN agent LIKE '%mobi%' THEN 'mobile'
                  WHEN agent LIKE 'mozilla/%' THEN 'desktop' ELSE 'other' END AS device,
             [regexp_extract(piece, '^([A-Za-z-]+)/(\d+)', ['name', 'major'])
              FOR piece IN split(user_agent, ' ')] AS named,
             [one FOR one IN named IF one.name NOT IN ('', 'Safari', 'Mobile')][-1] AS product
      FROM parsed_requests WHERE NOT {sql.IS_BOT})
GROUP BY 1, 2, 3, 4
"""
