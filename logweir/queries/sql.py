"""Shared SQL fragments for the DuckDB queries."""

PATH = "split_part(url, '?', 1)"
BYTES = r"CASE WHEN regexp_full_match(size, '\d{1,12}') THEN size::BIGINT END"
TOTAL_BYTES = f"coalesce(sum({BYTES}), 0)::BIGINT"
URL_KIND = """CASE WHEN url LIKE '/api/%' THEN 'api'
               WHEN url LIKE '/static/%' OR url LIKE '/image/%' THEN 'asset' ELSE 'page' END"""
HAS_IPV4_SHAPE = r"regexp_full_match(ip, '\d{1,3}(\.\d{1,3}){3}')"
IS_VALID = f"coalesce({HAS_IPV4_SHAPE} AND status_code >= '200' AND status_code < '600', false)"
REQUEST_COLUMNS = "ip, timestamp, method, url, status_code, size, user_agent"

# Match a well-formed Combined Log Format line, and extract the date token that determines `log_date`.
LINE_PATTERN = r"""'^(\S+) \S+ \S+ \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\S+) "([^"]*)" "([^"]*)"'"""
DATE_TOKEN = r"regexp_extract(value, '\[(\d{2}/[A-Z][a-z]{2}/\d{4})', 1)"

_VALID_TIMESTAMP = r"\d\d/[A-Z][a-z]{2}/\d{4}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d [+-]((0\d|1[0-7])[0-5]\d|1800)"
EVENT_TIME = f"""CASE WHEN regexp_full_match(timestamp, '{_VALID_TIMESTAMP}') AND timestamp NOT LIKE '%/0000:%'
                   THEN timezone('UTC', try_strptime(timestamp, '%d/%b/%Y:%H:%M:%S %z')) END"""
TIMED_REQUESTS = f"""(
    SELECT *, epoch(instant)::BIGINT AS t, {PATH} AS path
    FROM (SELECT *, {EVENT_TIME} AS instant FROM parsed_requests) WHERE instant IS NOT NULL)"""
SESSIONIZED_REQUESTS = f"""(
    SELECT *, count(*) FILTER (silence > 1800) OVER (PARTITION BY ip, user_agent ORDER BY t) AS session
    FROM (SELECT *, t - lag(t) OVER (PARTITION BY ip, user_agent ORDER BY t) AS silence FROM {TIMED_REQUESTS}))"""

REPAIRED_LINES = "(SELECT line_id, server, decode(value, 'ignore') AS value, raw_log.value AS written FROM raw_log)"
LINES_WITH_DAY = f"""(
    SELECT *, CASE WHEN {DATE_TOKEN} NOT LIKE '%/0000' THEN try_strptime({DATE_TOKEN}, '%d/%b/%Y')::DATE END AS log_date
    FROM {REPAIRED_LINES})"""
SPLIT_LINES = (
    f"(SELECT value, log_date FROM {LINES_WITH_DAY} WHERE log_date IS NOT NULL)"
)
DAILY_LINES = r"""(
    SELECT value, load_no, try_cast(file_name[12:21] AS DATE) AS log_date FROM landing_lines
    WHERE regexp_full_match(file_name, 'access_log_\d{4}-\d\d-\d\d\.log') AND log_date >= DATE '0001-01-01')"""
CURRENT_HOSTNAMES = """(
    SELECT client, min(hostname) AS name FROM host_lookup WHERE client <> '' AND hostname <> '' GROUP BY client)"""


def ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


IS_BOT = f"regexp_matches({ascii_lower('user_agent')}, 'bot|crawl|spider')"


def line_fields(lines: str) -> str:
    """Build a subquery that adds the nine log fields to `lines`. All are empty for a malformed line."""
    field_names = "['ip', 'timestamp', 'method', 'url', 'protocol', 'status_code', 'size', 'referrer', 'user_agent']"
    return f"(SELECT unnest(regexp_extract(value, {LINE_PATTERN}, {field_names})), * FROM {lines})"


def parsed(lines: str) -> str:
    return f"(SELECT * FROM {line_fields(lines)} WHERE regexp_matches(value, {LINE_PATTERN}))"


def with_endpoint(requests: str) -> str:
    return rf"""(
        SELECT *, {PATH} AS path, split(path, '/') AS segments,
               list_position([regexp_full_match(segment, '\d+') FOR segment IN segments], true) AS id_at,
               array_to_string(if(id_at IS NULL, segments, segments[:id_at - 1] || ['{{id}}']), '/') AS endpoint
        FROM {requests})"""


ENDPOINT_REQUESTS = with_endpoint("parsed_requests")
RESPONSE_TIMES = rf"""(
    SELECT *, [piece[4:] FOR piece IN split(regexp_replace(value, {LINE_PATTERN}, ''), ' ') IF piece ^@ 'rt='][1] AS rt,
           if(regexp_full_match(rt, '\d{{1,6}}\.\d{{3}}'), (rt::DECIMAL(12, 3) * 1000)::BIGINT, NULL) AS response_ms
    FROM {with_endpoint(parsed("timed_lines"))})"""
LINES_WITH_REFERRER_SOURCE = rf"""(
    SELECT *, {PATH} AS path,
           if(referrer IN ('', '-'), '(direct)', coalesce(nullif(regexp_replace(host, '^www\.', ''), ''), '(other)'))
               AS source
    FROM (SELECT *, regexp_extract({ascii_lower("referrer")}, '^https?://([^/:?#]*)', 1) AS host
          FROM {parsed("landing_lines")}))"""


def enriched(requests: str, lookup: str = "host_lookup") -> str:
    return f"""(
        SELECT r.*, nullif(l.hostname, '') AS hostname
        FROM {requests} r LEFT JOIN (FROM {lookup} WHERE client <> '') l ON r.ip = l.client)"""


def cleaned(requests: str, first_by: str = "NULL::INT") -> str:
    """Build a subquery that validates and deduplicates `requests`, ranking duplicates by `first_by` first if given."""
    return f"""(
        SELECT * FROM (SELECT * REPLACE (coalesce(hostname, 'Unknown') AS hostname) FROM {requests} WHERE {IS_VALID})
        QUALIFY row_number() OVER (PARTITION BY log_date, ip, timestamp, url
                                   ORDER BY {first_by}, status_code, method, size, user_agent, hostname) = 1)"""


def daily_top_ten(requests: str, key: str, count_alias: str) -> str:
    return f"""(
        SELECT log_date, row_number() OVER (PARTITION BY log_date ORDER BY count(*) DESC, {key})::INT AS rank,
               {key}, count(*) AS {count_alias}
        FROM {requests} GROUP BY log_date, {key} QUALIFY rank <= 10)"""


def status_shares(requests: str) -> str:
    return f"""(
        SELECT log_date, status_code, count(*) AS count,
               printf('%.2f', count(*) / sum(count(*)) OVER (PARTITION BY log_date) * 100)::DOUBLE AS percentage
        FROM {requests} GROUP BY log_date, status_code)"""


def daily_reports(requests: str, days: str) -> str:
    """Build a subquery that returns a nested report on `requests` for every `log_date` in `days`."""

    def build_top_list(key: str, count_alias: str) -> str:
        return f"""coalesce((SELECT list(struct_pack({key}, {count_alias}) ORDER BY rank)
                             FROM {daily_top_ten("kept", key, count_alias)} WHERE log_date = d.day), [])"""

    return f"""(
        WITH kept AS MATERIALIZED {requests}
        SELECT day::VARCHAR AS date, (SELECT count(*) FROM kept WHERE log_date = d.day) AS total_records,
               {build_top_list("ip", "visits")} AS top_ips, {build_top_list("url", "hits")} AS top_urls,
               coalesce((SELECT list(struct_pack(code := status_code, count, percentage) ORDER BY status_code)
                         FROM {status_shares("kept")} WHERE log_date = d.day), []) AS status_codes,
               {build_top_list("hostname", "visits")} AS top_hostnames
        FROM (SELECT DISTINCT log_date AS day FROM {days}) d)"""
