"""Content queries: page traffic, internal links, search terms and referrers."""

from pyspark.sql import DataFrame, SparkSession

from logweir.analytics import content, reliability, site_graph
from logweir.queries import sql
from logweir.sources.archive import read_table

SITE_HOST = "shop.example"


def url_daily_movers(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top ten paths by day-over-day traffic increase and the top ten by decrease."""
    return content.url_daily_movers(read_table(spark, archive, "parsed_requests"))


URL_DAILY_MOVERS_SQL = f"""
WITH today AS (SELECT log_date, {sql.PATH} AS path, count(*) AS n FROM parsed_requests GROUP BY ALL),
yesterday AS (SELECT log_date + 1 AS log_date, path, n FROM today),
compared AS (
    SELECT log_date, path, coalesce(today.n, 0) AS hits, coalesce(yesterday.n, 0) AS previous_hits
    FROM today FULL JOIN yesterday USING (log_date, path))
SELECT log_date, if(hits > previous_hits, 'up', 'down') AS direction,
       row_number() OVER (PARTITION BY log_date, direction ORDER BY abs(hits - previous_hits) DESC, path)::INT AS rank,
       path, hits, previous_hits
FROM compared
WHERE hits <> previous_hits AND log_date IN (SELECT log_date FROM today INTERSECT SELECT log_date FROM yesterday)
QUALIFY rank <= 10
"""


def broken_links(spark: SparkSession, archive: str) -> DataFrame:
    """Find paths that returned 404 or 410, with their referring pages."""
    return reliability.broken_links(read_table(spark, archive, "landing_lines"))


BROKEN_LINKS_SQL = f"""
WITH requests AS (SELECT *, {sql.PATH} AS path FROM {sql.parsed("landing_lines")})
SELECT path, split_part(referrer, '?', 1) AS linked_from, count(*) AS hits, count(DISTINCT ip) AS client_count,
       path IN (SELECT path FROM requests WHERE status_code = '200') AS ever_served
FROM requests WHERE status_code IN ('404', '410') AND referrer NOT IN ('', '-') GROUP BY path, linked_from
"""


def search_terms(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate visitors' search terms, normalized across encodings and spellings."""
    return content.search_terms(read_table(spark, archive, "parsed_requests"))


def referrer_sources(
    spark: SparkSession, archive: str, host: str = SITE_HOST
) -> DataFrame:
    """Aggregate traffic by external referrer."""
    return content.referrer_sources(read_table(spark, archive, "landing_lines"), host)


REFERRER_SOURCES_SQL = f"""
SELECT source, count(*) AS requests, count(DISTINCT ip) AS client_count, first(path ORDER BY n DESC, path) AS top_path
FROM (SELECT *, count(*) OVER (PARTITION BY source, path) AS n FROM {sql.LINES_WITH_REFERRER_SOURCE})
WHERE source <> '{SITE_HOST}' GROUP BY source
"""


def page_importance(
    spark: SparkSession, archive: str, host: str = SITE_HOST
) -> DataFrame:
    """Compute each page's PageRank over the internal links that visitors followed."""
    return site_graph.page_importance(
        read_table(spark, archive, "landing_lines"), f"https://{host}"
    )


def click_depth(spark: SparkSession, archive: str, host: str = SITE_HOST) -> DataFrame:
    """Compute each page's click depth from the home page and identify unreachable pages."""
    return site_graph.click_depth(
        read_table(spark, archive, "landing_lines"), f"https://{host}"
    )


def page_weight(
    spark: SparkSession, archive: str, site_host: str = SITE_HOST
) -> DataFrame:
    """Count the asset and API requests triggered by each page's views and sum their bytes."""
    return content.page_weight(
        read_table(spark, archive, "landing_lines"), f"https://{site_host}"
    )


PAGE_WEIGHT_SQL = f"""
WITH lines AS MATERIALIZED (
    SELECT *, row_number() OVER () AS line, epoch({sql.EVENT_TIME}) AS t, {sql.URL_KIND} AS kind
    FROM {sql.parsed("landing_lines")} WHERE t IS NOT NULL),
viewed AS (SELECT DISTINCT ip, user_agent, url, t FROM lines WHERE kind = 'page' AND status_code = '200'),
loaded AS (
    SELECT DISTINCT ON (line) v.*, line, {sql.BYTES} AS bytes FROM lines r JOIN viewed v USING (ip, user_agent)
    WHERE kind <> 'page' AND referrer = 'https://{SITE_HOST}' || v.url AND r.t - v.t BETWEEN 0 AND 30 ORDER BY v.t DESC)
SELECT {sql.PATH} AS path, count(*) AS views, sum(resources)::BIGINT AS resources, sum(bytes)::BIGINT AS resource_bytes,
       max(bytes)::BIGINT AS max_view_bytes
FROM (SELECT url, count(line) AS resources, coalesce(sum(bytes), 0) AS bytes
      FROM viewed LEFT JOIN loaded USING (ip, user_agent, url, t) GROUP BY ip, user_agent, url, t)
GROUP BY path
"""
