"""Queries for visitor sessions and clickstream analysis."""

from pyspark.sql import DataFrame, SparkSession

from logweir.analytics import products, visits
from logweir.plans.exports import write_sessions
from logweir.queries import sql
from logweir.queries.content import SITE_HOST
from logweir.sources.archive import read_table
from logweir.sources.scratch import new_scratch_path

_PAGE_VIEWS = f"""(
    SELECT path, lead(path) OVER visitor AS next_path,
           t - lag(t) OVER visitor AS since_previous, lead(t) OVER visitor - t AS until_next
    FROM (SELECT DISTINCT ip, user_agent, t, path FROM {sql.TIMED_REQUESTS}
          WHERE status_code = '200' AND {sql.URL_KIND} = 'page' AND NOT {sql.IS_BOT})
    WINDOW visitor AS (PARTITION BY ip, user_agent ORDER BY t, path))"""


def client_sessions(spark: SparkSession, archive: str) -> DataFrame:
    """Write and return visitor sessions. A session ends after more than 30 minutes of inactivity."""
    return write_sessions(
        read_table(spark, archive, "parsed_requests"),
        new_scratch_path(spark, "sessions"),
    )


CLIENT_SESSIONS_SQL = f"""
SELECT ip, user_agent, min(instant) AS started_at, max(instant) AS ended_at, count(*) AS requests,
       {sql.TOTAL_BYTES} AS bytes, first(url ORDER BY t, url) AS first_url, last(url ORDER BY t, url) AS last_url
FROM {sql.SESSIONIZED_REQUESTS} GROUP BY ip, user_agent, session
"""


def entry_exit_pages(spark: SparkSession, archive: str) -> DataFrame:
    """Count session entries, exits and bounces per page."""
    return visits.entry_exit_pages(read_table(spark, archive, "parsed_requests"))


ENTRY_EXIT_PAGES_SQL = f"""
SELECT path, count(*) AS views, count(*) FILTER (enters) AS entries, count(*) FILTER (leaves) AS exits,
       count(*) FILTER (enters AND leaves) AS bounces, bounces / nullif(entries, 0) AS bounce_rate
FROM (SELECT path, coalesce(since_previous > 1800, true) AS enters, coalesce(until_next > 1800, true) AS leaves
      FROM {_PAGE_VIEWS})
GROUP BY path
"""


def page_transitions(spark: SparkSession, archive: str) -> DataFrame:
    """Compute page-to-page transition counts and probabilities."""
    return visits.page_transitions(read_table(spark, archive, "parsed_requests"))


PAGE_TRANSITIONS_SQL = f"""
SELECT path AS from_path, next_path AS to_path, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY path) AS probability, avg(until_next) AS mean_seconds
FROM {_PAGE_VIEWS} WHERE until_next <= 1800 GROUP BY path, next_path
"""


def checkout_funnel(spark: SparkSession, archive: str) -> DataFrame:
    """Count daily visitors reaching each funnel step in sequence: product, cart, checkout and order."""
    return visits.checkout_funnel(read_table(spark, archive, "parsed_requests"))


def _funnel_step_sql(prev_step: str, path: str) -> str:
    return f"""(
        SELECT log_date, ip, user_agent, min(served.t) AS t FROM served JOIN {prev_step} USING (log_date, ip, user_agent)
        WHERE path = '{path}' AND served.t >= {prev_step}.t GROUP BY ALL)"""


CHECKOUT_FUNNEL_SQL = f"""
WITH served AS (FROM {sql.TIMED_REQUESTS} WHERE status_code = '200'),
product AS (SELECT log_date, ip, user_agent, min(t) AS t FROM served WHERE path LIKE '/product/%' GROUP BY ALL),
cart AS {_funnel_step_sql("product", "/cart")},
checkout AS {_funnel_step_sql("cart", "/checkout")},
done AS {_funnel_step_sql("checkout", "/checkout/done")}
SELECT log_date, count(*) AS viewed, count(cart.t) AS carted, count(checkout.t) AS checked_out, count(done.t) AS ordered
FROM product LEFT JOIN cart USING (log_date, ip, user_agent) LEFT JOIN checkout USING (log_date, ip, user_agent)
LEFT JOIN done USING (log_date, ip, user_agent) GROUP BY log_date
"""


def order_sources(
    spark: SparkSession, archive: str, host: str = SITE_HOST
) -> DataFrame:
    """Count orders per external referrer, using last-touch attribution with a seven-day lookback window."""
    return visits.order_sources(read_table(spark, archive, "landing_lines"), host)


ORDER_SOURCES_SQL = f"""
WITH timed AS (SELECT *, epoch({sql.EVENT_TIME}) AS t FROM {sql.LINES_WITH_REFERRER_SOURCE} WHERE t IS NOT NULL),
orders AS (SELECT DISTINCT ip, user_agent, t FROM timed WHERE status_code = '200' AND path = '/checkout/done'),
credited AS (
    SELECT first(source ORDER BY r.t DESC, source DESC) AS source, o.t - max(r.t) AS wait
    FROM orders o LEFT JOIN (FROM timed WHERE source NOT IN ('{SITE_HOST}', '(direct)', '(other)')) r
        ON r.ip = o.ip AND r.user_agent = o.user_agent AND r.t BETWEEN o.t - 7 * 86400 AND o.t
    GROUP BY o.ip, o.user_agent, o.t)
SELECT coalesce(source, '(none)') AS source, count(*) AS orders, avg(wait) / 3600 AS mean_hours
FROM credited GROUP BY ALL
"""


def co_viewed_products(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top ten co-viewed products for each product, ranked by distinct visitors."""
    return products.co_viewed_products(read_table(spark, archive, "parsed_requests"))


CO_VIEWED_PRODUCTS_SQL = rf"""
WITH views AS (
    SELECT DISTINCT ip, user_agent, t, regexp_extract(url, '^/product/(\d+)', 1) AS product FROM {sql.TIMED_REQUESTS}
    WHERE status_code = '200' AND NOT {sql.IS_BOT} AND product <> ''),
pairs AS (
    SELECT a.product, b.product AS other_product, count(DISTINCT (ip, user_agent)) AS visitors
    FROM views a JOIN views b USING (ip, user_agent)
    WHERE a.product <> b.product AND abs(a.t - b.t) <= 300 GROUP BY ALL)
SELECT product, row_number() OVER (PARTITION BY product ORDER BY visitors DESC, other_product)::INT AS rank,
       other_product, visitors
FROM pairs QUALIFY rank <= 10
"""
