"""Clickstream analysis: sessions, navigation, funnels and attribution. Visitors are keyed by IP and user agent."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.clients import is_declared_bot
from logweir.functions.numbers import total
from logweir.functions.responses import response_bytes
from logweir.functions.times import HOUR, MINUTE, WEEK
from logweir.functions.urls import referrer_source, url_kind, url_path
from logweir.operators.joins import salted_join
from logweir.operators.parse import parse_requests
from logweir.operators.reuse import (
    shared,
    filter_with_subexpression_reuse,
    with_column_no_pushdown,
)
from logweir.operators.sessions import (
    SESSION_GAP,
    VISITOR_KEY,
    join_fragments,
    build_partial_sessions,
)
from logweir.operators.timeline import (
    running_max,
    with_epoch_second,
    with_adjacent_events,
)
from logweir.sources.scratch import stored

_VIEW_SLICE_SECONDS = 10 * MINUTE

# The funnel steps that follow a product view, in order, mapped to their paths.
_CHECKOUT_STEPS = {
    "carted": "/cart",
    "checked_out": "/checkout",
    "ordered": "/checkout/done",
}


def client_sessions(requests: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return one row per session, including bots, with its time span, request count, bytes, and first and last URL."""
    timestamped_url = F.struct("second", "url")
    partial_sessions = build_partial_sessions(
        requests,
        F.sum(response_bytes()).alias("bytes"),
        F.min(timestamped_url).alias("first"),
        F.max(timestamped_url).alias("last"),
        gap=gap,
    )
    return join_fragments(
        partial_sessions,
        total("bytes").alias("bytes"),
        F.min("first").url.alias("first_url"),
        F.max("last").url.alias("last_url"),
        gap=gap,
    )


def filter_successful_human_requests(requests: DataFrame) -> DataFrame:
    """Keep requests with status 200 and a valid timestamp (added as `second`), excluding self-declared bots."""
    return with_epoch_second(
        filter_with_subexpression_reuse(
            requests.filter(F.col("status_code") == "200"),
            ~is_declared_bot("user_agent"),
        )
    )


def page_views(requests: DataFrame) -> DataFrame:
    """Return distinct non-bot page views with the `previous` and `next` view in the same session, or null if none."""
    page_requests = filter_successful_human_requests(
        requests.filter(url_kind(F.col("url")) == "page")
    )
    views = page_requests.select(
        *VISITOR_KEY, "second", url_path("url").alias("path")
    ).distinct()
    with_adjacent_views = with_adjacent_events(
        views, VISITOR_KEY, ["path"], _VIEW_SLICE_SECONDS
    )
    return with_adjacent_views.withColumns(
        {
            name: F.when(
                F.abs(F.col(name).second - F.col("second")) <= SESSION_GAP, F.col(name)
            )
            for name in ("previous", "next")
        }
    )


def entry_exit_pages(requests: DataFrame) -> DataFrame:
    """Return views, entries, exits, bounces (single-view sessions) and bounce rate per page."""
    is_entry = F.col("previous").isNull()
    is_exit = F.col("next").isNull()
    page_stats = (
        page_views(requests)
        .groupBy("path")
        .agg(
            F.count("*").alias("views"),
            F.count_if(is_entry).alias("entries"),
            F.count_if(is_exit).alias("exits"),
            F.count_if(is_entry & is_exit).alias("bounces"),
        )
    )
    return page_stats.withColumn("bounce_rate", F.try_divide("bounces", "entries"))


def page_transitions(requests: DataFrame) -> DataFrame:
    """Return the count, probability and mean duration of each direct page-to-page transition."""
    transitions = shared(
        page_views(requests)
        .filter(F.col("next").isNotNull())
        .groupBy(F.col("path").alias("from_path"), F.col("next.path").alias("to_path"))
        .agg(
            F.count("*").alias("moves"),
            F.avg(F.col("next.second") - F.col("second")).alias("mean_seconds"),
        )
    )
    outgoing_totals = transitions.groupBy("from_path").agg(
        F.sum("moves").alias("departures")
    )
    return salted_join(transitions, outgoing_totals, ["from_path"]).select(
        "from_path",
        "to_path",
        "moves",
        (F.col("moves") / F.col("departures")).alias("probability"),
        "mean_seconds",
    )


def checkout_funnel(requests: DataFrame) -> DataFrame:
    """Count the daily visitors who reach each funnel step in sequence: product view, cart, checkout and order.

    Only a visitor's earliest product view is kept, and the other steps are deduplicated by second,
    so each window partition holds at most three of those rows per second of the day.
    """
    step = F.when(F.col("url").startswith("/product/"), "viewed")
    for name, path in _CHECKOUT_STEPS.items():
        step = step.when(url_path("url") == path, name)
    step_events = with_epoch_second(
        requests.filter(F.col("status_code") == "200")
        .withColumn("step", step)
        .dropna(subset="step")
    )
    dedup_second = F.when(F.col("step") != "viewed", F.col("second"))
    funnel = step_events.groupBy("log_date", *VISITOR_KEY, "step", dedup_second).agg(
        F.min("second").alias("second")
    )

    visitor_window = Window.partitionBy(*VISITOR_KEY, "log_date")
    in_sequence, step_counts = F.lit(True), []
    for name in ("viewed", *_CHECKOUT_STEPS):
        is_step = F.col("step") == name
        funnel = funnel.withColumn(
            name,
            F.min(F.when(is_step & in_sequence, F.col("second"))).over(visitor_window),
        )
        in_sequence = F.col("second") >= F.col(name)
        step_counts.append(
            F.count_if(is_step & (F.col("second") == F.col(name))).alias(name)
        )
    return funnel.groupBy("log_date").agg(*step_counts).filter(F.col("viewed") > 0)


def order_sources(
    lines: DataFrame, site_host: str, lookback_seconds: int = WEEK
) -> DataFrame:
    """Attribute each order to the visitor's last external referrer within `lookback_seconds` (last-touch attribution).

    An order is a distinct second in which a visitor was served the order page; unattributed orders go to `(none)`.
    `mean_hours` is the mean time from referral to order. Takes log lines because it needs the referrer.
    """
    requests = parse_requests(
        lines, [*VISITOR_KEY, "timestamp", "url", "status_code", "referrer"]
    )
    with_source = with_column_no_pushdown(
        requests, "source", referrer_source(F.col("referrer"))
    )
    is_referral = ~F.col("source").isin(site_host, "(direct)", "(other)")
    is_order = (F.col("status_code") == "200") & (
        url_path("url") == _CHECKOUT_STEPS["ordered"]
    )
    events = (
        with_epoch_second(with_source.filter(is_referral | is_order))
        .groupBy(*VISITOR_KEY, "second")
        .agg(
            F.max(F.when(is_referral, F.struct("second", "source"))).alias("referral"),
            F.bool_or(is_order).alias("ordered"),
        )
    )
    orders = running_max(
        stored(events), VISITOR_KEY, "second", "referral", "latest"
    ).filter("ordered")
    elapsed = F.col("second") - F.col("latest.second")
    attributed_source = F.when(
        elapsed <= lookback_seconds, F.col("latest.source")
    ).otherwise("(none)")
    return orders.groupBy(attributed_source.alias("source")).agg(
        F.count("*").alias("orders"),
        (F.avg(F.when(elapsed <= lookback_seconds, elapsed)) / HOUR).alias(
            "mean_hours"
        ),
    )
