"""Crawler analytics: identity verification, crawl coverage and revisit intervals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.clients import claimed_domain, is_declared_bot
from logweir.functions.numbers import total
from logweir.functions.text import ascii_lower
from logweir.functions.times import DAY, HOUR
from logweir.functions.urls import endpoint, url_kind, url_path
from logweir.operators.enrich import normalize_lookup
from logweir.operators.joins import salted_join
from logweir.operators.quantiles import get_values_at_ranks
from logweir.operators.reuse import (
    shared,
    filter_with_subexpression_reuse,
    with_column_no_pushdown,
)
from logweir.operators.timeline import with_epoch_second, with_adjacent_events


def crawler_verification(requests: DataFrame, lookup: DataFrame) -> DataFrame:
    """Verify each IP against the domain claimed in its user agent.

    The verdict is `verified` if any of the IP's hostnames is in that domain, `unresolved` if the IP has no
    hostname, and `mismatch` otherwise.
    """
    with_contact_url = requests.filter(F.col("user_agent").contains("://"))
    with_domain = with_column_no_pushdown(
        with_contact_url, "claimed_domain", claimed_domain("user_agent")
    )
    claims = shared(
        with_domain.dropna(subset="claimed_domain")
        .groupBy("ip", "claimed_domain")
        .count()
    )

    hostnames = normalize_lookup(lookup).dropna()
    resolved_ips = hostnames.select(
        "ip", F.lit("mismatch").alias("if_named")
    ).distinct()
    domains = hostnames.select(
        "ip",
        F.explode(_domain_suffixes("hostname")).alias("claimed_domain"),
        F.lit("verified").alias("if_in_domain"),
    )
    joined = salted_join(claims, resolved_ips, ["ip"], "left").join(
        domains.distinct(), ["ip", "claimed_domain"], "left"
    )
    verdict = F.coalesce("if_in_domain", "if_named", F.lit("unresolved"))
    return joined.select(
        "ip",
        "claimed_domain",
        F.col("count").alias("requests"),
        verdict.alias("verdict"),
    )


def crawl_revisits(requests: DataFrame) -> DataFrame:
    """Return distinct fetch and path counts and revisit interval statistics for each bot user agent."""
    bot_requests = with_epoch_second(
        filter_with_subexpression_reuse(requests, is_declared_bot("user_agent"))
    )
    fetches = bot_requests.select(
        "user_agent", url_path("url").alias("path"), "second"
    ).distinct()
    interval = (F.col("second") - F.col("previous.second")).alias("wait")
    histogram = shared(
        with_adjacent_events(fetches, ["user_agent", "path"], [], DAY)
        .groupBy("user_agent", interval)
        .count()
    )

    counts = histogram.groupBy("user_agent").agg(
        F.sum("count").alias("fetches"),
        total(F.when(F.col("wait").isNull(), F.col("count"))).alias("paths"),
        total(F.when(F.col("wait") <= HOUR, F.col("count"))).alias(
            "revisits_within_hour"
        ),
    )
    median_bounds = get_values_at_ranks(
        histogram,
        ["user_agent"],
        "wait",
        "count",
        low=lambda n: F.ceil(n / 2),
        high=lambda n: F.floor(n / 2) + 1,
    )
    medians = median_bounds.select(
        "user_agent", ((F.col("low") + F.col("high")) / 2).alias("median_wait_seconds")
    )
    return counts.join(medians, "user_agent", "left")


def crawl_coverage(requests: DataFrame) -> DataFrame:
    """Count served pages, bot-only pages and their fetches, and never-crawled pages for each endpoint."""
    page_views = requests.filter(
        (F.col("status_code") == "200") & (url_kind(F.col("url")) == "page")
    )
    pages = page_views.groupBy(url_path("url").alias("path")).agg(
        F.count("*").alias("requests"),
        F.count_if(is_declared_bot("user_agent")).alias("by_bots"),
    )
    is_bot_only = F.col("by_bots") == F.col("requests")
    return pages.groupBy(endpoint("path").alias("endpoint")).agg(
        F.count("*").alias("pages"),
        F.count_if(is_bot_only).alias("only_crawled"),
        F.count_if(F.col("by_bots") == 0).alias("never_crawled"),
        total(F.when(is_bot_only, F.col("by_bots"))).alias("wasted_fetches"),
    )


def _domain_suffixes(hostname: str) -> Column:
    """Return the hostname and all its parent domains, lowercased and with one trailing dot removed."""
    normalized = ascii_lower(F.regexp_replace(hostname, r"\.\z", ""))
    return F.regexp_extract_all(normalized, F.lit(r"(?s)(?<![^.])(?=(.+))"), 1)
