"""Content analytics: page weight, trending paths, search terms and referrers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.keys import sortable_key
from logweir.functions.numbers import total
from logweir.functions.responses import response_bytes
from logweir.functions.times import DAY
from logweir.functions.urls import (
    form_decoded,
    query_parameter,
    referrer_source,
    url_kind,
    url_path,
)
from logweir.operators.parse import parse_requests
from logweir.operators.ranking import top_k
from logweir.operators.report import TOP_LIST_LENGTH, count_by_key
from logweir.operators.reuse import with_column_no_pushdown
from logweir.operators.timeline import explode_overlapping_slices, with_epoch_second


def page_weight(lines: DataFrame, origin: str, load_seconds: int = 30) -> DataFrame:
    """Return views, loaded resources (assets and API calls), resource bytes and maximum bytes per view for each path.

    A resource is attributed to the visitor's latest view of its referrer page within the preceding `load_seconds`.
    Takes raw log lines. Views and resources are pre-aggregated per second, then sorted within daily partitions.
    """
    is_resource = url_kind(F.col("url")) != "page"
    requests = parse_requests(
        lines,
        ["ip", "timestamp", "url", "status_code", "size", "referrer", "user_agent"],
    )
    is_relevant = F.when(is_resource, F.col("referrer").startswith(origin)).otherwise(
        F.col("status_code") == "200"
    )
    page = F.when(is_resource, F.substr("referrer", F.lit(len(origin) + 1))).otherwise(
        F.col("url")
    )
    visit_keys = ["ip", "user_agent", "page"]
    per_second = (
        with_epoch_second(requests.filter(is_relevant))
        .withColumn("page", page)
        .groupBy(*visit_keys, "second")
        .agg(
            F.bool_or(~is_resource).alias("viewed"),
            F.count_if(is_resource).alias("resources"),
            total(F.when(is_resource, response_bytes())).alias("bytes"),
        )
    )
    lookback_window = (
        Window.partitionBy(*sortable_key(*visit_keys, "slice"))
        .orderBy("second")
        .rangeBetween(-load_seconds, 0)
    )
    latest_view = F.max(F.when(F.col("viewed"), F.col("second"))).over(lookback_window)
    attributed = explode_overlapping_slices(per_second, DAY, load_seconds).withColumn(
        "view", latest_view
    )
    views = (
        attributed.filter(F.col("own_slice") & F.col("view").isNotNull())
        .groupBy(*visit_keys, "view")
        .agg(F.sum("resources").alias("resources"), F.sum("bytes").alias("bytes"))
    )
    return views.groupBy(url_path("page").alias("path")).agg(
        F.count("*").alias("views"),
        F.sum("resources").alias("resources"),
        F.sum("bytes").alias("resource_bytes"),
        F.max("bytes").alias("max_view_bytes"),
    )


def url_daily_movers(requests: DataFrame, k: int = TOP_LIST_LENGTH) -> DataFrame:
    """Return the top `k` paths by day-over-day increase and decrease in hits, where both days have traffic."""
    daily_counts = count_by_key(requests.withColumn("path", url_path("url")), "path")
    day_over_day = (
        _expand_to_next_day(daily_counts)
        .groupBy("log_date", "path")
        .agg(
            total(F.when(F.col("days_ago") == 0, F.col("requests"))).alias("hits"),
            total(F.when(F.col("days_ago") == 1, F.col("requests"))).alias(
                "previous_hits"
            ),
        )
    )
    delta = F.col("hits") - F.col("previous_hits")
    changed_paths = day_over_day.filter(delta != 0).withColumn(
        "direction", F.when(delta > 0, "up").otherwise("down")
    )
    ranked = top_k(
        changed_paths, ["log_date", "direction"], [F.abs(delta).desc(), "path"], k
    )

    date_coverage = (
        _expand_to_next_day(requests.select("log_date").distinct())
        .groupBy("log_date")
        .count()
    )
    comparable = ranked.join(date_coverage.filter(F.col("count") == 2), "log_date")
    return comparable.select(
        "log_date", "direction", "rank", "path", "hits", "previous_hits"
    )


def search_terms(
    requests: DataFrame, search_path: str = "/search", parameter: str = "q"
) -> DataFrame:
    """Count searches and distinct clients per normalized search term.

    Terms are URL-decoded, lowercased and trimmed, with repeated spaces collapsed. Undecodable terms are skipped.
    """
    searches = requests.filter(F.col("url").startswith(f"{search_path}?"))
    raw_terms = searches.select(
        "ip", query_parameter("url", parameter).alias("written")
    )
    normalized_term = F.trim(
        F.regexp_replace(F.lower(form_decoded(F.col("written"))), " +", " ")
    )
    terms = with_column_no_pushdown(raw_terms, "term", normalized_term).filter(
        F.col("term") != ""
    )
    return terms.groupBy("term").agg(
        F.count("*").alias("searches"), F.count_distinct("ip").alias("client_count")
    )


def referrer_sources(lines: DataFrame, site_host: str) -> DataFrame:
    """Return the request count, client count and top path for each external referrer. Takes raw log lines."""
    requests = parse_requests(lines, ["ip", "url", "referrer"])
    with_source = with_column_no_pushdown(
        requests, "source", referrer_source(F.col("referrer"))
    )
    referrals = with_source.filter(F.col("source") != site_host).withColumn(
        "path", url_path("url")
    )
    counts = referrals.groupingSets(
        [("source", "ip"), ("source", "path")], "source", "ip", "path"
    ).count()

    is_path_group = F.col("path").isNotNull()
    most_frequent = F.min(
        F.when(is_path_group, F.struct((-F.col("count")).alias("order"), "path"))
    )
    return counts.groupBy("source").agg(
        F.sum(F.when(is_path_group, F.col("count"))).alias("requests"),
        F.count("ip").alias("client_count"),
        most_frequent.path.alias("top_path"),
    )


def _expand_to_next_day(df: DataFrame) -> DataFrame:
    expanded = df.withColumn("days_ago", F.explode(F.lit([0, 1])))
    return expanded.withColumn("log_date", F.date_add("log_date", "days_ago"))
