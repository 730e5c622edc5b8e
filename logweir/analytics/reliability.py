"""Site reliability metrics: endpoint health, incidents, retries and broken links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.numbers import total
from logweir.functions.responses import (
    is_client_error,
    is_server_error,
    response_bytes,
    status_class,
)
from logweir.functions.times import MINUTE, to_time_slot, slot_start
from logweir.functions.urls import endpoint, normalize_referrer, url_path
from logweir.operators.joins import TableSize, lookup_join, salted_join
from logweir.operators.parse import parse_requests
from logweir.operators.quantiles import nearest_rank, get_values_at_ranks
from logweir.operators.reuse import shared
from logweir.operators.timeline import (
    calendar_window,
    with_epoch_second,
    count_by_timestamp,
)

INCIDENT_SLOT_SECONDS = 5 * MINUTE
RETRY_SECONDS = MINUTE


def is_error_burst(errors: Column, requests: Column) -> Column:
    """Check for at least three server errors and an error rate of at least 20%."""
    return (errors >= 3) & (errors * 5 >= requests)


def endpoint_health(requests: DataFrame) -> DataFrame:
    """Return request counts, error counts and exact p50 and p95 response sizes per method and endpoint."""
    group_keys = ["method", "endpoint"]
    per_size = shared(
        requests.groupBy(
            "method", endpoint("url").alias("endpoint"), response_bytes().alias("bytes")
        ).agg(
            F.count("*").alias("requests"),
            F.count_if(is_client_error()).alias("client_errors"),
            F.count_if(is_server_error()).alias("server_errors"),
        )
    )
    counts = per_size.groupBy(*group_keys).agg(
        *[F.sum(name).alias(name) for name in per_size.columns[3:]]
    )
    size_percentiles = get_values_at_ranks(
        per_size,
        group_keys,
        "bytes",
        "requests",
        p50_bytes=nearest_rank(50),
        p95_bytes=nearest_rank(95),
    )
    return counts.join(size_percentiles, group_keys, "left")


def error_incidents(requests: DataFrame) -> DataFrame:
    """Group consecutive five-minute slots with an error burst into incidents, and count the affected clients."""
    slot = to_time_slot(F.col("second"), INCIDENT_SLOT_SECONDS).alias("slot")
    affected_ip = F.when(is_server_error(), F.col("ip")).alias("victim")
    request_counts = shared(
        count_by_timestamp(requests, affected_ip)
        .groupBy(slot, "victim")
        .agg(F.sum("count").alias("requests"))
    )
    agg_exprs = [
        F.sum("requests").alias("requests"),
        total(F.when(F.col("victim").isNotNull(), F.col("requests"))).alias("errors"),
    ]

    burst_slots = (
        request_counts.groupBy("slot")
        .agg(*agg_exprs)
        .filter(is_error_burst(F.col("errors"), F.col("requests")))
    )
    # Gaps and islands: slot minus row number is constant across consecutive slots, so it identifies the run.
    runs = burst_slots.select(
        "slot",
        (F.col("slot") - F.row_number().over(calendar_window("slot"))).alias("run"),
    )
    incidents = (
        salted_join(request_counts, runs, ["slot"])
        .groupBy("run")
        .agg(
            slot_start(F.min("slot"), INCIDENT_SLOT_SECONDS).alias("started_at"),
            slot_start(F.max("slot") + 1, INCIDENT_SLOT_SECONDS).alias("ended_at"),
            *agg_exprs,
            F.count_distinct("victim").alias("affected_clients"),
        )
    )
    return incidents.drop("run")


def error_budget(
    requests: DataFrame, allowed_error_rate: float = 0.005, days: int = 7
) -> DataFrame:
    """Compute daily availability and the error budget burn rate, both daily and over the trailing `days`.

    A burn rate above 1 means more server errors than the SLO allows.
    """
    daily = requests.groupBy("log_date").agg(
        F.count("*").alias("requests"),
        F.count_if(is_server_error()).alias("server_errors"),
    )
    trailing_window = calendar_window(F.unix_date("log_date")).rangeBetween(1 - days, 0)
    error_rate = F.col("server_errors") / F.col("requests")
    trailing_error_rate = F.sum("server_errors").over(trailing_window) / F.sum(
        "requests"
    ).over(trailing_window)
    return daily.withColumns(
        {
            "availability_pct": (1 - error_rate) * 100,
            "burn_rate": error_rate / allowed_error_rate,
            "trailing_burn_rate": trailing_error_rate / allowed_error_rate,
        }
    )


def request_outcomes(requests: DataFrame) -> DataFrame:
    """Return `ip`, `url`, `second` and a `failed` flag for requests that failed (5xx) or succeeded (2xx, 3xx)."""
    eligible_requests = requests.filter(status_class().isin("2xx", "3xx", "5xx"))
    return with_epoch_second(eligible_requests).select(
        "ip", "url", "second", is_server_error().alias("failed")
    )


def distinct_failures(outcomes: DataFrame) -> DataFrame:
    """Return the distinct failures in `request_outcomes` as `ip`, `url` and `failure` (epoch second)."""
    return (
        outcomes.filter("failed")
        .select("ip", "url", F.col("second").alias("failure"))
        .distinct()
    )


def failure_recoveries(
    failures: DataFrame, failures_size: TableSize, outcomes: DataFrame
) -> DataFrame:
    """Match each of the `distinct_failures` to the first success, if any, for its client and URL in the next minute.

    Failures are usually the smaller side, so they serve as the lookup table. The join key includes the minute,
    so each success matches at most 120 failures. A failure's retry window spans up to two minute slots.
    """
    first_minute, last_minute = (
        to_time_slot(F.col("failure") + offset, RETRY_SECONDS)
        for offset in (1, RETRY_SECONDS)
    )
    failure_lookup = failures.withColumn(
        "minute", F.explode(F.sequence(first_minute, last_minute))
    )

    successes = outcomes.filter(~F.col("failed")).withColumn(
        "minute", to_time_slot(F.col("second"), RETRY_SECONDS)
    )
    in_retry_window = (F.col("second") - F.col("failure")).between(1, RETRY_SECONDS)
    lookup_size = TableSize(2 * failures_size.rows, 2 * failures_size.bytes)
    retries = lookup_join(
        successes, failure_lookup, ["ip", "url", "minute"], lookup_size
    ).filter(in_retry_window)
    return (
        failures.unionByName(retries, allowMissingColumns=True)
        .groupBy("ip", "url", F.timestamp_seconds("failure").alias("failed_at"))
        .agg(F.timestamp_seconds(F.min("second")).alias("recovered_at"))
    )


def broken_links(lines: DataFrame) -> DataFrame:
    """Find paths that returned 404 or 410, per referring page, and flag any that ever returned 200. Takes log lines."""
    is_served = F.col("status_code") == "200"
    is_broken = (
        F.col("status_code").isin("404", "410")
        & normalize_referrer(F.col("referrer")).isNotNull()
    )
    # Aggregate served and broken paths in one scan: served paths are the rows with a null `linked_from`.
    hit_counts = shared(
        parse_requests(lines, ["ip", "url", "status_code", "referrer"])
        .filter(is_served | is_broken)
        .groupBy(
            url_path("url").alias("path"),
            F.when(is_broken, url_path("referrer")).alias("linked_from"),
        )
        .agg(
            F.count("*").alias("hits"),
            F.count_distinct(F.when(is_broken, F.col("ip"))).alias("client_count"),
        )
    )
    served_paths = hit_counts.filter(F.col("linked_from").isNull()).select(
        "path", F.lit(True).alias("ever_served")
    )
    links = hit_counts.filter(F.col("linked_from").isNotNull())
    return salted_join(links, served_paths, ["path"], "left").fillna(
        {"ever_served": False}
    )
