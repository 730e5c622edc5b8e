"""Abuse detection: traffic bursts, path scanning, brute-force logins, and actors using multiple IPs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.clients import is_declared_bot
from logweir.functions.times import DAY, MINUTE, to_time_slot
from logweir.functions.urls import query_parameter, url_path
from logweir.operators.graph import connected_components
from logweir.operators.joins import salted_join
from logweir.operators.reuse import shared
from logweir.operators.similarity import find_similar_sets
from logweir.operators.timeline import explode_overlapping_slices, with_epoch_second
from logweir.sources.scratch import stored


def client_peak_rates(requests: DataFrame, seconds: int = MINUTE) -> DataFrame:
    """Return each client's peak request count in a sliding window of `seconds`, and when it was first reached.

    Requests are pre-aggregated per second, and the window is partitioned by client and day.
    """
    per_second = (
        with_epoch_second(requests)
        .groupBy("ip", "second")
        .agg(F.count("*").alias("requests"))
    )
    trailing_window = (
        Window.partitionBy("ip", "slice").orderBy("second").rangeBetween(1 - seconds, 0)
    )
    rates = explode_overlapping_slices(per_second, DAY, seconds - 1).withColumn(
        "rate", F.sum("requests").over(trailing_window)
    )
    peak = F.max(F.struct("rate", (-F.col("second")).alias("earliness")))
    return (
        rates.filter("own_slice")
        .groupBy("ip")
        .agg(
            F.sum("requests").alias("requests"),
            peak.rate.alias("peak_requests"),
            F.timestamp_seconds(-peak.earliness).alias("peak_at"),
        )
    )


def rate_limit_impact(
    requests: DataFrame, limits: Sequence[int] = (10, 30, 60, 120, 300)
) -> DataFrame:
    """Count the requests and clients that each rate limit would have throttled.

    Limits apply per client and clock minute. `throttled_people` counts the throttled clients that never
    identified as a bot.
    """
    per_minute = (
        with_epoch_second(requests)
        .groupBy("ip", to_time_slot(F.col("second"), MINUTE))
        .agg(
            F.count("*").alias("requests"),
            F.bool_or(is_declared_bot("user_agent")).alias("is_bot"),
        )
    )
    excess_exprs = [
        F.struct(
            F.lit(limit).alias("per_minute"),
            F.sum(F.greatest("requests", F.lit(limit)) - limit).alias("excess"),
        )
        for limit in limits
    ]
    per_client = per_minute.groupBy("ip").agg(
        F.bool_or("is_bot").alias("is_bot"), F.array(*excess_exprs).alias("excesses")
    )
    is_throttled = F.col("excess") > 0
    return (
        per_client.select("is_bot", F.inline("excesses"))
        .groupBy("per_minute")
        .agg(
            F.sum("excess").alias("throttled_requests"),
            F.count_if(is_throttled).alias("throttled_clients"),
            F.count_if(is_throttled & ~F.col("is_bot")).alias("throttled_people"),
        )
    )


def probing_clients(requests: DataFrame, min_paths: int = 10) -> DataFrame:
    """Find client-days where at least `min_paths` paths and at least half of all requests returned 403 or 404."""
    is_rejected = F.col("status_code").isin("403", "404")
    is_served = F.col("status_code") == "200"
    # Count three grouping sets in one scan, distinguished by their null keys: client-days, rejected paths per
    # client-day, and served paths.
    client_key = F.struct("log_date", "ip", F.lit(None).alias("path"))
    rejected_client_cols = [
        F.when(is_rejected, F.col(name)).alias(name) for name in ("log_date", "ip")
    ]
    path_key = F.when(
        is_rejected | is_served,
        F.struct(*rejected_client_cols, url_path("url").alias("path")),
    )
    counts = shared(
        requests.select(F.inline(F.array(client_key, path_key)))
        .groupBy("log_date", "ip", "path")
        .count()
    )
    rejected_paths = counts.dropna()
    served_paths = counts.filter(F.col("ip").isNull()).select(
        "path", F.lit(True).alias("served")
    )
    client_totals = counts.filter(F.col("path").isNull()).select(
        "log_date", "ip", F.col("count").alias("requests")
    )
    rejection_stats = (
        salted_join(rejected_paths, served_paths, ["path"], "left")
        .groupBy("log_date", "ip")
        .agg(
            F.sum("count").alias("refusals"),
            F.count("*").alias("refused_paths"),
            F.count_if(F.col("served").isNull()).alias("never_served_paths"),
        )
        .filter(F.col("refused_paths") >= min_paths)
    )
    candidates = client_totals.join(rejection_stats, ["log_date", "ip"])
    return candidates.filter(F.col("refusals") * 2 >= F.col("requests"))


def login_guessing(
    requests: DataFrame,
    login_path: str = "/account/login",
    min_failures: int = 5,
    seconds: int = 10 * MINUTE,
) -> DataFrame:
    """Find successful logins (302) whose IP had at least `min_failures` failures (401) in the preceding `seconds`."""
    is_failure = F.col("status_code") == "401"
    is_success = F.col("status_code") == "302"
    attempts = requests.filter(
        (F.col("method") == "POST")
        & (is_failure | is_success)
        & (url_path("url") == login_path)
    )
    per_second = (
        with_epoch_second(attempts)
        .groupBy("ip", "second")
        .agg(
            F.count_if(is_failure).alias("failed"),
            F.bool_or(is_success).alias("succeeded"),
        )
    )
    lookback_window = (
        Window.partitionBy("ip", "slice").orderBy("second").rangeBetween(-seconds, -1)
    )
    first_failure = F.min(F.when(F.col("failed") > 0, F.col("second"))).over(
        lookback_window
    )
    return (
        explode_overlapping_slices(per_second, DAY, seconds)
        .withColumns(
            {
                "failures": F.sum("failed").over(lookback_window),
                "first_failure_at": F.timestamp_seconds(first_failure),
            }
        )
        .filter(
            F.col("own_slice")
            & F.col("succeeded")
            & (F.col("failures") >= min_failures)
        )
        .select(
            "ip",
            F.timestamp_seconds("second").alias("succeeded_at"),
            "failures",
            "first_failure_at",
        )
    )


def similar_clients(requests: DataFrame, min_paths: int = 10) -> DataFrame:
    """Find client pairs whose sets of requested paths have a Jaccard similarity of at least 0.8."""
    client_paths = requests.select(
        F.col("ip").alias("owner"), url_path("url").alias("item")
    ).distinct()
    return find_similar_sets(client_paths, min_paths).toDF(
        "ip_a", "ip_b", "shared_paths", "similarity"
    )


def linked_clients(requests: DataFrame, parameter: str = "sid") -> DataFrame:
    """Group IPs into connected components by shared session tokens, labeling each with its smallest IP.

    Each IP gets an edge only to the smallest IP that used the same token. This yields the same components
    as linking every pair, without generating all the pairs.
    """
    token_requests = requests.filter(F.col("url").contains(f"{parameter}="))
    ip_tokens = stored(
        token_requests.select("ip", query_parameter("url", parameter).alias("token"))
        .distinct()
        .dropna()
    )
    min_ip_per_token = ip_tokens.groupBy("token").agg(F.min("ip").alias("target"))
    edges = (
        salted_join(ip_tokens, min_ip_per_token, ["token"])
        .select(F.col("ip").alias("source"), "target")
        .distinct()
    )

    components = connected_components(edges).withColumnRenamed("node", "ip")
    actors = components.groupBy("component").agg(
        F.min("ip").alias("actor"), F.count("*").alias("actor_size")
    )
    ip_actors = salted_join(components, actors, ["component"])
    return (
        ip_tokens.select("ip")
        .distinct()
        .join(ip_actors, "ip", "left")
        .select(
            "ip",
            F.coalesce("actor", "ip").alias("actor"),
            F.coalesce("actor_size", F.lit(1)).alias("actor_size"),
        )
    )
