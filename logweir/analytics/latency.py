"""Latency analytics. These queries take raw log lines with a `log_date` and parse the response times from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.numbers import total
from logweir.functions.text import empty_as_null
from logweir.functions.urls import endpoint
from logweir.operators.joins import lookup_join
from logweir.operators.parse import parse_timed_requests
from logweir.operators.quantiles import nearest_rank, get_values_at_ranks
from logweir.operators.reuse import shared
from logweir.sources.scratch import stored, stored_with_size, temporary_folder

_GROUP_KEYS = ["log_date", "endpoint"]


def endpoint_latency(lines: DataFrame) -> DataFrame:
    """Return exact latency percentiles, total response time and its share of the daily total per day and endpoint.

    The row with a null endpoint is the daily rollup. Lines without a response time only count toward `requests`.
    """
    # Keep join keys non-null: the daily rollup uses an empty string, and endpoints get a "=" prefix to avoid collisions.
    endpoint_keys = F.explode(F.array(F.lit(""), F.concat(F.lit("="), endpoint("url"))))
    requests = parse_timed_requests(lines, ["ip", "url"]).withColumn(
        "endpoint", endpoint_keys
    )
    histogram = shared(requests.groupBy(*_GROUP_KEYS, "response_ms").count())
    totals = histogram.groupBy(*_GROUP_KEYS).agg(
        F.sum("count").alias("requests"),
        total(F.when(F.col("response_ms").isNotNull(), F.col("count"))).alias(
            "timed_requests"
        ),
        F.max("response_ms").alias("max_ms"),
        total(F.col("response_ms") * F.col("count")).alias("total_ms"),
    )
    ranks = {
        f"p{percentile}_ms": nearest_rank(percentile) for percentile in (50, 95, 99)
    }
    stats = shared(
        totals.join(
            get_values_at_ranks(
                histogram, _GROUP_KEYS, "response_ms", "count", **ranks
            ),
            _GROUP_KEYS,
            "left",
        )
    )
    daily_totals = stats.filter(F.col("endpoint") == "").select(
        "log_date", F.col("total_ms").alias("day_ms")
    )
    return stats.join(F.broadcast(daily_totals), "log_date").select(
        "log_date",
        F.substr(empty_as_null("endpoint"), F.lit(2)).alias("endpoint"),
        "requests",
        "timed_requests",
        *ranks,
        "max_ms",
        "total_ms",
        F.try_divide("total_ms", "day_ms").alias("time_share"),
    )


def latency_regressions(
    lines: DataFrame,
    factor: float = 1.5,
    margin_ms: int = 50,
    min_requests: int = 20,
    baseline_days: int = 7,
) -> DataFrame:
    """Find days when an endpoint's median response was slow, and count the clients that received a slow response.

    A response is slow if its latency exceeds the median of the preceding `baseline_days` by both `factor` and
    `margin_ms`. The day and its baseline must each have at least `min_requests` requests with a response time.
    """

    def is_slow(latency_col: str) -> Column:
        return F.col(latency_col) > F.greatest(
            F.col("baseline_ms") * factor, F.col("baseline_ms") + margin_ms
        )

    def compute_medians(
        histogram: DataFrame, count_col: str, median_col: str
    ) -> DataFrame:
        counts = (
            histogram.groupBy(*_GROUP_KEYS)
            .agg(F.sum("count").alias(count_col))
            .filter(F.col(count_col) >= min_requests)
        )
        return counts.join(
            get_values_at_ranks(
                histogram,
                _GROUP_KEYS,
                "response_ms",
                "count",
                **{median_col: nearest_rank(50)},
            ),
            _GROUP_KEYS,
        )

    with temporary_folder(lines.sparkSession) as temp_dir:
        requests = parse_timed_requests(lines, ["ip", "url"]).dropna(
            subset="response_ms"
        )
        requests = requests.withColumn("endpoint", endpoint("url")).select(
            *_GROUP_KEYS, "ip", "response_ms"
        )
        requests = stored(requests, f"{temp_dir}/requests")
        daily_histogram = stored(
            requests.groupBy(*_GROUP_KEYS, "response_ms").count(), f"{temp_dir}/daily"
        )
        target_dates = F.explode(
            F.sequence(F.date_add("log_date", 1), F.date_add("log_date", baseline_days))
        )
        baseline_histogram = (
            daily_histogram.withColumn("log_date", target_dates)
            .groupBy(*_GROUP_KEYS, "response_ms")
            .sum("count")
        )
        baselines = compute_medians(
            shared(baseline_histogram.toDF(*daily_histogram.columns)),
            "baseline_requests",
            "baseline_ms",
        )
        slow_days = (
            compute_medians(daily_histogram, "requests", "median_ms")
            .join(baselines, _GROUP_KEYS)
            .filter(is_slow("median_ms"))
        )
        slow_days, size = stored_with_size(slow_days, f"{temp_dir}/slow")
        slow_requests = lookup_join(requests, slow_days, _GROUP_KEYS, size).filter(
            is_slow("response_ms")
        )
        regressions = slow_requests.groupBy(
            *_GROUP_KEYS, "requests", "baseline_requests", "median_ms", "baseline_ms"
        )
        return stored(regressions.agg(F.count_distinct("ip").alias("affected_clients")))
