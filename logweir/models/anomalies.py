"""Unsupervised anomaly scoring per client and day.

Each measure is scored by its empirical tail probability (as in ECOD; Li et al., 2022): a value reached
by one client-day in a thousand has a surprisal of 3. The anomaly score is the sum of the surprisals.
This is nonparametric, robust to outliers such as very large crawlers, and explainable per measure.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.numbers import total
from logweir.functions.responses import is_server_error, response_bytes
from logweir.functions.urls import url_path
from logweir.models.features import approx_distinct_count, timestamp_minute_prefix
from logweir.sources.scratch import stored

# Measures are bucketed on a log scale, so a 64-bit count has at most 127 levels.
_LEVELS_PER_DOUBLING = 2


def client_anomaly_scores(requests: DataFrame) -> DataFrame:
    """Return `requests`, `anomaly_score`, and the most anomalous measure and its value per day and client."""
    measures = _measure_aggregations()
    client_days = stored(
        requests.groupBy("log_date", "ip").agg(
            *[expr.alias(name) for name, expr in measures.items()]
        )
    )
    surprisal_tables = _fit_surprisal_tables(client_days, list(measures))
    measure_scores = [
        F.struct(
            F.get(F.lit(surprisal_tables[name]), _log_scale_level(name)).alias(
                "surprise"
            ),
            F.lit(name).alias("measure"),
            F.col(name).cast("bigint").alias("value"),
        )
        for name in measures
    ]
    score = F.aggregate("findings", F.lit(0.0), lambda acc, x: acc + x.surprise)
    return client_days.withColumn("findings", F.array(*measure_scores)).select(
        "log_date",
        "ip",
        "requests",
        F.round(score, 4).alias("anomaly_score"),
        F.array_max("findings").measure.alias("top_measure"),
        F.array_max("findings").value.alias("top_value"),
    )


def _measure_aggregations() -> dict[str, Column]:
    status = F.col("status_code")
    return {
        "requests": F.count("*"),
        "requests_per_active_minute": F.ceil(
            F.count("*") / approx_distinct_count(timestamp_minute_prefix())
        ),
        "requests_per_path": F.ceil(
            F.count("*") / approx_distinct_count(url_path("url"))
        ),
        "user_agents": approx_distinct_count("user_agent"),
        "bytes": total(response_bytes()),
        "longest_url": F.max(F.length("url")),
        "posts": F.count_if(F.col("method") == "POST"),
        "rare_methods": F.count_if(~F.col("method").isin("GET", "HEAD", "POST")),
        "denied": F.count_if(status.isin("401", "403", "429")),
        "not_found": F.count_if(status.isin("404", "410")),
        "server_errors": F.count_if(is_server_error()),
    }


def _log_scale_level(name: str) -> Column:
    return F.floor(F.log2(F.col(name) + 1) * _LEVELS_PER_DOUBLING).cast("int")


def _fit_surprisal_tables(
    client_days: DataFrame, measures: list[str]
) -> dict[str, list[float]]:
    """Return each measure's surprisals, indexed by level up to the highest observed level."""
    levels = client_days.select(
        *[_log_scale_level(name).alias(name) for name in measures]
    ).unpivot([], measures, "measure", "level")
    histograms: dict[str, dict[int, int]] = {name: {} for name in measures}
    for name, level, count in levels.groupBy("measure", "level").count().collect():
        histograms[name][level] = count
    return {
        name: _tail_surprisals(histogram or {0: 1})
        for name, histogram in histograms.items()
    }


def _tail_surprisals(histogram: dict[int, int]) -> list[float]:
    tail_counts = [
        sum(count for level, count in histogram.items() if level >= min_level)
        for min_level in range(max(histogram) + 1)
    ]
    return [math.log10(tail_counts[0] / tail_count) for tail_count in tail_counts]
