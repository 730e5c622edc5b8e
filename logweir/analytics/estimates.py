"""Sketch-based approximate aggregations. Each needs one scan and a shuffle whose size is independent of cardinality.

Distinct counts use theta sketches. A merged theta sketch depends only on the set of values, whereas
Spark's HLL sketches give estimates that vary with the order and partitioning of the rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from logweir.functions.responses import response_bytes
from logweir.functions.times import week_start
from logweir.functions.urls import url_kind
from logweir.operators.reuse import with_column_no_pushdown
from logweir.operators.timeline import calendar_window
from logweir.schemas import DATE, record
from logweir.sources.table import PartitionedTable

CLIENT_SKETCH_SCHEMA = record(clients=BinaryType(), log_date=DATE)

# 2^14 entries: exact up to 16,384 values, 0.8% standard error beyond, and 128 KB at most.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000

_MERGE_GROUPS = 256


def approx_daily_distincts(requests: DataFrame) -> DataFrame:
    """Return the exact request count and approximate distinct client, URL and user agent counts per day."""
    metric_columns = {
        "client_count": "ip",
        "url_count": "url",
        "agent_count": "user_agent",
    }
    estimates = [
        F.theta_sketch_estimate(_build_sketch(column)).alias(name)
        for name, column in metric_columns.items()
    ]
    return requests.groupBy("log_date").agg(F.count("*").alias("requests"), *estimates)


def client_sketch_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table that stores the output of `daily_client_sketches`, one row per day."""
    return PartitionedTable(spark, path, CLIENT_SKETCH_SCHEMA)


def daily_client_sketches(requests: DataFrame) -> DataFrame:
    """Build a mergeable theta sketch of each day's `clients`."""
    return requests.groupBy("log_date").agg(_build_sketch("ip").alias("clients"))


def approx_weekly_clients(sketches: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct clients using only the daily sketches."""
    sketch_union = F.theta_union_agg("clients", _SKETCH_BITS)
    weekly_sketches = sketches.groupBy(week_start("log_date").alias("week_start")).agg(
        F.size(F.collect_set("log_date")).cast("bigint").alias("days"),
        sketch_union.alias("clients"),
    )
    return weekly_sketches.select(
        "week_start",
        "days",
        F.theta_sketch_estimate("clients").alias("weekly_clients"),
        F.theta_sketch_estimate(sketch_union.over(calendar_window("week_start"))).alias(
            "clients_to_date"
        ),
    )


def approx_heavy_urls(requests: DataFrame, inverse_support: int = 1_000) -> DataFrame:
    """Find heavy-hitter URLs and their approximate hit counts.

    Returns every URL with at least `1 / inverse_support` of all requests, and none with less than half that share.
    The frequent-items sketch tracks enough URLs to overcount by less than a quarter of the threshold.
    Partial sketches are merged in two stages so that no single task has to merge them all.
    """
    max_items_tracked = 12 * inverse_support
    partial_sketches = requests.groupBy(
        F.pmod(F.spark_partition_id(), _MERGE_GROUPS)
    ).agg(
        F.count("*").alias("requests"),
        F.expr(f"approx_top_k_accumulate(url, {max_items_tracked})").alias("sketch"),
    )
    # Group by a constant so that empty input yields no rows. A global aggregate would yield an empty sketch.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("requests").alias("requests"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    candidates = merged.select(
        "requests",
        F.inline(F.expr(f"approx_top_k_estimate(sketch, {2 * inverse_support})")),
    )
    heavy_hitters = candidates.filter(
        F.col("count") >= F.col("requests") * 0.75 / inverse_support
    )
    return heavy_hitters.select(
        F.col("item").alias("url"), F.col("count").alias("hits")
    )


def approx_size_quantiles(requests: DataFrame) -> DataFrame:
    """Return the count and approximate p50, p95 and p99 of non-null response sizes per day and URL kind."""
    percentiles = (50, 95, 99)
    responses = with_column_no_pushdown(requests, "bytes", response_bytes()).dropna(
        subset="bytes"
    )
    quantiles = F.percentile_approx(
        "bytes", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return responses.groupBy("log_date", url_kind(F.col("url")).alias("kind")).agg(
        F.count("*").alias("responses"),
        *[
            quantiles[index].alias(f"p{percentile}_bytes")
            for index, percentile in enumerate(percentiles)
        ],
    )


def _build_sketch(column: str) -> Column:
    """Build a theta sketch of `column`. Values are hashed first because sketches would otherwise skip empty strings."""
    return F.theta_sketch_agg(F.xxhash64(column), _SKETCH_BITS)
