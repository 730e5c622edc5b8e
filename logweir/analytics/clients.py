"""Client segmentation, activity and retention. A client is identified by its address exactly as logged."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.clients import (
    IPV4_STRICT_PATTERN,
    parse_browser,
    classify_device,
    ipv4_number,
    is_declared_bot,
)
from logweir.functions.numbers import percent, total
from logweir.functions.responses import response_bytes
from logweir.functions.text import is_full_match
from logweir.operators.joins import lookup_join
from logweir.operators.reuse import shared
from logweir.operators.timeline import calendar_window


def browser_device_share(requests: DataFrame) -> DataFrame:
    """Count daily requests and clients by device, browser and major version, excluding declared bots.

    Requests are pre-aggregated so that each user agent is parsed only once per client and day.
    """
    visitors = shared(requests.groupBy("log_date", "ip", "user_agent").count()).filter(
        ~is_declared_bot("user_agent")
    )
    browser, major_version = parse_browser("user_agent")
    dimensions = [
        classify_device("user_agent").alias("device"),
        browser.alias("browser"),
        major_version.alias("major_version"),
    ]
    metrics = [
        F.sum("count").alias("requests"),
        F.count_distinct("ip").alias("client_count"),
    ]
    segments = shared(visitors.groupBy("log_date", *dimensions).agg(*metrics))
    daily_totals = segments.groupBy("log_date").agg(
        F.sum("requests").alias("day_total")
    )
    share = percent("requests", "day_total").alias("request_pct")
    return segments.join(F.broadcast(daily_totals), "log_date").select(
        *segments.columns, share
    )


def active_clients(requests: DataFrame) -> DataFrame:
    """Return exact daily counts of active, new, trailing 7-day active and cumulative clients.

    Each active day is expanded into an interval that ends at the client's next active day, capped at 7 days.
    A client's intervals never overlap, so plain sums replace a distinct count over every trailing week.
    """
    client_window = Window.partitionBy("ip").orderBy("log_date")
    interval_days = F.least(
        F.datediff(F.lead("log_date").over(client_window), "log_date"), F.lit(7)
    )
    visits = _distinct_client_days(requests).select(
        "log_date",
        F.lag("log_date").over(client_window).isNull().alias("is_new"),
        interval_days.alias("days"),
    )
    day_offsets = F.explode(F.sequence(F.lit(0), F.col("days") - 1))
    expanded = visits.groupBy(*visits.columns).count().withColumn("age", day_offsets)

    is_active_day = F.col("age") == 0
    daily_counts = expanded.groupBy(
        F.date_add("log_date", "age").alias("log_date")
    ).agg(
        total(F.when(is_active_day, F.col("count"))).alias("daily_clients"),
        total(F.when(is_active_day & F.col("is_new"), F.col("count"))).alias(
            "new_clients"
        ),
        F.sum("count").alias("weekly_clients"),
    )
    cumulative_clients = F.sum("new_clients").over(calendar_window("log_date"))
    return daily_counts.filter(F.col("daily_clients") > 0).withColumn(
        "total_clients", cumulative_clients
    )


def client_retention(requests: DataFrame) -> DataFrame:
    """Compute day-N retention for client cohorts defined by first-seen date."""
    visits = _distinct_client_days(requests).withColumn(
        "cohort_date", F.min("log_date").over(Window.partitionBy("ip"))
    )
    cohort_counts = visits.groupBy(
        "cohort_date", F.datediff("log_date", "cohort_date").alias("days_later")
    ).agg(F.count("*").alias("returned"))
    cohorts = cohort_counts.withColumn(
        "cohort_size", F.max("returned").over(Window.partitionBy("cohort_date"))
    )
    retention = F.col("returned") / F.col("cohort_size")
    return cohorts.select(
        "cohort_date",
        "days_later",
        "cohort_size",
        "returned",
        retention.alias("retention"),
    )


def sample_clients(
    requests: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample a fraction of clients, keeping all of their requests so that sessions stay intact.

    Sampling hashes the IP and the seed, so it is deterministic across days, tables and runs.
    """
    normalized_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "ip"), 11) / 2**53
    return requests.filter(normalized_hash < fraction)


def network_traffic(requests: DataFrame, cidr_blocks: DataFrame) -> DataFrame:
    """Aggregate daily traffic by each client's most specific CIDR block. Unmatched clients get a null block.

    The longest-prefix match runs as an equi-join, with one candidate key per IP and prefix length in use.
    """
    networks = _build_network_prefixes(cidr_blocks)
    prefix_lengths = networks.agg(F.collect_set("length")).first()[0]
    client_traffic = requests.groupBy("log_date", "ip").agg(
        F.count("*").alias("requests"), total(response_bytes()).alias("bytes")
    )
    candidates = (
        client_traffic.withColumn("address", ipv4_number("ip"))
        .withColumn("length", F.explode_outer(F.lit(prefix_lengths).cast("array<int>")))
        .withColumn("prefix", _network_prefix())
    )
    matches = lookup_join(candidates, networks, ["length", "prefix"])
    longest_match = F.max(
        F.when(F.col("block").isNotNull(), F.struct("length", "block"))
    )
    client_blocks = matches.groupBy(*client_traffic.columns).agg(
        longest_match.block.alias("block")
    )
    return client_blocks.groupBy(
        "log_date", "block.block_id", "block.network_name"
    ).agg(
        F.sum("requests").alias("requests"),
        F.count("*").alias("client_count"),
        F.sum("bytes").alias("bytes"),
    )


def _distinct_client_days(requests: DataFrame) -> DataFrame:
    return requests.select("ip", "log_date").distinct()


def _build_network_prefixes(cidr_blocks: DataFrame) -> DataFrame:
    """Return valid CIDR blocks keyed by `length` and `prefix`, keeping the smallest id among duplicates."""
    valid_blocks = cidr_blocks.filter(
        is_full_match("cidr", rf"{IPV4_STRICT_PATTERN}/(?:3[0-2]|[0-2]?\d)")
    ).withColumns(
        {
            "address": ipv4_number(F.substring_index("cidr", "/", 1)),
            "length": F.substring_index("cidr", "/", -1).try_cast("int"),
        }
    )
    min_id_block = F.min(F.struct("block_id", "network_name"))
    return valid_blocks.groupBy("length", _network_prefix().alias("prefix")).agg(
        min_id_block.alias("block")
    )


def _network_prefix() -> Column:
    return F.expr("shiftright(address, 32 - length)")
