"""Traffic volume, composition and anomaly detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.clients import is_declared_bot
from logweir.functions.numbers import percent, total
from logweir.functions.responses import is_server_error, response_bytes, status_class
from logweir.functions.times import HOUR, to_time_slot, slot_start, week_start
from logweir.functions.urls import url_kind
from logweir.operators.ranking import top_k
from logweir.operators.report import TOP_LIST_LENGTH
from logweir.operators.timeline import with_epoch_second, count_by_timestamp


def weekly_top_lists(requests: DataFrame, k: int = TOP_LIST_LENGTH) -> DataFrame:
    """Return each week's top `k` clients and URLs by request count, which cannot be derived from daily top lists."""
    items = requests.unpivot("log_date", ["ip", "url"], "list_name", "item")
    weekday_mask = F.bit_or(F.expr("shiftleft(1, weekday(log_date))"))
    weekly = items.groupBy(
        week_start("log_date").alias("week_start"), "list_name", "item"
    ).agg(
        F.count("*").alias("requests"),
        F.bit_count(weekday_mask).cast("bigint").alias("active_days"),
    )
    ranked = top_k(weekly, ["week_start", "list_name"], [F.desc("requests"), "item"], k)
    return ranked.select(
        "week_start", "list_name", "rank", "item", "requests", "active_days"
    )


def traffic_cube(requests: DataFrame) -> DataFrame:
    """Aggregate requests, clients and bytes by day, method and status class. Null dimensions mark subtotals.

    Rows are pre-aggregated per client, so the cube's eightfold expansion applies to far fewer rows.
    """
    dimensions = ["log_date", "method", "status_class"]
    per_client = (
        requests.withColumn("status_class", status_class())
        .groupBy(*dimensions, "ip")
        .agg(F.count("*").alias("requests"), F.sum(response_bytes()).alias("bytes"))
    )
    return per_client.cube(*dimensions).agg(
        F.sum("requests").alias("requests"),
        F.count_distinct("ip").alias("client_count"),
        total("bytes").alias("bytes"),
    )


def hourly_traffic(requests: DataFrame) -> DataFrame:
    """Aggregate requests, clients, server errors and bytes for all 24 UTC hours of each day that has traffic."""
    per_client = (
        with_epoch_second(requests)
        .groupBy(_hour_slot(), "ip")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_server_error()).alias("server_errors"),
            F.sum(response_bytes()).alias("bytes"),
        )
    )
    hourly = per_client.groupBy("hour").agg(
        F.sum("requests").alias("requests"),
        F.count("*").alias("client_count"),
        F.sum("server_errors").alias("server_errors"),
        F.sum("bytes").alias("bytes"),
    )
    series = _fill_missing_hours(hourly)
    return series.select(
        slot_start(F.col("hour"), HOUR).alias("hour_start"), *series.columns[1:]
    )


def hourly_requests(requests: DataFrame) -> DataFrame:
    """Count `requests` for every `hour` (since the Unix epoch) of each UTC day that has traffic."""
    return _fill_missing_hours(
        count_by_timestamp(requests)
        .groupBy(_hour_slot())
        .agg(F.sum("count").alias("requests"))
    )


def traffic_anomalies(requests: DataFrame, threshold: float = 5) -> DataFrame:
    """Find hours with traffic over `threshold` median absolute deviations from the median for that hour of day.

    Each median is computed over one value per day, regardless of traffic volume.
    """
    hour_of_day_window = Window.partitionBy(F.pmod("hour", 24))
    deviation = F.col("requests") - F.col("usual")
    scale = F.greatest("spread", F.lit(1.0))
    return (
        hourly_requests(requests)
        .withColumn("usual", F.median("requests").over(hour_of_day_window))
        .withColumn("spread", F.median(F.abs(deviation)).over(hour_of_day_window))
        .filter(F.abs(deviation) > scale * threshold)
        .withColumns(
            {"hour_start": slot_start(F.col("hour"), HOUR), "score": deviation / scale}
        )
        .select("hour_start", "requests", "usual", "spread", "score")
    )


def traffic_drift(requests: DataFrame, days: int = 7) -> DataFrame:
    """Measure drift in the request distribution, per day and dimension, against the preceding `days`.

    Drift is the total variation distance as a percentage; `top_gainer` is the value whose share rose most.
    Days with no traffic in the preceding `days` are omitted.
    """
    dimensions = {
        "status_class": status_class(),
        "url_kind": url_kind(F.col("url")),
        "sender": F.when(is_declared_bot("user_agent"), "bot").otherwise("person"),
    }
    daily_counts = (
        requests.withColumns(dimensions).groupBy("log_date", *dimensions).count()
    )
    value_counts = daily_counts.unpivot(
        ["log_date", "count"], list(dimensions), "dimension", "value"
    )
    lagged_counts = value_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(days)))
    )
    with_baseline = lagged_counts.groupBy(
        F.date_add("log_date", "age").alias("log_date"), "dimension", "value"
    ).agg(
        total(F.when(F.col("age") == 0, F.col("count"))).alias("today"),
        total(F.when(F.col("age") > 0, F.col("count"))).alias("before"),
    )
    window = Window.partitionBy("log_date", "dimension")
    share_delta = percent("today", F.sum("today").over(window)) - percent(
        "before", F.sum("before").over(window)
    )
    deltas = with_baseline.withColumn("shift", share_delta).dropna(subset="shift")
    return deltas.groupBy("log_date", "dimension").agg(
        (F.sum(F.abs("shift")) / 2).alias("drift_pct"),
        F.max(F.struct("shift", "value")).value.alias("top_gainer"),
    )


def bot_share(requests: DataFrame) -> DataFrame:
    """Return daily request, IP address and byte counts for self-declared bots, and their share of all requests."""
    bot_ip = F.when(is_declared_bot("user_agent"), F.col("ip"))
    per_bot = requests.groupBy("log_date", bot_ip.alias("bot_ip")).agg(
        F.count("*").alias("requests"), F.sum(response_bytes()).alias("bytes")
    )
    is_bot = F.col("bot_ip").isNotNull()
    daily = per_bot.groupBy("log_date").agg(
        F.sum("requests").alias("requests"),
        total(F.when(is_bot, F.col("requests"))).alias("bot_requests"),
        F.count("bot_ip").alias("bot_clients"),
        total(F.when(is_bot, F.col("bytes"))).alias("bot_bytes"),
    )
    return daily.withColumn("bot_pct", percent("bot_requests", "requests"))


def url_kind_share(requests: DataFrame) -> DataFrame:
    """Break down each day's requests and bytes by URL kind: assets, API calls and pages."""
    per_kind = requests.groupBy("log_date", url_kind(F.col("url")).alias("kind")).agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("status_code") == "304").alias("not_modified"),
        total(response_bytes()).alias("bytes"),
    )
    day_window = Window.partitionBy("log_date")
    return per_kind.withColumns(
        {
            "request_pct": percent("requests", F.sum("requests").over(day_window)),
            "byte_pct": percent("bytes", F.sum("bytes").over(day_window)),
        }
    )


def _hour_slot() -> Column:
    return to_time_slot(F.col("second"), HOUR).alias("hour")


def _fill_missing_hours(hourly: DataFrame) -> DataFrame:
    """Add the missing hours to each day of an hourly series, with every measure set to 0."""
    day_start = F.col("hour") - F.pmod("hour", 24)
    all_hours = hourly.withColumn(
        "any_hour", F.explode(F.sequence(day_start, day_start + 23))
    )
    is_source_hour = F.col("any_hour") == F.col("hour")
    measures = [
        total(F.when(is_source_hour, F.col(name))).alias(name)
        for name in hourly.columns
        if name != "hour"
    ]
    return (
        all_hours.groupBy("any_hour")
        .agg(*measures)
        .withColumnRenamed("any_hour", "hour")
    )
