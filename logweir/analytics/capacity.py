"""Capacity planning: peak concurrency and potential cache savings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.numbers import percent, total
from logweir.functions.responses import response_bytes
from logweir.functions.times import DAY, HOUR, to_time_slot, utc_date
from logweir.functions.urls import url_kind
from logweir.operators.sessions import join_fragments, build_partial_sessions
from logweir.operators.timeline import with_epoch_second

# URLs with user-specific responses: cart, checkout and account pages, and any with a session or token parameter.
PRIVATE_URL_PATTERN = (
    r"(?i)/(cart|checkout|account)([/?;]|$)|[?&;](sid|\w*session\w*|\w*token)="
)


def peak_concurrent_sessions(requests: DataFrame) -> DataFrame:
    """Return the number of `sessions` overlapping each UTC day, their peak concurrency, and when it first occurred.

    A session is open from its first request to its last. Sessions are split at midnight and their start and
    end events are aggregated per second, so each running-sum partition is limited to one day of seconds.
    """
    sessions = join_fragments(build_partial_sessions(requests))
    start = F.unix_seconds("started_at")
    end = F.unix_seconds("ended_at")
    session_days = sessions.withColumn(
        "midnight", F.explode(F.sequence(start - F.pmod(start, DAY), end, F.lit(DAY)))
    )
    start_event = F.struct(
        F.greatest(start, "midnight").alias("second"), F.lit(1).alias("change")
    )
    end_event = F.struct(
        F.least(end + 1, F.col("midnight") + DAY).alias("second"),
        F.lit(-1).alias("change"),
    )
    concurrency = (
        session_days.select(
            utc_date(F.col("midnight")).alias("utc_date"),
            F.inline(F.array(start_event, end_event)),
        )
        .groupBy("utc_date", "second")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("opened"),
        )
        .withColumn(
            "open",
            F.sum("change").over(Window.partitionBy("utc_date").orderBy("second")),
        )
    )
    peak = F.max(F.struct("open", (-F.col("second")).alias("earliness")))
    return concurrency.groupBy("utc_date").agg(
        F.sum("opened").alias("sessions"),
        peak.open.alias("peak_sessions"),
        F.timestamp_seconds(-peak.earliness).alias("peak_at"),
    )


def cache_potential(
    requests: DataFrame, lifetime: int = HOUR, private_urls: str = PRIVATE_URL_PATTERN
) -> DataFrame:
    """Estimate hits and bytes saved per UTC day and URL kind for a shared cache flushed every `lifetime` seconds.

    Only GET requests with status 200 whose URL does not match `private_urls` are cacheable. For each URL and
    period, the largest response is treated as the cache miss. Access logs do not include caching headers, so
    the accuracy of the estimate depends on `private_urls`.
    """
    is_served = (F.col("method") == "GET") & (F.col("status_code") == "200")
    cacheable = with_epoch_second(
        requests.filter(is_served & ~F.col("url").rlike(private_urls))
    )
    cache_entries = cacheable.groupBy(
        to_time_slot(F.col("second"), lifetime).alias("period"), "url"
    ).agg(
        F.count("*").alias("requests"),
        (F.sum(response_bytes()) - F.max(response_bytes())).alias("saved_bytes"),
    )
    day = utc_date(F.col("period") * lifetime).alias("utc_date")
    kind = url_kind(F.col("url")).alias("kind")
    cache_stats = cache_entries.groupBy(day, kind).agg(
        F.sum("requests").alias("cacheable"),
        F.sum(F.col("requests") - 1).alias("hits"),
        total("saved_bytes").alias("saved_bytes"),
    )
    return cache_stats.withColumn("hit_pct", percent("hits", "cacheable"))
