"""Data quality checks: row count reconciliation, conflicting duplicates, late arrivals and logging gaps."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.keys import sortable_key
from logweir.functions.numbers import percent, total
from logweir.functions.times import (
    DATE_FORMAT,
    DAY,
    HOUR,
    MINUTE,
    to_time_slot,
    written_day,
)
from logweir.operators.clean import (
    REQUEST_KEY,
    count_before_and_after_cleaning,
    is_valid_request,
)
from logweir.operators.enrich import normalize_lookup
from logweir.operators.parse import parse_access_log, parse_requests
from logweir.operators.report import count_by_key
from logweir.operators.split import extract_log_date, scrub_invalid_utf8
from logweir.operators.timeline import (
    calendar_window,
    running_max,
    with_epoch_second,
    count_by_timestamp,
)
from logweir.sources.scratch import stored, stored_with

log = logging.getLogger(__name__)

# Non-key columns that can differ between duplicates of a request.
_DETAIL_COLUMNS = ("method", "status_code", "size", "user_agent", "hostname")


class Reconciliation(NamedTuple):
    """Daily row counts and the total row counts of both inputs. Lines without a date count only in `raw_lines`."""

    per_day: DataFrame
    raw_lines: int
    lookup_rows: int


def stage_record_counts(raw_lines: DataFrame, lookup: DataFrame) -> Reconciliation:
    """Count each day's rows after splitting, parsing, enriching and cleaning, in one scan of the raw log.

    Rows are aggregated by day and client before the lookup join, so a hot client contributes one row per day.
    """
    dated_lines = (
        raw_lines.select("value")
        .transform(scrub_invalid_utf8)
        .transform(extract_log_date)
    )
    client_counts = count_before_and_after_cleaning(
        parse_access_log(dated_lines, ["ip", "timestamp", "url", "status_code"]),
        ["log_date", "ip"],
    )
    lookup_counts = (
        normalize_lookup(lookup).groupBy("ip").agg(F.count("*").alias("listings"))
    )
    parsed_count = F.when(F.col("ip") != "", F.col("initial_count"))
    daily_counts = (
        client_counts.join(lookup_counts, "ip", "left")
        .groupBy("log_date")
        .agg(
            F.sum("initial_count").alias("split_lines"),
            total(parsed_count).alias("parsed_rows"),
            total(parsed_count * F.coalesce("listings", F.lit(1))).alias(
                "enriched_rows"
            ),
            F.sum("final_count").alias("cleaned_rows"),
        )
    )
    daily_counts, metrics = stored_with(daily_counts, lines=total("split_lines"))
    result = Reconciliation(
        daily_counts.filter(F.col("log_date").isNotNull()),
        metrics["lines"],
        lookup.count(),
    )
    log.info(
        "the raw log has %d lines and the lookup %d rows",
        result.raw_lines,
        result.lookup_rows,
    )
    return result


def duplicate_conflicts(enriched: DataFrame) -> DataFrame:
    """Return requests whose duplicates have conflicting values, where deduplication would lose information."""
    variants = enriched.groupBy(*REQUEST_KEY, *_DETAIL_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    conflicts = variants.groupBy(*sortable_key(*REQUEST_KEY)).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("variants"),
        F.concat_ws(
            ",", *[F.when(_has_multiple_values(name), name) for name in _DETAIL_COLUMNS]
        ).alias("differing_columns"),
    )
    return conflicts.filter(F.col("variants") > 1).select(
        *REQUEST_KEY, "copies", "variants", "differing_columns"
    )


def late_line_profile(raw_lines: DataFrame) -> DataFrame:
    """Bucket each server's lines by how far they lag behind the latest timestamp it had already written.

    Use this to decide how long to wait before treating a day as complete. `line_id` gives the write order.
    """
    requests = parse_requests(scrub_invalid_utf8(raw_lines), ["ip", "timestamp"])
    event_times = stored(
        with_epoch_second(requests).select("server", "line_id", "second")
    )
    with_high_watermark = running_max(
        event_times, ["server"], "line_id", "second", "clock"
    )
    lag_seconds = F.col("clock") - F.col("second")
    lag_bucket = (
        F.when(lag_seconds == 0, "on_time")
        .when(lag_seconds <= MINUTE, "minute")
        .when(lag_seconds <= HOUR, "hour")
        .when(lag_seconds <= DAY, "day")
        .otherwise("longer")
    )
    return with_high_watermark.groupBy("server", lag_bucket.alias("band")).agg(
        F.count("*").alias("lines"), F.max(lag_seconds).alias("max_late_seconds")
    )


def logging_gaps(requests: DataFrame, longer_than: int = 30 * MINUTE) -> DataFrame:
    """Find intervals of over `longer_than` seconds with no requests, which suggest outages or missing files.

    Such a gap cannot fit inside a slot of `longer_than` seconds, so only each slot's first and last times are compared.
    """
    slots = count_by_timestamp(requests).groupBy(
        to_time_slot(F.col("second"), longer_than).alias("slot")
    )
    spans = slots.agg(F.min("second").alias("first"), F.max("second").alias("last"))
    gaps = spans.withColumn(
        "silent_since", F.lag("last").over(calendar_window("slot"))
    ).select(
        F.timestamp_seconds("silent_since").alias("gap_start"),
        F.timestamp_seconds("first").alias("gap_end"),
        (F.col("first") - F.col("silent_since")).alias("gap_seconds"),
    )
    return gaps.filter(F.col("gap_seconds") > longer_than)


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each string column by day: null, empty and space-padded value counts, and maximum byte length.

    A sudden day-over-day change is an early sign that a server's log format has changed.
    """
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("total_records"),
            F.count_if(F.col(name).isNull()).alias("null_values"),
            F.count_if(F.col(name) == "").alias("empty_values"),
            F.count_if(F.col(name).startswith(" ") | F.col(name).endswith(" ")).alias(
                "padded_values"
            ),
            F.max(F.octet_length(name)).alias("longest_bytes"),
        )
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    return (
        df.groupBy("log_date")
        .agg(F.array(*profiles).alias("columns"))
        .select("log_date", F.inline("columns"))
    )


def misfiled_requests(requests: DataFrame) -> DataFrame:
    """Count requests whose timestamp date differs from their `log_date`, with their share of that day's requests.

    Reports group by `log_date`, so this measures each report's error. `written_date` is null for invalid dates.
    """
    per_date_string = requests.groupBy(
        "log_date", F.substring_index("timestamp", ":", 1).alias("text")
    ).count()
    event_date = F.when(
        F.length("text") == len(DATE_FORMAT), written_day(F.concat(F.lit("["), "text"))
    )
    per_day = per_date_string.groupBy("log_date", event_date.alias("written_date")).agg(
        F.sum("count").alias("requests")
    )
    day_pct = percent(
        "requests", F.sum("requests").over(Window.partitionBy("log_date"))
    )
    return per_day.withColumn("day_pct", day_pct).filter(
        ~F.col("written_date").eqNullSafe(F.col("log_date"))
    )


def cross_day_duplicates(requests: DataFrame) -> DataFrame:
    """Count each day's valid requests that also appear on an earlier day, grouped by the `first_date` seen.

    Cleaning deduplicates only within a day, so these requests are counted in more than one report.
    """
    log_dates = F.sort_array(F.collect_set("log_date")).alias("days")
    request_dates = (
        requests.filter(is_valid_request())
        .groupBy(*sortable_key("ip", "timestamp", "url"))
        .agg(log_dates)
    )
    occurrences = request_dates.select(
        F.explode("days").alias("log_date"), F.col("days")[0].alias("first_date")
    )
    return count_by_key(
        occurrences.filter(F.col("log_date") > F.col("first_date")),
        "first_date",
        "repeated_requests",
    )


def _has_multiple_values(column_name: str) -> Column:
    """Check whether a group has multiple distinct values in a column, including null. Hashing avoids a sort."""
    return F.min(F.xxhash64(column_name)) != F.max(F.xxhash64(column_name))
