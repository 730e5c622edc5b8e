"""Streaming jobs that track server error rates and the recovery of failed requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.analytics import reliability
from logweir.functions.responses import is_server_error
from logweir.functions.times import MINUTE, partition_day, to_time_slot
from logweir.operators.spans import build_range_filter
from logweir.operators.timeline import with_epoch_second
from logweir.schemas import BOOLEAN, DATE, DOUBLE, TIMESTAMP, LONG, STRING, record
from logweir.sources.days import collect_distinct_dates
from logweir.sources.files import get_metadata_path
from logweir.sources.scratch import stored_with_size, temporary_folder
from logweir.sources.stage import parsed_stage
from logweir.sources.table import PartitionedTable
from logweir.streaming.layers import LayeredTable
from logweir.streaming.running import (
    KEEP_RUNNING,
    StreamOptions,
    cached,
    make_batch_merger,
    state_partitions,
)

ERROR_WINDOWS = record(
    window_start=TIMESTAMP,
    requests=LONG,
    errors=LONG,
    error_rate=DOUBLE,
    alert=BOOLEAN,
    month=DATE,
)
FAILURES = record(ip=STRING, url=STRING, failed_at=TIMESTAMP, recovered_at=TIMESTAMP)
_REQUEST_OUTCOMES = record(
    ip=STRING, url=STRING, second=LONG, failed=BOOLEAN, utc_date=DATE
)

_WINDOW_STATE_PARTITIONS = 4


def open_error_windows_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the output table of `stream_error_windows`."""
    return PartitionedTable(spark, path, ERROR_WINDOWS)


def open_failures_table(spark: SparkSession, path: str) -> LayeredTable:
    """Return the output table of `stream_failure_recovery`."""
    return LayeredTable(spark, path, FAILURES, _get_earliest_recoveries)


def stream_error_windows(
    spark: SparkSession, parsed: str, output: str, options: StreamOptions = KEEP_RUNNING
) -> StreamingQuery:
    """Maintain the server error rate and an alert flag for ten-minute windows sliding every five minutes.

    The state is two counters per window at 288 windows a day, small enough for the state store to retain indefinitely.
    """
    source = parsed_stage(spark, parsed).table
    requests = with_epoch_second(source.read_stream(options.files_per_batch))
    totals = requests.groupBy(
        F.window(F.timestamp_seconds("second"), "10 minutes", "5 minutes")
    ).agg(F.count("*").alias("requests"), F.count_if(is_server_error()).alias("errors"))
    upsert = make_batch_merger(
        open_error_windows_table(spark, output),
        _compute_error_rates,
        _get_latest_windows,
    )
    with state_partitions(spark, _WINDOW_STATE_PARTITIONS):
        return options.start(
            source, totals.writeStream.outputMode("update").foreachBatch(upsert), output
        )


def stream_failure_recovery(
    spark: SparkSession, parsed: str, output: str, options: StreamOptions = KEEP_RUNNING
) -> StreamingQuery:
    """Record every failed request with the time of its successful retry, regardless of arrival order.

    Request outcomes are appended to a history table, sorted by event time. Each batch reads and joins only the history
    within a minute of its own events, so every failure is matched to its retry once both have arrived.
    """
    failures_table = open_failures_table(spark, output)
    history_table = PartitionedTable(
        spark, get_metadata_path(output, "outcomes"), _REQUEST_OUTCOMES
    )
    event_time = F.col("second")
    retry_seconds = reliability.RETRY_SECONDS

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            reliability.request_outcomes(batch_df).withColumn(
                "utc_date", partition_day(event_time)
            )
        ) as outcomes:
            history_table.append(
                outcomes, change=f"batch-{batch_id}", ordered_by="second"
            )
            date_bounds = F.array(
                partition_day(event_time - retry_seconds),
                partition_day(event_time + retry_seconds),
            )
            dates = collect_distinct_dates(outcomes, F.explode(date_bounds))
            candidates = history_table.read(dates).filter(
                build_range_filter(
                    outcomes, "second", to_time_slot(event_time, MINUTE), retry_seconds
                )
            )
        with temporary_folder(spark) as temp_dir:
            failures, size = stored_with_size(
                reliability.distinct_failures(candidates), f"{temp_dir}/failures"
            )
            failures_table.upsert(
                reliability.failure_recoveries(failures, size, candidates), batch_id
            )

    return options.for_each_batch(
        parsed_stage(spark, parsed).table, process_batch, output
    )


def _get_earliest_recoveries(matches: DataFrame) -> DataFrame:
    return matches.groupBy("ip", "url", "failed_at").agg(
        F.min("recovered_at").alias("recovered_at")
    )


def _compute_error_rates(totals: DataFrame) -> DataFrame:
    return totals.select(
        F.col("window.start").alias("window_start"),
        "requests",
        "errors",
        (F.col("errors") / F.col("requests")).alias("error_rate"),
        reliability.is_error_burst(F.col("errors"), F.col("requests")).alias("alert"),
        F.trunc(partition_day(F.unix_seconds("window.start")), "month").alias("month"),
    )


def _get_latest_windows(versions: DataFrame) -> DataFrame:
    """Return the latest version of each window. Totals only increase, so it is the one with the most requests."""
    latest = F.max(F.struct("requests", "errors", "error_rate", "alert")).alias(
        "latest"
    )
    return (
        versions.groupBy("month", "window_start")
        .agg(latest)
        .select("window_start", "latest.*", "month")
    )
