"""Incrementally maintained daily totals, top clients, top URLs and status counts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.operators.joins import prefilter_by_keys
from logweir.operators.report import SUMMARY_KEYS, count_by_keys, filter_report_counts
from logweir.schemas import DATE, INT, LONG, STRING, record
from logweir.sources.days import collect_distinct_dates
from logweir.sources.files import get_metadata_path
from logweir.sources.stage import parsed_stage
from logweir.sources.table import PartitionedTable
from logweir.streaming.running import KEEP_RUNNING, StreamOptions, cached

DAILY_LISTS = record(
    list_name=STRING,
    rank=INT,
    item=STRING,
    requests=LONG,
    total_records=LONG,
    log_date=DATE,
)
_COUNTS = record(key_name=STRING, key_value=STRING, requests=LONG, log_date=DATE)

BATCHES_PER_FOLD = 24


def open_daily_lists_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the output table of `stream_daily_summary`."""
    return PartitionedTable(spark, path, DAILY_LISTS)


def stream_daily_summary(
    spark: SparkSession, parsed: str, output: str, options: StreamOptions = KEEP_RUNNING
) -> StreamingQuery:
    """Update the ranked lists for the dates in each batch."""
    lists_table = open_daily_lists_table(spark, output)
    lists_table.create()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        add_to_lists(lists_table, count_by_keys(batch_df, SUMMARY_KEYS), batch_id)

    return options.for_each_batch(
        parsed_stage(spark, parsed).table, process_batch, output
    )


def add_to_lists(
    lists_table: PartitionedTable, new_counts: DataFrame, batch_id: int
) -> None:
    """Idempotently add a batch's `count_by_keys` result to the stored counts and re-rank the affected dates.

    The counts behind a top-N list only increase, so only keys in the batch can displace a current entry. Keys in
    neither the batch nor the current lists do not need to be aggregated or shuffled.
    """
    counts_table = PartitionedTable(
        lists_table.spark, get_metadata_path(lists_table.path, "counts"), _COUNTS
    )
    with cached(new_counts):
        dates = collect_distinct_dates(new_counts)
        counts_table.append(new_counts, change=f"batch-{batch_id}")

        def rerank(list_entries: DataFrame) -> DataFrame:
            candidate_keys = new_counts.select("key_value").union(
                list_entries.select("item")
            )
            return _build_ranked_lists(
                prefilter_by_keys(
                    counts_table.read(dates), candidate_keys, ["key_value"]
                )
            )

        lists_table.rewrite(
            dates, rerank, change=f"batch-{batch_id}", layout=lambda df: df
        )
    _compact_counts(counts_table, dates, batch_id)


def _sum_counts(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("log_date", "key_name", "key_value").agg(
        F.sum("requests").alias("requests")
    )
    return totals.filter(F.col("requests") > 0)


def _compact_counts(counts: PartitionedTable, dates: list[date], batch_id: int) -> None:
    """Compact date partitions with at least `BATCHES_PER_FOLD` appends by summing their partial counts."""
    dates_to_compact = [
        day for day in dates if len(counts.appends_in(day)) >= BATCHES_PER_FOLD
    ]
    counts.rewrite(dates_to_compact, _sum_counts, change=f"fold-{batch_id}")


def _build_ranked_lists(counts: DataFrame) -> DataFrame:
    status_requests = F.when(F.col("key_name") == "status_code", F.col("requests"))
    daily_total = F.sum(status_requests).over(Window.partitionBy("log_date"))
    list_entries = filter_report_counts(_sum_counts(counts)).withColumn(
        "total_records", daily_total
    )
    rank_window = Window.partitionBy("log_date", "key_name").orderBy(
        F.desc("requests"), F.asc_nulls_last("key_value")
    )
    ranked = list_entries.withColumn("rank", F.row_number().over(rank_window))
    return ranked.withColumnsRenamed({"key_name": "list_name", "key_value": "item"})
