"""Stream log files from the landing zone into the cleaned stage and the daily reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.operators.clean import REQUEST_KEY, DEDUP_ORDER
from logweir.operators.joins import null_safe_anti_join
from logweir.operators.report import REPORT_KEYS, build_report_from_counts
from logweir.plans.merge import build_cleaned_requests, find_duplicate_candidates
from logweir.schemas import CLEANED_SCHEMA
from logweir.sources.days import create_dates_df, collect_distinct_dates
from logweir.sources.files import get_metadata_path
from logweir.sources.landing import LandingZone
from logweir.sources.layout import Warehouse
from logweir.sources.lookup import Lookup, load_lookup
from logweir.sources.reports import ReportFolder
from logweir.sources.scratch import stored, temporary_folder
from logweir.sources.stage import cleaned_stage
from logweir.sources.table import PartitionedTable
from logweir.streaming.running import KEEP_RUNNING, StreamOptions
from logweir.streaming.summaries import add_to_lists, open_daily_lists_table

# Columns that can differ between duplicates. A request keeps the hostname assigned to its first occurrence.
_TIEBREAK_COLUMNS = [name for name in DEDUP_ORDER if name != "hostname"]


def stream_reports(
    spark: SparkSession,
    landing: str,
    lookup: str,
    output: str,
    options: StreamOptions = KEEP_RUNNING,
) -> StreamingQuery:
    """Incrementally update `cleaned` and `reports` under `output` to match a batch run over all landed lines.

    Each batch appends its new requests. When a duplicate takes precedence over a stored row, only the file containing
    that row is rewritten. Reports for the affected dates are built from running counts, without rescanning those dates.
    """
    paths = Warehouse.under(output)
    cleaned_table = cleaned_stage(spark, paths.cleaned).table
    reports = ReportFolder(spark, paths.reports)
    lists_table = open_daily_lists_table(spark, get_metadata_path(output, "lists"))
    hostnames, lookup_size = load_lookup(spark, lookup)
    hostnames = Lookup(stored(hostnames), lookup_size)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        cleaned_table.recover()
        dates = collect_distinct_dates(batch_df)
        with temporary_folder(spark) as temp_dir:
            requests = stored(
                build_cleaned_requests(batch_df, hostnames), f"{temp_dir}/requests"
            )
            changes = stored(
                _detect_changes(requests, cleaned_table, dates), f"{temp_dir}/changes"
            )
            # Update the counts first: once the changes are applied to the stage, a replay can no longer detect them.
            add_to_lists(lists_table, _compute_count_deltas(changes), batch_id)
            _apply(changes, cleaned_table, batch_id)
        list_entries = lists_table.read(dates).select(
            "log_date", "list_name", "item", "requests"
        )
        counts = list_entries.withColumnsRenamed(
            {"list_name": "key_name", "item": "key_value"}
        )
        reports.write(
            build_report_from_counts(
                counts.unionByName(
                    create_dates_df(spark, dates), allowMissingColumns=True
                )
            )
        )

    return options.for_each_batch(LandingZone(spark, landing), process_batch, output)


def _detect_changes(
    requests: DataFrame, cleaned_table: PartitionedTable, dates: list[date]
) -> DataFrame:
    """Return inserts and updates. Updates carry the replaced row's tiebreak values (`displaced`) and `file_name`."""
    existing = find_duplicate_candidates(
        cleaned_table.read(dates, with_file_name=True), requests
    )
    existing_columns = [
        F.struct(*_TIEBREAK_COLUMNS).alias("displaced"),
        F.col("hostname").alias("named"),
        "file_name",
    ]
    existing = existing.select(*REQUEST_KEY, *existing_columns)
    joined = requests.join(existing, list(REQUEST_KEY), "left").withColumn(
        "hostname", F.coalesce("named", "hostname")
    )
    return joined.filter(
        F.col("displaced").isNull()
        | (F.struct(*_TIEBREAK_COLUMNS) < F.col("displaced"))
    ).drop("named")


def _compute_count_deltas(changes: DataFrame) -> DataFrame:
    """Compute the deltas to the stage's `count_by_keys` totals. Only status code counts can decrease."""
    retractions = changes.dropna(subset="file_name").withColumn(
        "status_code", F.col("displaced.status_code")
    )
    signed_changes = changes.withColumn("sign", F.lit(1)).unionByName(
        retractions.withColumn("sign", F.lit(-1))
    )
    unpivoted = signed_changes.unpivot(
        ["log_date", "sign"], list(REPORT_KEYS), "key_name", "key_value"
    )
    return unpivoted.groupBy("log_date", "key_name", "key_value").agg(
        F.sum("sign").alias("requests")
    )


def _apply(changes: DataFrame, cleaned_table: PartitionedTable, batch_id: int) -> None:
    updates = changes.dropna(subset="file_name")
    affected_files = dict(
        updates.groupBy("log_date").agg(F.collect_set("file_name")).collect()
    )

    def apply_updates(df: DataFrame) -> DataFrame:
        return null_safe_anti_join(df, updates, REQUEST_KEY).unionByName(
            updates.select(*CLEANED_SCHEMA.names)
        )

    cleaned_table.rewrite(
        affected_files,
        apply_updates,
        change=f"copies-{batch_id}",
        only_files=affected_files,
    )
    cleaned_table.append(
        changes.filter(F.col("file_name").isNull()),
        change=f"batch-{batch_id}",
        ordered_by="timestamp",
    )
