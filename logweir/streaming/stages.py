"""Streaming versions of the parse, enrich and clean stages, using the same transforms as the batch jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.operators.clean import clean_requests
from logweir.operators.enrich import join_hostname
from logweir.operators.joins import TableSize, prefilter_by_keys
from logweir.operators.parse import parse_requests
from logweir.plans.merge import insert_new_requests
from logweir.sources.days import collect_distinct_dates
from logweir.sources.landing import LandingZone
from logweir.sources.lookup import load_lookup
from logweir.sources.scratch import stored, stored_with_size, temporary_folder
from logweir.sources.stage import cleaned_stage, enriched_stage, parsed_stage
from logweir.streaming.running import KEEP_RUNNING, StreamOptions

# Default trigger intervals.
PARSE_INTERVAL = "5 minutes"
ENRICH_INTERVAL = "10 minutes"


def stream_parse(
    spark: SparkSession,
    landing: str,
    parsed: str,
    options: StreamOptions = KEEP_RUNNING,
) -> StreamingQuery:
    """Parse each new file in the landing zone exactly once and append its rows to the parsed stage."""
    landing_zone = LandingZone(spark, landing)
    requests = parse_requests(landing_zone.read_stream(options.files_per_batch))
    writer = (
        requests.writeStream.format("parquet")
        .partitionBy("log_date")
        .option("path", parsed)
    )
    return options.start(landing_zone, writer, parsed, PARSE_INTERVAL)


def stream_enrich(
    spark: SparkSession,
    parsed: str,
    lookup: str,
    enriched: str,
    options: StreamOptions = KEEP_RUNNING,
) -> StreamingQuery:
    """Enrich newly parsed requests with hostnames exactly once.

    The lookup table is snapshotted on each start, so its file can be replaced while the stream runs.
    If it is too large to broadcast, it is first filtered to the client IPs in each batch. If it is still
    too large, the batch's skewed join keys are spread across tasks.
    """
    hostnames, lookup_size = load_lookup(spark, lookup)
    hostnames, output_stage = stored(hostnames).withColumn(
        "ip", F.col("client")
    ), enriched_stage(spark, enriched)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_stage.expect_growth(batch_df)
        with temporary_folder(spark) as temp_dir:
            batch_lookup = (
                (hostnames, lookup_size)
                if lookup_size.fits_broadcast
                else _materialize_batch_hostnames(
                    batch_df, hostnames, f"{temp_dir}/names"
                )
            )
            output_stage.table.append(
                join_hostname(batch_df, *batch_lookup),
                regroup=False,
                change=f"batch-{batch_id}",
            )

    return options.for_each_batch(
        parsed_stage(spark, parsed).table, process_batch, enriched, ENRICH_INTERVAL
    )


def stream_clean(
    spark: SparkSession,
    enriched: str,
    cleaned: str,
    options: StreamOptions = KEEP_RUNNING,
) -> StreamingQuery:
    """Append the first occurrence of each valid request to the cleaned stage.

    Batches are deduplicated against the stage itself, so duplicates are detected however late they arrive.
    """
    output_stage = cleaned_stage(spark, cleaned)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        output_stage.expect_growth(batch_df)
        insert_new_requests(
            output_stage.table,
            clean_requests(batch_df),
            collect_distinct_dates(batch_df),
        )

    return options.for_each_batch(
        enriched_stage(spark, enriched).table, process_batch, cleaned
    )


def _materialize_batch_hostnames(
    batch_df: DataFrame, hostnames: DataFrame, path: str
) -> tuple[DataFrame, TableSize]:
    client_ips = batch_df.select("ip").distinct()
    return stored_with_size(
        prefilter_by_keys(hostnames, client_ips, ["ip"])
        .join(client_ips, "ip", "left_semi")
        .drop("ip"),
        path,
    )
