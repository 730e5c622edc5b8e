"""Streaming jobs that maintain visitor sessions and the client registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.keys import sortable_key
from logweir.functions.times import epoch_second
from logweir.operators.sessions import join_fragments, build_partial_sessions
from logweir.schemas import TIMESTAMP, LONG, STRING, record
from logweir.sources.stage import parsed_stage
from logweir.streaming.layers import LayeredTable
from logweir.streaming.running import KEEP_RUNNING, StreamOptions

SESSIONS = record(
    ip=STRING,
    user_agent=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    requests=LONG,
)
CLIENT_REGISTRY = record(
    ip=STRING,
    requests=LONG,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    last_user_agent=STRING,
)


def open_sessions_table(spark: SparkSession, path: str) -> LayeredTable:
    """Return the output table of `stream_sessions`."""
    return LayeredTable(spark, path, SESSIONS, join_fragments)


def open_registry_table(spark: SparkSession, path: str) -> LayeredTable:
    """Return the output table of `stream_client_registry`."""
    return LayeredTable(spark, path, CLIENT_REGISTRY, _aggregate_by_client)


def stream_sessions(
    spark: SparkSession, parsed: str, output: str, options: StreamOptions = KEEP_RUNNING
) -> StreamingQuery:
    """Sessionize requests per visitor, extending and merging sessions as new requests fill the gaps."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        open_sessions_table(spark, output).upsert(
            build_partial_sessions(batch_df), batch_id
        )

    return options.for_each_batch(
        parsed_stage(spark, parsed).table, process_batch, output
    )


def stream_client_registry(
    spark: SparkSession, parsed: str, output: str, options: StreamOptions = KEEP_RUNNING
) -> StreamingQuery:
    """Maintain one row per client with its request count, first and last seen times, and latest user agent."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        open_registry_table(spark, output).upsert(_to_registry_rows(batch_df), batch_id)

    return options.for_each_batch(
        parsed_stage(spark, parsed).table, process_batch, output
    )


def _to_registry_rows(requests: DataFrame) -> DataFrame:
    """Aggregate a batch into one registry row per client and user agent."""
    timestamped = requests.withColumn(
        "seen", F.timestamp_seconds(epoch_second("timestamp"))
    )
    user_agent_stats = timestamped.groupBy("ip", "user_agent").agg(
        F.count("*").alias("requests"),
        F.min("seen").alias("first_seen"),
        F.max("seen").alias("last_seen"),
    )
    last_user_agent = F.when(F.col("last_seen").isNotNull(), F.col("user_agent"))
    return user_agent_stats.withColumn("last_user_agent", last_user_agent).drop(
        "user_agent"
    )


def _aggregate_by_client(contacts: DataFrame) -> DataFrame:
    clients = contacts.groupBy(*sortable_key("ip")).agg(
        F.sum("requests").alias("requests"),
        F.min("first_seen").alias("first_seen"),
        F.max(F.struct("last_seen", "last_user_agent")).alias("latest"),
    )
    return clients.select("ip", "requests", "first_seen", "latest.*")
