"""Helpers for starting streaming queries and applying their micro-batches to a table exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logweir.sources.files import get_metadata_path
from logweir.sources.landing import LandingZone
from logweir.sources.table import PartitionedTable

StreamSource = LandingZone | PartitionedTable

DEFAULT_TRIGGER_INTERVAL = "5 minutes"


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and batch size settings for a streaming query.

    With `drain`, the query processes all available files and stops; otherwise it polls for new files every
    `interval`. The checkpoint is stored in the output directory because neither is valid without the other.
    """

    drain: bool = False
    interval: str | None = None
    files_per_batch: int | None = None

    def start(
        self,
        source: StreamSource,
        writer: DataStreamWriter,
        output: str,
        default_interval: str = DEFAULT_TRIGGER_INTERVAL,
    ) -> StreamingQuery:
        trigger = (
            {"availableNow": True}
            if self.drain
            else {"processingTime": self.interval or default_interval}
        )
        checkpoint = get_metadata_path(output, "checkpoint")
        source.note_watcher(checkpoint)
        return (
            writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
        )

    def for_each_batch(
        self,
        source: StreamSource,
        process_batch: Callable[[DataFrame, int], None],
        output: str,
        default_interval: str = DEFAULT_TRIGGER_INTERVAL,
    ) -> StreamingQuery:
        """Start a streaming query that calls `process_batch` with each micro-batch and its batch ID."""
        stream_df = source.read_stream(self.files_per_batch)
        return self.start(
            source,
            stream_df.writeStream.foreachBatch(process_batch),
            output,
            default_interval,
        )


KEEP_RUNNING = StreamOptions()
DRAIN = StreamOptions(drain=True)


@contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Use `count` state store partitions for streams started in this block.

    The count is fixed for the lifetime of the checkpoint, and each partition writes files on every batch.
    """
    conf_key = "spark.sql.shuffle.partitions"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, count)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch for reuse across actions. Lost blocks are recomputed from its source files."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def make_batch_merger(
    table: PartitionedTable,
    compute_changes: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame, int], None]:
    """Return a `foreachBatch` function that idempotently merges each batch into a table.

    `compute_changes` converts a batch to rows with the table's schema, and `combine` merges those
    with the existing rows. Only the affected partitions are read and rewritten.
    """
    table.create()

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.recover()
        with cached(compute_changes(batch_df)) as changes:
            # A stateful query commits its state as the batch is consumed, so replayed batches must be consumed too.
            partitions = [
                row[0]
                for row in changes.select(table.partition_column).distinct().collect()
            ]
            table.rewrite(
                partitions,
                lambda df: combine(df.unionByName(changes)),
                change=f"batch-{batch_id}",
            )

    return merge_batch
