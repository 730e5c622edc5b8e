"""Export tables for downstream consumers: quarantined rows, typed requests, sessions and unresolved clients.

Each job writes one table and returns the stored data. `mode` is Spark's save mode; by default a job
fails if the output path already exists.
"""

import logging

from pyspark.sql import DataFrame

from logweir.analytics.hostnames import unresolved_clients
from logweir.analytics.visits import client_sessions
from logweir.operators.clean import get_rejected_requests
from logweir.operators.parse import find_bad_lines, parse_typed_requests
from logweir.operators.redact import redact_requests
from logweir.sources.lookup import write_csv
from logweir.sources.scratch import stored

log = logging.getLogger(__name__)


def quarantine_bad_lines(
    raw_lines: DataFrame, path: str, mode: str = "error"
) -> DataFrame:
    """Write the lines that splitting or parsing would drop, with their original bytes, partitioned by reason."""
    return _quarantine(find_bad_lines(raw_lines), path, mode)


def quarantine_rejects(
    enriched: DataFrame, path: str, mode: str = "error"
) -> DataFrame:
    """Write the rows that cleaning would remove, partitioned by the rule they failed."""
    return _quarantine(get_rejected_requests(enriched), path, mode)


def write_typed_requests(lines: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write typed requests partitioned by UTC date. Rows without a valid timestamp go to Spark's null partition."""
    return _write(parse_typed_requests(lines), path, mode, "utc_date")


def write_sessions(requests: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Sessionize the requests and write the sessions."""
    return _write(client_sessions(requests), path, mode)


def write_redacted_requests(
    requests: DataFrame, path: str, mode: str = "error"
) -> DataFrame:
    """Write a copy of the requests, partitioned by day, with IP addresses masked and secrets redacted."""
    return _write(redact_requests(requests), path, mode, "log_date")


def export_unresolved_clients(
    requests: DataFrame, lookup: DataFrame, path: str, mode: str = "error"
) -> DataFrame:
    """Write the IP addresses that still need a reverse DNS lookup as CSV input for the resolver."""
    clients = stored(unresolved_clients(requests, lookup))
    write_csv(clients, path, mode)
    return clients


def _quarantine(df: DataFrame, path: str, mode: str) -> DataFrame:
    quarantined = _write(df, path, mode, "reason")
    for reason, count in sorted(quarantined.groupBy("reason").count().collect()):
        log.info("quarantine: %d rows for %s", count, reason)
    return quarantined


def _write(
    df: DataFrame, path: str, mode: str, partition_by: str | None = None
) -> DataFrame:
    writer = (
        df.hint("rebalance", partition_by).write.partitionBy(partition_by)
        if partition_by
        else df.write
    )
    writer.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
