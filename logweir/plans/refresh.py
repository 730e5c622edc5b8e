"""Refresh the hostnames in previously enriched partitions."""

import logging
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from logweir.operators.enrich import get_current_hostnames
from logweir.operators.joins import lookup_join
from logweir.sources.lookup import load_lookup
from logweir.sources.stage import enriched_stage

log = logging.getLogger(__name__)


def run_refresh(
    spark: SparkSession, enriched_path: str, lookup_path: str
) -> dict[date, int]:
    """Update enriched rows with each client's current hostname and return the updated row count per day.

    Rows whose client has no hostname keep their existing value, and no rows are added or removed. A first pass
    over two columns finds the affected partitions. Only those are rewritten, making their downstream stages stale.
    """
    stage = enriched_stage(spark, enriched_path)
    stage.table.recover()
    lookup, lookup_size = load_lookup(spark, lookup_path)
    hostnames = get_current_hostnames(lookup).withColumnRenamed("hostname", "current")
    new_hostname = F.coalesce("current", "hostname")

    request_counts = (
        stage.table.read(stage.complete_days())
        .groupBy("log_date", "ip", "hostname")
        .count()
    )
    stale = lookup_join(request_counts, hostnames, ["ip"], lookup_size).filter(
        ~new_hostname.eqNullSafe(F.col("hostname"))
    )
    stale_counts = dict(sorted(stale.groupBy("log_date").sum("count").collect()))
    stage.table.require_replaceable(stale_counts)
    stage.ledger.announce_change(stale_counts)
    stage.table.rewrite(
        stale_counts,
        lambda df: lookup_join(df, hostnames, ["ip"], lookup_size).withColumn(
            "hostname", new_hostname
        ),
        # A broadcast join keeps rows grouped by day, so no repartition is needed.
        layout=(lambda df: df) if lookup_size.fits_broadcast else None,
    )
    for day, row_count in stale_counts.items():
        log.info("refresh: %s had %d stale hostnames", day, row_count)
    return stale_counts
