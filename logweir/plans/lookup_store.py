"""Maintain the hostname lookup from the resolver's update feed."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.operators.enrich import get_current_hostnames
from logweir.schemas import HOSTNAME_UPDATES
from logweir.sources import files
from logweir.sources.lookup import LOOKUP_COLUMNS, write_csv

log = logging.getLogger(__name__)


def get_latest_per_client(entries: DataFrame) -> DataFrame:
    """Return each client's latest entry by `resolved_at`, then `update_id`. Null timestamps rank lowest."""
    latest = F.max(F.struct("resolved_at", "update_id", "hostname")).alias("latest")
    return (
        entries.filter(F.col("client") != "")
        .groupBy("client")
        .agg(latest)
        .select("client", "latest.*")
    )


@dataclass(frozen=True)
class LookupStore:
    """Versioned snapshots of the latest entry for each client.

    A deleted client keeps a tombstone (an entry with no hostname) so that an older, late-arriving update
    cannot restore it. Each merge writes a new version, which becomes visible once it is marked complete.
    Until then, or if the merge fails, readers see the previous version.
    """

    spark: SparkSession
    path: str

    def load(self, lookup: DataFrame) -> None:
        """Import a plain lookup table. Its entries have no timestamp, so any update takes precedence."""
        hostnames = get_current_hostnames(lookup).withColumnRenamed("ip", "client")
        self.merge(
            hostnames.withColumns(
                {"update_id": F.lit(None), "resolved_at": F.lit(None)}
            ).to(HOSTNAME_UPDATES)
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of updates. Ordering, duplicates and batch boundaries do not affect the result."""
        versions = self._versions()
        entries = self._read(versions[-1]).unionByName(updates) if versions else updates
        next_version = int(versions[-1].partition("-")[0]) + 1 if versions else 1
        version_path = f"{self.path}/{next_version:09d}-{uuid.uuid4().hex}"
        get_latest_per_client(entries).write.parquet(version_path)
        files.write_note(self.spark, f"{version_path}/_complete")
        log.info("lookup: wrote version %d", next_version)

    def current(self) -> DataFrame:
        """Return one row per client with a hostname: `client`, `hostname` and, if set by an update, `resolved_at`."""
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"no lookup has been loaded into {self.path}")
        return (
            self._read(versions[-1])
            .filter(F.col("hostname") != "")
            .select(*LOOKUP_COLUMNS, "resolved_at")
        )

    def publish(self, path: str, mode: str = "error") -> None:
        """Write the current hostnames as the CSV that the enrich job reads."""
        write_csv(self.current(), path, mode)

    def _versions(self) -> list[str]:
        names = files.list_names(self.spark, self.path)
        return [
            name
            for name in names
            if files.exists(self.spark, f"{self.path}/{name}/_complete")
        ]

    def _read(self, version: str) -> DataFrame:
        return self.spark.read.schema(HOSTNAME_UPDATES).parquet(
            f"{self.path}/{version}"
        )
