"""Directory layout for job inputs and outputs."""

from typing import NamedTuple

from pyspark.sql import SparkSession

from logweir.sources.ledger import Ledger


class Warehouse(NamedTuple):
    """The paths that the jobs read and write."""

    raw: str
    landing: str
    lookup: str
    parsed: str
    enriched: str
    cleaned: str
    reports: str

    @classmethod
    def under(cls, root: str, lookup: str | None = None) -> "Warehouse":
        """Build the default layout, with one subdirectory of `root` per field. `lookup` overrides the lookup path."""
        paths = cls(*(f"{root}/{name}" for name in cls._fields))
        return paths._replace(lookup=lookup or paths.lookup)

    def ledgers(self, spark: SparkSession) -> list[Ledger]:
        """Return the ledger of each daily job, in pipeline order."""
        outputs = {
            "parse": self.parsed,
            "enrich": self.enriched,
            "clean": self.cleaned,
            "report": self.reports,
        }
        return [Ledger(spark, output, stage) for stage, output in outputs.items()]
