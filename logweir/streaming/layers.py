"""Merge-on-read tables that let a stream append each batch's changes without reading or rewriting existing data."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from logweir.schemas import INT
from logweir.sources.table import PartitionedTable

BATCHES_PER_FOLD = 8


@dataclass(frozen=True)
class LayeredTable:
    """A table of partial aggregates merged on read by `combine`, which must be associative and commutative.

    Each batch is appended to layer 0. Every 8th batch compacts that layer into layer 1, every 64th compacts both
    into layer 2, and so on. This keeps the file count low with logarithmic write amplification.
    """

    spark: SparkSession
    path: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame]

    @property
    def layers(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self.path, StructType([*self.schema, StructField("layer", INT)])
        )

    def read(self) -> DataFrame:
        return self.combine(self.layers.read(self.layers.partitions())).select(
            *self.schema.names
        )

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Merge a batch's changes into the table. Idempotent if the batch is replayed."""
        self.layers.append(
            self._as_layer(changes, 0), regroup=False, change=f"batch-{batch_id}"
        )
        target_layer = 0
        while (batch_id + 1) % BATCHES_PER_FOLD ** (target_layer + 1) == 0:
            target_layer += 1
        if target_layer:
            self.layers.rewrite(
                range(target_layer + 1),
                lambda df: self._as_layer(df, target_layer),
                change=f"fold-{batch_id}",
            )

    def _as_layer(self, df: DataFrame, layer: int) -> DataFrame:
        return self.combine(df).withColumn("layer", F.lit(layer))
