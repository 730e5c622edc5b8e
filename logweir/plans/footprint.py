"""Measure the storage footprint of each stage."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweir.functions.numbers import percent
from logweir.sources.layout import Warehouse
from logweir.sources.sizes import get_daily_sizes


def compute_storage_footprint(spark: SparkSession, paths: Warehouse) -> DataFrame:
    """Return `files`, `stored_bytes`, `raw_bytes` (the day's raw log size) and `saving_pct` per day and stored stage.

    Only file listings are read. Parquet overhead can make the saving negative for days with little data.
    """
    stage_paths = {
        "landing": paths.landing,
        "parsed": paths.parsed,
        "enriched": paths.enriched,
        "cleaned": paths.cleaned,
    }
    sizes = [
        get_daily_sizes(spark, path).withColumn("stage", F.lit(stage))
        for stage, path in stage_paths.items()
    ]
    raw_bytes = F.max(F.when(F.col("stage") == "landing", F.col("bytes"))).over(
        Window.partitionBy("log_date")
    )
    return (
        reduce(DataFrame.unionByName, sizes)
        .select(
            "log_date",
            "stage",
            "files",
            F.col("bytes").alias("stored_bytes"),
            raw_bytes.alias("raw_bytes"),
        )
        .withColumn(
            "saving_pct", F.round(100 - percent("stored_bytes", "raw_bytes"), 2)
        )
    )
