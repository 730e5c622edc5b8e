"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from logweir.operators.joins import TableSize, size_aggregates
from logweir.sources import files


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting.

    It then gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="logweir-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in scratch storage, under the application ID.

    The path is not cleaned up, because lazily evaluated DataFrames may read it until the application ends.
    """
    return f"{get_scratch_root(spark)}/logweir/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Yield a new directory that is deleted on success and kept for recovery on failure."""
    path = f"{parent}/{uuid.uuid4().hex}" if parent else new_scratch_path(spark, "work")
    files.make_folder(spark, path)
    yield path
    fs, hadoop_path = files.locate(spark, path)
    fs.delete(hadoop_path, True)


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stored_with(
    rows: DataFrame, path: str | None = None, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return stored(observed_df, path), observation.get


def stored_with_size(
    rows: DataFrame, path: str | None = None
) -> tuple[DataFrame, TableSize]:
    """Like `materialize`, but also return the table size measured during the write."""
    rows, size = stored_with(rows, path, **size_aggregates(rows))
    return rows, TableSize(**size)
