"""Shared Spark helpers for reading text, materializing intermediate results and filtering documents by ID."""

import ctypes
import gc
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.llm.arrays import find_run_bounds
from logweir.operators.joins import TableSize
from logweir.sources.scratch import stored_with

SLICE_BYTES = 1 << 19

_ROW_BYTES = 64
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD, so Arrow can decode the text."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only `doc_id`, the sanitized `text` and any `extra_cols`."""
    _set_default_arrow_batch_size(documents.sparkSession)
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_text("text").alias("text"),
        *extra_cols,
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `slice_bytes` bytes of `text` to bound the size of derived arrays."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES, dtype=np.int64
        )
        for start, end in pairwise(find_run_bounds(cumulative_bytes // slice_bytes)):
            yield batch.slice(start, end - start)


def slice_texts(
    column: pa.Array | list[str], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split a single text column into slices using `slice_batches`."""
    batch = pa.record_batch({"text": pa.array(column, pa.string())})
    return (chunk["text"] for chunk in slice_batches([batch], slice_bytes))


def apply_to_text(
    batch_fn: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a vectorized function to a text column as an Arrow UDF, one slice at a time."""

    def apply_to_slices(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(chunk) for chunk in slice_texts(column, slice_bytes)]
        )

    _set_default_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply_to_slices, result_type)(sanitize_text(text))


def release_idle_memory() -> None:
    """Release this process's unused memory to the OS, since Spark reuses Python workers across jobs."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def materialize(
    df: DataFrame, path: str | None = None, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Write an intermediate result to shared storage and return the stored DataFrame and its metrics.

    The metrics are the row count (`rows`) and any `aggregates`. The shuffle files are never read again,
    so immediate shuffle cleanup is enabled for the write.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stored_with(df, path, rows=F.count("*"), **aggregates)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def filter_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in `ids`."""
    return _join_on_ids(documents, ids, "left_semi")


def exclude_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `ids`. Rows with a null ID are kept."""
    return _join_on_ids(documents, ids, "left_anti")


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents flagged as `kept` in `decisions`, which has one row per input row.

    Rows with a null ID cannot be matched to a decision and are always kept. Rows that share an ID are kept
    if any of them is flagged, and are deduplicated by text.
    """
    non_null_df = decisions.dropna(subset="doc_id")
    per_id_df = non_null_df.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("n")
    )
    affected_ids, metrics = materialize(
        per_id_df.filter(~F.col("kept") | (F.col("n") > 1)), repeated=F.count_if("kept")
    )
    unaffected_df = exclude_ids(documents, affected_ids)
    if not metrics["repeated"]:
        return unaffected_df
    row = F.struct("*")
    duplicates_df = filter_by_ids(documents, affected_ids.filter("kept")).select(
        "doc_id", "text", row.alias("row")
    )
    deduplicated_df = duplicates_df.groupBy("doc_id", "text").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unaffected_df.union(deduplicated_df.select("row.*"))


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Spark's default batch of 10,000 documents is held in several off-heap copies, with no benefit here.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


def _join_on_ids(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join on `doc_id`. Count the distinct IDs first and broadcast them if they fit, to avoid shuffling the text."""
    ids, metrics = materialize(ids.select("doc_id").distinct())
    if TableSize(metrics["rows"], 8 * metrics["rows"]).fits_broadcast:
        ids = F.broadcast(ids)
    return documents.join(ids, documents["doc_id"] == ids["doc_id"], how)
