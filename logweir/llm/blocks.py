"""Corpus-wide counts for every word or n-gram in every document.

Joining one row per n-gram to its count would shuffle many times the size of the text, and frequent n-grams would
cause data skew. Instead, documents are stored in blocks of bounded size. Each block emits one partial count per
distinct key. Spark aggregates the partial counts by key range and joins the totals back to the blocks.
A key that appears in every document therefore costs only one entry per block.
"""

import json
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.arrays import (
    from_binary,
    factorize,
    segment_ids,
    find_run_bounds,
    segment_sums,
    to_binary,
)
from logweir.llm.corpus import (
    release_idle_memory,
    materialize,
    shuffle_partitions,
    slice_batches,
    texts,
)
from logweir.llm.words import tokenize_whitespace

WORDS_PER_RANGE = 1_000_000

_MIN_WORDS_PER_RANGE = 50_000
_BLOCK_NUMBER_BITS = 16
_PARTIAL_COUNT_COLUMNS = ["block", "range", "keys", "counts"]


class Block:
    """One row of a block table. Indexing by the name of a serialized column returns the deserialized array."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self._row = row
        self.number = row["block"][0].as_py()

    def __getitem__(self, name: str) -> np.ndarray:
        header, _, byte_planes = self._row[name][0].as_py().partition(b"\n")
        dtype, shape = json.loads(header)
        byte_planes = np.frombuffer(
            zstandard.decompress(byte_planes), np.uint8
        ).reshape(np.dtype(dtype).itemsize, -1)
        return np.stack(byte_planes, axis=1).view(dtype).reshape(shape)

    def vocabulary(self) -> np.ndarray:
        """Return the distinct word hashes in ascending order. Requires a block from `write_word_blocks`."""
        return np.sort(self["vocabulary"])

    def words(self) -> np.ndarray:
        """Return all documents' words as indices into `vocabulary`. Requires a block from `write_word_blocks`."""
        return factorize(self["vocabulary"])[1][self["words"]]

    def listed(self, name: str) -> pa.Array:
        """Return the values of a list column, one per document."""
        return self._row[name][0].values


class KeyRangeTotals(NamedTuple):
    """Aggregated counts for one key range. `totals` has a row per key; `key_of` maps each partial count to its row."""

    key_range: int
    totals: np.ndarray
    key_of: np.ndarray
    elected: np.ndarray
    """True for exactly one partial count per key, so that callers can process each key once."""


def build_block_row(
    block_number: int, **columns: np.ndarray | pa.Array | int
) -> pa.Table:
    """Build one row of a block table. NumPy arrays are serialized to binary, and Arrow arrays become lists."""
    return pa.table(
        {
            name: _serialize_cell(value)
            for name, value in {"block": block_number, **columns}.items()
        }
    )


def write_word_blocks(
    documents: DataFrame, path: str, block_words: int, **extra_cols: Column
) -> tuple[DataFrame, int]:
    """Write documents in blocks of about `block_words` words. Return the blocks and a suitable number of key ranges.

    Each block has list columns for `doc_id` and `extra_cols`, and serialized arrays for `lengths` (words per
    document), `vocabulary` and `words`. Frequent words are assigned small IDs, which compress better.
    """
    text_df = texts(
        documents, *[column.alias(name) for name, column in extra_cols.items()]
    )
    metadata_types = {name: dtype for name, dtype in text_df.dtypes if name != "text"}

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_idle_memory()
        for block_index, (metadata, keys, lengths) in enumerate(
            _iter_word_batches(batches, block_words)
        ):
            vocabulary, word_ids = factorize(keys)
            frequency_order = np.argsort(-np.bincount(word_ids), kind="stable")
            yield from build_block_row(
                metadata["partition"][0].as_py() << _BLOCK_NUMBER_BITS | block_index,
                **{name: metadata[name] for name in metadata_types},
                lengths=lengths,
                vocabulary=vocabulary[frequency_order],
                words=np.argsort(frequency_order).astype(np.int32)[word_ids],
                size=len(keys) + len(lengths),
            ).to_batches()

    list_fields = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in metadata_types.items()
    )
    schema = f"block long, {list_fields}, lengths binary, vocabulary binary, words binary, size long"
    blocks_df = text_df.withColumn("partition", F.spark_partition_id()).mapInArrow(
        build_blocks, schema
    )
    blocks_df, metrics = materialize(
        blocks_df, path, size=F.coalesce(F.sum("size"), F.lit(0))
    )
    min_parallelism = min(
        shuffle_partitions(documents.sparkSession),
        metrics["size"] // _MIN_WORDS_PER_RANGE,
    )
    return blocks_df.drop("size"), max(
        metrics["size"] // WORDS_PER_RANGE + 1, min_parallelism
    )


def apply_with_global_counts(
    source_blocks: DataFrame,
    target_blocks: DataFrame,
    num_ranges: int,
    count_fn: Callable[[Block], tuple[np.ndarray, np.ndarray]],
    result_fn: Callable[[KeyRangeTotals], np.ndarray],
    apply_fn: Callable[[Block, np.ndarray], pa.Table],
    dtype: np.dtype,
    schema: str,
    results_path: str | None = None,
) -> DataFrame:
    """Sum counts by key across all blocks, then process each block using the totals for its keys.

    `count_fn` returns a block's distinct keys in ascending order and a partial count, or row of counts, for each.
    `result_fn` takes a `KeyRangeTotals` and returns one value of type `dtype` per partial count. `apply_fn` takes a
    block and its results in key order, and returns rows matching `schema`. `source_blocks` and `target_blocks` must
    contain the same blocks, with the columns read by `count_fn` and `apply_fn` respectively.

    Set `results_path` when there are many partial counts. The results are then materialized first, so the shuffle
    files for the partial counts are freed before the blocks are shuffled.
    """
    range_starts = np.array(
        [(range_id << 64) // num_ranges for range_id in range(num_ranges)], np.uint64
    )

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_idle_memory()
        for block in (
            Block(batch.slice(row, 1)) for batch in batches for row in range(len(batch))
        ):
            keys, counts = count_fn(block)
            range_bounds = np.append(np.searchsorted(keys, range_starts), len(keys))
            range_ids = np.flatnonzero(np.diff(range_bounds))
            bounds = np.append(range_bounds[range_ids], len(keys))
            payloads = to_binary(keys, bounds), to_binary(
                counts.astype(np.int64, copy=False), bounds
            )
            yield pa.record_batch(
                [np.full(len(range_ids), block.number), range_ids, *payloads],
                _PARTIAL_COUNT_COLUMNS,
            )

    def aggregate_range(group: pa.Table) -> pa.Table:
        group = group.sort_by("block")
        keys, bounds = from_binary(group["keys"], np.uint64)
        counts = from_binary(group["counts"], np.int64)[0].reshape(len(keys), -1)
        results = result_fn(
            _sum_counts_by_key(group["range"][0].as_py(), keys, counts)
        ).astype(dtype, copy=False)
        return group.select(["block", "range"]).append_column(
            "answers", to_binary(results, bounds)
        )

    def apply_to_block(block: pa.Table, block_results: pa.Table) -> pa.Table:
        return apply_fn(
            Block(block),
            from_binary(block_results.sort_by("range")["answers"], dtype)[0],
        )

    partials_df = source_blocks.mapInArrow(
        emit_partial_counts, "block long, range long, keys binary, counts binary"
    )
    results_df = partials_df.groupBy("range").applyInArrow(
        aggregate_range, "block long, range long, answers binary"
    )
    if results_path:
        results_df, _ = materialize(results_df, results_path)
    return (
        target_blocks.groupBy("block")
        .cogroup(results_df.groupBy("block"))
        .applyInArrow(apply_to_block, schema)
    )


def _serialize_cell(value: np.ndarray | pa.Array | int) -> pa.Array:
    if isinstance(value, pa.Array):
        return pa.ListArray.from_arrays([0, len(value)], value)
    if not isinstance(value, np.ndarray):
        return pa.array([value], pa.int64())
    # Split into byte planes so the high-order bytes of small integers are contiguous and compress well.
    byte_planes = (
        np.ascontiguousarray(value)
        .reshape(-1)
        .view(np.uint8)
        .reshape(-1, value.itemsize)
        .T
    )
    header = json.dumps([value.dtype.str, value.shape]).encode()
    return pa.array(
        [header + b"\n" + zstandard.compress(np.concatenate(byte_planes), 1)]
    )


def _iter_word_batches(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield the non-text columns, word hashes and document lengths in batches of about `limit` words."""
    metadata, keys, lengths, size = [], [], [], 0
    for chunk in slice_batches(batches):
        words = tokenize_whitespace(chunk["text"])
        metadata.append(chunk.drop_columns("text").take(np.arange(len(chunk))))
        keys.append(words.keys)
        lengths.append(np.diff(words.bounds))
        size += len(words.keys) + len(chunk)
        if size >= limit:
            word_batch = (
                pa.concat_batches(metadata),
                np.concatenate(keys),
                np.concatenate(lengths),
            )
            metadata, keys, lengths, size = [], [], [], 0
            yield word_batch
    if metadata:
        yield pa.concat_batches(metadata), np.concatenate(keys), np.concatenate(lengths)


def _sum_counts_by_key(
    key_range: int, keys: np.ndarray, counts: np.ndarray
) -> KeyRangeTotals:
    order = np.argsort(keys, kind="stable")
    bounds = find_run_bounds(keys[order])
    key_indices = np.empty(len(keys), np.int64)
    is_representative = np.zeros(len(keys), bool)
    key_indices[order] = segment_ids(bounds)
    # Choose each representative by key modulo group size, which spreads them evenly across blocks.
    is_representative[
        order[bounds[:-1] + keys[order[bounds[:-1]]].view(np.int64) % np.diff(bounds)]
    ] = True
    return KeyRangeTotals(
        key_range, segment_sums(counts[order], bounds), key_indices, is_representative
    )
