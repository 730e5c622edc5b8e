"""Packing documents into training sequences by best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split, so the model sees all other documents intact.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.arrays import lengths_to_bounds, segment_ids, concat_ranges, to_binary
from logweir.llm.corpus import release_idle_memory, slice_batches, texts
from logweir.llm.tokenizing import Encoder

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

_ID_BYTES = 4
_SLICE_BYTES = 1 << 20
_PIECES_PER_BATCH = 500


class OpenWindows:
    """A segment tree of partially filled windows, indexed by remaining capacity.

    Each node counts the windows in its subtree, so insertion and best-fit lookup take logarithmic time.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._below = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, window: int, remaining: int) -> None:
        self._with_room[remaining].append(window)
        self._count(remaining, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for `length` tokens. Return it and its remaining capacity, or None if none fits."""
        node = self._leaves + length
        while not self._below[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._below[2 * node] else 2 * node + 1
        remaining = node - self._leaves
        self._count(remaining, -1)
        return self._with_room[remaining].pop(), remaining

    def _count(self, remaining: int, delta: int) -> None:
        node = self._leaves + remaining
        while node:
            self._below[node] += delta
            node //= 2


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based window index and offset within it. Equal lengths are placed in input order."""
    windows = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    open_windows = OpenWindows(capacity)
    num_windows = 0
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        window, remaining = open_windows.take_tightest(length) or (
            num_windows,
            capacity,
        )
        num_windows = max(num_windows, window + 1)
        windows[piece], offsets[piece] = window, capacity - remaining
        if remaining > length:
            open_windows.add(window, remaining - length)
    return windows, offsets


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def pack(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    pool_tokens: int = 4_000_000,
) -> DataFrame:
    """Tokenize the documents and pack them into sequences of at most `capacity` tokens. Return one row per piece.

    A piece covers `length` of a document's `doc_tokens` tokens, beginning at `start`, and is placed at `offset` in
    its sequence. `ids` holds its token ids as little-endian uint32. Sequence ids are unique but not consecutive.

    No shuffle is needed: each task packs its own documents in pools of about `pool_tokens` tokens. A pool that fills
    thousands of sequences needs barely more padding than packing globally. Retried tasks produce the same result.

    Every document ends with `end_id`, so a null or empty text becomes a one-token piece. Duplicate rows and rows
    without an id are packed like any other.
    """
    # Spark caches a broadcast value on each worker while its tasks use it, so the encoder stored in it lives as long.
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in tokenizer_broadcast.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["definition"]
            )
        num_sequences = 0
        for rows, ids, token_counts in _iter_token_pools(
            batches, tokenizer_broadcast.value["encoder"], end_id, pool_tokens
        ):
            piece_counts = -(-token_counts // capacity)
            doc_indices = segment_ids(lengths_to_bounds(piece_counts))
            starts = concat_ranges(0, piece_counts) * capacity
            lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
            windows, offsets = best_fit_decreasing(lengths, capacity)
            pieces = pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": token_counts[doc_indices],
                    "sequence_id": (rows["partition"][0].as_py() << 32)
                    + num_sequences
                    + windows,
                    "offset": offsets,
                }
            )
            yield from _attach_token_ids(pieces, ids, lengths_to_bounds(lengths))
            num_sequences += windows.max() + 1

    sorted_df = texts(documents).sortWithinPartitions("doc_id", "text")
    return sorted_df.withColumn("partition", F.spark_partition_id()).mapInArrow(
        pack_partition, PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded `ids`, unpadded `length`, and its pieces' `offsets` and `doc_ids`.

    Sequences are padded to `capacity`, except those whose length is a power of two, which already batch efficiently.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    length = F.col("length")
    padded_length = (
        F.when(F.bit_count(length) == 1, length).otherwise(capacity).cast("int")
    )
    padding = F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return (
        pieces.groupBy("sequence_id")
        .agg(parts, F.sum("length").alias("length"))
        .select(
            "sequence_id",
            F.rpad(ids, padded_length * _ID_BYTES, padding),
            length,
            "parts.offset",
            "parts.doc_id",
        )
        .toDF("sequence_id", "ids", "length", "offsets", "doc_ids")
    )


def _attach_token_ids(
    pieces: pa.RecordBatch, ids: np.ndarray, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(pieces), _PIECES_PER_BATCH):
        batch_bounds = bounds[start : start + _PIECES_PER_BATCH + 1]
        batch_ids = to_binary(
            ids[batch_bounds[0] : batch_bounds[-1]].astype("<u4"),
            batch_bounds - batch_bounds[0],
        )
        yield pieces.slice(start, _PIECES_PER_BATCH).append_column("ids", batch_ids)


def _iter_token_pools(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, pool_tokens: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each pool as its rows without the text column, their concatenated token ids, and per-row token counts."""
    rows, ids, token_counts = [], [], []
    for batch in slice_batches(batches, _SLICE_BYTES):
        if sum(map(len, ids)) >= pool_tokens:
            yield pa.concat_batches(rows), np.concatenate(ids), np.concatenate(
                token_counts
            )
            rows, ids, token_counts = [], [], []
        if not rows:
            release_idle_memory()
        batch_ids, batch_counts = encoder.encode(batch["text"])
        rows.append(batch.drop_columns("text").take(np.arange(len(batch))))
        batch_ids = batch_ids.astype(
            np.promote_types(batch_ids.dtype, np.min_scalar_type(end_id)), copy=False
        )
        ids.append(np.insert(batch_ids, lengths_to_bounds(batch_counts)[1:], end_id))
        token_counts.append(batch_counts.astype(np.int64) + 1)
    if rows:
        yield pa.concat_batches(rows), np.concatenate(ids), np.concatenate(token_counts)
