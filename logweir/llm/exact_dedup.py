"""Exact deduplication against an index of previously seen documents.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a single space.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.arrays import from_binary, to_binary
from logweir.llm.corpus import (
    materialize,
    shuffle_partitions,
    filter_kept_documents,
    filter_by_ids,
)
from logweir.llm.perfect_hash import PerfectHash
from logweir.operators.joins import salted_join
from logweir.sources.scratch import temporary_folder

DIGESTS_PER_SHARD = 100_000

INDEX_SCHEMA = "shard long, shards long, level_sizes array<long>, bits binary, digests binary, winners binary"

_INTS_PER_DIGEST = 4
_MIN_DIGESTS_PER_SHARD = 100
_TEXTS_PER_CHUNK = 200


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to one space. The pattern skips single spaces, by far the most common case."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"\s(?:\s+|(?<! ))", " ")


def digest(text: Column | str) -> Column:
    return F.unhex(F.sha2(text, 256))


def build_index(history: DataFrame) -> DataFrame:
    """Build the digest index of a corpus, to be saved as a table and passed to `find_copies` with each new batch.

    Each row is one shard of the distinct digests: a minimal perfect hash function, plus slots holding each full digest
    and its canonical id (`winners`), the smallest `doc_id` with that text. Rows with a null id are excluded.
    """
    return _build_digest_index(_compute_digests(history), history.count())


def extend_index(index: DataFrame, new_documents: DataFrame) -> DataFrame:
    """Return the index extended with new documents, without rereading the historical texts.

    An indexed digest keeps its canonical id, even if a new id is smaller. Otherwise this behaves like `build_index`.
    """

    def unpack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            keys = _keys(shard["digests"])
            canonical_ids = from_binary(shard["winners"], np.int64)[0]
            yield pa.record_batch(
                {
                    "digest": to_binary(keys, np.arange(len(keys) + 1)),
                    "doc_id": canonical_ids,
                }
            )

    existing = index.select("digests", "winners").mapInArrow(
        unpack_shards, "digest binary, doc_id long"
    )
    incoming = (
        _compute_digests(new_documents)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    return _build_digest_index(
        existing.unionByName(incoming.join(existing, "digest", "left_anti")),
        existing.count() + new_documents.count(),
    )


def find_copies(
    documents: DataFrame,
    history: DataFrame | None = None,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return one row per document: `doc_id`, its canonical id `keep_id`, `group_size`, `kept` and `digest`.

    Each distinct digest is looked up in the index of `history`, which is built if not provided. A hit is a duplicate
    of the indexed document; the remaining documents are deduplicated among themselves, keeping the smallest id.
    Duplicates are verified byte for byte against the canonical text. `group_size` counts rows of `documents`.
    If `history` is omitted, the documents in the lower half of the id range serve as the history.

    Null and empty texts are equal. Among duplicate rows, exactly one is `kept`. Rows with an id take precedence over
    rows with a null id, which cannot be looked up again and are therefore matched by digest alone.
    """
    with temporary_folder(documents.sparkSession) as work:
        digests = _compute_digests(documents).withColumn(
            "row", F.monotonically_increasing_id()
        )
        digests, stats = materialize(
            digests, f"{work}/digests", low=F.min("doc_id"), high=F.max("doc_id")
        )
        if history is None:
            mid_id = ((stats["low"] or 0) + (stats["high"] or 0)) // 2
            index, corpus = (
                _build_digest_index(
                    digests.filter(F.col("doc_id") <= mid_id), stats["rows"]
                ),
                documents,
            )
        else:
            index = build_index(history) if index is None else index
            corpus = documents.select("doc_id", "text").union(
                history.select("doc_id", "text")
            )
        num_shards = (
            _shard_count(digests, stats["rows"])
            if history is None
            else index.agg(F.max("shards")).first()[0]
        )

        distinct_digests = digests.groupBy("digest").agg(
            F.min("doc_id").alias("first_id")
        )
        canonical_ids = _look_up_digests(distinct_digests, index, num_shards or 1)
        canonical_ids = canonical_ids.select(
            "digest", F.coalesce("winner", "first_id").alias("keep_id")
        )
        assignments, _ = materialize(
            salted_join(digests, canonical_ids, ["digest"]), f"{work}/claims"
        )
        return materialize(
            _join_duplicate_groups(_verify_duplicates(assignments, corpus, work))
        )[0]


def drop_copies(
    documents: DataFrame,
    history: DataFrame | None = None,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return the documents kept by `find_copies`, with all their columns. Rows with a null id are always kept."""
    return filter_kept_documents(documents, find_copies(documents, history, index))


def _compute_digests(documents: DataFrame) -> DataFrame:
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        digest(normalize_whitespace("text")).alias("digest"),
    )


def _shard_count(df: DataFrame, row_count: int) -> int:
    shards_for_parallelism = min(
        2 * shuffle_partitions(df.sparkSession), row_count // _MIN_DIGESTS_PER_SHARD
    )
    return max(row_count // DIGESTS_PER_SHARD + 1, shards_for_parallelism)


def _with_shard(df: DataFrame, num_shards: int) -> DataFrame:
    return df.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(num_shards)))


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    return from_binary(digests, np.uint64)[0].reshape(-1, _INTS_PER_DIGEST)


def _build_digest_index(digests: DataFrame, row_count: int) -> DataFrame:
    num_shards = _shard_count(digests, row_count)

    def build_shard(entries: pa.Table) -> pa.Table:
        keys = _keys(entries["digest"])
        perfect_hash = PerfectHash.build(keys)
        slot_order = np.argsort(perfect_hash.slots(keys))
        slots = {
            "digests": keys[slot_order].tobytes(),
            "winners": entries["winner"].to_numpy()[slot_order].tobytes(),
        }
        return pa.Table.from_pylist(
            [
                {"shard": entries["shard"][0], "shards": num_shards}
                | perfect_hash._asdict()
                | slots
            ]
        )

    canonical_ids = (
        digests.dropna(subset="doc_id")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("winner"))
    )
    return (
        _with_shard(canonical_ids, num_shards)
        .groupBy("shard")
        .applyInArrow(build_shard, INDEX_SCHEMA)
    )


def _look_up_digests(
    distinct_digests: DataFrame, index: DataFrame, num_shards: int
) -> DataFrame:
    """Add a `winner` column with each digest's canonical id, or null if the digest is not in the index."""

    def look_up_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
        canonical_ids = pa.nulls(len(queries), pa.int64())
        if len(shard):
            keys = _keys(queries["digest"])
            slots = PerfectHash(
                shard["level_sizes"][0].as_py(), shard["bits"][0].as_py()
            ).slots(keys)
            is_miss = (_keys(shard["digests"])[slots] != keys).any(axis=1)
            canonical_ids = pa.array(
                from_binary(shard["winners"], np.int64)[0][slots], mask=is_miss
            )
        return queries.drop_columns("shard").append_column("winner", canonical_ids)

    grouped = (
        _with_shard(distinct_digests, num_shards)
        .groupBy("shard")
        .cogroup(index.groupBy("shard"))
    )
    return grouped.applyInArrow(
        look_up_shard, "digest binary, first_id long, winner long"
    )


def _verify_duplicates(
    assignments: DataFrame, corpus: DataFrame, work: str
) -> DataFrame:
    """Compare each duplicate with its canonical document, and regroup hash collisions by their full text."""
    duplicates = (
        assignments.filter(F.col("doc_id") != F.col("keep_id"))
        .select("doc_id", "digest", "keep_id")
        .distinct()
    )
    texts = filter_by_ids(
        corpus,
        duplicates.select(F.explode(F.array("doc_id", "keep_id")).alias("doc_id")),
    )
    texts = texts.select(
        "doc_id", normalize_whitespace("text").alias("text")
    ).withColumn("digest", digest("text"))
    texts, _ = materialize(texts, f"{work}/texts")

    join_keys = ["keep_id", "digest"]
    counts = duplicates.groupBy(join_keys).count()
    canonical_texts = (
        texts.toDF("keep_id", "winner_text", "digest")
        .join(counts, join_keys, "left_semi")
        .distinct()
    )
    duplicate_texts = texts.join(duplicates, ["doc_id", "digest"])
    pairs = salted_join(
        duplicate_texts,
        canonical_texts,
        join_keys,
        "left",
        _TEXTS_PER_CHUNK,
        key_counts=counts,
    )
    collisions = pairs.filter(~F.col("text").eqNullSafe(F.col("winner_text"))).select(
        "doc_id", "digest", "text"
    )
    collisions, stats = materialize(collisions, f"{work}/differing")
    if not stats["rows"]:
        return assignments
    regrouped = salted_join(
        collisions,
        collisions.groupBy("text").agg(F.min("doc_id").alias("own_winner")),
        ["text"],
    )
    regrouped = regrouped.groupBy("doc_id", "digest").agg(
        F.min("own_winner").alias("own_winner")
    )
    corrected = assignments.join(regrouped, ["doc_id", "digest"], "left")
    return corrected.withColumn("keep_id", F.coalesce("own_winner", "keep_id")).select(
        assignments.columns
    )


def _join_duplicate_groups(assignments: DataFrame) -> DataFrame:
    is_canonical = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    assignments = assignments.select(
        "doc_id",
        "row",
        F.struct("digest", "keep_id").alias("group"),
        is_canonical.alias("is_winner"),
    )
    kept_row = F.min(F.when(F.col("is_winner"), F.col("row"))).alias("kept_row")
    groups = assignments.groupBy("group").agg(
        F.count("*").alias("group_size"), kept_row
    )
    is_kept = F.col("row").eqNullSafe(F.col("kept_row")).alias("kept")
    return salted_join(assignments, groups, ["group"]).select(
        "doc_id", "group.keep_id", "group_size", is_kept, "group.digest"
    )
