"""Size-balanced sharding using histogram sort (Kale and Krishnan, 1993).

Documents are sorted by text hash and then by id hash, which randomises the corpus order for training and keeps
duplicate texts together.
"""

from bisect import bisect_left, bisect_right
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.llm.arrays import lengths_to_bounds, from_binary
from logweir.llm.corpus import materialize, shuffle_partitions
from logweir.sources.scratch import temporary_folder

_HASH_BYTES = 8
_KEY_BYTES = 2 * _HASH_BYTES
_FIRST_PROBES_PER_RANGE = 4
_PROBES_PER_REFINEMENT = 64
_RANGE_TOLERANCE = 0.25

# A group of duplicate texts is split only if it exceeds this fraction of a shard or range.
_HEAVY_GROUP_THRESHOLD = 0.5


class Splitter(NamedTuple):
    """The first key of a range, and the exact number of rows with a smaller key."""

    key: bytes
    rows_below: int


def text_size(text: Column | str) -> Column:
    """Return a text's size in UTF-8 bytes, plus one for its separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def assign_shards(
    documents: DataFrame, shards: int = 16, tolerance: float = 0.001
) -> DataFrame:
    """Add a zero-based `shard` column and a `slot` column that numbers each shard's rows consecutively from 0.

    Each shard boundary is within `tolerance` (a fraction of a shard's bytes) of its target, or else at the nearer end
    of the document or duplicate group spanning that target. Groups larger than half a shard may be split.

    Boundaries are computed from the keys alone, and the documents are shuffled once. Each shard is divided into
    ranges whose starting slots are known from the histogram, so there are as many tasks as shuffle partitions.

    Null and empty texts have size 1. Duplicate rows get consecutive slots in the same shard, including rows with a
    null id. Existing `shard` or `slot` columns are replaced.
    """
    spark = documents.sparkSession
    ranges_per_shard = -(-shuffle_partitions(spark) // shards)
    with temporary_folder(spark) as temp_dir:
        keys_df, _ = materialize(
            documents.select(
                _shard_key().alias("key"), text_size("text").alias("size")
            ),
            f"{temp_dir}/keys",
        )
        splitters = find_splitters(keys_df, shards, ranges_per_shard, tolerance)

    rows_below = np.array([0, *(splitter.rows_below for splitter in splitters)])
    range_ids = np.arange(len(rows_below), dtype=np.int32)
    shard_ids = range_ids // ranges_per_shard
    first_slots = rows_below - rows_below[shard_ids * ranges_per_shard]
    range_lookup = pa.table(
        {"range": range_ids, "shard": shard_ids, "first_slot": first_slots}
    )

    keyed_df = documents.drop("shard", "slot").select(
        F.struct("*").alias("row"), _shard_key().alias("key")
    )
    keyed_df = keyed_df.withColumn(
        "range", _probe_bin_index([splitter.key for splitter in splitters])
    )
    keyed_df = keyed_df.repartitionById(len(range_lookup), "range")
    keyed_df = keyed_df.withColumn(
        "place", F.row_number().over(Window.partitionBy("range").orderBy("key"))
    )
    assigned_df = keyed_df.join(
        F.broadcast(spark.createDataFrame(range_lookup)), "range", "left"
    )
    return assigned_df.select(
        "row.*", "shard", (F.col("first_slot") + F.col("place") - 1).alias("slot")
    )


def write_shards(documents: DataFrame, path: str, shards: int = 16) -> None:
    """Write a new Parquet dataset partitioned by `shard`, with each shard's files in `slot` order."""
    assign_shards(documents, shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def find_splitters(
    keys_df: DataFrame, shards: int, ranges_per_shard: int, tolerance: float
) -> list[Splitter]:
    """Return the lower bound of every range except the first, given rows with `key` and `size` columns.

    Each pass sums the bytes between adjacent probes. If no probe is close enough to a target boundary, the bin
    containing that boundary is subdivided with new probes.
    """
    range_count = shards * ranges_per_shard
    probes = set(
        _generate_probes(
            bytes(_KEY_BYTES),
            b"\xff" * _KEY_BYTES,
            _FIRST_PROBES_PER_RANGE * range_count,
        )
    )
    while True:
        bins = _build_key_histogram(keys_df, sorted(probes))
        if not bins["rows"]:
            return []
        bytes_below, edges, new_probes = lengths_to_bounds(bins["bytes"]), [0], set()
        for boundary in range(1, range_count):
            num_partitions, boundary_tolerance = (
                (range_count, _RANGE_TOLERANCE)
                if boundary % ranges_per_shard
                else (shards, tolerance)
            )
            edge, boundary_probes = _find_nearest_bin_edge(
                bins,
                bytes_below,
                boundary / range_count,
                bytes_below[-1] / num_partitions,
                boundary_tolerance,
            )
            edges.append(edge)
            new_probes.update(boundary_probes)
        if not new_probes:
            break
        probes |= new_probes

    # A shard boundary may have snapped to the end of a duplicate group, past range boundaries that split that group.
    shard_ends = np.repeat(
        [*edges[ranges_per_shard::ranges_per_shard], len(bins["rows"])],
        ranges_per_shard,
    )
    edges = np.maximum.accumulate(np.minimum(edges, shard_ends))
    first_keys = [*bins["low"], b"\xff" * _KEY_BYTES]
    rows_below = lengths_to_bounds(bins["rows"])
    return [Splitter(first_keys[edge], int(rows_below[edge])) for edge in edges[1:]]


def _find_nearest_bin_edge(
    bins: dict[str, list],
    bytes_below: np.ndarray,
    fraction: float,
    partition_bytes: float,
    tolerance: float,
) -> tuple[int, list[bytes]]:
    """Return the best bin edge for a boundary at `fraction` of total bytes, plus new probes if it needs refining."""
    target = bytes_below[-1] * fraction
    bin_index = np.searchsorted(bytes_below, target, side="right") - 1
    low = bins["low"][bin_index]
    high = bins["high"][bin_index]
    candidate_edges = (bin_index, bin_index + 1)
    is_splittable = low != high
    if _text_hash(low) == _text_hash(high):
        group_edges = [
            search(bins["low"], _text_hash(low), key=_text_hash)
            for search in (bisect_left, bisect_right)
        ]
        if (
            bytes_below[group_edges[1]] - bytes_below[group_edges[0]]
            <= _HEAVY_GROUP_THRESHOLD * partition_bytes
        ):
            candidate_edges = group_edges
            is_splittable = False
    edge = min(
        candidate_edges, key=lambda candidate: abs(bytes_below[candidate] - target)
    )
    is_final = (
        not is_splittable
        or abs(bytes_below[edge] - target) <= tolerance * partition_bytes
    )
    return edge, [] if is_final else _generate_probes(low, high, _PROBES_PER_REFINEMENT)


def _text_hash(key: bytes) -> bytes:
    return key[:_HASH_BYTES]


def _shard_key() -> Column:
    hashes = F.xxhash64(F.coalesce("text", F.lit(""))), F.xxhash64("doc_id")
    return F.unhex(
        F.concat(*[F.lpad(F.hex(value), 2 * _HASH_BYTES, "0") for value in hashes])
    )


def _generate_probes(low: bytes, high: bytes, count: int) -> list[bytes]:
    """Return evenly spaced probes in (`low`, `high`], splitting duplicates only if both bounds share a text hash."""
    width = _KEY_BYTES if _text_hash(low) == _text_hash(high) else _HASH_BYTES
    start = int.from_bytes(low[:width])
    end = int.from_bytes(high[:width])
    return [
        (end - (end - start) * step // count).to_bytes(width).ljust(_KEY_BYTES, b"\0")
        for step in range(count)
    ]


def _probe_bin_index(probes: list[bytes]) -> Column:
    """Return each row's bin index: the number of probes at or below its key. `probes` must be sorted ascending."""
    sorted_probes = np.array(probes, f"S{_KEY_BYTES}")

    def search(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                sorted_probes, from_binary(keys, sorted_probes.dtype)[0], side="right"
            ),
            pa.int32(),
        )

    return F.arrow_udf(search, "int")("key")


def _build_key_histogram(keys_df: DataFrame, probes: list[bytes]) -> dict[str, list]:
    """Return the `bytes` and `rows` totals and the `low` and `high` keys of each non-empty bin, in key order."""
    bins_df = keys_df.groupBy(_probe_bin_index(probes)).agg(
        F.sum("size"), F.count("*"), F.min("key"), F.max("key")
    )
    return (
        bins_df.toDF("bin", "bytes", "rows", "low", "high")
        .toArrow()
        .sort_by("bin")
        .to_pydict()
    )
