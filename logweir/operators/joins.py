"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.numbers import total

BROADCAST_BYTES = 128 << 20

# Target rows per salt bucket. Buckets are assigned to tasks at random, so they are kept much smaller than a partition.
ROWS_PER_PIECE = 100_000

# Smaller target for many-to-many joins, where each left row matches many right rows.
PAIRING_ROWS_PER_PIECE = 1_000

_ROW_OVERHEAD_BYTES = 64

# Key hashes are truncated to this many leading bits, which caps a broadcast of them at about a million rows.
_LISTED_HASH_BITS = 20


class TableSize(NamedTuple):
    """A table's row count and uncompressed size in bytes. File sizes would underestimate the broadcast size."""

    rows: int
    bytes: int

    @property
    def fits_broadcast(self) -> bool:
        return self.bytes + self.rows * _ROW_OVERHEAD_BYTES <= BROADCAST_BYTES


def size_aggregates(table: DataFrame) -> dict[str, Column]:
    """Return aggregate expressions for the `TableSize` fields, for measuring a table during a write."""
    column_bytes = [
        total(F.octet_length(F.col(name).cast("string"))) for name in table.columns
    ]
    return {"rows": F.count("*"), "bytes": sum(column_bytes)}


def measure(table: DataFrame) -> TableSize:
    """Scan a table to compute its size."""
    return TableSize(*table.agg(*size_aggregates(table).values()).first())


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    size: TableSize | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Left-join a lookup table, using a broadcast join if it is small enough and `salted_join` otherwise.

    Pass `size` if the lookup, or a larger table it was derived from, has already been measured.
    """
    if (size or measure(lookup)).fits_broadcast:
        return facts.join(F.broadcast(lookup), list(keys), "left")
    return salted_join(facts, lookup, keys, "left", key_counts=key_counts)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_piece: int | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left shuffle join, salting the hot keys of `left` to spread them across tasks.

    A key with more than `rows_per_piece` left rows is split into salt buckets of that size, and only
    that key's right rows are replicated to each bucket. Hot keys are broadcast as at most about a
    million hash ranges, so if several hot keys share a range, the keys that hash between them are
    salted too. The result is always the same as an unsalted join.

    Detecting hot keys requires a scan of the key columns of `left`. To avoid it, pass `key_counts`
    (the keys with their `count`) if available.
    """
    hot_keys = _hot_keys(left, keys, rows_per_piece or ROWS_PER_PIECE, key_counts)
    left_salt = F.coalesce(_row_salt(left), F.lit(0))
    right_salts = F.explode(F.sequence(F.lit(0), F.coalesce("_pieces", F.lit(1)) - 1))
    salted_left = _salt_hot_keys(left, keys, hot_keys, left_salt)
    salted_right = _salt_hot_keys(right, keys, hot_keys, right_salts)
    return salted_left.join(salted_right, [*keys, "salt"], how).drop("salt")


def with_salt(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a `salt` column that splits each hot key into buckets and is null for all other keys."""
    return _salt_hot_keys(
        rows, keys, _hot_keys(rows, keys, ROWS_PER_PIECE), _row_salt(rows)
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a many-to-many inner join, salted to spread keys with a high fan-out across tasks."""
    return salted_join(left, right, keys, rows_per_piece=PAIRING_ROWS_PER_PIECE)


def null_safe_anti_join(
    rows: DataFrame, known: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `known`, using null-safe equality."""
    join_condition = [
        F.col(f"candidate.{key}").eqNullSafe(F.col(f"known.{key}")) for key in keys
    ]
    return rows.alias("candidate").join(
        known.alias("known"), join_condition, "left_anti"
    )


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose key may be in `keys_df`, without shuffling `rows`. A key's rows are all kept or all dropped.

    There are no false negatives. The false positive rate grows with `keys_df`: about 1% for 10,000 keys.
    """
    hash_buckets = keys_df.select(_hash_bucket(keys).alias("_wanted")).distinct()
    return rows.join(
        F.broadcast(hash_buckets), _hash_bucket(keys) == F.col("_wanted"), "left_semi"
    )


def _hash_bucket(keys: Sequence[str]) -> Column:
    return F.shiftright(F.xxhash64(*keys), 64 - _LISTED_HASH_BITS)


def _hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    per_piece: int,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    key_hash = F.xxhash64(*keys).alias("_hash")
    counts = (
        rows.groupBy(key_hash).count()
        if key_counts is None
        else key_counts.select(key_hash, "count")
    )
    hash_range = F.shiftright("_hash", 64 - _LISTED_HASH_BITS).alias("_range")
    hot_by_range = counts.filter(F.col("count") > per_piece).groupBy(hash_range)
    num_salts = F.ceil(F.max("count") / per_piece)
    return hot_by_range.agg(
        F.min("_hash").alias("_first_hot"),
        F.max("_hash").alias("_last_hot"),
        num_salts.alias("_pieces"),
    )


def _salt_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot_keys: DataFrame, salt: Column
) -> DataFrame:
    is_hot = (_hash_bucket(keys) == F.col("_range")) & F.xxhash64(*keys).between(
        F.col("_first_hot"), F.col("_last_hot")
    )
    return rows.join(F.broadcast(hot_keys), is_hot, "left").select(
        *rows.columns, salt.alias("salt")
    )


def _row_salt(rows: DataFrame) -> Column:
    """Hash each row to a salt value. The input partition ID is included so that duplicate rows are spread too."""
    return F.pmod(F.xxhash64(F.spark_partition_id(), *rows.columns), "_pieces")
