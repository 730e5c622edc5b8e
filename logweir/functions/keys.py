"""Column expressions for grouping keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.functions import ColumnOrName


def sortable_key(*key_columns: ColumnOrName) -> list[ColumnOrName]:
    """Prefix the key columns with their hash to speed up windows and sort-based aggregations.

    The grouping is unchanged. Spark sorts on a prefix of the first column and compares full rows
    only to break ties. With a date or IP address first, most prefix comparisons would be ties.
    """
    return [F.xxhash64(*key_columns), *key_columns]


def hash_bucket(key: ColumnOrName, num_buckets: int) -> Column:
    """Hash a key to a deterministic bucket from 0 to `num_buckets - 1`."""
    return F.pmod(F.xxhash64(key), num_buckets).cast("int")
