"""The clean stage: validate requests, fill missing hostnames and deduplicate."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.clients import has_ipv4_shape
from logweir.functions.keys import sortable_key
from logweir.operators.joins import with_salt
from logweir.operators.ranking import top_k

# The required fields, the valid status range (compared as strings, upper bound exclusive),
# the default for hostnames missing from the lookup, and the deduplication key.
REQUIRED_FIELDS = ("ip", "status_code")
LOWEST_STATUS, STATUS_LIMIT = "200", "600"
UNKNOWN_HOST = "Unknown"
REQUEST_KEY = ("log_date", "ip", "timestamp", "url")

# Deduplication keeps the first row in ascending order of these columns.
DEDUP_ORDER = ("status_code", "method", "size", "user_agent", "hostname")


def has_required_fields(columns: Sequence[str] = REQUIRED_FIELDS) -> Column:
    return reduce(
        and_, [F.col(name).isNotNull() & (F.col(name) != "") for name in columns]
    )


def has_status_in_range(
    lower: str = LOWEST_STATUS, upper: str = STATUS_LIMIT
) -> Column:
    return (F.col("status_code") >= lower) & (F.col("status_code") < upper)


def is_valid_request() -> Column:
    """Return whether a row passes all three validation rules. The result is never null."""
    return has_required_fields() & has_status_in_range() & has_ipv4_shape("ip")


def filter_required_fields(
    requests: DataFrame, columns: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Keep rows in which none of `columns` is null or empty. Whitespace counts as a value."""
    return requests.filter(has_required_fields(columns))


def filter_ipv4_shape(requests: DataFrame, column: str = "ip") -> DataFrame:
    """Keep rows whose address looks like IPv4. IPv6 addresses and hostnames are dropped."""
    return requests.filter(has_ipv4_shape(column))


def filter_status_range(
    requests: DataFrame, lower: str = LOWEST_STATUS, upper: str = STATUS_LIMIT
) -> DataFrame:
    """Keep rows with `lower <= status_code < upper`, compared as strings."""
    return requests.filter(has_status_in_range(lower, upper))


def fill_unknown_hostname(
    requests: DataFrame, default: str = UNKNOWN_HOST
) -> DataFrame:
    """Fill null hostnames with `default`. Empty strings are left unchanged."""
    return requests.fillna({"hostname": default})


def dedup_requests(requests: DataFrame, key: Sequence[str] = REQUEST_KEY) -> DataFrame:
    """Deduplicate by `key`, keeping the first row in `DEDUP_ORDER` (nulls last) regardless of input order.

    Duplicates are dropped map-side before the shuffle, so a hot key cannot overload a single task.
    """
    order = [F.asc_nulls_last(name) for name in DEDUP_ORDER if name in requests.columns]
    return top_k(requests, sortable_key(*key), order or key, 1).drop("rank")


def surviving_statuses(enriched: DataFrame) -> DataFrame:
    """Return the key and `status_code` of each row `clean_requests` keeps. No other column is read or shuffled."""
    return dedup_requests(
        enriched.filter(is_valid_request()).select(*REQUEST_KEY, "status_code")
    )


def clean_requests(enriched: DataFrame) -> DataFrame:
    """Apply all cleaning rules. Validation runs first, so an invalid duplicate never replaces a valid row."""
    return (
        enriched.filter(is_valid_request())
        .transform(fill_unknown_hostname)
        .transform(dedup_requests)
    )


def get_rejected_requests(enriched: DataFrame) -> DataFrame:
    """Return the rows that `clean_requests` removes, with their original values.

    `reason` is the first match among `missing_field`, `bad_ip`, `bad_status` and `duplicate`.
    """
    reject_reason = F.when(~has_required_fields(), "missing_field").when(
        ~has_ipv4_shape("ip"), "bad_ip"
    )
    invalid_df = enriched.filter(~is_valid_request()).withColumn(
        "reason", reject_reason.otherwise("bad_status")
    )
    duplicates = _get_dropped_duplicates(enriched.filter(is_valid_request()))
    return invalid_df.unionByName(duplicates.withColumn("reason", F.lit("duplicate")))


def with_removed_share(counts: DataFrame) -> DataFrame:
    """Add `removed` and `removed_pct` (rounded down; null for an empty day) to initial and final counts."""
    with_removed = counts.withColumn(
        "removed", F.col("initial_count") - F.col("final_count")
    )
    return with_removed.withColumn(
        "removed_pct", F.expr("removed * 100 div nullif(initial_count, 0)")
    )


def cleaning_audit(enriched: DataFrame) -> DataFrame:
    """Return daily row counts before and after cleaning. Counts keys in one scan, without ranking duplicates."""
    return with_removed_share(count_before_and_after_cleaning(enriched, ["log_date"]))


def count_before_and_after_cleaning(
    requests: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count the rows before (`initial_count`) and after (`final_count`) cleaning.

    The grouping columns in `by` must be a subset of the request key.
    """
    flagged = requests.withColumn("valid", is_valid_request())
    other_key_cols = [
        F.when(F.col("valid"), F.col(name)) for name in REQUEST_KEY if name not in by
    ]
    key_counts = flagged.groupBy(*by, "valid", *other_key_cols).count()
    return key_counts.groupBy(*by).agg(
        F.sum("count").alias("initial_count"), F.count_if("valid").alias("final_count")
    )


def _get_dropped_duplicates(valid_df: DataFrame) -> DataFrame:
    """Return the rows that deduplication drops.

    To avoid skew, hot keys are ranked within salt buckets first, then across the top rows of those buckets.
    """
    sort_overrides = {"hostname": F.coalesce("hostname", F.lit(UNKNOWN_HOST))}
    window = Window.orderBy(
        *[
            sort_overrides.get(name, F.col(name)).asc_nulls_last()
            for name in DEDUP_ORDER
        ]
    )
    bucket_rank = F.row_number().over(
        window.partitionBy(*sortable_key(*REQUEST_KEY, "salt"))
    )
    ranked_by_bucket = with_salt(valid_df, REQUEST_KEY).withColumn("rank", bucket_rank)
    top_per_bucket = ranked_by_bucket.filter(
        F.when(F.col("rank") == 1, F.col("salt")).isNotNull()
    )
    ranked_by_key = top_per_bucket.withColumn(
        "rank", F.row_number().over(window.partitionBy(*REQUEST_KEY))
    )
    return (
        ranked_by_bucket.unionByName(ranked_by_key)
        .filter(F.col("rank") > 1)
        .select(*valid_df.columns)
    )
