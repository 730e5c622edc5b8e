"""The enrich stage: join client hostnames onto requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.text import empty_as_null
from logweir.operators.clean import fill_unknown_hostname
from logweir.operators.joins import TableSize, lookup_join, measure


def normalize_lookup(lookup: DataFrame) -> DataFrame:
    """Return `ip` and `hostname` for lookup rows with a non-empty join key. Empty hostnames become null."""
    return lookup.filter(F.col("client") != "").select(
        F.col("client").alias("ip"), empty_as_null("hostname").alias("hostname")
    )


def get_current_hostnames(lookup: DataFrame) -> DataFrame:
    """Return one non-null `hostname` per `ip`, taking the minimum so that the result is deterministic."""
    return (
        normalize_lookup(lookup)
        .dropna()
        .groupBy("ip")
        .agg(F.min("hostname").alias("hostname"))
    )


def join_hostname(
    requests: DataFrame,
    lookup: DataFrame,
    lookup_size: TableSize | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Add `hostname` by joining `ip` to the lookup's `client` on an exact match.

    Unmatched requests get null. Duplicate lookup keys fan out into duplicate requests, which the clean
    stage removes. `lookup_size` and `key_counts` are passed through to `lookup_join`.
    """
    joined = lookup_join(
        requests, normalize_lookup(lookup), ["ip"], lookup_size, key_counts
    )
    output_cols = sorted(
        [*requests.columns, "hostname"], key=lambda name: name == "log_date"
    )
    return joined.select(*output_cols)


def join_cleaned_hostname(
    requests: DataFrame, lookup: DataFrame, lookup_size: TableSize | None = None
) -> DataFrame:
    """Add the `hostname` that the enrich and clean stages would produce, without join fan-out.

    Uses each client's minimum hostname, treating missing values as `Unknown`.
    """
    hostnames = (
        fill_unknown_hostname(normalize_lookup(lookup))
        .groupBy("ip")
        .agg(F.min("hostname").alias("hostname"))
    )
    return fill_unknown_hostname(
        lookup_join(requests, hostnames, ["ip"], lookup_size or measure(lookup))
    )
