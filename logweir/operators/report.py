"""The report stage: daily counts, top-k lists and the nested daily summary.

"Visits" and "hits" both count requests. All counts use map-side aggregation, so a hot client or
URL shuffles only one row per task. Ties in a top-k list are broken by ascending value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.numbers import rounded_percent, total
from logweir.operators.ranking import top_k
from logweir.schemas import SUMMARY_SCHEMA

TOP_LIST_LENGTH = 10
SUMMARY_KEYS = ("ip", "url", "status_code")
REPORT_KEYS = (*SUMMARY_KEYS, "hostname")


def count_records(df: DataFrame, by: Sequence[str] = ("log_date",)) -> DataFrame:
    """Count rows as `total_records`, per day by default or overall with `by=()`."""
    return df.groupBy(*by).agg(F.count("*").alias("total_records"))


def count_by_key(
    requests: DataFrame, key: str, count_name: str = "requests"
) -> DataFrame:
    """Count rows per day for each value of the `key` column."""
    return requests.groupBy("log_date", key).agg(F.count("*").alias(count_name))


def count_by_keys(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `count_by_key` for several columns in one scan, returning `key_name`, `key_value` and `requests`."""
    unpivoted = requests.unpivot("log_date", list(keys), "key_name", "key_value")
    return unpivoted.groupBy("log_date", "key_name", "key_value").agg(
        F.count("*").alias("requests")
    )


def get_top_values(
    requests: DataFrame, key: str, count_name: str, k: int = TOP_LIST_LENGTH
) -> DataFrame:
    """Return the `k` most frequent values of a column per day, with their rank and count."""
    order_by = [F.desc(count_name), F.asc_nulls_last(key)]
    ranked = top_k(count_by_key(requests, key, count_name), ["log_date"], order_by, k)
    return ranked.select("log_date", "rank", key, count_name)


def top_ips(requests: DataFrame, k: int = TOP_LIST_LENGTH) -> DataFrame:
    """Return the `k` client IPs with the most requests per day."""
    return get_top_values(requests, "ip", "visits", k)


def top_urls(requests: DataFrame, k: int = TOP_LIST_LENGTH) -> DataFrame:
    """Return the `k` most requested URLs per day, query string included."""
    return get_top_values(requests, "url", "hits", k)


def top_hostnames(requests: DataFrame, k: int = TOP_LIST_LENGTH) -> DataFrame:
    """Return the `k` hostnames with the most requests per day."""
    return get_top_values(requests, "hostname", "visits", k)


def status_distribution(requests: DataFrame) -> DataFrame:
    """Return the daily `count` of each status code, sorted by day and status code."""
    return count_by_key(requests, "status_code", "count").orderBy(
        "log_date", "status_code"
    )


def status_share(requests: DataFrame) -> DataFrame:
    """Return the daily `count` of each status code and its `percentage` of that day's requests."""
    day_total = F.sum("count").over(Window.partitionBy("log_date"))
    return count_by_key(requests, "status_code", "count").withColumn(
        "percentage", rounded_percent("count", day_total)
    )


def filter_report_counts(counts: DataFrame, k: int = TOP_LIST_LENGTH) -> DataFrame:
    """Filter the output of `count_by_keys` to all status codes and the top `k` values of the other keys.

    Each status code is ranked in its own window partition, so all of them get rank 1. This keeps the
    filter a plain `rank <= k`, which Spark can apply before the shuffle.
    """
    status = F.when(F.col("key_name") == "status_code", F.col("key_value"))
    return top_k(
        counts,
        ["log_date", "key_name", status],
        [F.desc("requests"), F.asc_nulls_last("key_value")],
        k,
    )


def build_report_from_counts(counts: DataFrame, k: int = TOP_LIST_LENGTH) -> DataFrame:
    """Build one row per day from the output of `count_by_keys`, with the `SUMMARY_SCHEMA` fields and `top_hostnames`.

    A row with null `requests` is a placeholder: it appears in no list, but ensures that its day is reported.
    """
    entry = F.when(
        F.col("requests").isNotNull(), F.struct("rank", "key_value", "requests")
    )
    daily_lists = (
        filter_report_counts(counts, k)
        .groupBy("log_date")
        .agg(
            total(F.when(F.col("key_name") == "status_code", F.col("requests"))).alias(
                "total_records"
            ),
            *[
                F.sort_array(
                    F.collect_list(F.when(F.col("key_name") == key, entry))
                ).alias(key)
                for key in REPORT_KEYS
            ],
        )
    )
    return daily_lists.select(
        F.col("log_date").cast("string").alias("date"),
        "total_records",
        _top_list("ip", "visits").alias("top_ips"),
        _top_list("url", "hits").alias("top_urls"),
        F.transform("status_code", _status_entry).alias("status_codes"),
        _top_list("hostname", "visits").alias("top_hostnames"),
    )


def build_daily_report(
    cleaned: DataFrame, k: int = TOP_LIST_LENGTH, days: DataFrame | None = None
) -> DataFrame:
    """Build the output of `daily_summary` plus `top_hostnames` in a single scan."""
    return build_report_from_counts(
        _add_day_placeholders(count_by_keys(cleaned, REPORT_KEYS), days), k
    )


def daily_summary(
    cleaned: DataFrame, k: int = TOP_LIST_LENGTH, days: DataFrame | None = None
) -> DataFrame:
    """Build one nested row per day with its record count, top IPs, top URLs and status code distribution.

    Every `log_date` in `days` is reported, with a total of 0 and empty lists if it has no rows.
    """
    return build_report_from_counts(
        _add_day_placeholders(count_by_keys(cleaned, SUMMARY_KEYS), days), k
    ).select(*SUMMARY_SCHEMA.names)


def _add_day_placeholders(counts: DataFrame, days: DataFrame | None) -> DataFrame:
    return (
        counts
        if days is None
        else counts.unionByName(days.select("log_date"), allowMissingColumns=True)
    )


def _top_list(key: str, count_name: str) -> Column:
    return F.transform(
        key,
        lambda entry: F.struct(
            entry.key_value.alias(key), entry.requests.alias(count_name)
        ),
    )


def _status_entry(entry: Column) -> Column:
    return F.struct(
        entry.key_value.alias("code"),
        entry.requests.alias("count"),
        rounded_percent(entry.requests, "total_records").alias("percentage"),
    )
