"""Test sketch estimates and client sampling against exact counts."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from logweir.analytics import estimates
from logweir.analytics.clients import sample_clients
from logweir.functions.responses import response_bytes
from logweir.functions.urls import url_kind
from logweir.sources.archive import read_table
from tests.comparing import assert_same_rows, to_normalized_rows


@pytest.fixture(scope="module")
def requests(spark, odd_archive):
    """Return the edge-case rows plus enough long-tailed synthetic rows to exceed every sketch's capacity."""
    synthetic_df = spark.range(0, 240_000, numPartitions=6).selectExpr(
        "string(pmod(xxhash64(id), 90000)) AS ip",
        "concat(elt(int(id % 2) + 1, '/', '/api/'), bigint(exp(rand(1) * 14))) AS url",
        "string(bigint(exp(rand(2) * 20))) AS size",
        "repeat('a', int(id % 40)) AS user_agent",
        "DATE'2024-06-02' + int(id % 3) AS log_date",
    )
    return synthetic_df.unionByName(
        read_table(spark, odd_archive, "parsed_requests").select(*synthetic_df.columns)
    )


def about(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_daily_distinct_counts_are_within_tolerance_and_ignore_duplicates(requests):
    distinct_aggs = [F.count_distinct(name) for name in ("ip", "url", "user_agent")]
    exact_counts = to_normalized_rows(
        requests.groupBy("log_date").agg(F.count("*"), *distinct_aggs)
    )
    approx_df = estimates.approx_daily_distincts(requests)
    assert sorted(to_normalized_rows(approx_df)) == [
        (day, row_count, *map(about, counts))
        for day, row_count, *counts in sorted(exact_counts)
    ]
    approx_with_duplicates_df = estimates.approx_daily_distincts(
        requests.unionByName(requests).repartition(5)
    )
    assert_same_rows(
        approx_with_duplicates_df.drop("requests"), approx_df.drop("requests")
    )


def test_weekly_client_estimates_ignore_duplicate_stored_sketches(
    spark, requests, tmp_path
):
    table = estimates.client_sketch_table(spark, str(tmp_path))
    for _ in range(2):
        table.append(estimates.daily_client_sketches(requests))
    days_by_week = defaultdict(set)
    clients_by_week = defaultdict(set)
    for day, ip in to_normalized_rows(requests.select("log_date", "ip")):
        week = day - timedelta(days=day.weekday())
        days_by_week[week].add(day)
        clients_by_week[week].add(ip)
    cumulative_clients, expected = set(), []
    for week in sorted(days_by_week):
        cumulative_clients |= clients_by_week[week]
        expected.append(
            (
                week,
                len(days_by_week[week]),
                about(len(clients_by_week[week])),
                about(len(cumulative_clients)),
            )
        )
    assert (
        sorted(to_normalized_rows(estimates.approx_weekly_clients(table.read())))
        == expected
    )


def test_heavy_hitters_include_frequent_urls_and_exclude_rare_urls(requests):
    exact_counts = dict(to_normalized_rows(requests.groupBy("url").count()))
    approx_counts = dict(to_normalized_rows(estimates.approx_heavy_urls(requests)))
    error_bound = sum(exact_counts.values()) / 2000
    assert {
        url for url, hits in exact_counts.items() if hits >= 2 * error_bound
    } <= approx_counts.keys()
    assert all(
        exact_counts[url] >= error_bound >= abs(hits - exact_counts[url])
        for url, hits in approx_counts.items()
    )


def test_size_quantiles_are_within_rank_error_bound(requests):
    sizes = defaultdict(list)
    for *group, size in sorted(
        to_normalized_rows(
            requests.select(
                "log_date", url_kind(F.col("url")), response_bytes()
            ).dropna()
        )
    ):
        sizes[tuple(group)].append(size)
    actual = to_normalized_rows(estimates.approx_size_quantiles(requests))
    assert {row[:3] for row in actual} == {
        (*group, len(values)) for group, values in sizes.items()
    }
    for day, kind, n, *quantiles in actual:
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect_left(sizes[day, kind], value) + 1
            max_rank = bisect_right(sizes[day, kind], value)
            assert (
                min_rank <= max_rank
                and min_rank - 0.005 * n - 1
                <= probability * n
                <= max_rank + 0.005 * n + 1
            )


def test_sample_keeps_all_requests_for_ten_percent_of_clients(requests):
    sample_df = sample_clients(requests)
    clients_df = requests.select("ip").distinct()
    sampled_clients_df = sample_clients(clients_df)
    client_count = clients_df.count()
    assert (
        abs(sampled_clients_df.count() - client_count / 10)
        <= 1.5 * math.sqrt(client_count) + 1
    )
    assert_same_rows(sample_df, requests.join(sampled_clients_df, "ip", "left_semi"))
