"""Test the physical plan properties that queries need to scale to large inputs."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from logweir.plans.stages import clean_and_partition_by_day
from logweir.queries.catalog import QUERIES
from tests.builders import MONDAY, enriched, make_enriched_request


@pytest.fixture
def plan_of(spark, odd_archive, capsys):
    """Provide a function that runs a named query and returns its final physical plan."""

    def get_executed_plan(name: str) -> str:
        result_df = QUERIES[name](spark, odd_archive)
        result_df.collect()
        result_df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_executed_plan


def test_parsing_uses_one_regex_without_shuffle_or_python_udf(plan_of):
    plan = plan_of("filter_parsed_lines")
    assert plan.count("regexp_") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_small_lookup_uses_broadcast_join(plan_of):
    plan = plan_of("join_hostname")
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_lookup_uses_salted_join_key(plan_of, large_scale_plans):
    assert re.search(r"Join \[ip#\d+, salt#", plan_of("join_hostname"))


def test_raw_log_is_scanned_once_with_large_lookup(plan_of, large_scale_plans):
    assert len(re.findall(r"FileScan parquet \[value#", plan_of("raw_log_report"))) == 1


@pytest.mark.parametrize(
    "name", ["dedup_requests", "top_urls", "daily_summary", "weekly_top_lists"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit .*Partial", plan_of(name))


def test_scan_prunes_unused_columns(plan_of):
    assert "ReadSchema: struct<ip:string,log_date:date>" in plan_of("top_ips")


@pytest.mark.parametrize("name", ["status_distribution", "daily_summary"])
def test_reports_do_not_read_user_agents(plan_of, name):
    assert "user_agent" not in plan_of(name)


def test_cleaning_multiple_days_uses_one_shuffle(spark, capsys):
    days = [MONDAY + timedelta(days=offset) for offset in range(10)]
    cleaned_df = clean_and_partition_by_day(
        enriched(spark, [make_enriched_request(day=day) for day in days] * 2),
        dict.fromkeys(days, 2),
    )
    cleaned_df.explain()
    assert capsys.readouterr().out.count("- Exchange") == 1
    assert sorted(
        cleaned_df.select("log_date", F.spark_partition_id()).collect()
    ) == list(zip(days, range(10)))


def test_filters_are_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: \[.*Not\(EqualTo\(ip,", plan_of("filter_required_fields")
    )
    assert re.search(
        r"PushedFilters: \[.*StringStartsWith\(url,/search", plan_of("search_terms")
    )


@pytest.mark.parametrize(
    "name",
    [
        "count_by_key",
        "cleaning_audit",
        "traffic_cube",
        "checkout_funnel",
        "probing_clients",
    ],
)
def test_table_is_scanned_once(plan_of, name):
    assert plan_of(name).count("FileScan") == 1
