"""Compare queries with their reference SQL on sample logs and edge cases, and check them on empty input."""

import pytest

from logweir.queries import (
    clients,
    content,
    jobs,
    quality,
    reports,
    steps,
    storage,
    streams,
    traffic,
    upkeep,
    visits,
)
from logweir.queries.catalog import MODULES, QUERIES
from tests.comparing import assert_matches_sql

SQL_STATEMENTS = {
    "job_split": storage.SPLIT_LINES_SQL,
    "job_parse": jobs.PARSED_DAILY_LINES_SQL,
    "job_enrich": steps.ENRICHED_REQUESTS_SQL,
    "job_clean": jobs.CLEANED_REQUESTS_SQL,
    "job_report": reports.DAILY_SUMMARY_SQL,
    "job_end_to_end": reports.RAW_LOG_REPORT_SQL,
    "report_chosen_days": jobs.CHOSEN_REPORTS_SQL,
    "publish_report_files": jobs.PUBLISHED_FILES_SQL,
    "evolve_parsed_stage": jobs.EVOLVED_STAGE_SQL,
    "scan_log_text": storage.LOG_LINES_SQL,
    "scan_daily_files": storage.DAILY_LINES_SQL,
    "scan_lookup_csv": storage.LOOKUP_ROWS_SQL,
    "scan_stage_parquet": storage.PARSED_STAGE_SQL,
    "scan_stage_days": storage.CHOSEN_DAYS_SQL,
    "sink_text_by_date": storage.SPLIT_LINES_SQL,
    "sink_stage_parquet": storage.ENRICHED_STAGE_SQL,
    "sink_summary_json": reports.DAILY_SUMMARY_SQL,
    "scrub_invalid_utf8": steps.REPAIRED_LINES_SQL,
    "extract_log_date": steps.LINES_WITH_DAY_SQL,
    "filter_dated_lines": steps.DATED_LINES_SQL,
    "parse_access_log": steps.LINE_FIELDS_SQL,
    "filter_parsed_lines": steps.PARSED_LINES_SQL,
    "join_hostname": steps.ENRICHED_REQUESTS_SQL,
    "filter_required_fields": steps.COMPLETE_REQUESTS_SQL,
    "filter_ipv4_shape": steps.IPV4_REQUESTS_SQL,
    "filter_status_range": steps.STATUS_IN_RANGE_SQL,
    "fill_unknown_hostname": steps.FILLED_HOSTNAMES_SQL,
    "dedup_requests": steps.DISTINCT_REQUESTS_SQL,
    "count_records": reports.DAILY_RECORDS_SQL,
    "count_by_key": reports.COUNTS_BY_KEY_SQL,
    "top_ips": reports.TOP_IPS_SQL,
    "top_urls": reports.TOP_URLS_SQL,
    "top_hostnames": reports.TOP_HOSTNAMES_SQL,
    "status_distribution": reports.STATUS_DISTRIBUTION_SQL,
    "status_share": reports.STATUS_SHARE_SQL,
    "daily_summary": reports.DAILY_SUMMARY_SQL,
    "raw_log_report": reports.RAW_LOG_REPORT_SQL,
    "pending_days": upkeep.PENDING_DAYS_SQL,
    "parse_new_days_only": upkeep.PARSE_RUNS_SQL,
    "backfill_late_days": upkeep.BACKFILLED_TOTALS_SQL,
    "redo_stale_days": upkeep.REDONE_REPORTS_SQL,
    "merge_late_requests": upkeep.MERGED_REQUESTS_SQL,
    "lookup_upsert": upkeep.UPDATED_LOOKUP_SQL,
    "enrich_after_lookup_change": upkeep.HOSTNAMES_ACROSS_LOOKUP_CHANGE_SQL,
    "refresh_stale_hostnames": upkeep.REFRESHED_REQUESTS_SQL,
    "erase_clients": upkeep.ERASED_ROWS_SQL,
    "expire_old_days": upkeep.TRAFFIC_HISTORY_SQL,
    "stream_parse": jobs.PARSED_DAILY_LINES_SQL,
    "stream_enrich": steps.ENRICHED_REQUESTS_SQL,
    "stream_daily_summary": streams.DAILY_LISTS_SQL,
    "stream_error_windows": streams.ERROR_WINDOWS_SQL,
    "stream_failure_recovery": streams.FAILURE_RECOVERIES_SQL,
    "stream_sessions": streams.SESSION_SPANS_SQL,
    "stream_client_registry": streams.CLIENT_REGISTRY_SQL,
    "stream_end_to_end": streams.LANDED_REPORTS_SQL,
    "stage_record_counts": quality.STAGE_RECORD_COUNTS_SQL,
    "cleaning_audit": quality.CLEANING_AUDIT_SQL,
    "quarantine_bad_lines": quality.BAD_LINES_SQL,
    "cleaning_rejects": quality.REJECT_COUNTS_SQL,
    "duplicate_conflicts": quality.DUPLICATE_CONFLICTS_SQL,
    "cross_day_duplicates": quality.CROSS_DAY_DUPLICATES_SQL,
    "misfiled_requests": quality.MISFILED_REQUESTS_SQL,
    "column_profile": quality.COLUMN_PROFILE_SQL,
    "redacted_requests": quality.REDACTED_REQUESTS_SQL,
    "typed_request_table": quality.TYPED_REQUESTS_SQL,
    "late_line_profile": quality.LATE_LINE_PROFILE_SQL,
    "logging_gaps": quality.LOGGING_GAPS_SQL,
    "lookup_coverage": quality.LOOKUP_COVERAGE_SQL,
    "unresolved_clients": quality.UNRESOLVED_CLIENTS_SQL,
    "hostname_at_request_time": quality.HOSTNAME_AT_REQUEST_TIME_SQL,
    "hostname_history": quality.HOSTNAME_HISTORY_SQL,
    "weekly_top_lists": traffic.WEEKLY_TOP_LISTS_SQL,
    "traffic_cube": traffic.TRAFFIC_CUBE_SQL,
    "hourly_traffic": traffic.HOURLY_TRAFFIC_SQL,
    "traffic_anomalies": traffic.TRAFFIC_ANOMALIES_SQL,
    "traffic_drift": traffic.TRAFFIC_DRIFT_SQL,
    "bot_share": traffic.BOT_SHARE_SQL,
    "url_kind_share": traffic.URL_KIND_SHARE_SQL,
    "endpoint_health": traffic.ENDPOINT_HEALTH_SQL,
    "endpoint_latency": traffic.ENDPOINT_LATENCY_SQL,
    "latency_regressions": traffic.LATENCY_REGRESSIONS_SQL,
    "error_incidents": traffic.ERROR_INCIDENTS_SQL,
    "error_budget": traffic.ERROR_BUDGET_SQL,
    "peak_concurrent_sessions": traffic.PEAK_CONCURRENT_SESSIONS_SQL,
    "cache_potential": traffic.CACHE_POTENTIAL_SQL,
    "url_daily_movers": content.URL_DAILY_MOVERS_SQL,
    "broken_links": content.BROKEN_LINKS_SQL,
    "referrer_sources": content.REFERRER_SOURCES_SQL,
    "page_weight": content.PAGE_WEIGHT_SQL,
    "active_clients": clients.ACTIVE_CLIENTS_SQL,
    "client_retention": clients.CLIENT_RETENTION_SQL,
    "browser_device_share": clients.BROWSER_SHARES_SQL,
    "network_traffic": clients.NETWORK_TRAFFIC_SQL,
    "crawler_verification": clients.CRAWLER_VERIFICATION_SQL,
    "crawl_revisits": clients.CRAWL_REVISITS_SQL,
    "crawl_coverage": clients.CRAWL_COVERAGE_SQL,
    "client_peak_rates": clients.CLIENT_PEAK_RATES_SQL,
    "rate_limit_impact": clients.RATE_LIMIT_IMPACT_SQL,
    "probing_clients": clients.PROBING_CLIENTS_SQL,
    "login_guessing": clients.LOGIN_GUESSING_SQL,
    "client_sessions": visits.CLIENT_SESSIONS_SQL,
    "entry_exit_pages": visits.ENTRY_EXIT_PAGES_SQL,
    "page_transitions": visits.PAGE_TRANSITIONS_SQL,
    "checkout_funnel": visits.CHECKOUT_FUNNEL_SQL,
    "order_sources": visits.ORDER_SOURCES_SQL,
    "co_viewed_products": visits.CO_VIEWED_PRODUCTS_SQL,
}

# Queries that use a different plan for skewed keys, lookups too large to broadcast or long-running streams.
ADAPTIVE_QUERIES = [
    "job_enrich",
    "job_clean",
    "raw_log_report",
    "merge_late_requests",
    "refresh_stale_hostnames",
    "stream_enrich",
    "stream_failure_recovery",
    "stream_daily_summary",
    "stream_sessions",
    "stream_client_registry",
    "cleaning_rejects",
    "hostname_at_request_time",
    "error_incidents",
    "broken_links",
    "network_traffic",
    "crawler_verification",
    "probing_clients",
    "page_transitions",
    "co_viewed_products",
]


def test_all_reference_sql_statements_are_covered():
    defined_statements = {
        sql
        for module in MODULES
        for name, sql in vars(module).items()
        if name.endswith("_SQL")
    }
    assert defined_statements == set(SQL_STATEMENTS.values())


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql_on_edge_cases(spark, odd_archive, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_archive), odd_archive, SQL_STATEMENTS[name]
    )


@pytest.mark.parametrize("name", ADAPTIVE_QUERIES)
@pytest.mark.usefixtures("large_scale_plans")
def test_query_matches_sql_with_large_scale_plans(spark, odd_archive, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_archive), odd_archive, SQL_STATEMENTS[name]
    )


@pytest.mark.thorough
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql_on_sample_logs(spark, sample_archive, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_archive), sample_archive, SQL_STATEMENTS[name]
    )


@pytest.mark.thorough
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input(spark, empty_archive, name):
    forecast_hours = 6 * 24
    assert QUERIES[name](spark, empty_archive).count() == (
        forecast_hours if name == "traffic_forecast" else 0
    )
