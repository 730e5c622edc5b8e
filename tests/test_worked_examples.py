"""Edge-case tests for the analytics, using small inputs and hand-calculated expected results.

All logins and session tokens are synthetic.
"""

from datetime import timedelta

import pytest

from logweir.analytics import (
    abuse,
    capacity,
    clients,
    content,
    crawlers,
    hostnames,
    latency,
    quality,
    reliability,
)
from logweir.analytics import traffic, visits
from logweir.functions.times import DAY, HOUR, WEEK
from logweir.operators.redact import redact_requests
from logweir.schemas import HOSTNAME_UPDATES, IP_BLOCKS, RAW_LOG_SCHEMA
from tests.builders import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    enriched,
    make_df,
    make_instant,
    make_log_line,
    make_enriched_request,
    parsed,
    make_request,
    text,
)
from tests.comparing import assert_same_rows

LOOKUP_SCHEMA = "client string, hostname string"
SITE_URL = "https://shop.example"


def days_after_monday(days: int):
    return MONDAY + timedelta(days=days)


@pytest.fixture
def check(spark):
    """Return a helper that runs an analysis on parsed requests and asserts the expected rows."""
    return lambda analysis, rows, expected: assert_same_rows(
        analysis(parsed(spark, rows)), expected
    )


def test_checkout_funnel_requires_ordered_steps_and_allows_equal_timestamps(check):
    steps = ["/product/1", "/cart?x", "/checkout", "/checkout/done"]
    rows = [make_request("at once", 5, url) for url in steps] * 2
    rows += [
        make_request("checkout first", second, url)
        for second, url in zip((0, 2, 1, 3), steps)
    ]
    rows += [
        make_request("cart refused", 0, steps[0]),
        make_request("cart refused", 1, "/cart", "403"),
    ]
    check(
        visits.checkout_funnel,
        [*rows, make_request(url="/cart", day=TUESDAY)],
        [(MONDAY, 3, 2, 1, 1)],
    )


def test_session_times_out_only_when_inactivity_exceeds_30_minutes(check):
    rows = [
        make_request(second=0, url="/a"),
        make_request(second=1800, url="/b", size="-"),
        make_request(second=3601, url="/a"),
    ]
    sessions = [
        (make_instant(0), make_instant(1800), 2, 1, "/a", "/b"),
        (make_instant(3601), make_instant(3601), 1, 1, "/a", "/a"),
    ]
    check(
        visits.client_sessions,
        rows,
        [("10.0.0.1", "UA", *session) for session in sessions],
    )
    check(
        visits.entry_exit_pages,
        rows * 2,
        [("/a", 2, 2, 1, 1, 0.5), ("/b", 1, 0, 1, 0, None)],
    )
    check(
        visits.page_transitions,
        [*rows, make_request(second=1, agent="a BOT")],
        [("/a", "/b", 1, 1, 1800)],
    )
    check(quality.logging_gaps, rows, [(make_instant(1800), make_instant(3601), 1801)])


def test_order_is_attributed_to_last_referral_within_one_week(spark):
    referrals = [
        make_log_line("https://first.example/", second=0),
        make_log_line("https://www.last.example/", second=HOUR),
    ]
    orders = [
        make_log_line(
            f"{SITE_URL}/checkout", second=HOUR + WEEK + offset, url="/checkout/done"
        )
        for offset in (0, 0, 1)
    ]
    attributed_df = visits.order_sources(
        text(spark, referrals + orders), "shop.example"
    )
    assert_same_rows(attributed_df, [("last.example", 1, 168), ("(none)", 1, None)])


def test_login_guessing_requires_five_failures_within_ten_minutes_before_success(check):
    def make_login_attempts(ip: str, failed_at: list[int]) -> list[tuple]:
        outcomes = [*((second, "401") for second in failed_at), (600, "302")]
        return [
            make_request(ip, second, "/account/login", status, "POST")
            for second, status in outcomes
        ]

    rows = make_login_attempts("in time", [0, 1, 1, 1, 599])
    rows += make_login_attempts("early", [-1, 1, 1, 1, 1]) + make_login_attempts(
        "late", [1, 1, 1, 1, 600]
    )
    check(
        abuse.login_guessing, rows, [("in time", make_instant(600), 5, make_instant(0))]
    )


def test_peak_rates_use_sliding_windows_and_rate_limits_use_tumbling_windows(check):
    rows = [make_request(second=second) for second in (0, 59, 60, 60, 119)]
    check(abuse.client_peak_rates, rows, [("10.0.0.1", 5, 3, make_instant(60))])
    check(
        lambda requests: abuse.rate_limit_impact(requests, [1, 3]),
        rows,
        [(1, 3, 1, 1), (3, 0, 0, 0)],
    )


def test_probing_requires_ten_rejected_paths_and_50_percent_rejection_rate(check):
    def make_probe_requests(
        ip: str, path_count: int, success_count: int
    ) -> list[tuple]:
        return [
            make_request(ip, url=f"/{n}?x", status="404") for n in range(path_count)
        ] + [make_request(ip, url="/0")] * success_count

    rows = (
        make_probe_requests("half", 10, 10)
        + make_probe_requests("under half", 10, 11)
        + make_probe_requests("nine paths", 9, 0) * 2
    )
    check(abuse.probing_clients, rows, [(MONDAY, "half", 20, 10, 10, 9)])


def test_incident_spans_midnight_and_ends_when_error_rate_drops_below_20_percent(check):
    def make_window_requests(
        start: int, error_count: int, success_count: int
    ) -> list[tuple]:
        failed = [
            make_request(f"hit {n}", start, status="500") for n in range(error_count)
        ]
        return failed + [make_request(second=start + 299)] * success_count

    rows = (
        make_window_requests(DAY - 300, 3, 12)
        + make_window_requests(DAY, 4, 0)
        + make_window_requests(DAY + 300, 3, 13)
        + make_window_requests(DAY + 600, 2, 0)
    )
    check(
        reliability.error_incidents,
        rows,
        [(make_instant(DAY - 300), make_instant(DAY + 300), 19, 7, 4)],
    )


def test_error_budget_uses_seven_day_rolling_window(check):
    rows = [
        make_request(status="500"),
        *[make_request(day=days_after_monday(6))] * 3,
        make_request(day=days_after_monday(7)),
    ]
    expected = [
        (MONDAY, 1, 1, 0, 200, 200),
        (days_after_monday(6), 3, 0, 100, 0, 50),
        (days_after_monday(7), 1, 0, 100, 0, 0),
    ]
    check(reliability.error_budget, rows, expected)


def test_endpoint_size_percentiles_use_nearest_rank(check):
    rows = [make_request(url=f"/a/{size}/x", size=str(size)) for size in range(1, 22)]
    rows.append(make_request(url="/a/0", size="-", status="404"))
    check(reliability.endpoint_health, rows, [("GET", "/a/{id}", 22, 1, 0, 11, 20)])


def test_reports_broken_links_and_referrer_sources(spark):
    broken_link_lines = [
        make_log_line(f"{SITE_URL}/a?x", url="/gone", status="410"),
        make_log_line(url="/b", status="404"),
    ]
    lines_df = text(spark, [*broken_link_lines, make_log_line(url="/gone")])
    assert_same_rows(
        reliability.broken_links(lines_df), [("/gone", f"{SITE_URL}/a", 1, 1, True)]
    )
    assert_same_rows(
        content.referrer_sources(lines_df, "shop.example"), [("(direct)", 2, 1, "/b")]
    )


def test_network_traffic_uses_longest_prefix_match_and_breaks_ties_by_block_order(
    spark, check
):
    blocks = [
        (3, "10.0.0.0/8", "wide"),
        (2, "10.0.0.9/25", "second"),
        (1, "10.0.0.0/25", None),
        (0, "10.0.0.1/33", ""),
    ]
    rows = [
        make_request(ip)
        for ip in ("10.0.0.127", "010.0.0.1", "10.0.0.128", "11.0.0.0", "10.0.0.256")
    ]
    expected = [
        (MONDAY, 1, None, 2, 2, 2),
        (MONDAY, 3, "wide", 1, 1, 1),
        (MONDAY, None, None, 2, 2, 2),
    ]
    check(
        lambda requests: clients.network_traffic(
            requests, make_df(spark, IP_BLOCKS, blocks)
        ),
        rows,
        expected,
    )


def test_client_counts_as_weekly_active_for_seven_days(check):
    rows = [
        make_request("a"),
        make_request("b"),
        make_request("b", day=days_after_monday(6)),
        make_request("c", day=days_after_monday(7)),
    ] * 2
    check(
        clients.active_clients,
        rows,
        [
            (MONDAY, 2, 2, 2, 2),
            (days_after_monday(6), 1, 0, 2, 2),
            (days_after_monday(7), 1, 1, 2, 3),
        ],
    )
    check(
        clients.client_retention,
        rows,
        [
            (MONDAY, 0, 2, 2, 1),
            (MONDAY, 6, 2, 1, 0.5),
            (days_after_monday(7), 0, 1, 1, 1),
        ],
    )
    expected_top_lists = [(MONDAY, "ip", 1, "b", 4, 2), (MONDAY, "url", 1, "/", 6, 2)]
    expected_top_lists += [
        (days_after_monday(7), "ip", 1, "c", 2, 1),
        (days_after_monday(7), "url", 1, "/", 2, 1),
    ]
    check(
        lambda requests: traffic.weekly_top_lists(requests, 1), rows, expected_top_lists
    )


def test_browser_is_last_non_generic_user_agent_product_token(check):
    expected_by_agent = {
        "Mozilla/5.0 (iPad) Version/17.1 Mobile/15E148 Safari/604.1": (
            "tablet",
            "Safari",
            "17",
        ),
        "Mozilla/5.0 (X11) Chrome/120.0 Safari/537 Edg/007.1": (
            "desktop",
            "Edg",
            "007",
        ),
        "my-app/3 (MOBIle) x2/9 y/z": ("mobile", "my-app", "3"),
        "-": ("other", None, None),
    }
    rows = [
        make_request(agent=agent)
        for agent in [*expected_by_agent, *expected_by_agent, "Mozilla/5.0 Spider/1"]
    ]
    check(
        clients.browser_device_share,
        rows,
        [
            (MONDAY, *classification, 2, 1, 25)
            for classification in expected_by_agent.values()
        ],
    )


def test_reports_traffic_drift_shares_and_daily_url_movers(check):
    rows = [make_request()] * 2 + [make_request(day=TUESDAY)] * 3
    rows.append(
        make_request("b", 0, "/api/x", "304", size="5", agent="bot", day=TUESDAY)
    )
    expected_drift = [
        (TUESDAY, "status_class", 25, "3xx"),
        (TUESDAY, "url_kind", 25, "api"),
        (TUESDAY, "sender", 25, "bot"),
    ]
    check(
        traffic.traffic_drift,
        [*rows, make_request(day=days_after_monday(9))],
        expected_drift,
    )
    check(traffic.bot_share, rows, [(MONDAY, 2, 0, 0, 0, 0), (TUESDAY, 4, 1, 1, 5, 25)])
    check(
        traffic.url_kind_share,
        rows[2:],
        [(TUESDAY, "page", 3, 0, 3, 75, 37.5), (TUESDAY, "api", 1, 1, 5, 25, 62.5)],
    )
    expected_movers = [
        (TUESDAY, "up", 1, "/", 3, 2),
        (TUESDAY, "up", 2, "/api/x", 1, 0),
        (TUESDAY, "down", 1, "/old", 0, 1),
    ]
    check(
        content.url_daily_movers,
        [*rows, make_request(url="/old"), make_request(day=days_after_monday(3))],
        expected_movers,
    )


def test_traffic_cube_counts_distinct_clients_per_grouping_set(spark):
    cube_df = traffic.traffic_cube(
        parsed(spark, [make_request(), make_request(status="404", size="-")])
    )
    totals_df = cube_df.filter("log_date IS NULL AND method IS NULL").drop(
        "log_date", "method"
    )
    assert_same_rows(totals_df, [(None, 2, 1, 1), ("2xx", 1, 1, 1), ("4xx", 1, 1, 0)])


def test_hourly_anomalies_exceed_five_deviations_and_empty_hours_are_zero_filled(check):
    rows = [
        make_request(second=day * DAY)
        for day, count in enumerate((1, 1, 1, 6, 7))
        for _ in range(count)
    ]
    check(traffic.traffic_anomalies, rows, [(make_instant(4 * DAY), 7, 1, 0, 6)])
    empty_hours = [(make_instant(hour * HOUR), 0, 0, 0, 0) for hour in range(23)]
    check(
        traffic.hourly_traffic,
        [make_request(second=DAY - 1, status="500")],
        [*empty_hours, (make_instant(23 * HOUR), 1, 1, 1, 1)],
    )


def test_concurrent_sessions_include_end_time_and_count_on_both_days_across_midnight(
    check,
):
    rows = [
        make_request("a", DAY - 9),
        make_request("a", DAY + 5),
        make_request("b", DAY + 5),
        make_request("c", DAY + 6),
    ]
    expected = [
        (MONDAY, 1, 1, make_instant(DAY - 9)),
        (TUESDAY, 3, 2, make_instant(DAY + 5)),
    ]
    check(capacity.peak_concurrent_sessions, rows, expected)


def test_cache_potential_excludes_private_pages(check):
    private_urls = [
        "/cart",
        "/checkout/done",
        "/account/orders?x",
        "/api/v1/cart",
        "/?sid=abc",
        "/a?b=1&access_token=abc",
    ]
    public_requests = [
        make_request(second=second, url="/cartoons", size=size)
        for second, size in ((0, "5"), (3599, "9"), (3600, "7"))
    ]
    rows = (
        [make_request(url=url) for url in private_urls * 2]
        + public_requests
        + [make_request(url="/cartoons", method="POST"), make_request()]
    )
    check(capacity.cache_potential, rows, [(MONDAY, "page", 4, 1, 5, 25)])


def test_redacts_all_url_values_not_in_allowlist(check):
    expected_by_url = {
        "/a?access_token=X&api_key=X&page=2": "/a?access_token=REDACTED&api_key=REDACTED&page=2",
        "/a;jsessionid=X/b?sort=new;sid=X": "/a;REDACTED/b?sort=REDACTED",
        "/login?next=%2Fcart%3Fsid%3DX": "/login?next=REDACTED",
        "/reset?X&&x@mail.example=1": "/reset?REDACTED&&REDACTED",
        "/a#token=X": "/a#REDACTED",
        "/plain": "/plain",
    }
    check(
        redact_requests,
        [make_request(url=url) for url in expected_by_url],
        [make_request("10.0.0.0", url=url) for url in expected_by_url.values()],
    )


def test_hostname_history_preserves_subsecond_validity_intervals(spark):
    first_ts, second_ts = (
        make_instant(5) + timedelta(microseconds=offset) for offset in (1, 2)
    )
    update_rows = [
        (1, "a", "brief", first_ts),
        (2, "a", "new", second_ts),
        (3, "a", "new", make_instant(9)),
    ]
    updates_df = make_df(spark, HOSTNAME_UPDATES, update_rows)
    history_df = hostnames.hostname_history(
        make_df(spark, LOOKUP_SCHEMA, [("a", "old")]), updates_df
    )
    assert_same_rows(
        history_df,
        [
            ("a", "old", None, first_ts),
            ("a", "brief", first_ts, second_ts),
            ("a", "new", second_ts, None),
        ],
    )
    requests_df = parsed(spark, [make_request("a", 5), make_request("a", 6)])
    point_in_time_df = hostnames.hostname_at_request_time(
        requests_df, make_df(spark, LOOKUP_SCHEMA, [("a", "old")]), updates_df
    )
    assert_same_rows(
        point_in_time_df,
        [
            make_enriched_request("old", ip="a", second=5),
            make_enriched_request("new", ip="a", second=6),
        ],
    )


def test_reports_crawler_verification_and_lookup_coverage(spark, check):
    lookup_df = make_df(
        spark,
        LOOKUP_SCHEMA,
        [("a", "X.Find.Example."), ("a", "other"), ("b", "notfind.example"), ("c", "")],
    )
    rows = [
        make_request(ip, agent="Bot (+https://FIND.example/about)") for ip in "abcd"
    ]
    verdicts = zip("abcd", ("verified", "mismatch", "unresolved", "unresolved"))
    expected = [(ip, "find.example", 1, verdict) for ip, verdict in verdicts]
    check(
        lambda requests: crawlers.crawler_verification(requests, lookup_df),
        rows,
        expected,
    )
    check(
        lambda requests: hostnames.lookup_coverage(requests, lookup_df),
        rows,
        [(MONDAY, 4, 2, 1, 1, 1)],
    )


def test_reports_crawl_coverage_and_revisits_at_one_hour_boundary(check):
    rows = [
        make_request(second=second, url="/p/1?x", agent="bot")
        for second in (0, 0, 3600, 7201)
    ] + [make_request(url="/p/2")]
    check(crawlers.crawl_revisits, rows, [("bot", 3, 1, 1, 3600.5)])
    check(crawlers.crawl_coverage, rows, [("/p/{id}", 2, 1, 1, 4)])


def test_lateness_buckets_have_inclusive_upper_bounds(spark):
    lines = [
        (line_number, "web", make_log_line(second=-delay).encode())
        for line_number, delay in enumerate((0, 0, 60, 61, DAY, DAY + 1))
    ]
    expected_buckets = [
        ("on_time", 2, 0),
        ("minute", 1, 60),
        ("hour", 1, 61),
        ("day", 1, DAY),
        ("longer", 1, DAY + 1),
    ]
    assert_same_rows(
        quality.late_line_profile(make_df(spark, RAW_LOG_SCHEMA, lines)),
        [("web", *bucket) for bucket in expected_buckets],
    )


def test_detects_cross_day_and_conflicting_duplicates(spark, check):
    rows = [
        make_request(),
        make_request(day=WEDNESDAY),
        make_request(second=2 * DAY, day=WEDNESDAY),
    ]
    check(quality.cross_day_duplicates, rows, [(WEDNESDAY, MONDAY, 1)])
    check(quality.misfiled_requests, rows, [(WEDNESDAY, MONDAY, 1, 50)])
    duplicates_df = enriched(
        spark,
        [make_enriched_request(" é"), make_enriched_request("", url="/b")] * 2
        + [make_enriched_request(None, size="2")],
    )
    conflicts_df = quality.duplicate_conflicts(duplicates_df).drop(
        "log_date", "ip", "timestamp"
    )
    assert_same_rows(conflicts_df, [("/", 3, 2, "size,hostname")])
    profile_df = quality.column_profile(duplicates_df.select("log_date", "hostname"))
    assert_same_rows(profile_df, [(MONDAY, "hostname", 5, 1, 2, 2, 3)])


def test_resource_is_attributed_to_latest_referrer_page_view_within_30_seconds(spark):
    page_views = [
        make_log_line(second=second, url="/a?x")
        for second in (DAY - 20, DAY - 10, DAY - 10)
    ] + [make_log_line(url="/b")]
    resource_loads = [
        (DAY - 21, "1"),
        (DAY - 11, "2"),
        (DAY - 10, "4"),
        (DAY + 20, "8"),
        (DAY + 20, "-"),
        (DAY + 21, "16"),
    ]
    resources = [
        make_log_line(
            f"{SITE_URL}/a?x", second=second, url="/static/s", size=size, status="404"
        )
        for second, size in resource_loads
    ]
    unmatched_resources = [
        make_log_line(f"{SITE_URL}/a", second=DAY, url="/api/x"),
        make_log_line(f"{SITE_URL}/b", url="/api/x", agent="other"),
    ]
    weights_df = content.page_weight(
        text(spark, page_views + resources + unmatched_resources), SITE_URL
    )
    assert_same_rows(weights_df, [("/a", 2, 4, 14, 12), ("/b", 1, 0, 0, 0)])


def test_latency_uses_first_response_time_field_only_if_well_formed(spark):
    suffix_by_url = {
        "/a/1": " urt=9.000 rt=1.005 rt=2.000",
        "/a/2": " rt=0.495",
        "/a/3": " rt=- rt=3.000",
    }
    suffix_by_url["?rt=7.000"] = " rt=0.500"
    lines_df = make_df(
        spark,
        "value string, log_date date",
        [
            (make_log_line(url=url) + suffix, MONDAY)
            for url, suffix in suffix_by_url.items()
        ],
    )
    assert_same_rows(
        latency.endpoint_latency(lines_df).drop("log_date"),
        [
            (None, 4, 3, 500, 1005, 1005, 1005, 2000, 1),
            ("/a/{id}", 3, 2, 495, 1005, 1005, 1005, 1500, 0.75),
            ("", 1, 1, 500, 500, 500, 500, 500, 0.25),
        ],
    )


def test_latency_regression_must_exceed_relative_and_absolute_thresholds(spark):
    def make_timed_lines(
        url: str, day_offset: int, latency_ms: int, count: int = 20
    ) -> list[tuple]:
        return [
            (
                f"{make_log_line(ip=str(n % 4), url=url)} rt={latency_ms / 1000:.3f}",
                days_after_monday(day_offset),
            )
            for n in range(count)
        ]

    rows = (
        make_timed_lines("/slow", 0, 200)
        + make_timed_lines("/slow", 7, 301)
        + make_timed_lines("/factor", 0, 200)
        + make_timed_lines("/factor", 1, 300)
    )
    rows += (
        make_timed_lines("/margin", 0, 10)
        + make_timed_lines("/margin", 1, 60)
        + make_timed_lines("/long-ago", 0, 10)
        + make_timed_lines("/long-ago", 8, 999)
    )
    rows += make_timed_lines("/few", 0, 10, 19) + make_timed_lines("/few", 1, 999)
    regressions_df = latency.latency_regressions(
        make_df(spark, "value string, log_date date", rows)
    )
    assert_same_rows(
        regressions_df, [(days_after_monday(7), "/slow", 20, 20, 301, 200, 4)]
    )
