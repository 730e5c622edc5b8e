"""Tests for parsing, enrichment, cleaning and reporting rules. Malformed lines and tokens are synthetic."""

import random
import re

from logweir.operators.clean import (
    clean_requests,
    cleaning_audit,
    get_rejected_requests,
)
from logweir.operators.enrich import join_hostname
from logweir.operators.parse import LINE_FIELDS, parse_access_log, parse_requests
from logweir.operators.redact import redact_requests
from logweir.operators.report import daily_summary
from logweir.sources.archive import read_table
from logweir.sources.days import create_dates_df
from tests.builders import (
    MONDAY,
    TUESDAY,
    enriched,
    make_df,
    make_log_line,
    make_enriched_request,
    parsed,
    make_request,
    text,
)
from tests.comparing import assert_same_rows, to_normalized_rows

# Unoptimized reference regex for the combined log format.
REFERENCE_LOG_PATTERN = r'^(\S+) \S+ \S+ \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\S+) "([^"]*)" "([^"]*)"'


def test_parser_preserves_raw_field_values(spark):
    lines = [
        make_log_line(url="/a?q=%20é", size="-", agent="") + ' "extra"',
        make_log_line(agent='x\\"y'),
    ]
    expected = [
        make_request(url="/a?q=%20é", size="-", agent=""),
        make_request(agent="x\\"),
    ]
    assert to_normalized_rows(parse_requests(text(spark, lines))) == [
        row[:-1] for row in expected
    ]


def test_malformed_lines_are_dropped(spark):
    lines = [
        "",
        None,
        f" {make_log_line()}",
        make_log_line(url="/a b"),
        make_log_line(status="2000"),
        make_log_line(referrer='x\\"y'),
        make_log_line()[:-6],
    ]
    assert parse_requests(text(spark, lines)).count() == 0


def test_parser_matches_reference_regex_on_fuzzed_lines(spark):
    rng, lines = random.Random(1), []
    for _ in range(5000):
        characters = list(make_log_line(referrer="r r", agent="a a"))
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(characters))
            characters[index : index + rng.randrange(2)] = rng.choice(
                ["", *'" \t[]$\\é7', "\u2028", "\u00a0"]
            )
        lines.append("".join(characters))
    matches = [re.match(REFERENCE_LOG_PATTERN, line, re.ASCII) for line in lines]
    expected = [
        match.groups() if match else ("",) * len(LINE_FIELDS) for match in matches
    ]
    assert (
        to_normalized_rows(parse_access_log(text(spark, lines), LINE_FIELDS))
        == expected
    )


def test_lookup_join_matches_exactly_and_fans_out_on_duplicate_keys(spark):
    lookup_rows = [
        ("a", "x"),
        ("a", "x"),
        ("b", ""),
        ("C", "y"),
        ("", "z"),
        (None, "z"),
    ]
    requests_df = parsed(spark, [make_request(ip) for ip in ("a", "b", "c", "")])
    joined_df = join_hostname(
        requests_df, make_df(spark, "client string, hostname string", lookup_rows)
    )
    assert_same_rows(
        joined_df,
        [make_enriched_request("x", ip="a")] * 2
        + [make_enriched_request(None, ip=ip) for ip in ("b", "c", "")],
    )


def test_status_is_compared_lexicographically(spark):
    statuses = ["199", "200", "599", "600", "3", "2000", "5xx", " 200", "", None]
    cleaned_df = clean_requests(
        enriched(
            spark,
            [
                make_enriched_request(status=status, url=str(status))
                for status in statuses
            ],
        )
    )
    assert {row.status_code for row in cleaned_df.collect()} == {
        "200",
        "599",
        "3",
        "2000",
        "5xx",
    }


def test_deduplication_keeps_first_valid_row_in_sort_order(spark):
    duplicates = [
        make_enriched_request(status="101"),
        make_enriched_request(status="404"),
        make_enriched_request(method=None),
        make_enriched_request("zeta"),
        make_enriched_request(None),
    ]
    tuesday_row = make_enriched_request("", day=TUESDAY)
    for rows in (duplicates, duplicates[::-1]):
        assert_same_rows(
            clean_requests(enriched(spark, [*rows, tuesday_row])),
            [make_enriched_request("Unknown"), tuesday_row],
        )


def test_cleaning_is_idempotent(spark, odd_archive):
    cleaned_df = clean_requests(read_table(spark, odd_archive, "enriched_requests"))
    assert_same_rows(clean_requests(cleaned_df.repartition(5)), cleaned_df)


def test_union_of_cleaned_and_rejected_rows_equals_input(
    spark, odd_archive, large_scale_plans
):
    input_df = read_table(spark, odd_archive, "enriched_requests")
    combined_df = clean_requests(input_df).unionByName(
        get_rejected_requests(input_df).drop("reason")
    )
    assert_same_rows(
        combined_df.fillna({"hostname": "Unknown"}),
        input_df.fillna({"hostname": "Unknown"}),
    )


def test_removed_percentage_is_rounded_down(spark):
    rows = [make_enriched_request(second=second) for second in range(981)] + [
        make_enriched_request(ip="host")
    ] * 19
    assert to_normalized_rows(cleaning_audit(enriched(spark, rows))) == [
        (MONDAY, 1000, 981, 19, 1)
    ]


def test_summary_breaks_ties_by_value_and_lists_every_status(spark):
    rows = [
        make_enriched_request(
            ip=f"10.0.0.{n}", url=[None, "/"][n % 2], status=str(200 + n)
        )
        for n in range(12)
    ]
    summary_df = daily_summary(
        enriched(spark, rows), days=create_dates_df(spark, [MONDAY, TUESDAY])
    )
    top_ips = tuple((f"10.0.0.{n}", 1) for n in (0, 1, 10, 11, 2, 3, 4, 5, 6, 7))
    statuses = tuple((str(200 + n), 1, 8.33) for n in range(12))
    expected = [
        ("2024-03-04", 12, top_ips, (("/", 6), (None, 6)), statuses),
        ("2024-03-05", 0, (), (), ()),
    ]
    assert_same_rows(summary_df, expected)


def test_redaction_masks_ip_addresses_and_tokens(spark):
    cases = {
        ("10.1.2.3", "/?a=1&SID=s3cret&token="): (
            "10.1.2.0",
            "/?a=REDACTED&SID=REDACTED&token=REDACTED",
        ),
        ("2001:db8:e6:14::79", "/?xsid=s3cret&sort=kept"): (
            "2001:db8:e6::",
            "/?xsid=REDACTED&sort=kept",
        ),
        ("2001:db8::1", "/a;sid=s3cret"): ("2001:db8::", "/a;REDACTED"),
        ("::ffff:10.1.2.3", "/sid=kept"): ("REDACTED", "/sid=kept"),
        ("laptop.example", "/"): ("REDACTED", "/"),
    }
    redacted_df = redact_requests(
        parsed(spark, [make_request(ip, url=url) for ip, url in cases])
    )
    assert to_normalized_rows(redacted_df.select("ip", "url")) == list(cases.values())
