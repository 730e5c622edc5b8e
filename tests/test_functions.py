"""Test column expressions on boundary values. The malformed text is synthetic."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logweir.functions import clients, numbers, responses, times, urls
from logweir.functions.text import ascii_lower, strip_invalid_utf8
from tests.builders import make_df, text


def to_epoch_seconds(iso_timestamp: str) -> int:
    return int(datetime.fromisoformat(f"{iso_timestamp}+00:00").timestamp())


CASES = {
    times.written_day: {
        "x [05/Mar/2024:01:00:00 +0330]": date(2024, 3, 5),
        "junk [29/Feb/2024 junk [01/Jan/2020": date(2024, 2, 29),
        "[31/Feb/2024 [01/Jan/2020": None,
        "[05/Foo/2024": None,
        "[5/Mar/2024": None,
        "[05/MAR/2024": None,
        "[01/Jan/0000": None,
        "": None,
    },
    times.epoch_second: {
        "05/Mar/2024:01:00:00 +0330": to_epoch_seconds("2024-03-04T21:30:00"),
        "29/Feb/2024:23:59:59 -1800": to_epoch_seconds("2024-03-01T17:59:59"),
        "31/Dec/1969:23:59:59 +0000": -1,
        "29/Feb/2023:10:00:00 +0000": None,
        "05/Mar/2024:24:00:00 +0000": None,
        "05/Mar/2024:10:00:00 +1801": None,
        "05/Mar/2024:10:00:00 +0160": None,
        "05/mar/2024:10:00:00 +0000": None,
        "05/Mar/2024:10:00:00\t+0000": None,
        None: None,
    },
    clients.has_ipv4_shape: {
        "999.1.1.1": True,
        "010.0.0.1": True,
        "1.2.3": False,
        "1.2.3.4\n": False,
        "2001:db8::1": False,
        "١.٢.٣.٤": False,
    },
    clients.ipv4_number: {
        "0.0.1.010": 266,
        "255.255.255.255": 2**32 - 1,
        "256.0.0.1": None,
        "host": None,
    },
    clients.is_declared_bot: {
        "FindBOT/1": True,
        "a-crawler": True,
        "spİder": False,
        "-": False,
        "": False,
    },
    clients.claimed_domain: {
        "x (+HTTPS://Find.Example/a)": "find.example",
        "+http:// +http://b": None,
        "UA": None,
    },
    responses.response_bytes: {
        "007": 7,
        "999999999999": 10**12 - 1,
        "1000000000000": None,
        "-": None,
        "+5": None,
    },
    urls.url_path: {"/a?b?c": "/a", "?": "", "/a": "/a"},
    urls.url_query: {"/a?b?c": "b?c", "/a?": "", "/a": None},
    urls.url_kind: {
        "/api/x": "api",
        "/API/x": "page",
        "/static/a": "asset",
        "/image/1": "asset",
        "/image": "page",
    },
    urls.endpoint: {
        "/product/12/a?x": "/product/{id}",
        "/api/v1/health": "/api/v1/health",
        "/1a/2": "/1a/{id}",
    },
    urls.form_decoded: {
        "a+%C3%a9": "a é",
        "%2541": "%41",
        "%EF%BF%BD": "\ufffd",
        "%C3": None,
        "%+1": None,
        "%": None,
    },
    urls.referrer_source: {
        "HTTP://WWW.Other.Example:80/a": "other.example",
        "https://www.www.x#y": "www.x",
        "https://www.": "(other)",
        "app://home": "(other)",
        "-": "(direct)",
    },
    ascii_lower: {"AÉ\u212a": "aÉ\u212a"},
}

# Valid UTF-8 characters (including a literal U+FFFD), plus lead bytes, continuation bytes and always-invalid bytes.
FRAGMENTS = [b"a", b" ", "é".encode(), "😀".encode(), "\ufffd".encode()] + [
    bytes([value])
    for value in (
        0x80,
        0xA0,
        0xBD,
        0xBF,
        0xC0,
        0xC3,
        0xE0,
        0xED,
        0xEF,
        0xF0,
        0xF4,
        0xFF,
    )
]


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_boundary_values(spark, function):
    actual_df = text(spark, list(CASES[function])).select(
        "value", function(F.col("value"))
    )
    assert dict(actual_df.collect()) == CASES[function]


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map(b"".join), min_size=30))
def test_strip_invalid_utf8_matches_lenient_decoding(spark, lines):
    raw_df = make_df(spark, "value binary", [(line,) for line in lines])
    actual = [
        row[0] for row in raw_df.select(strip_invalid_utf8(F.col("value"))).collect()
    ]
    assert actual == [line.decode(errors="ignore") for line in lines]


def test_rounded_percent_matches_python_float_rounding(spark):
    fractions = [
        (numerator, denominator)
        for denominator in (3, 32, 800, 4000)
        for numerator in range(denominator + 1)
    ]
    rounded_df = make_df(spark, "part long, whole long", fractions).select(
        numbers.rounded_percent("part", "whole")
    )
    assert [row[0] for row in rounded_df.collect()] == [
        round(numerator / denominator * 100, 2) for numerator, denominator in fractions
    ]
