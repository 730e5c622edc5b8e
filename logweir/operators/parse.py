"""The parse stage: extract request fields from lines in the combined log format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.responses import response_bytes, response_milliseconds
from logweir.functions.text import strip_invalid_utf8
from logweir.functions.times import (
    extract_date_token,
    epoch_second,
    utc_date,
    written_day,
)
from logweir.functions.urls import normalize_referrer, url_path, url_query
from logweir.operators.reuse import with_column_no_pushdown
from logweir.schemas import REQUEST_FIELDS

# Regex for a well-formed combined log line, and its capture group names. Text after the match is ignored.
# Quantifiers are possessive wherever a field cannot contain its delimiter, which halves the matching time.
LINE_PATTERN = r'^(\S++) \S++ \S++ \[([\w:/]++\s[+\-]\d{4})\] "(\S++) (\S++) (\S+)" (\d{3}) (\S++) "([^"]*+)" "([^"]*+)"'
LINE_FIELDS = (
    "ip",
    "timestamp",
    "method",
    "url",
    "protocol",
    "status_code",
    "size",
    "referrer",
    "user_agent",
)

# The text after the match, where newer log formats append extra fields. If selected, it must be the last field.
TRAILER = "trailer"


def parse_access_log(
    lines: DataFrame, fields: Sequence[str] = REQUEST_FIELDS
) -> DataFrame:
    """Replace `value` with the selected `LINE_FIELDS` as raw strings. Malformed lines yield empty strings.

    The regex runs once per line, not once per field: the match is replaced with the selected groups,
    each terminated by a newline (which no line contains), and the result is split on newlines.
    """
    replacement = "".join(
        f"${LINE_FIELDS.index(name) + 1}\n" for name in fields if name != TRAILER
    )
    tokenized = with_column_no_pushdown(
        lines,
        "value",
        F.split(F.regexp_replace("value", LINE_PATTERN, replacement), "\n"),
    )
    is_match = F.size("value") > replacement.count("\n")
    return tokenized.select(
        *[
            F.when(is_match, F.col("value")[index]).otherwise("").alias(name)
            for index, name in enumerate(fields)
        ],
        *[name for name in lines.columns if name != "value"],
    )


def filter_parsed_lines(parsed: DataFrame) -> DataFrame:
    """Drop malformed lines from the output of `parse_access_log`."""
    return parsed.filter(F.col("ip") != "")


def parse_requests(
    lines: DataFrame, fields: Sequence[str] = REQUEST_FIELDS
) -> DataFrame:
    """Return one parsed row per well-formed line. `fields` must include `ip`."""
    return filter_parsed_lines(parse_access_log(lines, fields))


def parse_timed_requests(
    lines: DataFrame, fields: Sequence[str] = REQUEST_FIELDS
) -> DataFrame:
    """Run `parse_requests` and add `response_ms`, which is null if the response time is missing or invalid."""
    requests = parse_requests(lines, [*fields, TRAILER])
    return with_column_no_pushdown(
        requests, "response_ms", response_milliseconds(TRAILER)
    ).drop(TRAILER)


def parse_typed_requests(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines into typed columns, including protocol and referrer. Invalid times and sizes become null."""
    requests = parse_requests(lines, LINE_FIELDS).withColumn(
        "second", epoch_second("timestamp")
    )
    return requests.select(
        "ip",
        F.timestamp_seconds("second").alias("requested_at"),
        "method",
        url_path("url").alias("path"),
        url_query("url").alias("query"),
        "protocol",
        F.col("status_code").cast("int").alias("status"),
        response_bytes().alias("bytes"),
        normalize_referrer(F.col("referrer")).alias("referrer"),
        "user_agent",
        utc_date(F.col("second")).alias("utc_date"),
    )


def find_bad_lines(raw_lines: DataFrame) -> DataFrame:
    """Return the raw lines that the split or parse stage would drop, with their columns unchanged.

    Adds `line` (the text with invalid UTF-8 removed), `had_bad_bytes`, and `reason` (the first
    that applies of `no_date`, `bad_date` and `malformed`).
    """
    sanitized = with_column_no_pushdown(
        raw_lines, "line", strip_invalid_utf8(F.col("value"))
    )
    date_error = F.when(extract_date_token("line").isNull(), "no_date").otherwise(
        "bad_date"
    )
    reason = F.when(written_day("line").isNull(), date_error).when(
        ~F.col("line").rlike(LINE_PATTERN), "malformed"
    )
    return (
        sanitized.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .withColumn("had_bad_bytes", F.octet_length("line") < F.octet_length("value"))
    )
