"""Column expressions for request URLs and referrers. Values are not decoded or case-folded unless noted."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.functions import ColumnOrName
from logweir.functions.text import ascii_lower, empty_as_null


def url_path(url: ColumnOrName) -> Column:
    """Return the part of the URL before the first `?`."""
    return F.substring_index(url, "?", 1)


def url_query(url: ColumnOrName) -> Column:
    """Return the possibly empty query string after the first `?`, or null if there is no `?`."""
    separator_pos = F.instr(url, "?")
    return F.when(separator_pos > 0, F.substr(url, separator_pos + 1))


def query_parameter(url: ColumnOrName, name: str) -> Column:
    """Return the raw value of the first query parameter called `name`, or null if missing or empty."""
    return empty_as_null(
        F.regexp_extract(url_query(url), rf"(?:\A|&){re.escape(name)}=([^&]*)", 1)
    )


def form_decoded(value: Column) -> Column:
    """URL-decode a form value (`+` and `%XX`) once. Return null for malformed escapes or invalid UTF-8."""
    has_malformed_escape = value.rlike("%(?![0-9A-Fa-f]{2})")
    # The decoder emits U+FFFD for invalid bytes, so mask existing U+FFFD characters to detect them.
    masked = F.regexp_replace(value, "(?i)%EF%BF%BD|\ufffd", "_")
    has_invalid_utf8 = F.try_url_decode(masked).contains("\ufffd")
    return F.when(~has_malformed_escape & ~has_invalid_utf8, F.try_url_decode(value))


def url_kind(url: Column) -> Column:
    """Classify a URL as `api`, `asset` or `page` by its path prefix."""
    is_asset = url.startswith("/static/") | url.startswith("/image/")
    return (
        F.when(url.startswith("/api/"), "api").when(is_asset, "asset").otherwise("page")
    )


def endpoint(url: ColumnOrName) -> Column:
    """Normalize the URL path by replacing its first all-digit segment and everything after it with `{id}`."""
    return F.regexp_replace(url_path(url), r"(?s)(?<![^/])\d++(?:/.*)?\z", "{id}")


def normalize_referrer(referrer: Column) -> Column:
    """Return the referrer, or null if it is empty or `-`."""
    return F.when(~referrer.isin("", "-"), referrer)


def referrer_source(referrer: Column) -> Column:
    """Return the referrer's host without `www.`, `(direct)` for no referrer, or `(other)` if not an HTTP(S) URL."""
    host = F.regexp_extract(referrer, r"(?i)\Ahttps?://(?:www\.)?([^/:?#]*)", 1)
    site = F.coalesce(ascii_lower(empty_as_null(host)), F.lit("(other)"))
    return F.when(normalize_referrer(referrer).isNull(), "(direct)").otherwise(site)
