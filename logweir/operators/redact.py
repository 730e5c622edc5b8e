"""Redaction of request data that should not be shared outside the team: full IP addresses and secrets in URLs."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.clients import has_ipv4_shape
from logweir.functions.text import is_full_match
from logweir.functions.urls import url_path, url_query

# Query parameters that only affect page display. Any other could be used to impersonate or identify the visitor.
ALLOWED_QUERY_PARAMS = ("page", "sort", "order", "lang", "v")
REDACTED = "REDACTED"

_IPV6_NETWORK = r"\A((?:[0-9A-Fa-f]{1,4}:){1,3})[0-9A-Fa-f.]*:[0-9A-Fa-f:.]*\z"


def redact_requests(
    requests: DataFrame, harmless: Sequence[str] = ALLOWED_QUERY_PARAMS
) -> DataFrame:
    """Mask each `ip` to its network prefix and redact URL parameter values that are not allowlisted.

    IPv4 addresses keep 24 bits and IPv6 addresses at most 48. Any other `ip` is fully redacted. A query parameter keeps
    its name, but keeps its value only if the name is in the `harmless` allowlist and the value is a short token.
    Matrix parameters (after `;` in a path segment) and fragments (after `#`) are also redacted.
    """
    masked_ip = (
        F.when(
            has_ipv4_shape("ip"), F.concat(F.substring_index("ip", ".", 3), F.lit(".0"))
        )
        .when(
            F.col("ip").rlike(_IPV6_NETWORK),
            F.regexp_replace("ip", _IPV6_NETWORK, "$1:"),
        )
        .otherwise(REDACTED)
    )
    allowed_pattern = rf"|(?:{'|'.join(map(re.escape, harmless))})=[\w.-]{{0,20}}"

    def redact_parameter(parameter: Column) -> Column:
        name = F.regexp_extract(parameter, r"\A[\w.-]{1,30}=", 0)
        return F.when(is_full_match(parameter, allowed_pattern), parameter).otherwise(
            F.concat(name, F.lit(REDACTED))
        )

    path = F.regexp_replace(url_path("url"), r"(?s)(;)[^/#]*|(#).*", f"$1$2{REDACTED}")
    query = F.array_join(
        F.transform(F.split(url_query("url"), "&"), redact_parameter), "&"
    )
    return requests.withColumns(
        {"ip": masked_ip, "url": F.coalesce(F.concat(path, F.lit("?"), query), path)}
    )
