"""Column expressions for HTTP status codes, response sizes and response times."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.functions import ColumnOrName
from logweir.functions.text import is_full_match


def response_bytes(size: ColumnOrName = "size") -> Column:
    """Parse a response size of 1 to 12 digits. Return null for `-` and malformed values."""
    return F.when(is_full_match(size, r"\d{1,12}"), F.call_function("bigint", size))


def response_milliseconds(trailing_fields: ColumnOrName) -> Column:
    """Convert the first `rt=` field after the user agent to milliseconds.

    Return null unless the value is in seconds with three decimals.
    """
    seconds = F.regexp_extract(trailing_fields, "(?<![^ ])rt=([^ ]*)", 1)
    return F.when(
        is_full_match(seconds, r"\d{1,6}\.\d{3}"),
        F.replace(seconds, F.lit(".")).cast("bigint"),
    )


def is_client_error(status_col: str = "status_code") -> Column:
    return F.col(status_col).startswith("4")


def is_server_error(status_col: str = "status_code") -> Column:
    return F.col(status_col).startswith("5")


def status_class(status_col: str = "status_code") -> Column:
    """Return the status class (`2xx`, `4xx`, etc.) from the first character of the status code."""
    return F.concat(F.substring(status_col, 1, 1), F.lit("xx"))
