"""Column expressions for client IP addresses and user agents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.functions import ColumnOrName
from logweir.functions.text import ascii_lower, empty_as_null, is_full_match

# Four groups of one to three digits. Checks the format only, so 999.1.1.1 matches.
IPV4_LOOSE_PATTERN = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}"

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
IPV4_STRICT_PATTERN = rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"


def has_ipv4_shape(ip: ColumnOrName) -> Column:
    return is_full_match(ip, IPV4_LOOSE_PATTERN)


def ipv4_number(ip: ColumnOrName) -> Column:
    """Convert an IPv4 address to an integer, parsing octets as decimal. Return null for invalid addresses."""
    octets = F.split(ip, r"\.").cast("array<bigint>")
    ip_number = F.aggregate(
        octets, F.lit(0).cast("bigint"), lambda acc, octet: acc * 256 + octet
    )
    return F.when(is_full_match(ip, IPV4_STRICT_PATTERN), ip_number)


def is_declared_bot(user_agent: ColumnOrName) -> Column:
    """Check whether the user agent contains `bot`, `crawl` or `spider`, ignoring ASCII case."""
    agent = F.lower(user_agent)
    return agent.contains("bot") | agent.contains("crawl") | agent.contains("spider")


def claimed_domain(user_agent: ColumnOrName) -> Column:
    """Extract the domain of the `+http://...` contact URL in a crawler's user agent, or null if absent."""
    return ascii_lower(
        empty_as_null(F.regexp_extract(user_agent, r"\+(?i)https?://([a-z0-9.-]*)", 1))
    )


def classify_device(user_agent: ColumnOrName) -> Column:
    """Classify a user agent as `tablet`, `mobile`, `desktop` or `other`, ignoring ASCII case."""
    agent = ascii_lower(user_agent)
    device = F.when(agent.contains("tablet") | agent.contains("ipad"), "tablet").when(
        agent.contains("mobi"), "mobile"
    )
    return device.when(agent.startswith("mozilla/"), "desktop").otherwise("other")


def parse_browser(user_agent: ColumnOrName) -> tuple[Column, Column]:
    """Return the browser name and major version from the last non-generic `Name/1.2` product token, or nulls."""
    product_pattern = r"(?s)\A(?:.* )?(?!Safari/|Mobile/)([A-Za-z-]+)/(\d+)"
    name, major_version = (
        empty_as_null(F.regexp_extract(user_agent, product_pattern, group))
        for group in (1, 2)
    )
    return F.when(name == "Version", "Safari").otherwise(name), major_version
