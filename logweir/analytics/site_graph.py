"""Graph analysis of the links visitors followed. These functions take log lines because they need the referrer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.urls import url_kind, url_path
from logweir.operators.graph import page_rank, shortest_path_depths
from logweir.operators.parse import parse_requests


def followed_links(lines: DataFrame, origin: str) -> DataFrame:
    """The distinct links from a path of `origin`, such as `https://shop.example`, to another of its pages."""
    internal_requests = parse_requests(lines, ["ip", "url", "referrer"]).filter(
        F.col("referrer").startswith(f"{origin}/")
    )
    links = internal_requests.filter(url_kind(F.col("url")) == "page").select(
        url_path(F.substr("referrer", F.lit(len(origin) + 1))).alias("source"),
        url_path("url").alias("target"),
    )
    return links.filter(F.col("source") != F.col("target")).distinct()


def page_importance(lines: DataFrame, origin: str) -> DataFrame:
    """Return each page's outgoing link count and PageRank score."""
    return page_rank(followed_links(lines, origin)).withColumnRenamed("node", "path")


def click_depth(lines: DataFrame, origin: str, home_path: str = "/") -> DataFrame:
    """Return each page's click depth from the home page and its shortest-path predecessor, or null if unreachable."""
    return shortest_path_depths(
        followed_links(lines, origin), home_path
    ).withColumnRenamed("node", "path")
