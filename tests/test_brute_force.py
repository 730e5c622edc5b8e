"""Test graph, pairwise and search-term analytics against brute-force Python. Session tokens are synthetic."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, permutations
from urllib.parse import unquote_to_bytes

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweir.analytics import products
from logweir.analytics.abuse import linked_clients, similar_clients
from logweir.analytics.content import search_terms
from logweir.analytics.products import co_viewed_products
from logweir.analytics.site_graph import click_depth, page_importance
from logweir.operators import graph, similarity
from logweir.sources.archive import read_table
from tests.builders import make_df, make_log_line, parsed, make_request, text
from tests.comparing import assert_same_rows, to_normalized_rows

SITE_URL = "https://shop.example"

# Covers a hub, a chain, a rank sink cycle, two tied shortest paths, a dangling node and a disconnected component.
LINKS = {
    *[(a, b) for page in range(12) for a, b in permutations(["/", f"/{page}"])],
    *[(f"/{page}", f"/{page + 1}") for page in range(10, 15)],
    *[
        ("/3", "/trap"),
        ("/trap", "/trap2"),
        ("/trap2", "/trap"),
        ("/2", "/é"),
        ("/10", "/é"),
        ("/island", "/isle"),
    ],
}


@pytest.fixture(params=["small plans", "large plans"])
def either_plan(request):
    if request.param == "large plans":
        request.getfixturevalue("large_scale_plans")


@pytest.fixture
def clicks(spark):
    click_lines = [
        make_log_line(f"{SITE_URL}{source}?from", url=f"{target}?to")
        for source, target in LINKS
    ]
    ignored_lines = [
        make_log_line(f"{SITE_URL}/", url="/static/a"),
        make_log_line(f"{SITE_URL}/x", url="/x"),
        make_log_line(SITE_URL, url="/y"),
        make_log_line(),
        "junk",
    ]
    return text(spark, click_lines * 2 + ignored_lines)


def spy_on(monkeypatch, module, name: str) -> list[tuple]:
    """Patch a module's function and return a list that records the positional arguments of each call."""
    calls, original = [], getattr(module, name)
    monkeypatch.setattr(
        module,
        name,
        lambda *args, **kwargs: calls.append(args) or original(*args, **kwargs),
    )
    return calls


def get_first_query_param(url: str, name: str) -> str | None:
    params = url.partition("?")[2].split("&")
    return next(
        (
            param.removeprefix(f"{name}=")
            for param in params
            if param.startswith(f"{name}=")
        ),
        None,
    )


def test_page_importance_matches_exact_pagerank(clicks, either_plan):
    pages = sorted({page for link in LINKS for page in link})
    adjacency = np.array(
        [[(source, target) in LINKS for source in pages] for target in pages], float
    )
    out_degrees = adjacency.sum(axis=0)
    transition_matrix = np.where(
        out_degrees > 0, adjacency / np.maximum(out_degrees, 1), 1 / len(pages)
    )
    expected_ranks = np.linalg.solve(
        np.eye(len(pages)) - 0.85 * transition_matrix,
        np.full(len(pages), 0.15 / len(pages)),
    )

    actual = sorted(to_normalized_rows(page_importance(clicks, SITE_URL)))
    assert [row[:2] for row in actual] == list(zip(pages, out_degrees))
    assert [row[2] for row in actual] == pytest.approx(expected_ranks, rel=1e-3)
    assert sum(row[2] for row in actual) == pytest.approx(1)


def breadth_first_search(links: set[tuple[str, str]]) -> list[tuple]:
    visited, frontier, depth = {"/": (0, None)}, {"/"}, 0
    while frontier:
        depth += 1
        frontier_links = sorted(
            (link for link in links if link[0] in frontier and link[1] not in visited),
            reverse=True,
        )
        visited |= {target: (depth, source) for source, target in frontier_links}
        frontier = {target for _, target in frontier_links}
    return [
        (page, *visited.get(page, (None, None)))
        for page in {page for link in links for page in link}
    ]


def test_click_depth_matches_breadth_first_search(clicks, either_plan):
    assert_same_rows(click_depth(clicks, SITE_URL), breadth_first_search(LINKS))


def test_long_page_chain_needs_few_materializations(spark, monkeypatch):
    rng = random.Random(1)
    write_calls = [
        spy_on(monkeypatch, graph, name) for name in ("stored", "stored_with")
    ]
    links = {("/", "/0")} | {
        link
        for page in range(500)
        for link in permutations([f"/{page}", f"/{page + 1}"])
    }
    links |= {
        (f"/{page}", f"/{page + rng.choice([-7, 2, 3])}")
        for page in rng.sample(range(10, 490), 12)
    }
    depths_df = graph.shortest_path_depths(
        make_df(spark, "source string, target string", list(links)), "/"
    )
    assert_same_rows(depths_df, breadth_first_search(links))
    assert sum(map(len, write_calls)) < 50


def test_all_pages_are_unreachable_without_home_page(spark):
    depths_df = click_depth(
        text(spark, [make_log_line(f"{SITE_URL}/a", url="/b")]), SITE_URL
    )
    assert_same_rows(depths_df, [("/a", None, None), ("/b", None, None)])


def test_linked_clients_match_connected_components(spark, either_plan):
    chained_requests = [
        make_request(f"c{n}", url=f"/?sid=t{n + step}")
        for n in range(25)
        for step in (0, 1)
    ]
    shared_token_requests = [
        make_request(f"s{n}", url="/?x=1&sid=shared") for n in range(25)
    ]
    edge_case_urls = [
        "/?sid=&sid=t1",
        "/?SID=t1",
        "/?xsid=t1",
        "/a?b?sid=t1",
        "/?sid=alone&sid=t1",
        "/?sid=é",
        "/é?sid=é",
    ]
    requests = (
        chained_requests * 2
        + shared_token_requests
        + [make_request(f"o{n}", url=url) for n, url in enumerate(edge_case_urls)]
    )

    ips_by_token = defaultdict(set)
    for ip, _, _, url, *_ in requests:
        if token := get_first_query_param(url, "sid"):
            ips_by_token[token].add(ip)
    components = []
    for ips in ips_by_token.values():
        merged = ips.union(*[component for component in components if component & ips])
        components = [component for component in components if not component & ips] + [
            merged
        ]
    expected = [
        (ip, min(component), len(component))
        for component in components
        for ip in component
    ]
    assert_same_rows(linked_clients(parsed(spark, requests)), expected)


def test_similar_clients_match_all_pairs_jaccard(spark, either_plan):
    rng = random.Random(1)
    paths = {
        "small": set(range(9)),
        "small too": set(range(9)),
        "edge": set(range(12)),
        "édge": set(range(15)),
    }
    for cluster, size in enumerate((10, 14, 40, 150)):
        for member in range(12):
            changes = set(rng.sample(range(2 * size), rng.randrange(size // 4)))
            paths[f"{cluster}.{member}"] = set(range(size)) ^ changes
    requests = [
        make_request(ip, url=f"/{path}{query}")
        for ip in paths
        for path in paths[ip]
        for query in ("", "?again")
    ]

    pairs = combinations(sorted(ip for ip in paths if len(paths[ip]) >= 10), 2)
    overlaps = {
        (a, b): (len(paths[a] & paths[b]), len(paths[a] | paths[b])) for a, b in pairs
    }
    expected = {
        pair: (intersection, intersection / union)
        for pair, (intersection, union) in overlaps.items()
        if intersection / union >= 0.8
    }
    actual = similar_clients(parsed(spark, requests)).collect()
    assert len(actual) == len(expected) > 50
    assert {row[:2]: row[2:] for row in actual} == expected


def test_oversized_lsh_bucket_avoids_all_pairs_comparison(spark, monkeypatch):
    rng, pair_counts = random.Random(2), []
    paths = {f"{n:04}": frozenset(rng.sample(range(22), 11)) for n in range(2500)}
    # Force all path sets into one MinHash bucket to simulate the collisions seen with millions of sets.
    original_signatures = similarity._signatures
    monkeypatch.setattr(
        similarity,
        "_signatures",
        lambda df: original_signatures(df).withColumn("bands", F.lit([2**40])),
    )

    def candidates_spy(buckets_df, original=similarity._candidates):
        pair_counts.append(
            buckets_df.groupBy("bucket")
            .count()
            .selectExpr("sum(count * (count - 1) / 2)")
            .first()[0]
        )
        return original(buckets_df)

    monkeypatch.setattr(similarity, "_candidates", candidates_spy)
    actual_df = similar_clients(
        parsed(
            spark,
            [make_request(ip, url=f"/{path}") for ip in paths for path in paths[ip]],
        )
    )
    expected = {
        (a, b) for a, b in combinations(paths, 2) if len(paths[a] & paths[b]) >= 10
    }
    assert {row[:2] for row in actual_df.collect()} == expected and len(expected) > 100
    assert pair_counts[0] < len(paths) ** 2 / 2 / 3


def top_co_views(views: dict[str, list[tuple[str, int]]]) -> list[tuple]:
    visitor_counts = Counter()
    co_views_by_product = defaultdict(list)
    for visitor_views in views.values():
        visitor_counts.update(
            {
                (a, b)
                for (a, time_a), (b, time_b) in permutations(visitor_views, 2)
                if a != b and abs(time_a - time_b) <= 300
            }
        )
    for (product, other_product), count in visitor_counts.items():
        co_views_by_product[product].append((-count, other_product))
    return [
        (product, rank, other_product, -negated_count)
        for product, co_views in co_views_by_product.items()
        for rank, (negated_count, other_product) in enumerate(
            sorted(co_views)[:10], start=1
        )
    ]


def run_co_viewed_products(spark, views: dict[str, list[tuple[str, int]]]):
    requests = [
        make_request(ip, second, f"/product/{product}/x")
        for ip in views
        for product, second in views[ip]
    ]
    return co_viewed_products(parsed(spark, requests))


def test_co_viewed_products_are_exact_with_high_volume_visitors(spark, either_plan):
    rng = random.Random(1)
    view_counts = {"gateway": 500, "proxy": 120} | {f"person {n}": 6 for n in range(40)}
    views = {
        ip: [
            (str(int(rng.expovariate(1 / 25))), rng.randrange(0, count * 40 + 600, 20))
            for _ in range(count)
        ]
        for ip, count in view_counts.items()
    }
    assert_same_rows(run_co_viewed_products(spark, views), top_co_views(views))


@pytest.mark.parametrize("gateways", [2, 10])
def test_co_viewed_products_are_exact_when_high_volume_visitors_partially_overlap(
    spark, gateways
):
    rng = random.Random(gateways)
    view_counts = {f"gateway {n}": 450 for n in range(gateways)} | {
        f"person {n}": 8 for n in range(60)
    }
    views = {
        ip: [(str(rng.randrange(900)), rng.randrange(900)) for _ in range(n)]
        for ip, n in view_counts.items()
    }
    assert_same_rows(run_co_viewed_products(spark, views), top_co_views(views))


def test_pair_count_is_linear_in_views_for_high_volume_visitors(spark, monkeypatch):
    calls = spy_on(monkeypatch, products, "_counted")
    views = {
        f"gateway {n}": [(str(product), 0) for product in range(4000)] for n in range(3)
    }
    assert to_normalized_rows(
        run_co_viewed_products(spark, views).groupBy("visitors").count()
    ) == [(3, 40_000)]
    assert sum(pairs_df.count() for (pairs_df,) in calls) <= 20 * 12_000


def extract_search_term(url: str) -> str:
    encoded = get_first_query_param(url, "q") if url.startswith("/search?") else None
    if not encoded or re.search("%(?![0-9A-Fa-f]{2})", encoded):
        return ""
    try:
        decoded = unquote_to_bytes(encoded.replace("+", " ")).decode()
    except UnicodeDecodeError:
        return ""
    return re.sub(" +", " ", decoded.lower()).strip(" ")


def test_search_terms_match_python_url_decoding(spark, odd_archive, sample_archive):
    for archive in (odd_archive, sample_archive):
        requests_df, ips_by_term = read_table(
            spark, archive, "parsed_requests"
        ), defaultdict(list)
        for ip, url in to_normalized_rows(requests_df.select("ip", "url")):
            ips_by_term[extract_search_term(url)].append(ip)
        expected = [
            (term, len(ips), len(set(ips))) for term, ips in ips_by_term.items() if term
        ]
        assert_same_rows(search_terms(requests_df), expected)
