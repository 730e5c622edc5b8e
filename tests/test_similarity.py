"""Test the shuffle size of set similarity search with auto-broadcast disabled. All owners and paths are synthetic."""

from itertools import combinations

import pytest

from logweir.operators import similarity
from tests.builders import make_df


def get_shuffle_bytes(plan) -> int:
    """Return the total uncompressed shuffle bytes of an executed plan."""
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan":
        return get_shuffle_bytes(plan.executedPlan())
    if node_name.endswith("QueryStage"):
        return get_shuffle_bytes(plan.plan())
    node_bytes = (
        plan.metrics().apply("dataSize").value() if node_name == "Exchange" else 0
    )
    return node_bytes + sum(
        get_shuffle_bytes(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def brute_force_similar_pairs(sets: dict[str, set[str]]) -> list[tuple]:
    overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]
    return [
        (a, b, intersection, intersection / union)
        for a, b, intersection, union in overlaps
        if intersection / union >= 0.8
    ]


@pytest.fixture
def bytes_to_pair(spark, monkeypatch):
    """Yield a function that finds similar sets, checks them against brute force and returns the shuffle bytes."""
    shuffle_sizes = []

    def with_shuffle_metrics(materialize_fn):
        def wrapper(df, *args):
            df.collect()
            shuffle_sizes.append(
                get_shuffle_bytes(df._jdf.queryExecution().executedPlan())
            )
            return materialize_fn(df, *args)

        return wrapper

    def measure_shuffle_bytes(sets: dict[str, set[str]]) -> int:
        shuffle_sizes.clear()
        df = make_df(
            spark,
            "owner string, item string",
            [(owner, item) for owner in sets for item in sets[owner]],
        )
        assert sorted(
            similarity.find_similar_sets(df, 10).collect()
        ) == brute_force_similar_pairs(sets)
        return sum(shuffle_sizes)

    for name in ("stored", "stored_with_size"):
        monkeypatch.setattr(
            similarity, name, with_shuffle_metrics(getattr(similarity, name))
        )
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield measure_shuffle_bytes
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", original_threshold)


def make_scraper_paths(num_scrapers: int, num_shared_paths: int) -> dict[str, set[str]]:
    """Map each scraper to the shared paths plus one to six paths unique to it."""
    shared_paths = {f"/product/{i}" for i in range(num_shared_paths)}
    return {
        f"scraper {n}": shared_paths | {f"/own/{n}/{j}" for j in range(1 + n % 6)}
        for n in range(num_scrapers)
    }


def test_paths_are_not_shuffled_once_per_pair(bytes_to_pair):
    # The sets span several blocks, with sizes both above and below the slicing threshold.
    assert bytes_to_pair(make_scraper_paths(140, 253)) < 3 * bytes_to_pair(
        make_scraper_paths(70, 253)
    )


def test_skewed_bucket_does_not_shuffle_paths_of_unrelated_sets(
    bytes_to_pair, monkeypatch
):
    sets = make_scraper_paths(6, 100) | {
        f"visitor {n}": {f"/page/{n}/{page}" for page in range(400)} for n in range(100)
    }
    baseline_bytes = bytes_to_pair(sets)
    monkeypatch.setattr(similarity, "CROWDED_BUCKET", 2)
    assert bytes_to_pair(sets) < 1.25 * baseline_bytes
