"""Test the skew-resistant operators against simple reference implementations."""

import math
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from logweir.operators.joins import null_safe_anti_join, salted_join, with_salt
from logweir.operators.quantiles import nearest_rank, get_values_at_ranks
from logweir.operators.timeline import running_max, with_adjacent_events
from tests.builders import make_df
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    left_df = make_df(
        spark,
        "key string, n int",
        [("hot", n % 7) for n in range(200)] + [("a", 1), ("b", 2), (None, 3)],
    )
    right_df = make_df(
        spark,
        "key string, name string",
        [("hot", "x"), ("hot", "x"), ("a", None), (None, "y"), ("c", "z")],
    )
    assert_same_rows(
        salted_join(left_df, right_df, ["key"], how, rows_per_piece=10),
        left_df.join(right_df, "key", how),
    )


def test_only_hot_keys_are_salted(spark, monkeypatch):
    monkeypatch.setattr("logweir.operators.joins.ROWS_PER_PIECE", 100)
    df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") < 1000, -1).otherwise(F.col("id"))
    )
    rows_per_salt = dict(with_salt(df, ["key"]).groupBy("salt").count().collect())
    assert rows_per_salt.pop(None) == 2000
    assert len(rows_per_salt) == 10 and max(rows_per_salt.values()) < 150


def test_all_hot_keys_are_salted_when_they_exceed_lookup_size(spark, monkeypatch):
    monkeypatch.setattr("logweir.operators.joins.ROWS_PER_PIECE", 10)
    monkeypatch.setattr("logweir.operators.joins._LISTED_HASH_BITS", 2)
    df = spark.range(5000).withColumn("key", F.col("id") % 50)
    salts_per_key = (
        with_salt(df, ["key"]).groupBy("key").agg(F.count_distinct("salt")).collect()
    )
    assert min(count for _, count in salts_per_key) > 5
    assert salted_join(df, spark.range(500).toDF("key"), ["key"]).count() == 5000


def test_null_safe_anti_join_treats_null_keys_as_equal(spark):
    df, existing_df = (
        make_df(spark, "a int, b int", keys)
        for keys in ([(1, None), (1, 2), (None, None)], [(1, None)])
    )
    assert_same_rows(
        null_safe_anti_join(df, existing_df, ["a", "b"]), [(1, 2), (None, None)]
    )


def test_percentiles_are_exact_across_buckets(spark):
    rng = random.Random(1)
    percentiles = (1, 50, 95, 100)
    groups = {
        size: [rng.randrange(2 ** rng.randrange(1, 40)) for _ in range(size)]
        for size in (1, 2, 20, 333)
    }
    counts = Counter(
        (group, value) for group, values in groups.items() for value in [*values, None]
    )
    histogram_df = make_df(
        spark,
        "group int, value long, weight long",
        [(*key, weight) for key, weight in counts.items()],
    )
    actual_df = get_values_at_ranks(
        histogram_df,
        ["group"],
        "value",
        "weight",
        **{f"p{p}": nearest_rank(p) for p in percentiles},
    )
    expected = [
        (n, *[sorted(values)[math.ceil(n * p / 100) - 1] for p in percentiles])
        for n, values in groups.items()
    ]
    assert_same_rows(actual_df, expected)


def test_adjacent_events_are_found_across_time_slices(spark):
    rng, expected = random.Random(1), []
    for key, count in (("a", 1), ("b", 8), ("c", 300)):
        events = sorted(
            {(rng.randrange(-200, 200), rng.choice("xy")) for _ in range(count)}
        )
        expected += [
            (key, *event, *adjacent)
            for event, *adjacent in zip(events, [None, *events], [*events[1:], None])
        ]
    df = make_df(
        spark, "key string, second long, detail string", [row[:3] for row in expected]
    )
    assert_same_rows(
        with_adjacent_events(df, ["key"], ["detail"], slice_seconds=10), expected
    )


def test_running_max_propagates_across_all_block_levels(spark):
    rng, expected = random.Random(1), []
    for key in "ab":
        positions = sorted(
            {
                rng.randrange(-(2**bits), 2**bits)
                for bits in (4, 20, 42, 63)
                for _ in range(40)
            }
        )
        values = [index + rng.randrange(50) for index in range(len(positions))]
        expected += [
            (key, *row) for row in zip(positions, values, accumulate(values, max))
        ]
    df = make_df(
        spark, "key string, position long, value long", [row[:3] for row in expected]
    )
    assert_same_rows(running_max(df, ["key"], "position", "value", "so_far"), expected)
