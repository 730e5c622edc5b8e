import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from logweir.llm import jaccard_join
from logweir.llm.jaccard_join import (
    choose_size_boundary,
    drop_near_copies,
    find_near_copies,
    find_similar_pairs,
)
from tests.builders import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    spaced,
)


def shingle_set(text: str | None, width: int) -> frozenset:
    words = spaced(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_jaccard_join(
    rows: list[tuple], width: int, threshold_percent: int
) -> list[tuple]:
    sets = [shingle_set(text, width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if (
            overlap
            and 100 * overlap
            >= threshold_percent * (len(sets[a]) + len(sets[b]) - overlap)
            and components[a] is not components[b]
        ):
            components[a] |= components[b]
            for member in components[b]:
                components[member] = components[a]
    member_ids = [
        {rows[member][0] for member in component} - {None} for component in components
    ]
    return [
        (doc_id, len(shingles), min(ids, default=None))
        for (doc_id, _), shingles, ids in zip(rows, sets, member_ids)
    ]


def corpus() -> list[tuple]:
    """Build clusters of repeatedly edited texts on both sides of any threshold, plus many short texts from a tiny vocabulary."""
    rng, texts = random.Random(1), []
    for size in (2, 5, 9, 14, 25, 40, 70, 120, 300):
        cluster = [generate_text(rng, size)]
        for _ in range(24):
            parent = rng.choice(cluster)
            variants = [
                apply_random_edits(rng, parent, rng.randint(0, 2)),
                f"{parent} {generate_text(rng, 1)}",
                parent.upper(),
            ]
            cluster.append(rng.choice(variants))
        texts += cluster
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(150)]
    return list(zip(rng.sample(range(5000), len(texts)), texts)) + make_edge_case_rows()


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize(
    ("width", "percent", "boundary"),
    [(4, 85, None), (5, 80, 0), (3, 80, 1000), (2, 50, 6)],
)
def test_components_match_brute_force_for_any_size_boundary(
    spark, width, percent, boundary
):
    components_df = find_near_copies(
        make_documents_df(spark, corpus()), width, percent / 100, boundary
    )
    assert_same_rows(components_df, brute_force_jaccard_join(corpus(), width, percent))


def chains() -> list[tuple]:
    """Build chains of nine-word texts, each differing from the previous text by one word.

    Each edge is needed to keep its chain connected and is exactly at the similarity threshold.
    """
    rng, texts = random.Random(4), []
    for chain_id in range(80):
        vocabulary = [
            f"f{chain_id}w{word_id}" for word_id in range(rng.randint(12, 24))
        ]
        for _ in range(12):
            removed_pos = rng.randrange(9)
            added_pos = rng.randrange(9, len(vocabulary))
            vocabulary[removed_pos], vocabulary[added_pos] = (
                vocabulary[added_pos],
                vocabulary[removed_pos],
            )
            texts.append(" ".join(vocabulary[:9]))
    return list(zip(rng.sample(range(5000), len(texts)), texts))


def test_chains_with_edges_at_threshold_stay_connected(spark):
    components_df = find_near_copies(
        make_documents_df(spark, chains()), 1, 0.8, boundary=0
    )
    assert_same_rows(components_df, brute_force_jaccard_join(chains(), 1, 80))


@pytest.mark.parametrize(
    ("rows", "width", "boundary"),
    [(corpus, 3, 20), (chains, 1, 0), (list, 5, None)],
    ids=["edits", "chains", "empty"],
)
def test_pairs_and_equivalence_classes_match_brute_force(spark, rows, width, boundary):
    members = [(doc_id, shingle_set(text, width)) for doc_id, text in rows()]
    class_ids = dict.fromkeys(shingles for _, shingles in members if shingles)
    valid_members = [
        (doc_id, shingles)
        for doc_id, shingles in members
        if shingles and doc_id is not None
    ]
    class_ids |= {
        shingles: doc_id for doc_id, shingles in sorted(valid_members, reverse=True)
    }
    overlaps = ((a, b, len(a & b)) for a, b in combinations(class_ids, 2))
    similarities = (
        (a, b, Fraction(overlap, len(a) + len(b) - overlap))
        for a, b, overlap in overlaps
        if overlap
    )
    expected_edges = [
        (*sorted([class_ids[a], class_ids[b]]), round(float(jaccard), 12))
        for a, b, jaccard in similarities
        if 5 * jaccard >= 4
    ]

    result = find_similar_pairs(make_documents_df(spark, rows()), width, 0.8, boundary)
    assert_same_rows(
        result.members,
        [
            (doc_id, len(shingles), class_ids.get(shingles, doc_id))
            for doc_id, shingles in members
        ],
    )
    assert_same_rows(result.links, expected_edges)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{pos}" for pos in range(120)]
    spans = {1: words[:20], 2: words[:17], 3: words[20:], 4: words[36:]}
    components_df = find_near_copies(
        make_documents_df(
            spark, [(doc_id, " ".join(span)) for doc_id, span in spans.items()]
        ),
        1,
        0.85,
    )
    assert_same_rows(components_df, [(1, 20, 1), (2, 17, 1), (3, 100, 3), (4, 84, 4)])


def test_pair_matches_when_its_posting_lists_start_with_different_components(spark):
    """The last two texts co-occur only in the posting lists of x and y, where each has a more similar candidate."""
    rows = [
        (doc_id, f"{prefix} c1 c2 c3 c4 c5 c6")
        for doc_id, prefix in enumerate(["a x", "b y", "a x y", "b x y"])
    ]
    components_df = find_near_copies(
        make_documents_df(spark, rows, partitions=1), 1, 0.8, boundary=0
    )
    assert_same_rows(components_df, [(0, 8, 0), (1, 8, 0), (2, 9, 0), (3, 9, 0)])


@pytest.fixture
def tried(monkeypatch) -> list[int]:
    """Record the number of candidate pairs in each verification call."""
    counts = []
    original_verify = jaccard_join._verified

    def count_and_verify(pairs_df, *args):
        counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    return counts


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, tried):
    rng = random.Random(2)
    base_text = generate_text(rng, 300)
    rows = [
        (doc_id, apply_random_edits(rng, base_text, rng.randint(1, 2)))
        for doc_id in range(1000)
    ]
    assert {
        row.component_id
        for row in find_near_copies(make_documents_df(spark, rows)).collect()
    } == {0}
    assert sum(tried) < 15 * len(rows)


def test_avoids_all_pairs_comparison_when_most_pairs_are_just_below_threshold(
    spark, tried
):
    """Two texts match only if their unique words are within three positions of each other."""
    words = [f"w{pos}" for pos in range(100)]
    rows = [
        (n, " ".join([*words[: 3 + n % 94], f"own{n}", *words[4 + n % 94 :]]))
        for n in range(3000)
    ]
    assert {
        row.component_id
        for row in find_near_copies(make_documents_df(spark, rows), 4, 0.85).collect()
    } == {0}
    assert sum(tried) < 60 * len(rows)


def test_size_boundary_includes_only_small_sets_of_frequent_shingles(spark):
    def make_row(size: int, rank: int) -> tuple:
        return (
            size,
            (np.arange(size, dtype=np.uint64) | np.uint64(rank << 56)).tobytes(),
        )

    def compute_boundary(rows: list[tuple]) -> int:
        return choose_size_boundary(
            make_df(spark, "size long, elements binary", rows), Fraction(4, 5)
        )

    assert compute_boundary([make_row(30, 60), make_row(5000, 60)]) == 30
    assert compute_boundary([make_row(30, 6), make_row(5000, 6)]) == 0


def test_dedup_keeps_one_document_per_component_and_preserves_columns(spark):
    text = generate_text(random.Random(3), 100)
    docs_df = make_documents_df(
        spark,
        [
            (4, text),
            (2, f"{text} more"),
            (2, f"{text} more"),
            (5, None),
            (6, None),
            (None, "x"),
        ],
    )
    deduped_df = drop_near_copies(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(deduped_df.select("doc_id"), [(2,), (5,), (6,), (None,)])
