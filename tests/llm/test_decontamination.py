import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logweir.llm.alignment import align
from logweir.llm.decontamination import drop_contaminated, find_contamination
from tests.builders import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    tokenize_alphanumeric,
    generate_text,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_score(item: list, passage: list) -> int:
    row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        prev_row, row = row, [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if item_word == passage_word else -1),
                    prev_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score = max(best_score, *row)
    return best_score


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 4), min_size=1, max_size=12),
    st.lists(st.integers(1, 4), min_size=1, max_size=25),
)
def test_alignment_matches_smith_waterman_reference(item, passage):
    (score,), (start,), (end,) = align(np.array(item), np.array([[*passage, 0, 0]]))
    assert (
        score
        == reference_score(item, passage)
        == reference_score(item, passage[start:end])
    )


@pytest.mark.parametrize("block_bytes", [8 << 20, 1000])
def test_edited_item_detection_matches_brute_force_alignment(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(
        "logweir.llm.decontamination.BENCHMARK_BLOCK_BYTES", block_bytes
    )
    rng = random.Random(1)
    items = [generate_text(rng, rng.randint(16, 45)) for _ in range(8)]
    leaks = [
        apply_random_edits(rng, rng.choice(items), rng.randint(0, 14))
        .upper()
        .replace(" ", ", ", 2)
        for _ in range(60)
    ]
    texts = [
        f"{generate_text(rng, rng.randint(0, 30))} {leak} {generate_text(rng, rng.randint(0, 30))}"
        for leak in leaks + [""] * 20
    ]
    scores = [
        (
            doc_id,
            item_id,
            reference_score(tokenize_alphanumeric(item), tokenize_alphanumeric(text)),
        )
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    expected = [
        (doc_id, item_id, score)
        for doc_id, item_id, score in scores
        if score >= len(tokenize_alphanumeric(items[item_id]))
    ]
    assert 30 < len(expected) < 60
    matches_df = find_contamination(
        make_documents_df(spark, list(enumerate(texts))),
        make_df(spark, ITEMS_SCHEMA, list(enumerate(items))),
    )
    assert_same_rows(matches_df.select("doc_id", "item_id", "score"), expected)


def test_frequent_item_retains_alignment_seeds(spark):
    rng = random.Random(2)
    item = generate_text(rng, 20)
    rows = [
        (doc_id, f"{generate_text(rng, 10)} {item if doc_id % 3 == 0 else ''}")
        for doc_id in range(900)
    ]
    clean_df = drop_contaminated(
        make_documents_df(spark, rows), make_df(spark, ITEMS_SCHEMA, [(1, item)])
    )
    assert_same_rows(
        clean_df.select("doc_id"), [(doc_id,) for doc_id in range(900) if doc_id % 3]
    )


def test_item_with_frequent_edited_variant_retains_alignment_seeds(spark):
    """Most of the item's n-grams occur once, and the few that the edited form keeps are in a third of all rows."""
    rng = random.Random(3)
    item = generate_text(rng, 40)
    edited_item = " ".join(
        "other" if pos % 5 == 4 else word for pos, word in enumerate(item.split())
    )
    rows = [
        (doc_id, f"{generate_text(rng, 10)} {edited_item if doc_id % 3 == 0 else ''}")
        for doc_id in range(900)
    ]
    matches_df = find_contamination(
        make_documents_df(spark, [*rows, (900, item)]),
        make_df(spark, ITEMS_SCHEMA, [(1, item)]),
    )
    assert_same_rows(
        matches_df.select("doc_id"), [(doc_id,) for doc_id in range(0, 901, 3)]
    )


def test_detects_edited_item_in_thousands_of_near_duplicates(spark):
    # The texts and their edits are synthetic.
    rng = random.Random(5)
    item = generate_text(rng, 40)
    edited_item = " ".join(
        "other" if pos % 5 == 4 else word for pos, word in enumerate(item.split())
    )
    base_text = f"{generate_text(rng, 10)} {edited_item} {generate_text(rng, 10)}"
    rows = [(doc_id, apply_random_edits(rng, base_text, 3)) for doc_id in range(5000)]
    expected = [
        (doc_id, score)
        for doc_id, text in rows
        if (
            score := reference_score(
                tokenize_alphanumeric(item), tokenize_alphanumeric(text)
            )
        )
        >= 40
    ]
    matches_df = find_contamination(
        make_documents_df(spark, rows), make_df(spark, ITEMS_SCHEMA, [(1, item)])
    )
    assert matches_df.count() == len(expected) == 5000
    assert_same_rows(matches_df.select("doc_id", "score"), expected)


def test_phrase_above_score_threshold_matches_regardless_of_frequency(spark):
    rng, phrase = random.Random(4), "as well as"
    rows = [
        (doc_id, f"{generate_text(rng, 5)} {phrase} {generate_text(rng, 5)}")
        for doc_id in range(300)
    ]
    benchmark_df = make_df(spark, ITEMS_SCHEMA, [(1, f"{phrase} four words more here")])
    match_counts = [
        find_contamination(
            make_documents_df(spark, rows[:size]), benchmark_df, 0.4, 3
        ).count()
        for size in (10, 300)
    ]
    assert match_counts == [10, 300]


def test_detects_verbatim_thirteen_word_excerpt(spark):
    # The words and their edits are synthetic.
    item = [f"w{pos}" for pos in range(80)]
    edited_excerpt = [*item[:10], "other", *item[11:21]]
    texts = [
        item[30:43],
        item[30:50],
        item[30:42],
        edited_excerpt,
        [*edited_excerpt, *["other"] * 999, *item[-13:]],
    ]
    docs_df = make_documents_df(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )
    benchmark_df = make_df(spark, ITEMS_SCHEMA, [(1, " ".join(item))])
    assert_same_rows(
        find_contamination(docs_df, benchmark_df).select("doc_id", "score"),
        [(0, 26), (1, 40), (4, 39)],
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df).select("doc_id"), [(2,), (3,)]
    )


def test_detection_does_not_require_consecutive_matching_words(spark):
    # The words and their edits are synthetic.
    item = [f"w{pos}" for pos in range(30)]
    variants = [
        " ".join("other" if pos % 3 == 2 else word for pos, word in enumerate(item)),
        " ".join(f"{word} other" if pos % 2 else word for pos, word in enumerate(item)),
        " other ".join(item),
    ]
    matches_df = find_contamination(
        make_documents_df(spark, list(enumerate(variants))),
        make_df(spark, ITEMS_SCHEMA, [(1, " ".join(item))]),
    )
    expected = [
        (doc_id, reference_score(item, tokenize_alphanumeric(variant)))
        for doc_id, variant in enumerate(variants)
    ]
    assert_same_rows(matches_df.select("doc_id", "score"), expected)


def test_handles_edge_case_documents_and_items(spark):
    long_text_words = dict(make_edge_case_rows())[9004].split()
    suffix = " ".join(long_text_words[-12:])
    long_item = " ".join(long_text_words[:30]) + " unrelated" * 100
    items = [(1, "twice the same row!")] * 2 + [
        (2, suffix),
        (3, long_item),
        (4, None),
        (5, "the least"),
    ]
    docs_df = make_documents_df(spark, make_edge_case_rows())
    benchmark_df = make_df(spark, ITEMS_SCHEMA, items)
    assert_same_rows(
        find_contamination(docs_df, benchmark_df).select(
            "doc_id", "item_id", "start_word", "end_word", "passage"
        ),
        [
            (9006, 1, 0, 4, "twice the same row"),
            (9006, 1, 0, 4, "twice the same row"),
            (9004, 2, 119_988, 120_000, suffix),
            (9004, 3, 0, 30, " ".join(long_text_words[:30])),
        ],
    )
    assert_same_rows(
        drop_contaminated(docs_df, make_df(spark, ITEMS_SCHEMA, [])), docs_df
    )
