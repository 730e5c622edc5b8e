import random

from logweir.llm.license_notices import NOTICES
from logweir.llm.licenses import ROWS_PER_BAND, bands_needed, find_licenses
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    tokenize_alphanumeric,
    generate_text,
)


def trigrams(text: str) -> set[tuple]:
    words = tokenize_alphanumeric(text)
    return set(zip(words, words[1:], words[2:]))


def test_detects_each_notice_exactly_once_at_any_offset(spark):
    rng, rows, expected = random.Random(1), [], []
    for name, notices in NOTICES.items():
        for notice in notices:
            for offset in (0, 1, rng.randint(2, 200)):
                expected.append(
                    (
                        len(rows),
                        name,
                        1.0,
                        offset,
                        offset + len(tokenize_alphanumeric(notice)),
                    )
                )
                rows.append(
                    (
                        len(rows),
                        f"{generate_text(rng, offset)}\n# {notice.upper()}\n{generate_text(rng, rng.randint(0, 50))}",
                    )
                )
    assert_same_rows(
        find_licenses(make_documents_df(spark, rows + make_edge_case_rows())).drop(
            "passage"
        ),
        expected,
    )


def test_edited_notices_match_iff_containment_meets_threshold(spark):
    rng = random.Random(2)
    notices = {
        f"made-up-{size}": [generate_text(rng, size, "south")]
        for size in (20, 45, 110, 400)
    }
    rows, expected = [], []
    for doc_id in range(200):
        name, (notice,) = rng.choice(list(notices.items()))
        edited_notice = apply_random_edits(
            rng, notice, rng.randint(0, len(notice) // 45)
        )
        text = f"{generate_text(rng, rng.randint(0, 600))} {edited_notice} {generate_text(rng, 99)}"
        containment = len(trigrams(notice) & trigrams(text)) / len(trigrams(notice))
        rows.append((doc_id, text))
        expected += [(doc_id, name, float(f"{containment:.12g}"))] * (
            containment >= 0.8
        )
    assert 80 < len(expected) < 180
    matches_df = find_licenses(make_documents_df(spark, rows), notices)
    assert_same_rows(matches_df.select("doc_id", "license", "containment"), expected)


def test_handles_multiple_notices_duplicate_rows_and_notice_at_end_of_long_text(spark):
    text = f"All rights reserved. {dict(make_edge_case_rows())[9004]} Released under the MIT license"
    matches_df = find_licenses(
        make_documents_df(
            spark,
            [(1, text), (1, text), (None, "all rights reserved"), (2, "all rights")],
        )
    )
    reserved = ("LicenseRef-All-Rights-Reserved", "all rights reserved")
    mit = ("MIT", "released under the mit license")
    expected = [(1, *reserved), (1, *mit)] * 2 + [(None, *reserved)]
    assert_same_rows(matches_df.select("doc_id", "license", "passage"), expected)


def test_lsh_band_count_bounds_false_negative_probability():
    min_jaccard = 8 / (32 + 2)
    num_bands = bands_needed(
        template_size=10, window=32, min_containment=0.8, miss_chance=1e-4
    )
    assert (
        (1 - min_jaccard**ROWS_PER_BAND) ** num_bands
        <= 1e-4
        < (1 - min_jaccard**ROWS_PER_BAND) ** (num_bands - 1)
    )
