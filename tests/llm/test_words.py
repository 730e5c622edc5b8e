"""Test the array helpers against pure Python reference implementations."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from logweir.llm.arrays import KeyIndex, mix64
from logweir.llm.blocks import Block, build_block_row
from logweir.llm.corpus import slice_texts
from logweir.llm.words import tokenize_normalized, hash_shingles, tokenize_whitespace
from tests.llm.corpora import spaced

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "B", "É", "\x00", " ", "\n", "\x0b", "\x1c", " ", "eightabc", "z" * 31]
)
TEXTS = st.lists(st.lists(TEXT_FRAGMENTS, max_size=14).map("".join), max_size=6)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_match_iff_tokens_match(texts, width):
    words = tokenize_whitespace(pa.array(["sliced off", *texts], pa.string())[1:])
    hashes, offsets = hash_shingles(words.keys, words.bounds, width)
    expected = [
        [
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, bool(tokens)))
        ]
        for tokens in map(spaced, texts)
    ]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    all_shingles = [shingle for doc_shingles in expected for shingle in doc_shingles]
    assert (
        len(set(zip(all_shingles, hashes.tolist())))
        == len(set(all_shingles))
        == len(set(hashes.tolist()))
    )


def test_tokenize_normalized_ignores_case_and_punctuation_in_any_script():
    words = tokenize_normalized(
        pa.array(["“ÉTÉ” — l'été… «Привет», v2.0", "", "漢字。かな"])
    )
    passages = [
        words.passage(start, end) if end > start else ""
        for start, end in pairwise(words.bounds)
    ]
    assert passages == ["été l été привет v2 0", "", "漢字 かな"]


@settings(deadline=None)
@given(st.lists(st.integers(0, 9)), st.lists(st.integers(0, 20)))
def test_key_index_join_returns_all_matching_pairs(index_keys, probe_keys):
    matches = KeyIndex(mix64(np.array(index_keys, np.uint64))).join(
        mix64(np.array(probe_keys, np.uint64))
    )
    expected = [
        (i, j)
        for i, probe_key in enumerate(probe_keys)
        for j, index_key in enumerate(index_keys)
        if probe_key == index_key
    ]
    assert list(zip(*matches)) == expected


def test_slice_texts_preserves_texts_and_order():
    texts = ["a" * size for size in (0, 10, 5000, 0, 300, 300, 300, 1)]
    batches = [batch.to_pylist() for batch in slice_texts(texts, 500)]
    assert len(batches) > 2 and sum(batches, []) == texts


def test_block_arrays_round_trip():
    arrays = {
        "none": np.zeros((2, 0), np.int32),
        "flags": np.arange(5) > 2,
        "grid": np.arange(12.0).reshape(3, 4).T,
    }
    block = Block(build_block_row(7, **arrays))
    for name, array in arrays.items():
        assert block[name].dtype == array.dtype and np.array_equal(block[name], array)
