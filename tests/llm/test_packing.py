import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logweir.llm.packing import (
    best_fit_decreasing,
    pack,
    assemble_sequences,
    resolve_tokenizer_path,
)
from logweir.llm.tokenizing import Encoder
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text


def decode_token_ids(ids: bytes) -> tuple[int, ...]:
    return tuple(np.frombuffer(ids, "<u4").tolist())


@settings(deadline=None)
@given(st.data(), st.integers(1, 40))
def test_assigns_each_chunk_to_best_fit_bin(data, capacity):
    lengths = np.array(data.draw(st.lists(st.integers(1, capacity))), np.int64)
    bin_ids, offsets = best_fit_decreasing(lengths, capacity)
    remaining_by_bin = {}
    for i in np.argsort(-lengths, kind="stable"):
        best_fit = min(
            (
                remaining
                for remaining in remaining_by_bin.values()
                if remaining >= lengths[i]
            ),
            default=capacity,
        )
        assert (
            remaining_by_bin.get(bin_ids[i], capacity)
            == best_fit
            == capacity - offsets[i]
        )
        remaining_by_bin[bin_ids[i]] = best_fit - lengths[i]


@pytest.mark.usefixtures("tokenizer_path")
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_under_cache_eviction(name, monkeypatch):
    monkeypatch.setattr("logweir.llm.tokenizing._REMEMBERED_IDS", 300)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    rng = random.Random(1)
    encoder = Encoder(tokenizer.to_str())
    for edge_case_text in [(text or "")[:500] for _, text in make_edge_case_rows()]:
        texts = [generate_text(rng, 30), edge_case_text, ""]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert ids.tolist() == sum(expected, []) and counts.tolist() == list(
            map(len, expected)
        )


def test_chunks_cover_every_token_once_and_fill_sequences_contiguously(
    spark, tokenizer_path
):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    capacity = 128
    rows = [
        (doc_id, generate_text(rng, rng.randint(1, 70))) for doc_id in range(900)
    ] + make_edge_case_rows()
    chunks = pack(
        make_documents_df(spark, rows), tokenizer_path, capacity, pool_tokens=10_000
    ).collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        starts = range(0, len(ids), capacity)
        expected.update(
            (doc_id, len(ids), start, ids[start : start + capacity]) for start in starts
        )
    assert (
        Counter(
            (c.doc_id, c.doc_tokens, c.start, decode_token_ids(c.ids)) for c in chunks
        )
        == expected
    )

    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[
            chunk.sequence_id
        ] and chunk.length == len(decode_token_ids(chunk.ids))
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) == capacity
    assert capacity * len(sequence_lengths) - sum(
        sequence_lengths.values()
    ) < 0.04 * sum(c.length for c in chunks if c.length < capacity)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(
    spark, tokenizer_path
):
    rows = [(1, "a a a a"), (2, "a"), (3, "a a a")]
    sequences = assemble_sequences(
        pack(make_documents_df(spark, rows, 1), tokenizer_path, capacity=8),
        capacity=8,
        pad_id=9,
    ).collect()
    (a,) = Tokenizer.from_file(tokenizer_path).encode("a").ids
    assert sorted(
        (row.length, decode_token_ids(row.ids), row.offsets, row.doc_ids)
        for row in sequences
    ) == [
        (4, (a, a, a, 1), [0], [3]),
        (7, (a, a, a, a, 1, a, 1, 9), [0, 5], [1, 2]),
    ]
