import os

import pytest

from logweir.llm.packing import resolve_tokenizer_path
from logweir.llm.queries import TOKENIZER


@pytest.fixture
def small_blocks(monkeypatch) -> None:
    """Lower size limits so small inputs span many blocks, key ranges and shards."""
    monkeypatch.setattr("logweir.llm.jaccard_join.BLOCK_WORDS", 1)
    monkeypatch.setattr("logweir.llm.language_model.BLOCK_WORDS", 1)
    monkeypatch.setattr("logweir.llm.blocks.WORDS_PER_RANGE", 5_000)
    monkeypatch.setattr("logweir.llm.exact_dedup.DIGESTS_PER_SHARD", 10)


@pytest.fixture
def tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of tokenizer files")
    return resolve_tokenizer_path(TOKENIZER)
