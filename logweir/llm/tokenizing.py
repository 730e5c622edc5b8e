"""Batch encoding of texts to token ids."""

from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from logweir.llm.arrays import lengths_to_bounds, concat_ranges, segment_sums
from logweir.llm.words import tokenize_whitespace

_WHITESPACE_PROBE_TEXT = "  It's 2 Lines,\n\tof text:  über\r\nthe END. "
_REMEMBERED_IDS = 8_000_000
_TEXTS_PER_CALL = 256


class Encoder:
    """Encodes texts exactly as a `tokenizers` definition does, without special tokens, truncation or padding.

    If the tokenizer drops whitespace, a text's ids are the concatenation of its words' ids. Each word is then encoded
    once and stored in a size-limited cache, which avoids about 90% of tokenizer calls.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.min_scalar_type(self._tokenizer.get_vocab_size())
        self._by_word = np.array_equal(
            self._encode([_WHITESPACE_PROBE_TEXT])[0],
            self._encode(_WHITESPACE_PROBE_TEXT.split())[0],
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, in the smallest dtype that fits, and each text's token count."""
        if not self._by_word:
            return self._encode(texts.to_pylist())
        if len(self._ids) + len(self._keys) > _REMEMBERED_IDS:
            self._forget()
        words = tokenize_whitespace(texts, lower=False)
        keys, key_indices = np.unique(words.keys, return_inverse=True)
        word_indices = np.empty(len(keys), np.int64)
        word_indices[key_indices] = np.arange(len(key_indices))
        cache_misses = word_indices[
            self._keys[np.searchsorted(self._keys, keys)] != keys
        ]
        data = words.data.tobytes()
        spans = zip(
            words.starts[cache_misses].tolist(), words.ends[cache_misses].tolist()
        )
        self._remember(
            words.keys[cache_misses], [data[start:end].decode() for start, end in spans]
        )

        cache_indices = np.searchsorted(self._keys, keys)
        starts = self._starts[cache_indices][key_indices]
        counts = self._counts[cache_indices][key_indices]
        return self._ids[concat_ranges(starts, counts)], segment_sums(
            counts, words.bounds
        )

    def _forget(self) -> None:
        # Reset the cache to a single max-value sentinel key, which keeps every searchsorted result in bounds.
        self._keys = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._starts, self._counts, self._ids = (
            np.zeros(1, np.int32),
            np.zeros(1, np.int32),
            np.zeros(0, self._id_type),
        )

    def _remember(self, keys: np.ndarray, words: list[str]) -> None:
        ids, counts = self._encode(words)
        insert_indices = np.searchsorted(self._keys, keys)
        self._keys = np.insert(self._keys, insert_indices, keys)
        self._starts = np.insert(
            self._starts,
            insert_indices,
            len(self._ids) + lengths_to_bounds(counts)[:-1],
        )
        self._counts = np.insert(self._counts, insert_indices, counts)
        self._ids = np.concatenate([self._ids, ids])

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        batches = (
            texts[start : start + _TEXTS_PER_CALL]
            for start in range(0, len(texts), _TEXTS_PER_CALL)
        )
        encode = self._tokenizer.encode_batch_fast
        id_lists = [
            encoding.ids
            for batch in batches
            for encoding in encode(batch, add_special_tokens=False)
        ]
        return np.fromiter(chain.from_iterable(id_lists), self._id_type), np.fromiter(
            map(len, id_lists), np.int32
        )
