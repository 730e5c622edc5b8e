"""Vectorized tokenization and 64-bit hashing of words and word n-grams, avoiding per-word Python objects."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from logweir.llm.arrays import lengths_to_bounds, from_binary, mix64, concat_ranges

SPACE = ord(" ")

# The mask at index n keeps the first n bytes of a little-endian 64-bit integer.
LEADING_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

_BYTES = [bytes([value]) for value in range(256)]
_WHITESPACE_TABLE = b"".join(b" " if byte.isspace() else byte for byte in _BYTES)
_ALPHANUMERIC_TABLE = b"".join(
    byte if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)
_LONG_WORD_BYTES = 32


class Words(NamedTuple):
    """A tokenized batch of texts.

    `data` holds the text bytes with all separators replaced by spaces. `bounds` holds each text's word offsets.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    keys: np.ndarray

    def passage(self, start: int, end: int) -> str:
        """Return the words from `start` to `end` (exclusive), joined by single spaces."""
        return b" ".join(
            self.data[self.starts[start] : self.ends[end - 1]].tobytes().split()
        ).decode()


def tokenize_whitespace(texts: pa.Array, lower: bool = True) -> Words:
    """Split texts on ASCII whitespace, lowercasing A-Z if `lower` is true."""
    return _split_words(
        *_translate_bytes(
            texts, _WHITESPACE_TABLE.lower() if lower else _WHITESPACE_TABLE
        )
    )


def tokenize_normalized(texts: pa.Array) -> Words:
    """Tokenize texts for case- and punctuation-insensitive matching."""
    return _split_words(*normalize_to_bytes(texts))


def normalize_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase, space-padded UTF-8 bytes with punctuation replaced by spaces, and each text's offsets."""
    data, bounds = _translate_bytes(pc.utf8_lower(texts), _ALPHANUMERIC_TABLE)
    # Latin-1 symbols start with byte C2, general punctuation with E2 80, and CJK punctuation with E3 80.
    two_byte_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero(data | 1 == 0xE3)
    data[
        three_byte_starts[data[three_byte_starts + 1] == 0x80, None] + np.arange(3)
    ] = SPACE
    data[two_byte_starts[:, None] + np.arange(2)] = SPACE
    return data, bounds


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view that reads the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_shingles(
    word_hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's `width`-word shingles in order, and each text's shingle offsets.

    A text with fewer than `width` words yields one shingle, or none if it has no words.
    """
    lengths = np.diff(bounds)
    shingle_counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    shingle_bounds = lengths_to_bounds(shingle_counts)
    result = np.empty(shingle_bounds[-1], np.uint64)
    rolling_hashes = word_hashes
    for ngram_size in range(1, width):
        short_texts = np.flatnonzero(lengths == ngram_size)
        result[shingle_bounds[short_texts]] = rolling_hashes[bounds[short_texts]]
        rolling_hashes = extend_fingerprints(
            rolling_hashes[:-1], word_hashes[ngram_size:]
        )
    shingle_counts[lengths < width] = 0
    result[np.repeat(lengths >= width, np.diff(shingle_bounds))] = rolling_hashes[
        concat_ranges(bounds[:-1], shingle_counts)
    ]
    return result, shingle_bounds


def extend_fingerprints(
    fingerprints: np.ndarray, next_values: np.ndarray
) -> np.ndarray:
    """Return the fingerprint of each sequence after appending one more value."""
    return mix64(fingerprints * np.uint64(0x9E3779B97F4A7C15) + next_values)


def _translate_bytes(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    space = pa.scalar(" ", texts.type)
    empty_separator = pa.scalar("", texts.type)
    data, bounds = from_binary(
        pc.binary_join_element_wise(space, texts, space, empty_separator), np.uint8
    )
    return np.frombuffer(bytearray(data).translate(table) + b" " * 8, np.uint8), bounds


def _split_words(data: np.ndarray, byte_bounds: np.ndarray) -> Words:
    is_space = data == SPACE
    transitions = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = transitions[::2] + 1
    ends = transitions[1::2] + 1
    return Words(
        data,
        starts,
        ends,
        np.searchsorted(starts, byte_bounds),
        _compute_fingerprints(data, starts, ends - starts),
    )


def _compute_fingerprints(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    chunks = sliding_uint64_view(data)
    hashes = extend_fingerprints(
        lengths.view(np.uint64),
        chunks[starts] & LEADING_BYTE_MASKS[np.minimum(lengths, 8)],
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        bytes_left = lengths[pending] - offset
        hashes[pending] = extend_fingerprints(
            hashes[pending],
            chunks[starts[pending] + offset]
            & LEADING_BYTE_MASKS[np.minimum(bytes_left, 8)],
        )
        pending = pending[bytes_left > 8]
    for word_index in pending:
        hashes[word_index] = xxhash.xxh3_64_intdigest(
            data[starts[word_index] : starts[word_index] + lengths[word_index]]
        )
    return hashes
