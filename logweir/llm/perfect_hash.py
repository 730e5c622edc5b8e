"""A minimal perfect hash function built from a cascade of bit arrays (BBHash; Limasset et al., 2017)."""

from typing import NamedTuple

import numpy as np

from logweir.llm.arrays import mix64

_BITS_PER_KEY = 2


class PerfectHash(NamedTuple):
    """Maps n distinct keys to slots 0 to n - 1 without collisions, using about 3.3 bits per key.

    Keys are the rows of a uint64 array. At each level, a key with no collision sets the bit at its position, and
    colliding keys move on to the next level. A key's slot is the rank of its bit: the number of set bits before it.
    """

    level_sizes: list[int]
    bits: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        levels = []
        while len(keys):
            if len(levels) == 64:
                raise ValueError("the keys of a perfect hash must all differ")
            size = 64 * -(-_BITS_PER_KEY * len(keys) // 64)
            positions = _hash_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        return cls(
            [len(level) for level in levels],
            b"".join(np.packbits(level).tobytes() for level in levels),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Keys outside the original key set get an arbitrary slot or -1."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).view(bool)
        ranks = np.cumsum(bits) - bits
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_start = 0
        for level, size in enumerate(self.level_sizes):
            positions = level_start + _hash_positions(keys[pending], level, size)
            found = bits[positions]
            slots[pending[found]] = ranks[positions[found]]
            pending = pending[~found]
            level_start = level_start + size
        return slots


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = np.full(len(keys), level, np.uint64)
    for column in keys.T:
        hashes = mix64(hashes + column)
    return (hashes % np.uint64(size)).view(np.int64)
