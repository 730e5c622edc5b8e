"""Local alignment of word sequences (Smith and Waterman, 1981)."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs its score into the high bits and its start position into the low bits, avoiding a traceback.
_START_BITS = 32


class Alignments(NamedTuple):
    """The best alignment `score` for each passage, with its word span from `start` to `end` (exclusive)."""

    score: np.ndarray
    start: np.ndarray
    end: np.ndarray


def align(query: np.ndarray, passages: np.ndarray) -> Alignments:
    """Align `query` with each row of `passages`. Rows may be padded with any value that is not in the query.

    Ties are broken by latest start, then earliest end.
    """
    columns = np.arange(passages.shape[1] + 1)
    gap_penalties = columns * (GAP << _START_BITS)
    row = np.tile(columns, (len(passages), 1))
    best = row.copy()
    for word in query:
        diagonal = row[:, :-1] + np.where(
            passages == word, MATCH << _START_BITS, MISMATCH << _START_BITS
        )
        row[:, 1:] = np.maximum(
            np.maximum(diagonal, row[:, 1:] + (GAP << _START_BITS)), columns[1:]
        )
        # With a linear gap penalty, the best run of gaps ending at each cell is a cumulative maximum.
        row = np.maximum.accumulate(row - gap_penalties, axis=1) + gap_penalties
        np.maximum(best, row, out=best)
    score, start = np.divmod(best.max(axis=1), 1 << _START_BITS)
    return Alignments(score, start, best.argmax(axis=1))
