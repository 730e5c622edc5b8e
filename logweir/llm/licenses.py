"""License notice detection: MinHash LSH over sliding windows finds candidates, which are verified by containment."""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logweir.llm.arrays import (
    KeyIndex,
    lengths_to_bounds,
    distinct,
    mix64,
    concat_ranges,
    find_run_bounds,
)
from logweir.llm.corpus import slice_batches, texts
from logweir.llm.license_notices import NOTICES
from logweir.llm.words import extend_fingerprints, tokenize_normalized, hash_shingles

MATCH_SCHEMA = "doc_id long, license string, containment double, start_word long, end_word long, passage string"

ROWS_PER_BAND = 2

# Maximum length of a notice relative to its template, to allow for filled-in names and years.
_MAX_SPAN_RATIO = 1.25
_HASHES_PER_BATCH = 1 << 19


class Match(NamedTuple):
    """A template match covering words [`start`, `end`) of a text, with `shared` shingles in common."""

    text: int
    template: int
    containment: float
    shared: int
    start: int
    end: int


def bands_needed(
    template_size: int, window: int, min_containment: float, miss_chance: float
) -> int:
    """Return the number of LSH bands that limits the false negative rate to `miss_chance` at `min_containment`."""
    min_shared = min_containment * template_size
    min_jaccard = min_shared / (window + template_size - min_shared)
    return math.ceil(math.log(miss_chance) / math.log1p(-(min_jaccard**ROWS_PER_BAND)))


class SizeClass:
    """An LSH index of the templates that fit in `stride` shingles.

    Windows are twice the stride, so every notice is fully contained in at least one window.
    """

    def __init__(
        self,
        stride: int,
        templates: dict[int, np.ndarray],
        min_containment: float,
        miss_chance: float,
    ):
        sizes = np.array([len(shingles) for shingles in templates.values()])
        all_shingles = np.concatenate(list(templates.values()))
        num_bands = bands_needed(sizes.min(), 2 * stride, min_containment, miss_chance)
        self._stride = stride
        self._templates = templates
        self._min_containment = min_containment
        self._least_shared = math.floor(min_containment * sizes.min())
        self._salts = mix64(
            np.arange(1, ROWS_PER_BAND * num_bands + 1, dtype=np.uint64)
        )
        self._shingles = KeyIndex(distinct(all_shingles))
        self._bands = KeyIndex(
            self._band_keys(all_shingles, lengths_to_bounds(sizes)).ravel()
        )
        self._template_of_band = np.repeat(list(templates), num_bands)

    def matches(
        self, keys: np.ndarray, bounds: np.ndarray, hits: np.ndarray, shingle_words: int
    ) -> Iterator[Match]:
        """Yield the matches in a batch of shingled texts. `hits` indexes the shingles that occur in any template."""
        text_ids, starts, lengths = self._windows(
            bounds, hits[self._shingles.join(keys[hits])[0]]
        )
        batch_size = _HASHES_PER_BATCH // (2 * self._stride * len(self._salts)) + 1
        for batch_start in range(0, len(text_ids), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            band_keys = self._band_keys(
                keys[concat_ranges(starts[batch], lengths[batch])],
                lengths_to_bounds(lengths[batch]),
            )
            query_idx, match_idx = self._bands.join(band_keys.ravel())
            candidates = zip(
                (batch_start + query_idx // band_keys.shape[1]).tolist(),
                self._template_of_band[match_idx].tolist(),
            )
            for window, template_id in set(candidates):
                window_keys = keys[starts[window] :][: lengths[window]]
                template_keys = self._templates[template_id]
                positions = np.flatnonzero(
                    template_keys.take(
                        np.searchsorted(template_keys, window_keys), mode="clip"
                    )
                    == window_keys
                )
                num_shared = len(set(window_keys[positions].tolist()))
                if num_shared / len(template_keys) >= self._min_containment:
                    start, last = (
                        positions[[0, -1]] + starts[window] - bounds[text_ids[window]]
                    )
                    yield Match(
                        text_ids[window],
                        template_id,
                        num_shared / len(template_keys),
                        num_shared,
                        start,
                        last + shingle_words,
                    )

    def _windows(
        self, bounds: np.ndarray, hits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and length of each window with enough template shingles to possibly match."""
        text_starts = bounds[np.searchsorted(bounds, hits, side="right") - 1]
        aligned_starts = hits - (hits - text_starts) % self._stride
        starts = np.sort(
            np.concatenate(
                [
                    aligned_starts,
                    aligned_starts[aligned_starts > text_starts] - self._stride,
                ]
            )
        )
        run_bounds = find_run_bounds(starts)
        starts = starts[run_bounds[:-1][np.diff(run_bounds) >= self._least_shared]]
        text_ids = np.searchsorted(bounds, starts, side="right") - 1
        return (
            text_ids,
            starts,
            np.minimum(bounds[text_ids + 1] - starts, 2 * self._stride),
        )

    def _band_keys(self, keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        signatures = np.minimum.reduceat(
            mix64(keys[:, None] ^ self._salts), bounds[:-1]
        )
        return extend_fingerprints(*np.split(signatures, ROWS_PER_BAND, axis=1))


def find_licenses(
    documents: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    min_containment: float = 0.8,
    shingle_words: int = 3,
    miss_chance: float = 1e-4,
) -> DataFrame:
    """Return one row per license notice found in each document. `notices` maps each `license` to its templates.

    Matching ignores case and punctuation. `containment` is the exact fraction of a template's shingles found in a
    single window of the text, and must be at least `min_containment`. `passage` covers words [`start_word`,
    `end_word`). A notice up to 1.25 times its template's length is missed with probability at most `miss_chance`.

    Overlapping matches are resolved by highest containment, then most shared shingles, then order in `notices`.
    A template shorter than a shingle matches only if it is the entire text. Null and empty texts have no matches,
    and duplicate rows are each reported. No shuffle is needed.
    """
    licenses = [name for name, templates in notices.items() for _ in templates]
    words = tokenize_normalized(
        pa.array(
            [notice for templates in notices.values() for notice in templates],
            pa.string(),
        )
    )
    template_keys, template_bounds = hash_shingles(
        words.keys, words.bounds, shingle_words
    )
    templates_by_stride: dict[int, dict[int, np.ndarray]] = {}
    for template_id, (start, end) in enumerate(pairwise(template_bounds)):
        if end > start:
            stride = 1 << math.ceil(
                math.log2(
                    _MAX_SPAN_RATIO * (end - start + shingle_words - 1)
                    - shingle_words
                    + 1
                )
            )
            templates_by_stride.setdefault(stride, {})[template_id] = distinct(
                template_keys[start:end]
            )
    size_classes = [
        SizeClass(stride, templates, min_containment, miss_chance)
        for stride, templates in templates_by_stride.items()
    ]
    shingle_index = KeyIndex(distinct(template_keys))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 1 << 20):
            words = tokenize_normalized(batch["text"])
            keys, bounds = hash_shingles(words.keys, words.bounds, shingle_words)
            hits = shingle_index.join(keys)[0]
            matches = _suppress_overlapping_matches(
                {
                    match
                    for size_class in size_classes
                    for match in size_class.matches(keys, bounds, hits, shingle_words)
                }
            )
            if matches:
                text_ids, template_ids, containment, _, start, end = map(
                    np.array, zip(*matches)
                )
                first_word, end = words.bounds[text_ids], np.minimum(
                    end, np.diff(words.bounds)[text_ids]
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(text_ids),
                        "license": [licenses[idx] for idx in template_ids],
                        "containment": containment,
                        "start_word": start,
                        "end_word": end,
                        "passage": [
                            words.passage(*span)
                            for span in zip(first_word + start, first_word + end)
                        ],
                    }
                )

    return texts(documents).mapInArrow(scan_partition, MATCH_SCHEMA)


def _suppress_overlapping_matches(matches: set[Match]) -> list[Match]:
    """Greedily select non-overlapping matches within each text, highest ranked first."""
    ranked = sorted(
        matches,
        key=lambda m: (
            m.text,
            -m.containment,
            -m.shared,
            m.template,
            m.end - m.start,
            m.start,
        ),
    )
    selected = []
    for _, text_matches in groupby(ranked, key=lambda match: match.text):
        covered: set[int] = set()
        for match in text_matches:
            if covered.isdisjoint(range(match.start, match.end)):
                covered.update(range(match.start, match.end))
                selected.append(match)
    return selected
