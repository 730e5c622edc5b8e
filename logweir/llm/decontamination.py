"""Detect exact and edited benchmark contamination in training text, using local alignment seeded by rare word pairs.

An alignment scores `MATCH` for its first matching word. Each later match adds 2 if it directly follows the previous
one in both texts, 1 if at most one word separates them in either, and otherwise 0 or less. The bigrams and skip-grams
that a passage shares with an item therefore bound its score, so passages can be pruned without false negatives.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.alignment import GAP, MATCH, align
from logweir.llm.arrays import (
    KeyIndex,
    lengths_to_bounds,
    distinct,
    segment_ids,
    concat_ranges,
    find_run_bounds,
    segment_sums,
)
from logweir.llm.corpus import sanitize_text, slice_batches, texts, exclude_ids
from logweir.llm.words import (
    Words,
    extend_fingerprints,
    tokenize_normalized,
    hash_shingles,
)
from logweir.sources.scratch import stored

BENCHMARK_BLOCK_BYTES = 8 << 20

# Approximate per-batch limits on alignment cells and seed hits.
_MAX_CELLS = 1 << 20
_MAX_HITS = 1 << 19

# Maximum score gain of a bigram and of a skip-gram (a pair with one word in between).
_SEED_GAINS = np.array([MATCH, MATCH + GAP])


class BenchmarkItems(NamedTuple):
    """A tokenized benchmark block with each item's score threshold (`needed`) and minimum match score (`least`)."""

    ids: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    needed: np.ndarray
    least: np.ndarray


class Seeds(NamedTuple):
    """Alignment seeds grouped by item, each with its index into the distinct `pairs` and its score gain.

    In any match of an item, the total gain of its seeds is at least `required`.
    """

    pairs: np.ndarray
    bounds: np.ndarray
    pair: np.ndarray
    gain: np.ndarray
    required: np.ndarray


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.5,
    min_words: int = 8,
    long_words: int = 25,
    min_item_words: int = 3,
    run_words: int = 13,
) -> DataFrame:
    """Return one row per document and benchmark item (`item_id`, `text`) it contains, with their best alignment.

    Word comparison ignores case and punctuation. `score` adds 2 per matching word and subtracts 1 per substitution,
    insertion or deletion; `similarity` is the score divided by that of an exact copy. `passage` spans the document's
    words from `start_word` up to `end_word`. It is reported if it reaches `min_similarity` or the score of
    `long_words` matching words, so a partial copy of a long item qualifies. It must also reach the score of
    `min_words` matching words, or cover the whole item if that is shorter. A run of `run_words` consecutive words from
    the item qualifies regardless of score. Items with fewer than `min_item_words` words are ignored.

    The first pass counts the items' word pairs across the corpus. Each item's most frequent pairs are dropped, but
    never enough to form a match on their own; the rest become its seeds. The second pass aligns an item wherever
    enough seeds occur close together. The counts are only an optimization: the result equals aligning every item with
    every document. Texts are never shuffled; a large benchmark is broadcast and matched in blocks.

    Null and empty texts never match. Duplicate documents are each reported, and duplicate items are deduplicated.
    """
    corpus = texts(documents)
    benchmark = stored(
        benchmark.select("item_id", sanitize_text("text").alias("text")).distinct()
    )
    schema = (
        f"doc_id long, item_id {dict(benchmark.dtypes)['item_id']}, score long, similarity double, "
        "start_word long, end_word long, passage string"
    )

    def match_block(block: pa.Table) -> DataFrame:
        block = block.filter(
            np.diff(tokenize_normalized(block["text"].combine_chunks()).bounds)
            >= max(min_item_words, 1)
        )
        words = tokenize_normalized(block["text"].combine_chunks())
        sizes = np.diff(words.bounds)
        thresholds = MATCH * np.maximum(
            np.minimum(min_similarity * sizes, long_words), np.minimum(sizes, min_words)
        )
        thresholds = np.maximum(np.ceil(thresholds), MATCH).astype(np.int64)
        min_scores = np.minimum(thresholds, MATCH * run_words)
        items = BenchmarkItems(
            block["item_id"].combine_chunks(),
            words.keys,
            words.bounds,
            thresholds,
            min_scores,
        )
        seeds = _select_seeds(items, corpus)

        def match_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index = KeyIndex(seeds.pairs)
            for batch in slice_batches(batches, 2 << 20):
                yield from _find_matches(batch, items, seeds, index, run_words)

        return stored(corpus.mapInArrow(match_partition, schema))

    num_blocks = (
        benchmark.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    ) // BENCHMARK_BLOCK_BYTES + 1
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    return reduce(
        DataFrame.union,
        [
            match_block(benchmark.filter(block_id == i).toArrow())
            for i in range(num_blocks)
        ],
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Return the documents not flagged by `find_contamination`, with all their columns.

    Rows that share an id are dropped together. Rows with a null id are kept, since a match cannot reference them.
    """
    return exclude_ids(documents, find_contamination(documents, benchmark, **settings))


def _hash_word_pairs(words: np.ndarray) -> np.ndarray:
    """Return the fingerprints of the bigram and skip-gram ending at each word, or 0 where there is none."""
    pairs = np.zeros((len(words), 2), np.uint64)
    pairs[1:, 0], pairs[2:, 1] = extend_fingerprints(
        words[:-1], words[1:]
    ), extend_fingerprints(words[:-2], words[2:])
    return pairs


def _select_seeds(items: BenchmarkItems, corpus: DataFrame) -> Seeds:
    word_idx, skip = np.nonzero(
        concat_ranges(0, np.diff(items.bounds))[:, None] > np.arange(2)
    )
    keys = _hash_word_pairs(items.words)[word_idx, skip]
    item_idx = segment_ids(items.bounds)[word_idx]
    gain = _SEED_GAINS[skip]
    order = np.lexsort((skip, keys, -_count_pair_occurrences(keys, corpus), item_idx))
    keys = keys[order]
    item_idx = item_idx[order]
    gain = gain[order]

    # Prune the most frequent pairs by assuming they always match, up to half of the required gain.
    item_range = np.arange(len(items.bounds))
    required_gain = items.least - MATCH
    bounds = np.searchsorted(item_idx, item_range)
    cum_gain = lengths_to_bounds(gain)
    is_pruned = (
        cum_gain[1:] - cum_gain[bounds[item_idx]] <= required_gain[item_idx] // 2
    )
    required_gain -= segment_sums(gain * is_pruned, bounds)
    keys = keys[~is_pruned]
    item_idx = item_idx[~is_pruned]
    gain = gain[~is_pruned]

    unique_idx = np.union1d(find_run_bounds(keys), find_run_bounds(item_idx))[:-1]
    pairs = distinct(keys)
    return Seeds(
        pairs,
        np.searchsorted(item_idx[unique_idx], item_range),
        np.searchsorted(pairs, keys[unique_idx]),
        gain[unique_idx],
        required_gain,
    )


def _count_pair_occurrences(pairs: np.ndarray, corpus: DataFrame) -> np.ndarray:
    distinct_pairs = distinct(pairs)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = KeyIndex(distinct_pairs)
        counts = np.zeros(len(distinct_pairs), np.int64)
        for batch in slice_batches(batches):
            np.add.at(
                counts,
                index.join(
                    _hash_word_pairs(tokenize_normalized(batch["text"]).keys).ravel()
                )[1],
                1,
            )
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"pair": seen, "count": counts[seen]})

    partial_counts = corpus.mapInArrow(count_partition, "pair long, count long")
    pair_counts = (
        partial_counts.groupBy("pair").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(len(distinct_pairs), np.int64)
    totals[pair_counts["pair"].to_numpy()] = pair_counts["count"].to_numpy()
    return totals[np.searchsorted(distinct_pairs, pairs)]


def _find_matches(
    batch: pa.RecordBatch,
    items: BenchmarkItems,
    seeds: Seeds,
    index: KeyIndex,
    run_words: int,
) -> Iterator[pa.RecordBatch]:
    words, best, accepted = tokenize_normalized(batch["text"]), {}, set()
    for candidate_idx, *spans in _candidates(words, items, seeds, index):
        item_words = items.words[
            items.bounds[candidate_idx] : items.bounds[candidate_idx + 1]
        ]
        for doc_idx, has_run, *alignment in _align_spans(
            item_words, items.least[candidate_idx], run_words, words, *spans
        ):
            best[doc_idx, candidate_idx] = max(
                alignment, best.get((doc_idx, candidate_idx), alignment)
            )
            if has_run or alignment[0] >= items.needed[candidate_idx]:
                accepted.add((doc_idx, candidate_idx))
    if best := {key: alignment for key, alignment in best.items() if key in accepted}:
        (doc_idx, item_idx), (score, start, end) = (
            np.array(list(best)).T,
            np.array(list(best.values())).T,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "item_id": items.ids.take(item_idx),
                "score": score,
                "similarity": score / (MATCH * np.diff(items.bounds)[item_idx]),
                "start_word": start - words.bounds[doc_idx],
                "end_word": end - words.bounds[doc_idx],
                "passage": [words.passage(*span) for span in zip(start, end)],
            }
        )


def _find_seed_hits(
    words: Words, seeds: Seeds, index: KeyIndex
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted seed end positions (`item_idx * num_words + word_idx`) and their best gains, per batch of items."""
    positions, pair_idx = index.join(_hash_word_pairs(words.keys).ravel())
    positions = positions[np.argsort(pair_idx)]
    counts = np.bincount(pair_idx, minlength=len(index))
    offsets = lengths_to_bounds(counts)[seeds.pair]
    counts = counts[seeds.pair]
    item_idx = segment_ids(seeds.bounds)
    for start, end in pairwise(
        seeds.bounds[
            find_run_bounds(np.cumsum(segment_sums(counts, seeds.bounds)) // _MAX_HITS)
        ]
    ):
        seed_idx = np.repeat(np.arange(start, end), counts[start:end])
        word_idx, skip = np.divmod(
            positions[concat_ranges(offsets[start:end], counts[start:end])], 2
        )
        gain = np.minimum(seeds.gain[seed_idx], _SEED_GAINS[skip])
        hits, gain = np.divmod(
            np.sort(
                (item_idx[seed_idx] * len(words.keys) + word_idx) * (MATCH + 1) + gain
            ),
            MATCH + 1,
        )
        best_idx = find_run_bounds(hits)[1:] - 1
        yield hits[best_idx], gain[best_idx]


def _candidates(
    words: Words, items: BenchmarkItems, seeds: Seeds, index: KeyIndex
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each candidate item with sorted spans (documents, starts, ends). Every match lies within one span."""
    # Gap penalties would put any longer passage below the minimum score.
    sizes = np.diff(items.bounds)
    max_lengths = sizes + (MATCH * sizes - items.least).clip(0) // -GAP
    for hits, gain in _find_seed_hits(words, seeds, index):
        item_idx, word_idx = np.divmod(hits, len(words.keys))
        doc_idx = np.searchsorted(words.bounds, word_idx, side="right") - 1
        starts = np.maximum(word_idx - max_lengths[item_idx], words.bounds[doc_idx])
        ends = np.minimum(word_idx + max_lengths[item_idx], words.bounds[doc_idx + 1])
        cum_gain = lengths_to_bounds(gain)
        window_gain = (
            cum_gain[np.searchsorted(hits, hits + ends - word_idx)] - cum_gain[:-1]
        )
        candidate_hits = np.flatnonzero(window_gain >= seeds.required[item_idx])
        for start, end in pairwise(find_run_bounds(item_idx[candidate_hits])):
            item_hits = candidate_hits[start:end]
            yield item_idx[item_hits[0]], doc_idx[item_hits], starts[item_hits], ends[
                item_hits
            ]
    # Items that can match on a single word need no seed, so every non-empty document is a candidate.
    for seedless_idx in np.flatnonzero(seeds.required == 0) if len(words.keys) else ():
        doc_idx = np.flatnonzero(np.diff(words.bounds))
        yield seedless_idx, doc_idx, words.bounds[doc_idx], words.bounds[doc_idx + 1]


def _align_spans(
    item_words: np.ndarray,
    min_score: int,
    run_words: int,
    words: Words,
    doc_idx: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> Iterator[tuple[int, ...]]:
    """Merge overlapping spans and yield (doc_idx, has_run, score, start, end) for alignments reaching `min_score`."""
    first_spans = np.flatnonzero(np.append(True, starts[1:] >= ends[:-1]))
    doc_idx = doc_idx[first_spans]
    starts = starts[first_spans]
    ends = np.maximum.reduceat(ends, first_spans)

    pending = np.argsort(starts - ends, kind="stable")
    while len(pending):
        width = ends[pending[0]] - starts[pending[0]]
        batch, pending = np.split(pending, [_MAX_CELLS // width + 1])
        positions = starts[batch, None] + np.arange(width)
        passages = words.keys.take(positions, mode="clip") * (
            positions < ends[batch, None]
        )
        is_candidate = _score_upper_bounds(item_words, passages) >= min_score
        if is_candidate.any():
            batch = batch[is_candidate]
            alignments = align(item_words, passages[is_candidate])
            offset = starts[batch]
            has_run = _has_common_run(item_words, passages[is_candidate], run_words)
            results = np.column_stack(
                [
                    doc_idx[batch],
                    has_run,
                    alignments.score,
                    offset + alignments.start,
                    offset + alignments.end,
                ]
            )
            yield from results[alignments.score >= min_score].tolist()


def _score_upper_bounds(item_words: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Return an upper bound on each passage's score. Most seeds co-occur by chance, separated by unrelated words."""
    item_pairs = _hash_word_pairs(item_words)
    passage_pairs = _hash_word_pairs(passages.ravel())
    is_unmatched = ~_isin_unsorted(passages, item_words)
    gains = np.select(
        [
            _isin_unsorted(passage_pairs[:, 0], item_pairs[:, 0]),
            _isin_unsorted(passage_pairs, item_pairs).any(axis=1),
        ],
        _SEED_GAINS,
    )
    gains = gains.reshape(passages.shape)
    # The next matching word offsets the penalty of at most two consecutive unmatched words.
    gains[:, 2:] += GAP * (
        is_unmatched[:, 2:] & is_unmatched[:, 1:-1] & is_unmatched[:, :-2]
    )
    cum_gain = gains.cumsum(axis=1)
    return MATCH + (cum_gain - np.minimum.accumulate(cum_gain, axis=1)).max(axis=1)


def _has_common_run(
    item_words: np.ndarray, passages: np.ndarray, run_words: int
) -> np.ndarray:
    """Return whether each passage shares `run_words` consecutive words with the item."""
    if min(len(item_words), passages.shape[1]) < run_words:
        return np.zeros(len(passages), bool)
    item_shingles, _ = hash_shingles(
        item_words, lengths_to_bounds([len(item_words)]), run_words
    )
    passage_shingles, bounds = hash_shingles(
        passages.ravel(), np.arange(len(passages) + 1) * passages.shape[1], run_words
    )
    return segment_sums(_isin_unsorted(passage_shingles, item_shingles), bounds) > 0


def _isin_unsorted(keys: np.ndarray, lookup_values: np.ndarray) -> np.ndarray:
    """Compute `np.isin` by sorting only the small `lookup_values` array, not the keys."""
    lookup_values = np.sort(lookup_values, axis=None)
    return lookup_values.take(np.searchsorted(lookup_values, keys), mode="clip") == keys
