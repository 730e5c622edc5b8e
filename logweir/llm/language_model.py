"""Document scoring with a hierarchical Pitman-Yor bigram model (Teh, 2006) trained on the corpus itself.

Terminology follows the Chinese restaurant process. Each context word has a restaurant whose dishes are the words
that follow it. Each of its tables is a customer of a shared parent restaurant, whose base distribution is uniform
over the vocabulary plus one unknown word.

The Gibbs sampler uses two auxiliary variables: the new-table weight of each restaurant and the parent's weight for
each word. Conditioned on these, all dishes can be resampled independently. Each sweep therefore needs one exchange
of table counts by word, and no task or machine has to hold an entire restaurant or the full vocabulary.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.arrays import lengths_to_bounds, distinct, factorize, segment_sums
from logweir.llm.blocks import (
    Block,
    KeyRangeTotals,
    build_block_row,
    apply_with_global_counts,
    write_word_blocks,
)
from logweir.llm.corpus import materialize
from logweir.llm.seating import sample_table_counts
from logweir.llm.words import extend_fingerprints
from logweir.sources.scratch import temporary_folder

SCORE_SCHEMA = "doc_id long, trained_on boolean, n_tokens long, n_known long, unigram_score double, score double"

# Every sweep shuffles each block's vocabulary, so blocks are as large as comfortably fits in a task's memory.
BLOCK_WORDS = 2_000_000

# End-of-text token, also used as the context of a text's first word. It sorts after every word.
_BOUNDARY_TOKEN = np.iinfo(np.uint64).max

_TOKENS_PER_CHUNK = 1 << 16
_COUNT_DTYPE = np.dtype([("count", np.int64), ("elected", bool)])
_WORD_TOTALS = ("context_tables", "parent_customers", "parent_tables")
_SWEEP_DTYPE = np.dtype(
    [
        (name, np.float32)
        for name in (*_WORD_TOTALS, "elected", "opening", "word_weight")
    ]
)
_SEATING_SCHEMA = "tables binary, word_tables binary, all_tables long"


class Corpus(NamedTuple):
    """Word blocks and their counts. `tokens` and `different` are the total and distinct training token counts."""

    blocks: DataFrame
    key_ranges: int
    dishes: DataFrame
    word_counts: DataFrame
    tokens: int
    different: int


class Sweep(NamedTuple):
    """The result of one Gibbs sweep.

    For each block, `state` holds the newly sampled seating (`tables` per dish and `word_tables`) and the previous
    seating's `word_totals`, which are needed for scoring. `tables` is the total table count of the new seating, and
    `parent_tables` is the parent's table count under the previous seating.
    """

    state: DataFrame
    tables: int
    parent_tables: int


def score_documents(
    documents: DataFrame,
    trained_on: Column | None = None,
    discount: float = 0.85,
    strength: float = 20.0,
    parent_discount: float = 0.6,
    burn_in: int = 3,
    samples: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Train on the documents where `trained_on` is true (all by default) and return one row of scores per document.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended. `score` is the
    log10 probability of the text, with each token's probability averaged over `samples` seatings after `burn_in`
    sweeps. `perplexity` is per token. `unigram_score` is a baseline from a unigram model with add-one smoothing.
    `n_known` counts the document's tokens that occur among the `train_tokens` training tokens.

    Both discounts must be strictly between 0 and 1. Scores are deterministic for a given seed and partitioning, even
    when tasks are retried; changing either one changes the scores by sampling noise.

    A null or empty text has only the end-of-text token. Duplicate rows are each trained on and scored, with or
    without an id, and a null `trained_on` is treated as false. With no training data, the vocabulary contains only
    the unknown word and every score is 0.
    """
    is_training = (
        F.lit(True) if trained_on is None else F.coalesce(trained_on, F.lit(False))
    )
    with temporary_folder(documents.sparkSession) as work_dir:
        corpus, sweep = _count(
            *write_word_blocks(
                documents, f"{work_dir}/blocks", BLOCK_WORDS, trained_on=is_training
            ),
            work_dir,
        )
        sampler = Sampler(discount, strength, parent_discount, seed)
        with temporary_folder(documents.sparkSession) as burn_in_dir:
            for iteration in range(burn_in):
                sweep = sampler.sweep(
                    corpus,
                    sweep,
                    iteration,
                    f"{work_dir if iteration + 1 == burn_in else burn_in_dir}/{iteration}",
                )
        sweeps = [sweep]
        for iteration in range(burn_in, burn_in + samples):
            sweeps.append(
                sampler.sweep(corpus, sweeps[-1], iteration, f"{work_dir}/{iteration}")
            )
        scores, _ = materialize(
            sampler.scores(corpus, sweeps, f"{work_dir}/shared-tables")
        )
    perplexity = F.pow(10, -F.col("score") / F.col("n_tokens"))
    return scores.withColumns(
        {"train_tokens": F.lit(corpus.tokens).cast("long"), "perplexity": perplexity}
    )


@dataclass(frozen=True)
class Sampler:
    discount: float
    strength: float
    parent_discount: float
    seed: int

    def sweep(
        self, corpus: Corpus, previous: Sweep, iteration: int, path: str
    ) -> Sweep:
        """Run one Gibbs sweep: resample the parent's tables, the auxiliary weights, then every restaurant's tables."""
        parent_new_table_weight = self._opening(
            previous.parent_tables, self.parent_discount, self._random(iteration)
        )
        base_mass = parent_new_table_weight / (corpus.different + 1)
        parent_total = self.strength + previous.tables

        def sample_word_stats(tally: KeyRangeTotals) -> np.ndarray:
            rng = self._random(iteration, 1, tally.key_range)
            context_tables, customers = tally.totals.T
            tables = sample_table_counts(
                customers, np.full(len(customers), base_mass), self.parent_discount, rng
            )
            new_table_weight = self._opening(context_tables, self.discount, rng)
            word_weight = (
                rng.standard_gamma(customers - self.parent_discount * tables)
                + base_mass
            ) / parent_total
            columns = [
                context_tables,
                customers,
                tables,
                np.zeros(len(tables)),
                new_table_weight,
                word_weight,
            ]
            word_stats = (
                np.stack(columns, axis=1, dtype=np.float32)
                .take(tally.key_of, axis=0)
                .view(_SWEEP_DTYPE)[:, 0]
            )
            word_stats["elected"] = tally.elected
            return word_stats

        def resample_block(block: Block, words: np.ndarray) -> pa.Table:
            context, word = block["dishes"]
            dish_weights = (
                words["opening"][context].astype(np.float64)
                * words["word_weight"][word]
            )
            tables = sample_table_counts(
                block["customers"],
                dish_weights,
                self.discount,
                self._random(iteration, 2, block.number),
            )
            return build_block_row(
                block.number,
                **_build_seating_columns(context, word, tables, block["lone_tables"]),
                word_totals=np.array([words[name] for name in _WORD_TOTALS], np.int64),
                parent_tables=int(
                    words["parent_tables"].sum(
                        where=words["elected"] > 0, dtype=np.float64
                    )
                ),
            )

        state = apply_with_global_counts(
            corpus.blocks.select("block", "vocabulary").join(
                previous.state.select("block", "word_tables"), "block"
            ),
            corpus.dishes.select("block", "dishes", "customers", "lone_tables"),
            corpus.key_ranges,
            lambda block: (_vocabulary_with_boundary(block), block["word_tables"].T),
            sample_word_stats,
            resample_block,
            _SWEEP_DTYPE,
            f"block long, {_SEATING_SCHEMA}, word_totals binary, parent_tables long",
        )
        state, metrics = materialize(
            state,
            path,
            tables=F.sum("all_tables"),
            parent_tables=F.sum("parent_tables"),
        )
        return Sweep(state, metrics["tables"] or 0, metrics["parent_tables"] or 0)

    def scores(self, corpus: Corpus, sweeps: list[Sweep], path: str) -> DataFrame:
        """Score all documents using the seating of every sweep but the last, taking its totals from the next sweep."""
        seatings, next_sweeps = sweeps[:-1], sweeps[1:]
        num_tokens = corpus.tokens
        vocab_size = corpus.different + 1
        parent_params = [
            (
                (self.strength + self.parent_discount * next_sweep.parent_tables)
                / vocab_size,
                self.strength + seating.tables,
            )
            for seating, next_sweep in zip(seatings, next_sweeps)
        ]

        def emit_table_counts(block: Block) -> tuple[np.ndarray, np.ndarray]:
            tables = np.zeros(len(block["hosted"]), np.int64)
            tables[block["hosted"]] = sum(
                block[f"tables_{sample}"] for sample in range(len(parent_params))
            )
            return (
                distinct(_bigram_keys(block, *_get_context_token_pairs(block)))[
                    block["bigram_counts"] > 1
                ],
                tables,
            )

        def score_block(block: Block, table_counts: np.ndarray) -> pa.Table:
            context, word = _get_context_token_pairs(block)
            bigram = factorize(_bigram_keys(block, context, word))[1]
            counts = block["word_counts"]
            discounted_counts = block["bigram_counts"].astype(np.float64)
            is_singleton = discounted_counts == 1
            discounted_counts[discounted_counts > 1] -= (
                self.discount * table_counts / len(parent_params)
            )
            discounted_counts[is_singleton] -= self.discount
            samples = [
                self._backing_off(block[f"word_totals_{n}"], *params)
                for n, params in enumerate(parent_params)
            ]

            def compute_log_probs(chunk: slice) -> np.ndarray:
                backoff_mass = sum(
                    weight[context[chunk]] * parent_prob[word[chunk]]
                    for weight, parent_prob in samples
                )
                # A word's count as a context equals its count as a token.
                customers = counts[context[chunk]]
                return np.log10(
                    (discounted_counts[bigram[chunk]] + backoff_mass / len(samples))
                    / (self.strength + customers)
                )

            bounds = lengths_to_bounds(block["lengths"] + 1)
            return pa.table(
                {
                    "doc_id": block.listed("doc_id"),
                    "trained_on": block.listed("trained_on"),
                    "n_tokens": np.diff(bounds),
                    "n_known": segment_sums((counts > 0)[word], bounds),
                    "unigram_score": segment_sums(
                        np.log10((counts + 1) / (num_tokens + vocab_size))[word], bounds
                    ),
                    "score": segment_sums(
                        _compute_in_chunks(compute_log_probs, len(word), np.float64),
                        bounds,
                    ),
                }
            )

        blocks = corpus.blocks.join(
            corpus.dishes.select("block", "bigram_counts", "hosted"), "block"
        )
        return apply_with_global_counts(
            _join_sweep_samples(blocks, seatings, "tables"),
            _join_sweep_samples(
                blocks.join(corpus.word_counts, "block"), next_sweeps, "word_totals"
            ),
            corpus.key_ranges,
            emit_table_counts,
            lambda tally: tally.totals[tally.key_of, 0],
            score_block,
            np.int64,
            SCORE_SCHEMA,
            path,
        )

    def _backing_off(
        self, word_totals: np.ndarray, base_mass: float, parent_total: float
    ) -> tuple[np.ndarray, ...]:
        """Return each word's backoff weight as a context and its probability in the parent, for one seating."""
        context_tables, customers, tables = word_totals
        parent_prob = (
            customers - self.parent_discount * tables + base_mass
        ) / parent_total
        return self.strength + self.discount * context_tables, parent_prob

    def _opening(
        self, tables: np.ndarray | int, discount: float, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample a restaurant's new-table weight given its table count. The mean is `strength + discount * tables`."""
        return discount * rng.standard_gamma(self.strength / discount + tables)

    def _random(self, *stream_key: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, *stream_key])


def _build_seating_columns(
    context: np.ndarray,
    word: np.ndarray,
    tables: np.ndarray,
    singleton_tables: np.ndarray,
) -> dict:
    """Build the `_SEATING_SCHEMA` columns. `word_tables` holds each word's table count as a context, then as a dish."""
    tables_by_word = [
        np.bincount(indices, tables, singleton_tables.shape[1])
        for indices in (context, word)
    ]
    word_tables = singleton_tables + np.array(tables_by_word, np.int64)
    return {
        "tables": tables,
        "word_tables": word_tables,
        "all_tables": int(word_tables[0].sum()),
    }


def _vocabulary_with_boundary(block: Block) -> np.ndarray:
    return np.append(block.vocabulary(), np.uint64(_BOUNDARY_TOKEN))


def _get_context_token_pairs(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the context and token at each position, as indices into `_vocabulary_with_boundary`."""
    words = block.words()
    tokens = np.insert(words, np.cumsum(block["lengths"]), words.max(initial=-1) + 1)
    return np.roll(tokens, 1), tokens


def _training_mask(block: Block) -> np.ndarray:
    return np.repeat(
        block.listed("trained_on").to_numpy(zero_copy_only=False), block["lengths"] + 1
    )


def _bigram_keys(block: Block, context: np.ndarray, word: np.ndarray) -> np.ndarray:
    vocabulary = _vocabulary_with_boundary(block)
    return _compute_in_chunks(
        lambda chunk: extend_fingerprints(
            vocabulary[context[chunk]], vocabulary[word[chunk]]
        ),
        len(word),
        np.uint64,
    )


def _compute_in_chunks(
    compute_chunk: Callable[[slice], np.ndarray], num_tokens: int, dtype: type
) -> np.ndarray:
    """Compute one value per token, in chunks to keep intermediate arrays small."""
    values = np.empty(num_tokens, dtype)
    for start in range(0, num_tokens, _TOKENS_PER_CHUNK):
        chunk = slice(start, start + _TOKENS_PER_CHUNK)
        values[chunk] = compute_chunk(chunk)
    return values


def _counted(tally: KeyRangeTotals) -> np.ndarray:
    return np.rec.fromarrays(
        [tally.totals[tally.key_of, 0], tally.elected], _COUNT_DTYPE
    )


def _count(blocks: DataFrame, key_ranges: int, work_dir: str) -> tuple[Corpus, Sweep]:
    """Count the words and bigrams in the training data and build the initial seating."""
    schema = "block long, word_counts binary, tokens long, different long"
    steps = _count_block_words, _counted, _build_word_count_row
    words = apply_with_global_counts(
        blocks, blocks.select("block"), key_ranges, *steps, _COUNT_DTYPE, schema
    )
    words, word_metrics = materialize(
        words, f"{work_dir}/words", tokens=F.sum("tokens"), different=F.sum("different")
    )
    binary_fields = ", ".join(
        f"{name} binary"
        for name in ("bigram_counts", "hosted", "dishes", "customers", "lone_tables")
    )
    schema = f"block long, {binary_fields}, {_SEATING_SCHEMA}"
    with temporary_folder(blocks.sparkSession) as counts_dir:
        steps = _count_block_bigrams, _counted, _init_bigram_seating
        dishes = apply_with_global_counts(
            blocks,
            blocks,
            key_ranges,
            *steps,
            _COUNT_DTYPE,
            schema,
            f"{counts_dir}/bigrams",
        )
        dishes, seating_metrics = materialize(
            dishes, f"{work_dir}/dishes", tables=F.sum("all_tables")
        )
    word_counts = words.select("block", "word_counts")
    corpus = Corpus(
        blocks,
        key_ranges,
        dishes,
        word_counts,
        word_metrics["tokens"] or 0,
        word_metrics["different"] or 0,
    )
    return corpus, Sweep(dishes, seating_metrics["tables"] or 0, corpus.different)


def _count_block_words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    vocabulary = _vocabulary_with_boundary(block)
    return vocabulary, np.bincount(
        _get_context_token_pairs(block)[1][_training_mask(block)],
        minlength=len(vocabulary),
    )


def _build_word_count_row(block: Block, words: np.ndarray) -> pa.Table:
    owned_counts = words["count"][words["elected"]]
    return build_block_row(
        block.number,
        word_counts=words["count"],
        tokens=int(owned_counts.sum()),
        different=np.count_nonzero(owned_counts),
    )


def _count_block_bigrams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    keys, key_indices = factorize(_bigram_keys(block, *_get_context_token_pairs(block)))
    return keys, np.bincount(key_indices[_training_mask(block)], minlength=len(keys))


def _init_bigram_seating(block: Block, bigrams: np.ndarray) -> pa.Table:
    """Initialize the table counts of the bigrams that this block owns.

    Each bigram is owned by one of the blocks that contain it. A singleton has one table and is never resampled.
    """
    context, word = _get_context_token_pairs(block)
    pairs = np.empty((2, len(bigrams)), np.int32)
    pairs[:, factorize(_bigram_keys(block, context, word))[1]] = context, word
    counts = bigrams["count"]
    is_owned = bigrams["elected"]
    singleton_tables = np.array(
        [
            np.bincount(indices, minlength=word.max() + 1)
            for indices in pairs[:, is_owned & (counts == 1)]
        ]
    )
    dishes = pairs[:, is_owned & (counts > 1)]
    customers = counts[is_owned & (counts > 1)]
    return build_block_row(
        block.number,
        bigram_counts=counts,
        hosted=is_owned[counts > 1],
        dishes=dishes,
        customers=customers,
        lone_tables=singleton_tables,
        **_build_seating_columns(
            *dishes, np.rint(customers**0.75).astype(np.int64), singleton_tables
        ),
    )


def _join_sweep_samples(
    blocks: DataFrame, sweeps: list[Sweep], *columns: str
) -> DataFrame:
    """Join `columns` from each sweep onto `blocks`, suffixed with the zero-based sample index."""
    sample_dfs = [
        sweep.state.select(
            "block", *[F.col(name).alias(f"{name}_{sample}") for name in columns]
        )
        for sample, sweep in enumerate(sweeps)
    ]
    return reduce(lambda acc, df: acc.join(df, "block"), sample_dfs, blocks)
