import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweir.llm.language_model import score_documents
from logweir.llm.seating import sample_table_counts, log_stirling
from tests.llm.corpora import make_documents_df, make_edge_case_rows, spaced

BOUNDARY_TOKEN = None


def enumerate_seatings(num_customers: int) -> list[list[int]]:
    """Return the table sizes for every seating arrangement (set partition) of `num_customers` distinct customers."""
    if not num_customers:
        return [[]]
    return [
        [*sizes[:table], sum(sizes[table : table + 1]) + 1, *sizes[table + 1 :]]
        for sizes in enumerate_seatings(num_customers - 1)
        for table in range(len(sizes) + 1)
    ]


class Restaurant:
    """Reference Gibbs sampler for the Pitman-Yor Chinese restaurant process, resampling one customer at a time."""

    def __init__(
        self,
        discount: float,
        strength: float,
        parent: "Restaurant | float",
        rng: random.Random,
    ):
        self.discount = discount
        self.strength = strength
        self.parent = parent
        self.rng = rng
        self.tables = defaultdict(list)

    def new_table(self, word) -> float:
        base_prob = (
            self.parent
            if isinstance(self.parent, float)
            else self.parent.probability(word)
        )
        return (
            self.strength + self.discount * sum(map(len, self.tables.values()))
        ) * base_prob

    def probability(self, word) -> float:
        discounted_count = sum(size - self.discount for size in self.tables[word])
        return (discounted_count + self.new_table(word)) / (
            self.strength + sum(map(sum, self.tables.values()))
        )

    def seat(self, word) -> None:
        sizes = self.tables[word]
        weights = [*(size - self.discount for size in sizes), self.new_table(word)]
        (table,) = self.rng.choices(range(len(weights)), weights)
        if table == len(sizes):
            sizes.append(0)
            if isinstance(self.parent, Restaurant):
                self.parent.seat(word)
        sizes[table] += 1

    def unseat(self, word) -> None:
        sizes = self.tables[word]
        (table,) = self.rng.choices(range(len(sizes)), sizes)
        sizes[table] -= 1
        if not sizes[table]:
            del sizes[table]
            if isinstance(self.parent, Restaurant):
                self.parent.unseat(word)


def bigrams(text: str | None) -> list[tuple]:
    return list(pairwise([BOUNDARY_TOKEN, *spaced(text), BOUNDARY_TOKEN]))


def generate_markov_text(rng: random.Random, num_words: int) -> str:
    """Generate text from a Markov chain in which each word has two likely successors."""
    word_ids = [rng.randrange(30)]
    while len(word_ids) < num_words:
        word_ids.append(
            rng.choice(
                [
                    word_ids[-1] + 1,
                    2 * word_ids[-1],
                    word_ids[-1] + 1,
                    rng.randrange(30),
                ]
            )
            % 30
        )
    return " ".join(f"W{word_id}" for word_id in word_ids)


def test_sampled_table_counts_match_enumerated_distribution():
    discount = 0.7
    new_table_weight = 1.3
    weights = np.zeros(7)
    for sizes in enumerate_seatings(6):
        existing_table_weights = [
            occupancy - discount for size in sizes for occupancy in range(1, size)
        ]
        weights[len(sizes)] += new_table_weight ** len(sizes) * math.prod(
            existing_table_weights
        )
    samples = sample_table_counts(
        np.full(200_000, 6),
        np.full(200_000, new_table_weight),
        discount,
        np.random.default_rng(1),
    )
    assert np.bincount(samples) / len(samples) == pytest.approx(
        weights / weights.sum(), abs=0.004
    )


@pytest.mark.parametrize("appeal", [1e-9, 0.01, 30, 500, 1e5, 1e12])
def test_samples_for_large_counts_match_exact_mean_and_std(appeal):
    table_counts = np.arange(1001)
    log_weights = log_stirling(1000, 0.8)[-1] + table_counts * math.log(appeal)
    weights = np.exp(log_weights - log_weights.max())
    mean = np.average(table_counts, weights=weights)
    samples = sample_table_counts(
        np.full(20_000, 1000), np.full(20_000, appeal), 0.8, np.random.default_rng(2)
    )
    assert samples.mean() == pytest.approx(mean, abs=1.5)
    assert samples.std() == pytest.approx(
        np.average((table_counts - mean) ** 2, weights=weights) ** 0.5, rel=0.1, abs=0.1
    )


@pytest.mark.usefixtures("small_blocks")
def test_token_counts_and_unigram_baseline_are_exact(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, f"{generate_markov_text(rng, 20)} only{doc_id}")
        for doc_id in range(60)
    ] + make_edge_case_rows()
    train_counts = Counter(
        word for doc_id, text in rows if (doc_id or 0) % 3 for _, word in bigrams(text)
    )
    total, expected = train_counts.total(), []
    for doc_id, text in rows:
        token_counts = [train_counts[word] for _, word in bigrams(text)]
        unigram_score = sum(
            math.log10((count + 1) / (total + len(train_counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                bool((doc_id or 0) % 3),
                len(token_counts),
                np.count_nonzero(token_counts),
                total,
                round(unigram_score, 3),
            )
        )
    scored_rows = score_documents(
        make_documents_df(spark, rows), F.col("doc_id") % 3 != 0, burn_in=1, samples=1
    ).collect()
    actual = [
        (*row[:4], row.train_tokens, round(row.unigram_score, 3)) for row in scored_rows
    ]
    assert Counter(actual) == Counter(expected)
    assert all(-math.inf < row.score < 0 and row.perplexity > 1 for row in scored_rows)


def test_held_out_scores_match_reference_sampler_and_beat_unigram_baseline(spark):
    rng = random.Random(4)
    texts = [generate_markov_text(rng, 25) for _ in range(50)] + ["never seen words"]
    train_bigrams = [pair for text in texts[:40] for pair in bigrams(text)]
    parent = Restaurant(
        0.5, 2.0, 1 / (len({word for _, word in train_bigrams}) + 1), rng
    )
    restaurants = defaultdict(lambda: Restaurant(0.6, 2.0, parent, rng))
    mean_probs = Counter()
    for sweep in range(60):
        for context, word in train_bigrams:
            if sweep:
                restaurants[context].unseat(word)
            restaurants[context].seat(word)
        for context, word in (
            {pair for text in texts[40:] for pair in bigrams(text)}
            if sweep >= 20
            else ()
        ):
            mean_probs[context, word] += restaurants[context].probability(word) / 40

    docs_df = make_documents_df(spark, list(enumerate(texts)))
    scored_df = score_documents(
        docs_df, F.col("doc_id") < 40, 0.6, 2.0, 0.5, burn_in=4, samples=5
    )
    held_out_rows = scored_df.filter("doc_id >= 40").collect()
    for row in held_out_rows:
        expected = sum(
            math.log10(mean_probs[pair]) for pair in bigrams(texts[row.doc_id])
        )
        assert row.score == pytest.approx(
            expected, rel=0.02 if row.doc_id < 50 else 0.1
        )
    assert sum(row.score for row in held_out_rows) > 0.75 * sum(
        row.unigram_score for row in held_out_rows
    )


def test_scores_are_zero_for_empty_training_set(spark):
    scored_rows = score_documents(
        make_documents_df(spark, [(1, "a b"), (2, None)]),
        F.lit(False),
        burn_in=0,
        samples=1,
    ).collect()
    assert [
        (row.score, row.unigram_score, row.train_tokens) for row in scored_rows
    ] == [(0, 0, 0)] * 2
