"""Toxicity scoring with a recurrent network applied to overlapping windows of each text.

Each word is represented by its embedding concatenated with the sum of its character n-gram embeddings, so unseen
variants of a known insult are recognised. A text's odds are the sum of its windows' odds, so one toxic passage is
enough to flag a text of any length. This also allows training on document-level labels.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from logweir.llm import recurrent
from logweir.llm.arrays import (
    KeyIndex,
    lengths_to_bounds,
    distinct,
    mix64,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from logweir.llm.calibration import base_rate_logit, sigmoid
from logweir.llm.corpus import apply_to_text, slice_texts
from logweir.llm.sampling import Examples, sample_labelled_texts
from logweir.llm.words import (
    LEADING_BYTE_MASKS,
    sliding_uint64_view,
    tokenize_normalized,
)

WINDOW_WORDS = 32
STRIDE_WORDS = 24

FINDING_SCHEMA = "score double, start_word long, end_word long, passage string"

# A feature indicates toxicity if it is significantly more than this many times as frequent in toxic texts. The
# significance threshold allows at most `_CHANCE_FEATURES` false positives across all features.
_NON_TOXIC_RATIO = 2
_CHANCE_FEATURES = 100

_NGRAM_BYTES = (4, 6, 8)
_EMBEDDING_SIZE = 6
_HIDDEN_SIZE = 8
_COMMON_FEATURES = 512
_DISCRIMINATIVE_FEATURES = 8192
_TEXTS_PER_STEP = 32
_TRAINING_WINDOWS_PER_TEXT = 4
_WINDOWS_PER_PASS = 512
_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.003
_SLICE_BYTES = 1 << 20


class Features(NamedTuple):
    """Tokenized texts, where `words` indexes the distinct word forms and `keys` holds those forms' feature hashes.

    Form f has two slots: slot 2f holds its word hash, and slot 2f + 1 holds its character n-gram hashes.
    """

    words: np.ndarray
    bounds: np.ndarray
    forms: int
    slots: np.ndarray
    keys: np.ndarray


class Windows(NamedTuple):
    """A batch of input windows. `forms` has shape (steps, windows), with 0 for padding; `bounds` groups them by text.

    `rows` holds the embedding row indices for the forms' slots, and `slot_bounds` groups them by slot.
    """

    forms: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    slot_bounds: np.ndarray

    def form_vectors(self, embedding: np.ndarray) -> np.ndarray:
        """Return the input vectors of the word forms, with shape (features, forms)."""
        return np.ascontiguousarray(
            segment_sums(embedding[self.rows], self.slot_bounds)
            .reshape(-1, 2 * _EMBEDDING_SIZE)
            .T
        )

    def read(
        self,
        weights: recurrent.Weights,
        vectors: np.ndarray,
        window_indices: slice | np.ndarray,
        learning: bool = False,
    ):
        forms = self.forms[:, window_indices]
        return recurrent.forward(
            weights, vectors.take(forms, axis=1).swapaxes(0, 1), forms > 0, learning
        )

    def odds(self, weights: recurrent.Weights, vectors: np.ndarray) -> np.ndarray:
        batches = [
            slice(start, start + _WINDOWS_PER_PASS)
            for start in range(0, self.bounds[-1], _WINDOWS_PER_PASS)
        ]
        return np.exp(
            np.concatenate(
                [
                    np.zeros(0),
                    *(self.read(weights, vectors, batch).logits for batch in batches),
                ]
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the feature vocabulary, the network weights and the prior log-odds of toxicity."""

    vocabulary: KeyIndex
    weights: recurrent.Weights | None
    prior: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, or 0 if it is null or has no words."""
        return apply_to_text(self.predict, text, "double", _SLICE_BYTES)

    def locate(self, text: Column | str) -> Column:
        """Return a struct with the `score` and the highest-scoring window, to help explain a prediction.

        `passage` covers words [`start_word`, `end_word`), lowercased and without punctuation. Ties go to the first
        window. All three window fields are null if the text is null or has no words.
        """
        return apply_to_text(self.worst_windows, text, FINDING_SCHEMA, _SLICE_BYTES)

    def predict(self, texts: pa.Array) -> pa.Array:
        return pa.array(self._read(texts)[0])

    def worst_windows(self, texts: pa.Array) -> pa.StructArray:
        (scores, odds, bounds), words = self._read(texts), tokenize_normalized(texts)
        non_empty = np.flatnonzero(np.diff(bounds))
        start = (
            np.lexsort((-odds, segment_ids(bounds)))[bounds[non_empty]]
            - bounds[non_empty]
        ) * STRIDE_WORDS
        end = np.minimum(start + WINDOW_WORDS, np.diff(words.bounds)[non_empty])
        word_offsets = words.bounds[non_empty]
        passages = pa.array(
            [
                words.passage(*span)
                for span in zip(word_offsets + start, word_offsets + end)
            ],
            pa.string(),
        )
        findings = pa.record_batch(
            {"start_word": start, "end_word": end, "passage": passages}
        )
        findings = findings.take(
            pa.array(
                np.searchsorted(non_empty, np.arange(len(texts))),
                mask=np.diff(bounds) == 0,
            )
        )
        return findings.add_column(0, "score", pa.array(scores)).to_struct_array()

    def _read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text probabilities, per-window odds, and the bounds that group windows by text."""
        windows = _windows(_extract_features(texts), self.vocabulary)
        if self.weights is None:
            return (
                sigmoid(self.prior) * (np.diff(windows.bounds) > 0),
                np.ones(windows.bounds[-1]),
                windows.bounds,
            )
        window_odds = windows.odds(
            self.weights, windows.form_vectors(self.weights["embedding"])
        )
        odds = np.exp(self.prior) * segment_sums(window_odds, windows.bounds)
        return odds / (1 + odds), window_odds, windows.bounds


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    steps: int = 300,
    max_rows: int = 6_000,
    max_bytes: int = 16 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on a sample of at most `max_rows` labelled documents and `max_bytes` of text.

    `labels` has columns `doc_id` and `label` (1 for toxic, 0 for clean). Null labels are ignored, and texts are
    deduplicated per label. If either class is missing, texts are scored with the smoothed base rate of toxic labels.
    """
    return train(
        sample_labelled_texts(documents, labels, max_rows, max_bytes), steps, seed
    )


def train(sample: dict[int, Examples], steps: int, seed: int) -> ToxicityModel:
    if not {0, 1} <= sample.keys():
        return ToxicityModel(
            KeyIndex(np.zeros(0, np.uint64)), None, base_rate_logit(sample)
        )
    rng = np.random.default_rng(seed)
    texts = sample[0].texts + sample[1].texts
    labels = np.arange(len(texts)) >= len(sample[0].texts)
    keys, toxicity_weights = _select_features(sample[0].texts, sample[1].texts)
    vocabulary = KeyIndex(keys)

    weights = recurrent.init_weights(2 * _EMBEDDING_SIZE, _HIDDEN_SIZE, rng)
    weights["embedding"] = rng.normal(0, 0.02, (len(keys), _EMBEDDING_SIZE)).astype(
        np.float32
    )
    weights["embedding"][:, 0] += toxicity_weights
    batch_text_ids = np.array_split(
        rng.permutation(len(texts)), -(-len(texts) // _TEXTS_PER_STEP)
    )
    batches = [
        _windows(_extract_features(pa.array([texts[i] for i in text_ids])), vocabulary)
        for text_ids in batch_text_ids
    ]
    weights["output_bias"] += np.log(
        labels.sum() / (1 + sum(batch.bounds[-1] for batch in batches))
    )

    optimiser = recurrent.Adam(weights)
    learning_rates = dict.fromkeys(weights, _LEARNING_RATE) | {
        "embedding": _EMBEDDING_LEARNING_RATE
    }
    for step in range(steps):
        batch, lr_scale = step % len(batches), min(1, 2 - 2 * step / steps)
        gradients = _compute_gradients(
            weights, batches[batch], labels[batch_text_ids[batch]]
        )
        optimiser.step(
            gradients, {name: rate * lr_scale for name, rate in learning_rates.items()}
        )
    sampled_logit = np.log((labels.sum() + 1) / ((~labels).sum() + 1))
    return ToxicityModel(vocabulary, weights, base_rate_logit(sample) - sampled_logit)


def _extract_features(texts: pa.Array) -> Features:
    words = tokenize_normalized(texts)
    form_keys, form_ids = np.unique(words.keys, return_inverse=True)
    word_indices = np.empty(len(form_keys), np.int64)
    word_indices[form_ids] = np.arange(len(form_ids))
    # Include the spaces on both sides of a word in its n-grams.
    starts = words.starts[word_indices] - 1
    lengths = (words.ends - words.starts)[word_indices] + 2
    byte_form_ids = segment_ids(lengths_to_bounds(lengths))
    positions = concat_ranges(starts, lengths)
    lookahead = sliding_uint64_view(words.data)[positions]
    bytes_remaining = (starts + lengths)[byte_form_ids] - positions
    slots = [2 * np.arange(len(form_keys))]
    keys = [form_keys]
    for size in _NGRAM_BYTES:
        ngram_starts = np.flatnonzero(bytes_remaining >= size)
        slots.append(2 * byte_form_ids[ngram_starts] + 1)
        keys.append(mix64(lookahead[ngram_starts] & LEADING_BYTE_MASKS[size]))
    return Features(
        form_ids,
        words.bounds,
        len(form_keys),
        np.concatenate(slots),
        np.concatenate(keys),
    )


def _windows(features: Features, vocabulary: KeyIndex) -> Windows:
    matched_indices, embedding_rows = vocabulary.join(features.keys)
    slots = features.slots[matched_indices] + 2
    slot_bounds = lengths_to_bounds(
        np.bincount(slots, minlength=2 * features.forms + 2)
    )

    lengths = np.diff(features.bounds)
    window_counts = np.maximum(-((WINDOW_WORDS - lengths) // STRIDE_WORDS), 0) + (
        lengths > 0
    )
    text_ids = segment_ids(lengths_to_bounds(window_counts))
    positions = (
        features.bounds[text_ids]
        + concat_ranges(0, window_counts) * STRIDE_WORDS
        + np.arange(WINDOW_WORDS)[:, None]
    )
    forms = (features.words.take(positions, mode="clip") + 1) * (
        positions < features.bounds[text_ids + 1]
    )
    return Windows(
        forms.astype(np.int32),
        lengths_to_bounds(window_counts),
        embedding_rows[np.argsort(slots, kind="stable")],
        slot_bounds,
    )


def _count_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct feature keys and their frequencies, counting each word once per text."""
    keys = np.zeros(0, np.uint64)
    counts = np.zeros(0, np.int64)
    for batch in slice_texts(texts, _SLICE_BYTES):
        features = _extract_features(batch)
        doc_freqs = np.bincount(
            distinct(features.words * len(batch) + segment_ids(features.bounds))
            // len(batch)
        )
        batch_keys, key_indices = np.unique(features.keys, return_inverse=True)
        keys, aligned_counts = _align_counts(
            (keys, counts),
            (batch_keys, np.bincount(key_indices, doc_freqs[features.slots // 2])),
        )
        counts = aligned_counts.sum(axis=0)
    return keys, counts


def _align_counts(
    *keyed_counts: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the union of all keys and a matrix with one row of aligned counts per (keys, counts) input."""
    keys = distinct(np.concatenate([input_keys for input_keys, _ in keyed_counts]))
    counts = np.zeros((len(keyed_counts), len(keys)), np.int64)
    for row, (input_keys, input_counts) in zip(counts, keyed_counts):
        row[np.searchsorted(keys, input_keys)] = input_counts
    return keys, counts


def _select_features(
    clean_texts: list[str], toxic_texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature keys to embed, and initial weights that reflect each feature's association with toxicity.

    Embedding every rare word would overfit the sample, so the vocabulary is limited to the most frequent features
    and those that a likelihood-ratio test associates with toxic texts.
    """
    keys, counts = _align_counts(
        _count_features(clean_texts), _count_features(toxic_texts)
    )
    is_repeated = counts.sum(axis=0) > 1
    toxic_odds = (counts[1].sum() + 1) / (counts[0].sum() + 1)
    keys = keys[is_repeated]
    counts = counts[:, is_repeated]
    null_hypothesis_odds = np.array([[1], [_NON_TOXIC_RATIO * toxic_odds]])
    expected = counts.sum(axis=0) * null_hypothesis_odds / null_hypothesis_odds.sum()
    log_likelihood_ratio = (counts * np.log((counts + 1e-9) / expected)).sum(axis=0) * (
        counts[1] > expected[1]
    )
    discriminative = np.argsort(-log_likelihood_ratio, kind="stable")[
        :_DISCRIMINATIVE_FEATURES
    ]
    discriminative = discriminative[
        log_likelihood_ratio[discriminative] > np.log(1 + len(keys) / _CHANCE_FEATURES)
    ]
    toxicity_weights = np.zeros(len(keys))
    toxicity_weights[discriminative] = 0.1 * np.log(
        (counts[1, discriminative] / toxic_odds + 1) / (counts[0, discriminative] + 1)
    )
    selected = np.union1d(
        discriminative,
        np.argsort(-counts.sum(axis=0), kind="stable")[:_COMMON_FEATURES],
    )
    return keys[selected], toxicity_weights[selected]


def _compute_gradients(
    weights: recurrent.Weights, windows: Windows, labels: np.ndarray
) -> recurrent.Weights:
    """Compute mean cross-entropy gradients using only each text's top windows, which carry nearly all of its odds."""
    vectors = windows.form_vectors(weights["embedding"])
    window_odds = windows.odds(weights, vectors)
    text_ids = segment_ids(windows.bounds)
    odds = segment_sums(window_odds, windows.bounds)
    window_counts = np.minimum(np.diff(windows.bounds), _TRAINING_WINDOWS_PER_TEXT)
    top_windows = np.lexsort((-window_odds, text_ids))[
        concat_ranges(windows.bounds[:-1], window_counts)
    ]
    odds_fractions = (
        window_odds[top_windows]
        / segment_sums(window_odds[top_windows], lengths_to_bounds(window_counts))[
            text_ids[top_windows]
        ]
    )
    d_logits = (
        (odds / (1 + odds) - labels)[text_ids[top_windows]]
        * odds_fractions
        / len(labels)
    )

    cache = windows.read(weights, vectors, top_windows, learning=True)
    gradients, d_vectors = recurrent.backward(
        weights, cache, d_logits.astype(vectors.dtype)
    )
    d_forms = np.zeros(vectors.T.shape, vectors.dtype)
    np.add.at(d_forms, windows.forms[:, top_windows], d_vectors.swapaxes(1, 2))
    gradients["embedding"] = np.zeros_like(weights["embedding"])
    np.add.at(
        gradients["embedding"],
        windows.rows,
        d_forms.reshape(-1, _EMBEDDING_SIZE)[segment_ids(windows.slot_bounds)],
    )
    return gradients
